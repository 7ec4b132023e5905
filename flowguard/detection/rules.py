"""Detection rule definitions: input filters, grouping keys and thresholds.

A rule filters flows, groups them by key and evaluates each group's aggregates (see ``tallies``).
Batch detection, evaluation, the daily case table and the streaming alerts share these objects, so
each threshold is configured in one place. Every threshold must be strictly exceeded.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from enum import Enum
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_divide

from flowguard.functions.addresses import INTERNAL_PREFIXES, is_internal


class Grain(Enum):
    """Time grain for hourly grouping. Each value is the name of the key column."""

    HOUR_OF_DAY = "hour"
    CLOCK_HOUR = "hour_start"


class Rule(ABC):
    """Base class for detection rules over enriched flows.

    Attributes:
        name: The ``anomaly_type`` of the rule's cases, and the attack label it should detect.
        score_name: The metric compared with ``limit``.
        counted: The flow column used for the distinct count, if any.
        averaged: The flow column to average, if any.
        summed: The byte counters to sum. Unlisted counters cannot cause an overflow.
    """

    name: ClassVar[str]
    score_name: ClassVar[str]
    counted: ClassVar[str | None] = None
    averaged: ClassVar[str | None] = None
    summed: ClassVar[tuple[str, ...]] = ()
    limit: int

    @property
    @abstractmethod
    def keys(self) -> tuple[str, ...]:
        """The grouping key columns."""

    @abstractmethod
    def figures(self) -> dict[str, Column]:
        """Return the metrics reported for a group, derived from its aggregates."""

    def examines(self) -> Column:
        """Return the predicate that selects the rule's input flows."""
        return lit(True)

    def eligible(self) -> Column:
        """Return the predicate a group's aggregates must satisfy besides the score threshold."""
        return lit(True)

    def score(self) -> Column:
        """Return the metric used to flag and rank groups."""
        return self.figures()[self.score_name]

    def flagged(self) -> Column:
        """Return a non-null Boolean column indicating whether a group is a case."""
        return (self.eligible() & (self.score() > self.limit)).eqNullSafe(True)


def _mean() -> Column:
    return try_divide("averaged_sum", "averaged_count")


@dataclass(frozen=True)
class PortScanRule(Rule):
    """Flag sources that contact more than ``limit`` distinct ports in one hour."""

    name = "port_scan"
    score_name = "distinct_ports"
    counted = "dst_port"
    averaged = "bytes_sent"

    limit: int = 50
    grain: Grain = Grain.HOUR_OF_DAY

    @property
    def keys(self) -> tuple[str, ...]:
        return "src_ip", self.grain.value

    def figures(self) -> dict[str, Column]:
        return {
            "distinct_ports": col("distinct_values"),
            "total_connections": col("flows"),
            "avg_bytes_sent": _mean(),
        }


@dataclass(frozen=True)
class FloodRule(Rule):
    """Flag unresponsive targets flooded by more than ``limit`` sources in one night hour.

    The lack of replies distinguishes a saturated server from a busy one. Reply bytes are summed
    over the whole group, so a reply to a single client masks a flood. ``reply_tolerance`` sets the
    maximum reply bytes allowed, and ``None`` disables the check.
    """

    name = "ddos"
    score_name = "distinct_sources"
    counted = "src_ip"
    summed = ("bytes_sent", "bytes_received")

    limit: int = 400
    bytes_limit: int = 1_000_000
    reply_tolerance: int | None = 0
    grain: Grain = Grain.HOUR_OF_DAY

    @property
    def keys(self) -> tuple[str, ...]:
        return "dst_ip", self.grain.value

    def figures(self) -> dict[str, Column]:
        # Metrics are named from the target's perspective: it receives the bytes the sources sent.
        return {
            "distinct_sources": col("distinct_values"),
            "total_bytes_received": col("sent"),
            "total_bytes_sent_back": col("received"),
            "total_connections": col("flows"),
        }

    def examines(self) -> Column:
        return col("is_off_hours") == 1

    def eligible(self) -> Column:
        exceeds_bytes_limit = col("sent") > self.bytes_limit
        if self.reply_tolerance is None:
            return exceeds_bytes_limit
        return exceeds_bytes_limit & col("received").between(0, self.reply_tolerance)


@dataclass(frozen=True)
class ExfiltrationRule(Rule):
    """Flag internal hosts sending one target over ``limit`` bytes at night with few reply bytes.

    The mean byte ratio includes the -1 sentinel for unanswered flows. Internal targets such as
    backup servers are included, unless ``outbound_only`` excludes those matching
    ``internal_prefixes``.
    """

    name = "exfiltration"
    score_name = "total_bytes_sent"
    averaged = "ratio_bytes"
    summed = ("bytes_sent",)

    limit: int = 100_000_000
    ratio_limit: float = 100
    outbound_only: bool = False
    internal_prefixes: tuple[str, ...] = INTERNAL_PREFIXES

    @property
    def keys(self) -> tuple[str, ...]:
        return "src_ip", "dst_ip"

    def figures(self) -> dict[str, Column]:
        return {
            "total_bytes_sent": col("sent"),
            "avg_ratio_bytes": _mean(),
            "total_connections": col("flows"),
        }

    def examines(self) -> Column:
        is_internal_off_hours = (col("is_off_hours") == 1) & (
            col("is_internal_src") == 1
        )
        if self.outbound_only:
            return is_internal_off_hours & ~is_internal(
                "dst_ip", self.internal_prefixes
            )
        return is_internal_off_hours

    def eligible(self) -> Column:
        return _mean() > self.ratio_limit


PORT_SCAN = PortScanRule()
FLOOD = FloodRule()
EXFILTRATION = ExfiltrationRule()
DEFAULT_RULES = (PORT_SCAN, FLOOD, EXFILTRATION)
