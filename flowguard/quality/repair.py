"""Normalization of values that exporters wrote in non-standard formats.

All jobs compare strings exactly, so a padded IP address counts as a separate host, and the night
rules skip any flow whose timestamp contains a ``T``. Repairing the data first prevents this.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

from flowguard.functions.addresses import is_ipv4
from flowguard.functions.times import parse_time
from flowguard.schema import FLAGS, KNOWN_LABELS, PROTOCOLS

# The IANA numbers that some exporters log instead of a protocol's name.
PROTOCOL_NUMBERS = {"1": "ICMP", "6": "TCP", "17": "UDP"}

# Ordered (pattern, replacement) pairs: day-first date, T separator, one-digit hour, subseconds.
_TIME_REWRITES = (
    (r"^(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1"),
    ("T", " "),
    (r" (\d):", " 0$1:"),
    (r"\.\d+\z", ""),
)
# Strip the IPv4-mapped IPv6 prefix, the port suffix and leading zeros, in that order.
_ADDRESS_REWRITES = (("^::ffff:", ""), (r":\d+\z", ""), (r"(^|\.)0+(\d)", "$1$2"))


def repair_logged_flows(raw_flows: DataFrame) -> DataFrame:
    """Normalize raw flows and list each row's changed columns in ``repaired``.

    A value is replaced only if the result is valid, so hostnames, date-only values and timestamps
    with a time zone are left unchanged. No rows are dropped, and the normalization is idempotent.
    """
    protocol = upper(trim("protocol"))
    protocol_names = (
        when(protocol == number, name) for number, name in PROTOCOL_NUMBERS.items()
    )
    candidates = {
        "timestamp": _rewrite_if_invalid(
            "timestamp", _is_valid_timestamp, _TIME_REWRITES
        ),
        "src_ip": _rewrite_if_invalid("src_ip", is_ipv4, _ADDRESS_REWRITES),
        "dst_ip": _rewrite_if_invalid("dst_ip", is_ipv4, _ADDRESS_REWRITES),
        "protocol": coalesce(*protocol_names, protocol),
        "flag": upper(trim("flag")),
        "label": lower(trim("label")),
    }
    is_valid = {
        "timestamp": _is_valid_timestamp("_timestamp"),
        "src_ip": is_ipv4("_src_ip"),
        "dst_ip": is_ipv4("_dst_ip"),
        "protocol": col("_protocol").isin(*PROTOCOLS),
        "flag": col("_flag").isin(*FLAGS),
        "label": col("_label").isin(*KNOWN_LABELS),
    }
    repairs = {
        f"_{name}": when(
            (col(f"_{name}") != col(name)) & is_valid[name], col(f"_{name}")
        )
        for name in candidates
    }
    changed = (when(isnotnull(f"_{name}"), name) for name in candidates)
    return (
        raw_flows.withColumns(
            {f"_{name}": candidate for name, candidate in candidates.items()}
        )
        .withColumns(repairs)
        .withColumns({name: coalesce(f"_{name}", name) for name in candidates})
        .select(
            *raw_flows.drop("repaired").columns,
            concat_ws(",", *changed).alias("repaired"),
        )
    )


def _is_valid_timestamp(column: str) -> Column:
    return parse_time(column).isNotNull()


def _rewrite_if_invalid(
    column: str, is_valid: Callable[[str], Column], rewrites: Sequence[tuple[str, str]]
) -> Column:
    """Trim and rewrite invalid values. Valid values skip the regex cost and yield null."""
    text = trim(column)
    for pattern, replacement in rewrites:
        text = regexp_replace(text, pattern, replacement)
    return when(~is_valid(column), text)
