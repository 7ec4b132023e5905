"""Seven per-flow features. All are plain projections, so they also work on streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, when

from flowguard.functions.addresses import INTERNAL_PREFIXES, is_internal

# First and last hour of the off-hours period, inclusive.
OFF_HOURS = (0, 6)
# Default values for ratios whose divisor is null or not positive.
RATIO_WITHOUT_REPLY = -1.0
BYTES_WITHOUT_PACKETS = 0.0
# Lower bounds of the IANA port ranges.
FIRST_REGISTERED_PORT = 1024
FIRST_EPHEMERAL_PORT = 49152

# Columns to display when spot-checking enriched flows.
PREVIEW_COLUMNS = (
    "timestamp",
    "hour",
    "is_off_hours",
    "ratio_bytes",
    "bytes_per_packet",
    "is_internal_src",
    "port_category",
    "label",
)


def with_time_features(flows: DataFrame) -> DataFrame:
    """Add ``hour``, ``day_of_week`` (1 is Sunday) and ``is_off_hours``; null if no timestamp."""
    hour = F.hour("timestamp")
    return flows.withColumns(
        {
            "hour": hour,
            "day_of_week": dayofweek("timestamp"),
            "is_off_hours": hour.between(*OFF_HOURS).cast("int"),
        }
    )


def with_traffic_features(
    flows: DataFrame, internal_prefixes: Sequence[str] = INTERNAL_PREFIXES
) -> DataFrame:
    """Add ``ratio_bytes`` (sent to received), ``bytes_per_packet`` and ``is_internal_src``."""

    def divide_bytes_sent(divisor: str, default: float) -> Column:
        return when(col(divisor) > 0, col("bytes_sent") / col(divisor)).otherwise(
            default
        )

    return flows.withColumns(
        {
            "ratio_bytes": divide_bytes_sent("bytes_received", RATIO_WITHOUT_REPLY),
            "bytes_per_packet": divide_bytes_sent("packets", BYTES_WITHOUT_PACKETS),
            "is_internal_src": is_internal("src_ip", internal_prefixes).cast("int"),
        }
    )


def with_port_category(flows: DataFrame) -> DataFrame:
    """Add ``port_category``, the IANA range of ``dst_port``. A null port counts as ephemeral."""
    port = col("dst_port")
    category = (
        when(port < FIRST_REGISTERED_PORT, "well_known")
        .when(port < FIRST_EPHEMERAL_PORT, "registered")
        .otherwise("ephemeral")
    )
    return flows.withColumn("port_category", category)


def enrich(
    flows: DataFrame, internal_prefixes: Sequence[str] = INTERNAL_PREFIXES
) -> DataFrame:
    """Add all seven features to flows with parsed timestamps."""
    return (
        flows.transform(with_time_features)
        .transform(with_traffic_features, internal_prefixes)
        .transform(with_port_category)
    )
