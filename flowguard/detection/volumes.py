"""Flood and upload detection per hour, per night or against a host's historical baseline."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from flowguard.detection.rules import EXFILTRATION, FLOOD, ExfiltrationRule, FloodRule
from flowguard.detection.tallies import compute_flow_metrics, sum_metrics
from flowguard.functions.columns import alias_columns, all_not_null
from flowguard.functions.times import date_of, hour_start
from flowguard.traffic.summaries import aggregate_daily_senders


def detect_unanswered_floods(flows: DataFrame, rule: FloodRule = FLOOD) -> DataFrame:
    """Detect targets and clock hours whose unanswered flows alone exceed both rule thresholds.

    This also catches daytime floods and floods on targets that still respond to some clients.
    """
    is_unanswered = col("bytes_received") == 0
    return (
        flows.filter(all_not_null("timestamp", "dst_ip"))
        .groupBy("dst_ip", hour_start("timestamp").alias("hour_start"))
        .agg(
            count_distinct(when(is_unanswered, col("src_ip"))).alias(
                "distinct_sources"
            ),
            F.sum(when(is_unanswered, col("bytes_sent"))).alias("total_bytes_received"),
            count_if(is_unanswered).alias("unanswered_flows"),
            count_if(col("bytes_received") > 0).alias("answered_flows"),
        )
        .filter(col("distinct_sources") > rule.limit)
        .filter(col("total_bytes_received") > rule.bytes_limit)
    )


def detect_nightly_uploads(
    flows: DataFrame, rule: ExfiltrationRule = EXFILTRATION
) -> DataFrame:
    """Apply the exfiltration rule to enriched flows per night, for external targets only."""
    rule = replace(rule, outbound_only=True)
    return (
        compute_flow_metrics(flows, [rule], keep=["timestamp"])
        .groupBy(date_of("timestamp").alias("night"), *rule.keys)
        .agg(*sum_metrics(), F.min("timestamp").alias("first_at"))
        .filter(rule.flagged())
        .select("night", *rule.keys, *alias_columns(rule.figures()), "first_at")
    )


def detect_daily_spikes(
    flows: DataFrame,
    lookback_days: int = 7,
    min_days: int = 3,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Detect days on which the z-score of a source's bytes sent exceeds ``z_threshold``.

    The baseline is the source's active days within the preceding ``lookback_days``. It must have
    at least ``min_days`` days and a nonzero standard deviation.
    """
    bytes_sent = col("total_bytes_sent")
    baseline_window = (
        Window.partitionBy("src_ip")
        .orderBy(unix_date("flow_date"))
        .rangeBetween(-lookback_days, -1)
    )
    mean = avg(bytes_sent).over(baseline_window)
    return (
        aggregate_daily_senders(flows)
        .select(
            "src_ip",
            "flow_date",
            bytes_sent,
            count(bytes_sent).over(baseline_window).alias("baseline_days"),
            mean.alias("baseline_mean"),
            try_divide(
                bytes_sent - mean, stddev_samp(bytes_sent).over(baseline_window)
            ).alias("z_score"),
        )
        .filter((col("baseline_days") >= min_days) & (col("z_score") > z_threshold))
    )
