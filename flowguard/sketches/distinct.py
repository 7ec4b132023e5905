"""Approximate distinct counts from HyperLogLog sketches: one shuffle and at most 4 KB per group.

Estimates are near exact for small groups and have a standard error of 1.6 percent for large ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    unix_date,
    when,
    xxhash64,
)

from flowguard.detection.rules import Rule
from flowguard.detection.tallies import (
    compute_flow_metrics,
    sum_metrics,
    get_value_columns,
)
from flowguard.functions.columns import alias_columns, all_not_null
from flowguard.functions.times import date_of

_LOG2_REGISTERS = 12


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first: HLL sketches skip empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _LOG2_REGISTERS)


def detect_approx_cases(flows: DataFrame, rule: Rule) -> DataFrame:
    """Detect port-scan or flood cases in enriched flows using an approximate distinct count."""
    (value_col,) = get_value_columns([rule])
    return (
        compute_flow_metrics(flows, [rule])
        .groupBy(*rule.keys)
        .agg(
            hll_sketch_estimate(_build_hll_sketch(value_col)).alias("distinct_values"),
            *sum_metrics()
        )
        .filter(rule.flagged())
        .select(*rule.keys, *alias_columns(rule.figures()))
    )


def build_daily_source_sketches(flows: DataFrame) -> DataFrame:
    """Return the flow count and a mergeable ``sources`` sketch per destination IP and date."""
    return (
        flows.filter(all_not_null("timestamp", "src_ip", "dst_ip"))
        .groupBy("dst_ip", date_of("timestamp").alias("flow_date"))
        .agg(
            count("*").alias("flow_count"), _build_hll_sketch("src_ip").alias("sources")
        )
    )


def estimate_weekly_source_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct sources per destination from the daily sketches."""
    window = (
        Window.partitionBy("dst_ip").orderBy(unix_date("flow_date")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "dst_ip",
        "flow_date",
        "flow_count",
        hll_sketch_estimate("sources").alias("day_sources"),
        hll_sketch_estimate(hll_union_agg("sources").over(window)).alias(
            "week_sources"
        ),
    )
