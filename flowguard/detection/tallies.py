"""Group metrics for rule evaluation, computed for any number of rules in one pass over the flows.

Metrics are additive, so they can be computed per task, day or micro-batch and merged later.
Aggregation has two stages: first by group and counted value (e.g. port or source), then by group.
This gives exact distinct counts and spreads skewed keys, such as a scanner or a flooded server,
across all tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    when,
)

from flowguard.detection.rules import Grain, Rule
from flowguard.functions.columns import ColumnOrName, alias_columns
from flowguard.functions.times import hour_start

METRIC_COLUMNS = (
    "flows",
    "sent",
    "received",
    "averaged_sum",
    "averaged_count",
    "attack_flows",
)


def get_key_columns(rules: Sequence[Rule]) -> list[str]:
    """Return ``anomaly_type`` and every column used in any rule's grouping key."""
    ordered_keys = ("src_ip", "dst_ip", *(grain.value for grain in Grain))
    return [
        "anomaly_type",
        *(key for key in ordered_keys if any(key in rule.keys for rule in rules)),
    ]


def get_value_columns(rules: Sequence[Rule]) -> list[str]:
    """Return the names of the ``compute_flow_metrics`` columns used for distinct counts."""
    return [f"{rule.name}_value" for rule in rules if rule.counted]


def by_rule(
    rules: Sequence[Rule], build_expr: Callable[[Rule], Column | None]
) -> Column:
    """Select the expression for the rule matching each row's ``anomaly_type``, or null if none."""
    branches = [
        when(col("anomaly_type") == rule.name, value)
        for rule in rules
        if (value := build_expr(rule)) is not None
    ]
    return coalesce(*branches) if branches else lit(None)


def examined_flows(flows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per enriched flow and applicable rule, tagged with its ``anomaly_type``."""
    if len({rule.name for rule in rules}) != len(rules) or not rules:
        raise ValueError("give at least one rule, and at most one of each kind")
    if len(rules) == 1:
        return flows.filter(rules[0].examines()).withColumn(
            "anomaly_type", lit(rules[0].name)
        )
    anomaly_types = array(*(when(rule.examines(), rule.name) for rule in rules))
    return flows.withColumn("anomaly_type", explode(anomaly_types)).filter(
        isnotnull("anomaly_type")
    )


def build_group_key(rules: Sequence[Rule]) -> dict[str, Column]:
    """Build the grouping key for ``examined_flows``. Columns a row's rule doesn't use are null."""

    def build_key_column(key: str) -> Column:
        value = hour_start("timestamp") if key == Grain.CLOCK_HOUR.value else col(key)
        return by_rule(rules, lambda rule: value if key in rule.keys else None)

    type_column, *keys = get_key_columns(rules)
    return {
        type_column: col(type_column),
        **{key: build_key_column(key) for key in keys},
    }


def compute_flow_metrics(
    flows: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the grouping key, counted value and metrics for each flow and applicable rule."""

    def build_sum_input(name: str) -> Column:
        value = by_rule(rules, lambda rule: col(name) if name in rule.summed else None)
        return value.cast("bigint")

    avg_input = by_rule(rules, lambda rule: rule.averaged and col(rule.averaged)).cast(
        "double"
    )
    counted_values = [
        when(col("anomaly_type") == rule.name, col(rule.counted))
        for rule in rules
        if rule.counted
    ]
    columns = {
        **build_group_key(rules),
        **dict(zip(get_value_columns(rules), counted_values, strict=True)),
        "flows": lit(1),
        "sent": build_sum_input("bytes_sent"),
        "received": build_sum_input("bytes_received"),
        "averaged_sum": avg_input,
        "averaged_count": avg_input.isNotNull().cast("int"),
        "attack_flows": equal_null("label", "anomaly_type").cast("int"),
    }
    return examined_flows(flows, rules).select(*keep, *alias_columns(columns))


def sum_metrics() -> list[Column]:
    """Return a sum expression for each metric column."""
    return [F.sum(metric).alias(metric) for metric in METRIC_COLUMNS]


def aggregate_by_value(
    metrics: DataFrame,
    rules: Sequence[Rule],
    *extra_keys: ColumnOrName,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate metrics by group and counted value, with optional extra keys and aggregates."""
    return _aggregate_metrics(
        metrics, rules, [*extra_keys, *get_value_columns(rules)], also
    )


def aggregate_by_group(
    value_metrics: DataFrame,
    rules: Sequence[Rule],
    *extra_keys: ColumnOrName,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Roll up ``aggregate_by_value`` output to one row per group, adding ``distinct_values``."""
    distinct_count = sum(
        (count(name) for name in get_value_columns(rules)), lit(0).cast("bigint")
    )
    return _aggregate_metrics(
        value_metrics,
        rules,
        extra_keys,
        [distinct_count.alias("distinct_values"), *also],
    )


def _aggregate_metrics(
    metrics: DataFrame,
    rules: Sequence[Rule],
    extra_keys: Sequence[ColumnOrName],
    also: Sequence[Column],
) -> DataFrame:
    type_column, *keys = get_key_columns(rules)
    if len(rules) > 1:
        return metrics.groupBy(type_column, *keys, *extra_keys).agg(
            *sum_metrics(), *also
        )
    # Keep the constant out of the grouping key to avoid shuffling it with every row.
    type_literal = lit(rules[0].name).alias(type_column)
    return metrics.groupBy(*keys, *extra_keys).agg(type_literal, *sum_metrics(), *also)


def with_score_and_flag(groups: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each group's ``score`` and whether it is ``flagged``."""
    return groups.withColumns(
        {
            "score": by_rule(rules, lambda rule: rule.score()),
            "flagged": by_rule(rules, lambda rule: rule.flagged()),
        }
    )


def evaluate_groups(flows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules on enriched flows, returning every group's metrics, score and flag."""
    value_metrics = aggregate_by_value(compute_flow_metrics(flows, rules), rules)
    return with_score_and_flag(aggregate_by_group(value_metrics, rules), rules)
