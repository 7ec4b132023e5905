"""Apply detection rules to enriched flows to produce cases."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from flowguard.detection.rules import DEFAULT_RULES, Rule
from flowguard.detection.tallies import (
    METRIC_COLUMNS,
    examined_flows,
    compute_flow_metrics,
    build_group_key,
    evaluate_groups,
    get_key_columns,
    aggregate_by_group,
    aggregate_by_value,
    sum_metrics,
    get_value_columns,
    with_score_and_flag,
)
from flowguard.functions.columns import alias_columns, explode_rows
from flowguard.operators.lookup import Lookup
from flowguard.schema import NORMAL_LABEL
from flowguard.storage.workspace import materialize


def compute_rule_metrics(flows: DataFrame, rule: Rule) -> DataFrame:
    """Compute a rule's metrics for every evaluated group, flagged or not, for threshold tuning."""
    return evaluate_groups(flows, [rule]).select(
        *rule.keys, *alias_columns(rule.figures()), "flagged"
    )


def detect_cases(flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return all rules' cases in one DataFrame, with grouping keys, metrics and ``score``."""
    return evaluate_groups(flows, rules).filter("flagged").drop("flagged")


def detect_labelled_cases(
    flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Like ``detect_cases``, but add the ``label`` of each case's earliest flow in the same scan.

    Ties are broken by the smallest label, nulls last, so the result is independent of input order.
    Aggregating a string would force a sort aggregation over all flows. Instead, the label is used
    as a grouping key in the hash aggregations and is selected only once the data is reduced to one
    row per group and label.
    """
    timestamped_flows = flows.withColumn("earliest", col("timestamp"))
    flow_metrics = compute_flow_metrics(
        timestamped_flows, rules, keep=["earliest", "label"]
    )
    extra_aggs = [F.min("earliest").alias("earliest")]
    value_metrics = aggregate_by_value(
        _assign_values_to_normal_label(flow_metrics, rules),
        rules,
        "label",
        also=extra_aggs,
    )
    label_metrics = aggregate_by_group(value_metrics, rules, "label", also=extra_aggs)

    sort_key = struct(isnull("earliest"), "earliest", isnull("label"), "label")
    group_metrics = label_metrics.groupBy(get_key_columns(rules)).agg(
        *sum_metrics(),
        F.sum("distinct_values").alias("distinct_values"),
        F.min(when(isnotnull("flows"), sort_key))["label"].alias("label"),
    )
    return with_score_and_flag(group_metrics, rules).filter("flagged").drop("flagged")


def _assign_values_to_normal_label(
    flow_metrics: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Assign all distinct-count values to the normal label to avoid double counting across labels.

    A flow with any other label is split into two rows: one for its metrics and one for its value.
    """
    key_cols = get_key_columns(rules)
    value_cols = get_value_columns(rules)
    if not value_cols:
        return flow_metrics
    is_normal = f"label <=> '{NORMAL_LABEL}'"
    # Unpivoting duplicates rows faster than exploding an array.
    copy_flags = alias_columns({"first": lit(False), "second": lit(True)})
    return (
        flow_metrics.unpivot(flow_metrics.columns, copy_flags, "copy", "only_value")
        .filter(f"NOT (only_value AND {is_normal})")
        .selectExpr(
            *key_cols,
            f"if(only_value, '{NORMAL_LABEL}', label) AS label",
            *(
                f"if(only_value, NULL, {name}) AS {name}"
                for name in ("earliest", *METRIC_COLUMNS)
            ),
            *(
                f"if(only_value OR {is_normal}, {name}, NULL) AS {name}"
                for name in value_cols
            ),
        )
    )


def select_rule_cases(cases: DataFrame, rule: Rule) -> DataFrame:
    """Select one rule's labelled cases with its own column names, ordered by descending score."""
    return (
        cases.filter(col("anomaly_type") == rule.name)
        .select(*rule.keys, *alias_columns(rule.figures()), "label")
        .orderBy(desc(rule.score_name), *rule.keys)
    )


def detect(flows: DataFrame, rule: Rule) -> DataFrame:
    """Return the cases detected by one rule, ordered by descending score."""
    return select_rule_cases(detect_labelled_cases(flows, [rule]), rule)


def count_cases(cases: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return ``anomaly_type`` and ``cases_detected`` per rule, in rule order, including zeros."""
    counts = cases.agg(
        *(count_if(col("anomaly_type") == rule.name).alias(rule.name) for rule in rules)
    )
    rows = ({"anomaly_type": lit(r.name), "cases_detected": col(r.name)} for r in rules)
    return counts.select(explode_rows(*rows))


@dataclass(frozen=True)
class Detections:
    """Materialized output of one ``detect_labelled_cases`` run, with common reporting views."""

    cases: DataFrame
    rules: Sequence[Rule]

    def by_rule(self) -> dict[str, DataFrame]:
        """Map each rule name to its cases, with all its columns, ordered by descending score."""
        return {rule.name: select_rule_cases(self.cases, rule) for rule in self.rules}

    def summary(self) -> DataFrame:
        """Return the case count per rule, including zeros."""
        return count_cases(self.cases, self.rules)

    def strongest(self, top_n: int = 10) -> DataFrame:
        """Return each rule's ``top_n`` cases by score and its total case count in one DataFrame."""
        type_col, *keys = get_key_columns(self.rules)
        rank = row_number().over(
            Window.partitionBy(type_col).orderBy(desc("score"), *keys)
        )
        case_counts = broadcast(self.summary())
        return (
            self.cases.withColumn("place", rank)
            .filter(col("place") <= top_n)
            .join(case_counts, type_col)
            .withColumnRenamed("flows", "total_connections")
            .select(
                type_col,
                "place",
                "cases_detected",
                *keys,
                "score",
                "total_connections",
                "label",
            )
            .orderBy(type_col, "place")
        )

    def show(self, top_n: int = 10) -> None:
        """Print the summary and each rule's highest-scoring cases."""
        self.summary().show(truncate=False)
        for name, cases in self.by_rule().items():
            print(name)
            cases.show(top_n, truncate=False)


def detect_all(flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> Detections:
    """Eagerly run the rules in a single scan of the flows and materialize their cases."""
    return Detections(materialize(detect_labelled_cases(flows, rules)), rules)


def get_case_flows(
    flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return each case's flows with ``anomaly_type``. A flow can belong to one case per type."""
    case_keys = Lookup(detect_cases(flows, rules).select(get_key_columns(rules)))
    return case_keys.join(
        examined_flows(flows, rules), build_group_key(rules), "semi", nulls_match=True
    )
