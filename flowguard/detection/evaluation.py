"""Evaluate detection rules against analyst labels and tune their thresholds.

The unit of evaluation is a rule's flow group. A group counts as an attack if any of its flows has
the rule's label.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from flowguard.detection.rules import (
    DEFAULT_RULES,
    EXFILTRATION,
    FLOOD,
    PORT_SCAN,
    Rule,
)
from flowguard.detection.tallies import by_rule, evaluate_groups
from flowguard.functions.columns import alias_columns, explode_rows
from flowguard.functions.numbers import log_bucket, total
from flowguard.operators.ordered import with_running_totals
from flowguard.storage.workspace import materialize

Trials = Mapping[str, tuple[Rule, Sequence[int]]]

_SOURCE_LIMITS = (20, 100, 200, 400, 800)
DEFAULT_TRIALS: Trials = {
    "port_scan": (PORT_SCAN, (10, 25, 50, 100, 200)),
    "ddos": (FLOOD, _SOURCE_LIMITS),
    "ddos_any_reply": (replace(FLOOD, reply_tolerance=None), _SOURCE_LIMITS),
    "exfiltration": (EXFILTRATION, tuple(10**power for power in range(6, 11))),
}


def _matches_rule(rule: Rule) -> Column:
    return col("anomaly_type") == rule.name


def _is_attack() -> Column:
    return col("attack_flows") > 0


def compute_confusion_matrix(
    flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Compute the confusion matrix (tp, fp, fn, tn), precision and recall for each rule."""
    is_flagged = col("flagged")
    is_attack = _is_attack()
    outcomes = {
        "tp": is_flagged & is_attack,
        "fp": is_flagged & ~is_attack,
        "fn": ~is_flagged & is_attack,
        "tn": ~is_flagged & ~is_attack,
    }
    rows = (
        {"anomaly_type": lit(rule.name)}
        | {
            name: count_if(_matches_rule(rule) & outcome)
            for name, outcome in outcomes.items()
        }
        for rule in rules
    )
    rates = {
        "precision_rate": try_divide("tp", col("tp") + col("fp")),
        "recall_rate": try_divide("tp", col("tp") + col("fn")),
    }
    return evaluate_groups(flows, rules).select(explode_rows(*rows)).withColumns(rates)


def compute_flow_coverage(
    flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Count the flows with each rule's label, and how many of them it evaluates and detects.

    Unlike ``compute_confusion_matrix``, this includes attacks excluded by the rule's input filter,
    such as daytime floods. ``bystander_flows`` counts flows in its cases that lack its label.
    """
    attack_flows = col("attack_flows")
    is_flagged = col("flagged")
    group_counts = {
        "examined_flows": attack_flows,
        "caught_flows": when(is_flagged, attack_flows),
        "bystander_flows": when(is_flagged, col("flows") - attack_flows),
    }
    evaluated_groups = evaluate_groups(flows, rules).select(
        "anomaly_type", *alias_columns(group_counts)
    )
    labelled_flows = flows.filter(
        col("label").isin([rule.name for rule in rules])
    ).select(col("label").alias("anomaly_type"), lit(1).alias("labelled_flows"))
    rows = (
        {"anomaly_type": lit(rule.name)}
        | {
            name: total(when(_matches_rule(rule), col(name)))
            for name in ("labelled_flows", *group_counts)
        }
        for rule in rules
    )
    return (
        labelled_flows.unionByName(evaluated_groups, allowMissingColumns=True)
        .select(explode_rows(*rows))
        .withColumn("coverage", try_divide("caught_flows", "labelled_flows"))
    )


def sweep_thresholds(flows: DataFrame, trials: Trials = DEFAULT_TRIALS) -> DataFrame:
    """Backtest each named rule at several score thresholds in a single pass.

    Trials of the same anomaly type share one aggregation, so they may differ only in their
    flagging conditions, not in grouping keys or input filter.
    """
    rules_by_type = {rule.name: rule for rule, _ in trials.values()}
    for rule, _ in trials.values():
        shared_rule = rules_by_type[rule.name]
        if (rule.keys, str(rule.examines())) != (
            shared_rule.keys,
            str(shared_rule.examines()),
        ):
            raise ValueError(f"the {rule.name} trials must examine the same groups")

    def build_trial_rows(
        name: str, rule: Rule, thresholds: Sequence[int]
    ) -> list[dict[str, Column]]:
        eligible_score = when(_matches_rule(rule) & rule.eligible(), col("score"))
        attack_count = count_if(_matches_rule(rule) & is_attack)
        return [
            {
                "rule_name": lit(name),
                "threshold": lit(threshold).cast("bigint"),
                "cases": count_if(is_flagged := eligible_score > threshold),
                "tp": count_if(is_flagged & is_attack),
                "attacks": attack_count,
            }
            for threshold in thresholds
        ]

    is_attack = _is_attack()
    rows = [
        row for name, trial in trials.items() for row in build_trial_rows(name, *trial)
    ]
    return (
        evaluate_groups(flows, list(rules_by_type.values()))
        .select(explode_rows(*rows))
        .withColumns({"fp": col("cases") - col("tp"), "fn": col("attacks") - col("tp")})
        .drop("attacks")
    )


def find_best_thresholds(
    flows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Find the ``min_score`` that maximizes F1 for each rule, choosing the highest on ties.

    The candidates are the scores of all groups that meet the rule's other conditions. ``min_score``
    is inclusive, so set the rule's ``limit`` to ``min_score - 1`` to apply the result.
    """
    eligible_score = by_rule(rules, lambda rule: when(rule.eligible(), rule.score()))
    score_counts = materialize(
        evaluate_groups(flows, rules)
        .groupBy("anomaly_type", eligible_score.alias("min_score"))
        .agg(
            count_if(_is_attack()).alias("attacks"),
            count_if(~_is_attack()).alias("others"),
        )
    )
    # Ineligible groups have a null score. They sort last, so they only contribute false negatives.
    descending_bucket = coalesce(
        -log_bucket("min_score", steps_per_doubling=1024), lit(2**30)
    )
    tp = col("running_attacks")
    fp = col("running_others")
    fn = col("all_attacks") - tp
    metrics = {
        "f1": 2 * tp / (2 * tp + fp + fn),
        "min_score": col("min_score"),
        "tp": tp,
        "fp": fp,
        "fn": fn,
    }
    cumulative_counts = with_running_totals(
        score_counts,
        ["anomaly_type"],
        descending_bucket,
        desc("min_score"),
        ["attacks", "others"],
    )
    return (
        cumulative_counts.filter(col("min_score").isNotNull())
        .groupBy("anomaly_type")
        .agg(F.max(struct(*alias_columns(metrics))).alias("best"))
        .select(
            "anomaly_type", "best.min_score", "best.tp", "best.fp", "best.fn", "best.f1"
        )
    )
