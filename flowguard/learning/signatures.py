"""Interpretable rules mined from labelled flows: minimal feature sets that identify an attack."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    length,
    lit,
    try_divide,
    when,
)

from flowguard.functions.columns import all_of, alias_columns, explode_rows
from flowguard.functions.numbers import total
from flowguard.schema import ATTACK_LABELS, KNOWN_LABELS
from flowguard.storage.workspace import materialize

_CATEGORICAL_FEATURES = (
    "protocol",
    "flag",
    "port_category",
    "is_off_hours",
    "is_internal_src",
)


def mine_signatures(
    flows: DataFrame, min_precision: float = 0.8, min_recall: float = 0.1
) -> DataFrame:
    """Find the signatures per attack label that meet both thresholds while no proper subset does.

    A signature fixes the values of some enriched flow features and is null for the rest. Flows are
    pre-aggregated by feature combination before the cube. At most ``1 / min_recall`` signatures
    qualify per label and feature set, which keeps the self-join small.
    """
    if min_recall <= 0:
        raise ValueError("min_recall must be above 0")
    bytes_sent = col("bytes_sent")
    label = col("label")
    features = {name: col(name) for name in _CATEGORICAL_FEATURES} | {
        "is_answered": (col("bytes_received") > 0).cast("int"),
        "size_digits": when(bytes_sent >= 0, length(bytes_sent.cast("string"))),
    }
    counts = materialize(
        flows.filter(label.isin(*KNOWN_LABELS))
        .groupBy(*alias_columns(features))
        .agg(
            count("*").alias("matched_flows"),
            *(count_if(label == attack).alias(attack) for attack in ATTACK_LABELS),
        )
    )
    attack_metrics = (
        {
            "label": lit(attack),
            "attack_flows": col(attack),
            "precision_rate": col(attack) / col("matched_flows"),
            "recall_rate": try_divide(attack, lit(attack_total)),
        }
        for attack, attack_total in zip(
            ATTACK_LABELS, counts.agg(*map(total, ATTACK_LABELS)).first()
        )
    )
    num_conditions = sum(isnotnull(feature).cast("int") for feature in features)
    candidates = materialize(
        counts.cube(*features)
        .agg(
            (len(features) - bit_count(grouping_id())).alias("demands"),
            *(F.sum(name).alias(name) for name in ("matched_flows", *ATTACK_LABELS)),
        )
        .filter((col("demands") == num_conditions) & (num_conditions > 0))
        .select(*features, "demands", "matched_flows", explode_rows(*attack_metrics))
        .filter(
            (col("precision_rate") >= min_precision)
            & (col("recall_rate") >= min_recall)
        )
    )
    is_proper_subset = expr(
        "part.label = whole.label AND part.demands < whole.demands"
    ) & all_of(
        expr(f"part.{feature} IS NULL OR part.{feature} = whole.{feature}")
        for feature in features
    )
    minimal = candidates.alias("whole").join(
        candidates.alias("part"), is_proper_subset, "anti"
    )
    return minimal.select(
        label,
        *features,
        "matched_flows",
        "attack_flows",
        "precision_rate",
        "recall_rate",
    )
