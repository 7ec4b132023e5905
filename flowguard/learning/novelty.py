"""Histogram-based novelty scoring for flows, trained on normal traffic only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log1p, xxhash64, zeroifnull

from flowguard.functions.columns import explode_rows
from flowguard.learning import traits
from flowguard.schema import BIGINT, DOUBLE, NORMAL_LABEL, TEXT, build_schema
from flowguard.storage.writers import write_parquet

_MODEL_SCHEMA = build_schema(aspect=TEXT, cell=BIGINT, familiarity=DOUBLE)


def _build_feature_bins() -> dict[str, Column]:
    """Return a flow's hashed bin for each feature group.

    Answered and unanswered flows are binned separately because their distributions differ widely.
    """
    direction = [
        traits.is_internal_address("src_ip"),
        traits.is_internal_address("dst_ip"),
    ]
    feature_groups = {
        "upload": [traits.size("bytes_sent", 0.5), *direction],
        "pace": [traits.size("duration_ms", 0.5), traits.size("packets", 0.5)],
        "service": [traits.encode_port(), traits.protocol()],
    }
    return {
        name: xxhash64(traits.is_answered(), *features)
        for name, features in feature_groups.items()
    }


def train_novelty_model(flows: DataFrame, model_path: str) -> None:
    """Build and save a histogram of the flows labelled normal for each feature group.

    A bin's ``familiarity`` is its log-scaled count, from 0 (unseen) to 1 (most frequent).
    """
    bin_rows = (
        {"aspect": lit(name), "cell": bin_id}
        for name, bin_id in _build_feature_bins().items()
    )
    max_count = F.max("count").over(Window.partitionBy("aspect"))
    model = (
        flows.filter(col("label") == NORMAL_LABEL)
        .select(explode_rows(*bin_rows))
        .groupBy("aspect", "cell")
        .count()
        .select(
            "aspect", "cell", (log1p("count") / log1p(max_count)).alias("familiarity")
        )
    )
    write_parquet(model, model_path)


def score_novelty(flows: DataFrame, model_path: str) -> DataFrame:
    """Add a novelty ``score`` from 0 (most typical) to 1 (unseen in every feature group).

    The model has one row per bin combination, at most about a million regardless of training data,
    so it is broadcast and scoring needs no shuffle. Supports streaming input.
    """
    model = flows.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path)
    bins = _build_feature_bins()
    scored = flows
    for name, bin_id in bins.items():
        histogram = (
            model.filter(col("aspect") == name).drop("aspect").toDF("_cell", f"_{name}")
        )
        scored = scored.join(broadcast(histogram), bin_id == col("_cell"), "left").drop(
            "_cell"
        )
    familiarity = sum(zeroifnull(f"_{name}") for name in bins) / len(bins)
    return scored.select(*flows.columns, (1 - familiarity).alias("score"))
