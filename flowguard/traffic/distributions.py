"""Exact distributions of flow sizes and features."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    equal_null,
    floor,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from flowguard.functions.columns import all_not_null
from flowguard.operators.ranks import get_values_at_ranks
from flowguard.schema import COUNTER_COLUMNS

SIGNATURE_FEATURES = (
    *COUNTER_COLUMNS,
    "ratio_bytes",
    "bytes_per_packet",
    "is_off_hours",
    "is_internal_src",
)


def _nearest_rank(percentile: int) -> Callable[[Column], Column]:
    return lambda n: ceil(n * percentile / 100)


def compute_size_percentiles(flows: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles of ``bytes_sent`` per protocol and destination port."""
    service_keys = ["protocol", "dst_port"]
    percentiles = {"p50_bytes": 50, "p95_bytes": 95, "p99_bytes": 99, "max_bytes": 100}
    ranks = {
        name: _nearest_rank(percentile) for name, percentile in percentiles.items()
    }

    def value_at_rank(rank_name: str, column: str) -> Column:
        return F.max(when(col("rank_name") == rank_name, col(column)))

    return (
        get_values_at_ranks(
            flows.filter(all_not_null(*service_keys)), service_keys, "bytes_sent", ranks
        )
        .groupBy(service_keys)
        .agg(
            F.max("n").alias("flow_count"),
            *(value_at_rank(name, "value").alias(name) for name in percentiles),
            value_at_rank("p99_bytes", "above").alias("flows_above_p99"),
        )
    )


def compute_feature_signatures(
    flows: DataFrame, features: Sequence[str] = SIGNATURE_FEATURES
) -> DataFrame:
    """Compute count, mean, stddev and exact median of each enriched flow feature, per label."""
    feature_stats = [
        struct(
            lit(index).alias("index"),
            lit(feature).alias("feature"),
            count(feature).alias("n"),
            avg(feature).alias("mean"),
            stddev_samp(feature).alias("stddev"),
        )
        for index, feature in enumerate(features)
    ]
    summary = flows.groupBy("label").agg(inline(array(*feature_stats)))

    indexed_columns = (
        col(name).cast("double").alias(str(i)) for i, name in enumerate(features)
    )
    feature_values = (
        flows.select("label", *indexed_columns)
        .unpivot("label", None, "index", "value")
        .withColumn("index", col("index").cast("int"))
    )
    median_ranks = {"lower": _nearest_rank(50), "upper": lambda n: floor(n / 2) + 1}
    medians = (
        get_values_at_ranks(feature_values, ["label", "index"], "value", median_ranks)
        .groupBy(col("label").alias("_label"), col("index").alias("_index"))
        .agg(avg("value").alias("median"))
    )
    join_condition = equal_null("label", "_label") & (col("index") == col("_index"))
    return summary.join(medians, join_condition, "left").drop(
        "index", "_label", "_index"
    )
