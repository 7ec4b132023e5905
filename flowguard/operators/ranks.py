"""Exact order statistics, such as medians, without sorting or collecting any group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from flowguard.functions.columns import explode_rows
from flowguard.functions.numbers import log_bucket
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import cumulative_window

_BINS_PER_DOUBLING = 32


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    num_bins: int = 2**19,
) -> DataFrame:
    """Return the values at the given ranks in each group's ascending order, ignoring nulls.

    A log-scale histogram locates the bin containing each target rank. Only that bin is split into
    ``num_bins`` narrower bins, repeating until it holds a single distinct value. Each pass shuffles
    only counts, and three passes are enough for a trillion rows.

    Args:
        ranks: Maps each name to a function from the group's value count to a 1-based rank.

    Returns:
        One row per group and ``rank_name``, with ``value``, the group's value count ``n``
        and the count of greater values ``above``.
    """
    value = col("_value")
    low = col("low")
    high = col("high")
    values = df.filter(col(value_col).isNotNull()).select(
        *keys,
        col(value_col).alias("_value"),
        log_bucket(value_col, _BINS_PER_DOUBLING).alias("scale"),
    )
    bin_stats = [
        count("*").alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]
    contains_rank = col("rank").between(col("below") + 1, col("below") + col("size"))

    def count_in_lower_bins(group_keys: Sequence[str]) -> Column:
        return F.sum("size").over(cumulative_window(group_keys, "low")) - col("size")

    target_ranks = (
        {"rank_name": lit(name), "rank": rank_fn(col("n")).cast("bigint")}
        for name, rank_fn in ranks.items()
    )
    target_bins = (
        values.groupBy(*keys, "scale")
        .agg(*bin_stats)
        .withColumn("n", F.sum("size").over(Window.partitionBy(*keys)))
        .withColumn("below", count_in_lower_bins(keys))
        .select("*", explode_rows(*target_ranks))
        .filter(contains_rank)
    )
    sub_bin = when(col("size") <= num_bins, value).otherwise(
        floor((value - low) / (high - low) * num_bins)
    )
    while (unresolved := Lookup(target_bins, only=low < high)).row_count:
        target_bins = (
            unresolved.join(
                values,
                [*keys, "scale"],
                where=value.between(low, high),
                nulls_match=True,
            )
            .groupBy(
                *keys, "scale", "rank_name", "rank", "n", "below", sub_bin.alias("cell")
            )
            .agg(*bin_stats)
            .withColumn(
                "below", col("below") + count_in_lower_bins([*keys, "rank_name"])
            )
            .filter(contains_rank)
            .drop("cell")
            .unionByName(unresolved.stored.filter(low == high))
        )
    count_above = col("n") - col("below") - col("size")
    return unresolved.stored.select(
        *keys, "rank_name", low.alias("value"), "n", count_above.alias("above")
    )
