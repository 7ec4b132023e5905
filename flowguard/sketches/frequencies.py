"""Approximate quantiles and frequent items from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from flowguard.functions.columns import all_not_null
from flowguard.schema import COUNTER_COLUMNS


def estimate_counter_quantiles(
    flows: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate counter quantiles per protocol, with relative rank error up to ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        struct(
            lit(counter).alias("measure"),
            count(counter).alias("n"),
            percentile_approx(col(counter).cast("bigint"), fractions, accuracy).alias(
                "values"
            ),
        )
        for counter in COUNTER_COLUMNS
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "values"))
    return (
        flows.groupBy("protocol")
        .agg(inline(array(*summaries)))
        .select("*", quantiles.alias("percent", "approx_value"))
        .select("protocol", "measure", "percent", "n", "approx_value")
    )


def find_heavy_hitter_pairs(flows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return exact counts for source-destination pairs with at least ``min_share`` of the flows.

    A fixed-size frequent-items sketch finds candidates guaranteed to include every heavy hitter.
    A second pass counts the candidates and groups all other pairs into one bucket. Neither pass
    holds more than ``2 / min_share`` counters, regardless of the number of distinct pairs.
    """
    keys = ["src_ip", "dst_ip"]
    pairs = flows.filter(all_not_null(*keys)).select(
        *keys, xxhash64(*keys).alias("fingerprint")
    )
    (candidates,) = pairs.freqItems(["fingerprint"], support=min_share / 2).first()
    is_candidate = expr(f"fingerprint IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = pairs.groupBy(
        *(when(is_candidate, col(name)).alias(name) for name in keys)
    ).agg(count("*").alias("approx_flows"))
    return (
        counts.select(
            inline(collect_list(struct(*counts.columns))),
            F.sum("approx_flows").alias("total_flows"),
        )
        .filter(all_not_null(*keys))
        .filter(col("approx_flows") / col("total_flows") >= min_share)
    )
