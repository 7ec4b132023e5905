"""Hash partitioning by key with a target partition size that is independent of table size."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, when, xxhash64

from flowguard.functions.columns import ColumnOrName
from flowguard.functions.numbers import total

KEY_HASH = "_key_hash"
ROWS_PER_TASK = 250_000

# Rows sampled per task to estimate sizes. Affects only partitioning, never the result.
_SAMPLES_PER_TASK = 200
# A key is hot if it would take up more than this fraction of a task's rows.
_HOT_KEY_FRACTION = 0.1


def repartition_and_split_hot_keys(
    df: DataFrame, keys: Iterable[ColumnOrName], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split off hot keys and repartition the rest to about ``rows_per_task`` rows per partition.

    Returns the repartitioned rows and the hot-key rows (``None`` if there are none), both with a
    ``KEY_HASH`` column. Aggregations and windows whose keys include it need no further shuffle of
    the first DataFrame. This suits high-cardinality keys, where map-side aggregation saves nothing
    and holds a task's whole input in memory. Hot keys are few and do benefit from map-side
    aggregation, so their rows are not repartitioned.
    """
    hashed = df.withColumn(KEY_HASH, xxhash64(*keys))
    samples_per_task = min(_SAMPLES_PER_TASK, rows_per_task)
    key_counts = (
        hashed.sample(samples_per_task / rows_per_task, seed=0)
        .groupBy(KEY_HASH)
        .count()
    )
    hot_key_hash = when(
        col("count") > _HOT_KEY_FRACTION * samples_per_task, col(KEY_HASH)
    )
    sample_size, hot_keys = key_counts.agg(
        total("count"), collect_list(hot_key_hash)
    ).first()

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(sample_size / samples_per_task))
    if not hot_keys:
        return hashed.repartition(num_partitions, KEY_HASH), None
    is_hot_key = col(KEY_HASH).isin(hot_keys)
    return hashed.filter(~is_hot_key).repartition(
        num_partitions, KEY_HASH
    ), hashed.filter(is_hot_key)
