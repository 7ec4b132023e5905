"""Upserts and compaction for versioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from flowguard.functions.columns import alias_columns
from flowguard.storage.versioned import Change, VersionedTable

# Compact the most recent parts once the oldest of them is at most this fraction of their total size.
_COMPACTION_RATIO = 0.25


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key.

    ``aggregates`` are computed over all versions of a key and replace the columns of the same name.
    Using an aggregation instead of a window reduces keys with many versions before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *aggregates)]
    latest = max_by(struct(*value_columns), struct(*version)).alias("_latest")
    latest_df = df.groupBy(*keys).agg(latest, *alias_columns(aggregates))
    return latest_df.select(*keys, "_latest.*", *aggregates).select(df.columns)


def upsert(
    table: VersionedTable,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``updates`` into the affected partitions in a single atomic commit.

    ``merge_fn`` receives the union of those partitions and the updates, and returns the rows to
    keep. For a partitioned table, ``updates`` is evaluated twice.
    """
    affected_partitions = None
    if table.partition_by:
        affected_partitions = table.partitions_of(updates)
        if not affected_partitions:
            return
    table.replace(
        merge_fn(table.read(affected_partitions).unionByName(updates)),
        affected_partitions,
    )


def append_and_compact(
    table: VersionedTable,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    change: Change = None,
) -> None:
    """Append to an unpartitioned table, keeping write amplification low for small batches.

    Recent parts are compacted with ``merge_fn`` once they are large relative to older ones. Both
    the rewrites per row and the number of parts grow logarithmically. Readers must merge any row
    versions that have not been compacted yet.
    """
    table.append(df, change)
    parts = table.parts()
    if parts_to_compact := parts[
        find_compaction_start([table.size_of(part) for part in parts]) :
    ]:
        table.replace(merge_fn(table.read_parts(parts_to_compact)), parts_to_compact)


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index in ``sizes`` (oldest first) to compact from, or ``len(sizes)`` if none."""
    candidates = (
        i for i, size in enumerate(sizes) if size <= _COMPACTION_RATIO * sum(sizes[i:])
    )
    return next(candidates, len(sizes))
