"""Order-dependent calculations for groups too large for one task.

A window partitioned by key sorts all of a key's rows in a single task. These operators split each
key's rows into ordered blocks, process them independently, and combine only one or two summary
rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lag, lead, lit, struct, when

from flowguard.functions.columns import ColumnOrName, explode_rows
from flowguard.functions.times import DAY, time_bucket


def cumulative_window(keys: Sequence[ColumnOrName], *order: ColumnOrName) -> WindowSpec:
    """Return a window from the partition's first row to the current row."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: ColumnOrName,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and per-key total ``all_<name>`` per value column.

    Rows are ordered by ``block``, then by ``order``. Keys and blocks must not be null.
    ``df`` is read twice.
    """
    with_block = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    block_sums = with_block.groupBy(block_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = block_sums.select(
        *block_keys,
        *(
            (F.sum(name).over(cumulative_window(keys, "_block")) - col(name)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"all_{name}")
            for name in value_cols
        ),
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}")
        + F.sum(name).over(cumulative_window(block_keys, order))
        for name in value_cols
    }
    return (
        with_block.join(offsets, block_keys).withColumns(running_totals).drop("_block")
    )


def with_next_second(
    df: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Add the key's next ``time_col`` value as ``output_col``, or null for its last row.

    ``time_col`` holds epoch seconds, which must be unique per key. If ``is_hot_key`` is given, only
    keys matching it are partitioned by day. The others need just one sort.
    """
    is_hot_key = lit(True) if is_hot_key is None else is_hot_key
    day_window = Window.partitionBy(
        key, when(is_hot_key, time_bucket(time_col, DAY))
    ).orderBy(time_col)
    with_lead_lag = df.withColumns(
        {
            output_col: lead(time_col).over(day_window),
            "_before": lag(time_col).over(day_window),
        }
    )
    is_first_of_day = is_hot_key & isnull("_before")
    is_last_of_day = is_hot_key & isnull(output_col)
    across_days = (
        with_lead_lag.filter(is_first_of_day | is_last_of_day)
        .withColumn(
            "_next", lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
        )
        .filter(is_last_of_day)
        .select(*df.columns, col("_next").alias(output_col))
    )
    return (
        with_lead_lag.filter(~is_last_of_day).drop("_before").unionByName(across_days)
    )


def compute_peak_overlap(
    df: DataFrame, keys: Sequence[str], start: Column, duration: Column
) -> DataFrame:
    """Compute the peak number of concurrent intervals per key.

    Each row is an interval of ``duration`` seconds (at least one) from the epoch second ``start``.
    Returns the keys, ``peak``, the earliest second at that peak (``peak_second``) and ``row_count``.
    Intervals become +1 and -1 sweep-line events, summed per second before sorting. One-second
    intervals, which most flows are, need no deltas and are counted directly in their second.
    """
    intervals = df.select(*keys, start.alias("start"), duration.alias("length"))
    delta = (col("length") > 1).cast("int")
    events = explode_rows(
        {"second": col("start"), "step": delta, "opened": lit(1)},
        {"second": col("start") + col("length"), "step": -delta, "opened": lit(0)},
    )
    per_second = (
        intervals.select(*keys, events)
        .filter((col("opened") > 0) | (col("step") < 0))
        .groupBy(*keys, "second")
        .agg(
            F.sum("step").alias("step"),
            F.sum("opened").alias("opened"),
            count_if(col("step") == 0).alias("brief"),
        )
        .withColumn("day", time_bucket("second", DAY))
        .withColumn(
            "level",
            F.sum("step").over(cumulative_window([*keys, "day"], "second"))
            + col("brief"),
        )
    )
    earliest_peak = F.min(struct((-col("level")).alias("depth"), "second")).alias("top")
    per_day = per_second.groupBy(*keys, "day").agg(
        F.sum("step").alias("step"), F.sum("opened").alias("opened"), earliest_peak
    )
    open_at_day_start = F.sum("step").over(cumulative_window(keys, "day")) - col("step")
    return (
        per_day.select(
            *keys,
            "opened",
            "top.second",
            (open_at_day_start - col("top.depth")).alias("level"),
        )
        .groupBy(*keys)
        .agg(earliest_peak, F.sum("opened").alias("row_count"))
        .select(
            *keys,
            (-col("top.depth")).alias("peak"),
            col("top.second").alias("peak_second"),
            "row_count",
        )
    )
