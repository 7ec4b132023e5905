"""Point-in-time joins against periods that may overlap, such as leases and watchlist entries.

Joining on the key and filtering on time compares every row of a key with every period of that
key. Keys with few periods use this plain range join. A hot key's periods are instead split into
aligned spans (tiles) of 1, 16, 256, ... seconds. A timestamp falls in one span of each size, so
ten equi-join lookups find its periods regardless of how many the key has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from flowguard.functions.columns import ColumnOrName, explode_rows
from flowguard.functions.numbers import shift_left, shift_right
from flowguard.functions.times import ceil_epoch_seconds
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import with_next_second
from flowguard.operators.projection import with_column_once

# Epoch-second bounds that cover every four-digit year.
_FIRST_SECOND = -(2**36)
_LAST_SECOND = 2**38

_BITS_PER_SIZE = 4
_SIZES = range(0, 37, _BITS_PER_SIZE)
_UNTILED = -1


def with_period_bounds(
    df: DataFrame, key: str, start_col: ColumnOrName, end_col: ColumnOrName
) -> DataFrame:
    """Add ``start`` (inclusive) and ``end`` (exclusive) as whole epoch seconds.

    A null end means open-ended. Rows with a null key or covering no whole second can never match
    and are dropped.
    """
    bounds = {
        "start": greatest(ceil_epoch_seconds(start_col), lit(_FIRST_SECOND)),
        "end": least(ceil_epoch_seconds(end_col), lit(_LAST_SECOND)),
    }
    return df.withColumns(bounds).filter(
        col(key).isNotNull() & (col("start") < col("end"))
    )


class Timeline:
    """A point-in-time index of each key's active period.

    ``periods`` comes from ``with_period_bounds``. Where periods overlap, the active one has the
    greatest ``priority``, a struct that also carries the caller's payload. Overlaps are resolved
    once, on construction, by splitting time into segments (stretches) at every start and end.
    """

    def __init__(
        self, periods: DataFrame, key: str, priority: Column, crowded_above: int = 128
    ):
        self._key = key
        period_counts = periods.groupBy(key).count()
        self._crowded = Lookup(
            period_counts.filter(col("count") > crowded_above).toDF(key, "_periods")
        )

        tiles = self.tile(
            periods.select(key, "start", "end", priority.alias("in_force"))
        )
        self._spans = Lookup(
            tiles.groupBy(key, "_size", "_tile", "span_start", "span_end").agg(
                F.max("in_force").alias("in_force")
            )
        )
        segments = self._cut_into_stretches(periods)
        self._stretches = Lookup(
            self.tile(segments).withColumnRenamed("start", "stretch").drop("end")
        )

    def attach(self, df: DataFrame, time_col: str, how: str = "left") -> DataFrame:
        """Add ``in_force``, the priority of the period active at each row's epoch second, or null.

        For matched rows, ``stretch`` is the second at which the key's set of periods last changed.
        Each row is returned exactly once, and ``df`` may be streaming. With ``how="inner"``,
        unmatched rows are dropped, and rows with unknown keys can skip the shuffle.
        """
        projected = with_column_once(df, time_col, col(time_col))
        matched = self._match(self._stretches, projected, time_col, how)
        dedup_filter = isnotnull("stretch") | (col("_size") == _UNTILED)
        output_filter = isnotnull("in_force") if how == "inner" else dedup_filter
        return matched.filter(output_filter).select(*df.columns, "stretch", "in_force")

    def spans_around(self, df: DataFrame, time_col: str) -> DataFrame:
        """Join each row to every span from ``tile`` that contains its epoch second."""
        matched = self._match(self._spans, df, time_col, "inner")
        return matched.select(*df.columns, "span_start", "span_end")

    def tile(self, periods: DataFrame) -> DataFrame:
        """Explode each period into disjoint spans from ``span_start`` to ``span_end``.

        Only periods of hot keys are split; any other period is a single span.
        """
        single_span = {
            "_size": lit(_UNTILED),
            "_tile": lit(0).cast("bigint"),
            "span_start": col("start"),
            "span_end": col("end"),
        }
        if not self._crowded.row_count:
            return periods.withColumns(single_span)
        regular_periods = self._crowded.join(periods, [self._key], "anti")
        hot_key_periods = self._crowded.join(periods, [self._key], "semi")
        return regular_periods.withColumns(single_span).unionByName(
            _split_into_aligned_spans(hot_key_periods)
        )

    def _cut_into_stretches(self, periods: DataFrame) -> DataFrame:
        """Return each key's disjoint segments, with ``start``, ``end`` and ``in_force``.

        Gaps between periods are kept only for hot keys. Their rows probe every span size, so
        deduplicating them relies on exactly one probe matching.
        """
        key = self._key
        boundaries = periods.select(key, explode(array("start", "end")).alias("start"))
        if self._crowded.row_count:
            is_hot_key = col("_size") != _UNTILED
            boundaries = boundaries.union(
                self._crowded.table.select(key, lit(_FIRST_SECOND))
            ).distinct()
        else:
            is_hot_key = lit(False)
            # There are no hot keys, so all the steps below can reuse this one shuffle.
            boundaries = boundaries.repartition(key)
        active_periods = (
            self._match(self._spans, boundaries, "start", "left")
            .groupBy(key, "start")
            .agg(F.max("in_force").alias("in_force"), F.max("_size").alias("_size"))
        )
        return (
            with_next_second(active_periods, key, "start", "end", is_hot_key)
            .filter(is_hot_key | isnotnull("in_force"))
            .drop("_size")
            .fillna({"end": _LAST_SECOND})
        )

    def _match(
        self, spans: Lookup, df: DataFrame, time_col: str, how: str
    ) -> DataFrame:
        if self._crowded.row_count:
            sizes = when(isnull("_periods"), lit([_UNTILED])).otherwise(
                lit(list(_SIZES))
            )
            df = self._crowded.join(df, [self._key], "left")
            df = df.withColumn("_size", explode(sizes))
        else:
            df = df.withColumn("_size", lit(_UNTILED))
        epoch_second = col(time_col)
        size = col("_size")
        tile_index = when(size == _UNTILED, 0).otherwise(
            shift_right(epoch_second, size)
        )
        return spans.join(
            df,
            {self._key: col(self._key), "_size": size, "_tile": tile_index},
            how,
            where=(epoch_second >= col("span_start"))
            & (epoch_second < col("span_end")),
            # Inner joins keep only likely matches, which are cheaper to materialize than recompute.
            costly=how == "inner",
        )


def _split_into_aligned_spans(periods: DataFrame) -> DataFrame:
    """Split each period into the largest aligned spans that fit, at most 30 of each size."""
    size, step = col("_size"), lit(_BITS_PER_SIZE)
    start_tile = -shift_right(-col("start"), size)
    end_tile = shift_right("end", size)
    coarser_start = least(shift_left(-shift_right(-start_tile, step), step), end_tile)
    coarser_end = greatest(shift_left(shift_right(end_tile, step), step), coarser_start)
    return (
        periods.withColumn("_size", explode(lit(list(_SIZES))))
        .select(
            "*",
            explode_rows(
                {"_from": start_tile, "_to": coarser_start},
                {"_from": coarser_end, "_to": end_tile},
            ),
        )
        .filter(col("_from") < col("_to"))
        .withColumn("_tile", explode(sequence("_from", col("_to") - 1)))
        .withColumn("span_start", shift_left("_tile", size))
        .withColumn("span_end", shift_left(col("_tile") + 1, size))
        .drop("_from", "_to")
    )
