"""Build a suffix array and its LCP intervals over symbol sequences by distributed prefix doubling.

A suffix's *rank* is the number of suffixes with a smaller prefix at the length compared so far, so
its final rank is its index in the suffix array; equal suffixes share their lowest index. Pairing
each rank with the rank ``span`` symbols ahead doubles the compared length (Manber and Myers).
Suffixes with a final rank are excluded from later iterations (Dementiev et al.). Unique symbols are
filtered out up front: they cannot be part of a repeat, and terminate any suffix that reaches them.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from flowguard.functions.numbers import total
from flowguard.llm.tasks import ship_library
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import with_running_totals, cumulative_window
from flowguard.storage.workspace import materialize

BLOCK_RANKS = 2**16

# Sentinel rank for positions past the end of a suffix.
_END = -1
# Number of levels searched, and potentially broadcast, in one job.
_LEVELS_PER_STEP = 4


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array. ``suffixes`` holds the final ``rank`` of each ``sequence`` and ``position``.

    ``levels[k]`` records the rank refinement at span ``2 ** k``: the ``size`` suffixes with rank
    ``parent`` followed by rank ``follower`` were assigned rank ``refined``. ``left`` is the
    parent's next smaller follower, if any. ``counts`` holds each repeated ``symbol`` with its
    occurrence count as ``size``.
    """

    suffixes: DataFrame
    levels: list[Lookup]
    counts: DataFrame
    size: int
    block_ranks: int

    @classmethod
    def build(cls, symbols: DataFrame, block_ranks: int = BLOCK_RANKS) -> "SuffixArray":
        """Build a suffix array from distinct rows of ``sequence``, ``position`` and ``symbol``.

        Symbols are binary digests, and ``symbols`` is scanned twice. Suffix groups are processed
        in blocks of ``block_ranks`` ranks, which affects partitioning but never the result.
        """
        repeated = (
            symbols.groupBy("symbol").agg(count("*").alias("size")).filter("size > 1")
        )
        counts, (size, max_group_size) = _materialize_groups(repeated, col("size"))
        symbol_prefix = substring(
            "symbol", 1, max(counts.row_count.bit_length() // 16, 1)
        )
        alphabet = with_running_totals(
            counts.table, [], symbol_prefix, "symbol", ["size"]
        )
        alphabet = Lookup(alphabet.selectExpr("symbol", "running_size - size AS rank"))
        ranked = (
            alphabet.join(symbols, ["symbol"])
            .drop("symbol")
            .withColumn("open", lit(True))
        )

        levels, finalized_dfs = [], []
        while max_group_size:
            paired = materialize(_with_next_suffix(ranked, span=2 ** len(levels)))
            refined = _refine_ranks(
                paired.filter("open"),
                block_ranks if max_group_size > block_ranks else None,
            )
            level, (_, max_group_size) = _materialize_groups(
                refined, when(col("tied"), col("size"))
            )
            levels.append(level)
            join_keys = {"parent": col("rank"), "follower": col("next.rank")}
            ranked = level.join(paired.filter("busy"), join_keys, "left").select(
                "sequence",
                "position",
                coalesce("refined", "rank").alias("rank"),
                coalesce("tied", lit(False)).alias("open"),
            )
            finalized_dfs.append(paired.filter("NOT busy").select(ranked.columns))
        suffixes = reduce(DataFrame.union, finalized_dfs, ranked).drop("open")
        return cls(
            materialize(suffixes.hint("rebalance")),
            levels,
            counts.table,
            size,
            block_ranks,
        )

    def lcp(self) -> DataFrame:
        """Return each ``rank`` with its longest common prefix length (``lcp``) with the previous rank.

        Ranks with no common prefix are omitted. Two ranks that split at a given span match up to
        that span; the LCP of their followers is found by binary search through the earlier levels.
        """
        schema = "rank bigint, left bigint, right bigint, lcp int"
        pairs = self.suffixes.sparkSession.createDataFrame([], schema).limit(0)
        for exponent, level in reversed(list(enumerate(self.levels))):
            split_ranks = level.table.filter(col("left").isNotNull())
            pairs = _descend_to_mismatch(pairs, level, 2**exponent).union(
                split_ranks.select("refined", "left", "follower", lit(2**exponent))
            )
            if exponent and exponent % _LEVELS_PER_STEP == 0:
                pairs = materialize(pairs)
        return pairs.select("rank", "lcp")

    def earlier_matches(self) -> DataFrame:
        """Return the ``length`` of the longest previous match at each ``sequence`` and ``position``.

        This is the depth of the deepest LCP interval in which the suffix is not the earliest, ordered
        by sequence and position. Suffixes without such an interval are omitted.
        """
        location = struct("sequence", "position")
        earliest = self.suffixes.groupBy("rank").agg(F.min(location).alias("earliest"))
        ranks = earliest.join(self.lcp(), "rank", "left").fillna(0, "lcp")
        depths = Lookup(_compute_interval_depths(ranks, self.size, self.block_ranks))

        descending_window = Window.partitionBy("sequence").orderBy(desc("position"))
        is_last = (
            ~lag("position").over(descending_window).eqNullSafe(col("position") + 1)
        )
        end = F.min(when(col("is_last"), col("position") + 1)).over(descending_window)
        suffixes_with_end = self.suffixes.withColumn("is_last", is_last).withColumn(
            "end", end
        )
        suffix_length = col("end") - col("position")
        match_length = when(location == col("earliest"), col("depth")).otherwise(
            suffix_length
        )
        return (
            depths.join(suffixes_with_end, ["rank"], "left", costly=True)
            .select("sequence", "position", match_length.alias("length"))
            .filter("length > 0")
        )


def _materialize_groups(
    groups: DataFrame, size: Column
) -> tuple[Lookup, tuple[int, int | None]]:
    """Materialize the suffix groups and return them with their total and maximum size."""
    observation = Observation()
    lookup = Lookup(
        groups.observe(observation, total(size).alias("sum"), F.max(size).alias("max"))
    )
    return lookup, (observation.get["sum"], observation.get["max"])


def _with_next_suffix(ranked: DataFrame, span: int) -> DataFrame:
    """Add the suffix ``span`` symbols ahead as ``next``; flag sequences with open ranks as ``busy``."""
    sequence_window = Window.partitionBy("sequence")
    lead_suffix = lead(struct("position", "rank", "open"), span).over(
        sequence_window.orderBy("position")
    )
    is_contiguous = col("ahead.position") == col("position") + span
    next_suffix = struct(
        when(is_contiguous, col("ahead.rank")).otherwise(_END).alias("rank"),
        when(is_contiguous, col("ahead.open")).otherwise(False).alias("open"),
    )
    ranked = ranked.withColumns(
        {"ahead": lead_suffix, "busy": F.max("open").over(sequence_window)}
    )
    return ranked.select(
        "sequence", "position", "rank", "open", "busy", next_suffix.alias("next")
    )


def _refine_ranks(paired: DataFrame, block_ranks: int | None) -> DataFrame:
    """Rank the distinct pairs. A pair stays ``tied`` if it is not unique and can be compared further.

    If ``block_ranks`` is set, rank each parent's followers in blocks and combine only block aggregates.
    """
    pairs = paired.groupBy(
        col("rank").alias("parent"), col("next.rank").alias("follower")
    ).agg(
        count("*").alias("size"), ((count("*") > 1) & F.max("next.open")).alias("tied")
    )
    columns = pairs.columns
    follower_window = cumulative_window(["parent"], "follower")
    base_rank = col("parent")
    previous_block_follower = lit(None)
    if block_ranks:
        block_keys = ["parent", "block"]
        block_window = cumulative_window(["parent"], "block")
        pairs = pairs.withColumn("block", expr(f"follower DIV {block_ranks}"))
        block_stats = pairs.groupBy(block_keys).agg(
            F.sum("size").alias("n"), F.max("follower").alias("last")
        )
        block_offset = (F.sum("n").over(block_window) - col("n")).alias("skipped")
        previous_max = (
            F.max("last").over(block_window.rowsBetween(-1, -1)).alias("last")
        )
        pairs = pairs.join(
            block_stats.select(*block_keys, block_offset, previous_max), block_keys
        )
        follower_window = cumulative_window(block_keys, "follower")
        base_rank = col("parent") + col("skipped")
        previous_block_follower = col("last")
    refined_rank = base_rank + F.sum("size").over(follower_window) - col("size")
    left = coalesce(
        F.max("follower").over(follower_window.rowsBetween(-1, -1)),
        previous_block_follower,
    )
    return pairs.select(*columns, refined_rank.alias("refined"), left.alias("left"))


def _descend_to_mismatch(pairs: DataFrame, level: Lookup, span: int) -> DataFrame:
    """Compare the first halves of ``left`` and ``right``, and narrow to the halves that differ."""
    for side in ("left", "right"):
        column_mapping = {
            "parent": f"{side}_first",
            "follower": f"{side}_second",
            "left": "sibling",
        }
        pairs = level.join(
            pairs, {"refined": col(side)}, "left", rename=column_mapping, costly=True
        )
        pairs = pairs.drop("size", "tied", "sibling")
    first_halves_match = col("left_first") == col("right_first")
    mismatched_halves = (
        when(first_halves_match, col(f"{side}_second")).otherwise(
            coalesce(f"{side}_first", side)
        )
        for side in ("left", "right")
    )
    lcp = col("lcp") + when(first_halves_match, span).otherwise(0)
    return pairs.select("rank", *mismatched_halves, lcp).toDF(
        "rank", "left", "right", "lcp"
    )


def _compute_interval_depths(
    ranks: DataFrame, size: int, block_ranks: int
) -> DataFrame:
    """Compute the longest previous match for the ``earliest`` suffix of each ``rank``.

    Each block of the suffix array is resolved independently. The few ranks whose intervals cross a
    block boundary are regrouped into wider blocks, until one block covers the whole array.
    """
    spark = ranks.sparkSession
    ship_library(spark)
    sentinel = (
        spark.range(size, size + 1, numPartitions=1)
        .toDF("rank")
        .withColumn("lcp", lit(0))
    )
    unresolved = ranks.unionByName(sentinel, allowMissingColumns=True)
    schema = unresolved.withColumn("depth", lit(None).cast("int")).schema.toNullable()
    resolved_dfs, width = [], 1
    while not resolved_dfs or width <= size:
        width *= block_ranks
        blocks = unresolved.withColumn(
            "block", expr(f"rank DIV {min(width, size + 1)}")
        )
        blocks = blocks.withColumn(
            "age", row_number().over(cumulative_window(["block"], "earliest"))
        )
        result = materialize(
            blocks.groupBy("block").applyInArrow(
                _compute_longest_previous_matches, schema
            )
        )
        resolved_dfs.append(result.filter("depth IS NOT NULL").drop("lcp"))
        unresolved = result.filter("depth IS NULL").drop("depth")
    return reduce(DataFrame.union, resolved_dfs)


def _compute_longest_previous_matches(block: pa.Table) -> pa.Table:
    """Resolve LCP intervals bottom-up with a stack (Crochemore and Ilie, 2008).

    If each neighbour of a suffix occurs earlier or shares no prefix with it, one of them gives its
    longest previous match. The suffix is then removed, and its neighbours share the smaller LCP.
    """
    block = block.sort_by("rank")
    occurrence_order = block["age"].to_pylist()
    lcp = block["lcp"].to_pylist()
    depths, stack = [None] * len(block), []
    for current in range(len(block)):
        while stack:
            top = stack[-1]
            left_resolved = not lcp[top] or (
                len(stack) > 1 and occurrence_order[stack[-2]] < occurrence_order[top]
            )
            if not left_resolved or (
                lcp[current] and occurrence_order[current] > occurrence_order[top]
            ):
                break
            lcp[current], depths[stack.pop()] = sorted((lcp[top], lcp[current]))
        stack.append(current)
    block = block.select(["rank", "earliest"]).append_column(
        "lcp", pa.array(lcp, pa.int32())
    )
    return block.append_column("depth", pa.array(depths, pa.int32()))
