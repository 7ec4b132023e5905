"""An exact set-similarity join that avoids comparing every pair of sets that share a member."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowguard.functions.numbers import log_bucket
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import with_running_totals
from flowguard.storage.workspace import materialize

# Members of similar frequency are hashed into this many blocks, so no set is sorted in one task.
_BLOCKS_PER_TIER = 64
# Fraction of the required overlap that two sets must have among their rarest members.
_PREFIX_OVERLAP_FRACTION = 1 / 8
# Sets that share a member are compared in chunks of about this size, one task per chunk.
_SETS_PER_CHUNK = 256


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``min_jaccard``.

    Each set's members are ordered by ascending frequency. Sets with enough overlap must share some
    of their first members (prefix filtering), so only prefixes are joined and members common to all
    sets don't generate candidates. The full overlap is then counted for each candidate pair.

    Args:
        members: Non-null ``set_id`` and ``member``; duplicates are ignored.
        min_size: Sets with fewer members are excluded.

    Returns:
        ``set_a`` (the smaller ID), ``set_b``, ``shared`` and ``jaccard``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    shared_members = Lookup(
        _order_by_frequency(members).filter(col("size") >= min_size)
    )
    candidates = Lookup(_generate_candidate_pairs(shared_members.table, min_jaccard))
    smaller_set_members = candidates.join(
        shared_members.table.select(col("set_id").alias("small"), "member"), ["small"]
    )
    intersection = shared_members.join(
        smaller_set_members, {"set_id": col("large"), "member": col("member")}, "semi"
    )
    return (
        intersection.groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .select(
            least("small", "large").alias("set_a"),
            greatest("small", "large").alias("set_b"),
            "shared",
            (col("shared") / (col("sizes") - col("shared"))).alias("jaccard"),
        )
        .filter(col("jaccard") >= min_jaccard)
    )


def _order_by_frequency(members: DataFrame) -> DataFrame:
    """Return members of multiple sets, with the set's ``size`` and the count ``after`` each one."""
    deduplicated = materialize(members.select("set_id", "member").distinct())
    frequencies = deduplicated.groupBy("member").agg(count("*").alias("sets"))
    with_frequency = (
        Lookup(frequencies.filter(col("sets") > 1))
        .join(deduplicated, ["member"], "left")
        .withColumns({"sets": coalesce("sets", lit(1)), "members": lit(1)})
    )
    tier = log_bucket("sets", steps_per_doubling=4)
    block = tier * _BLOCKS_PER_TIER + pmod(xxhash64("member"), _BLOCKS_PER_TIER)
    return (
        with_running_totals(with_frequency, ["set_id"], block, "member", ["members"])
        .filter(col("sets") > 1)
        .select(
            "set_id",
            "member",
            ceil(col("sets") / _SETS_PER_CHUNK).alias("chunks"),
            col("all_members").alias("size"),
            (col("all_members") - col("running_members")).alias("after"),
        )
    )


def _generate_candidate_pairs(
    ordered_members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return (``small``, ``large``) pairs that pass the prefix filter, with their summed ``sizes``.

    If two sets share ``k`` members, each of the first ``w`` of those is followed by at least
    ``k - w`` members in both sets. A pair with fewer than ``w`` such prefix matches can't qualify.
    """

    def min_overlap(size_sum: Column) -> Column:
        return ceil(size_sum * (min_jaccard / (1 + min_jaccard) * (1 - 1e-12)))

    def min_suffix_length(size_sum: Column) -> Column:
        return floor(min_overlap(size_sum) * (1 - _PREFIX_OVERLAP_FRACTION))

    def build_join_side(name: str, min_size_ratio: float, chunk: Column) -> DataFrame:
        prefix = ordered_members.filter(
            col("after") >= min_suffix_length(col("size") * (1 + min_size_ratio))
        )
        return prefix.select("member", chunk, "set_id", "size", "after").toDF(
            "member", "chunk", name, f"{name}_size", f"{name}_after"
        )

    smaller = build_join_side("small", 1.0, pmod(xxhash64("set_id"), col("chunks")))
    larger = build_join_side(
        "large", min_jaccard, explode(sequence(lit(0), col("chunks") - 1))
    )
    # The join's output is far larger than its input, so AQE must not coalesce its partitions.
    num_partitions = int(
        ordered_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    size_sum = col("small_size") + col("large_size")
    return (
        larger.repartition(num_partitions, "member", "chunk")
        .join(
            smaller.repartition(num_partitions, "member", "chunk"), ["member", "chunk"]
        )
        .filter(
            (col("small_size") < col("large_size"))
            | ((col("small_size") == col("large_size")) & (col("small") < col("large")))
        )
        .filter(least("small_after", "large_after") >= min_suffix_length(size_sum))
        .groupBy("small", "large", size_sum.alias("sizes"))
        .agg(count("*").alias("witnesses"))
        .filter(
            col("witnesses")
            >= min_overlap(col("sizes")) - min_suffix_length(col("sizes"))
        )
        .drop("witnesses")
    )
