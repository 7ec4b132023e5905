"""Graph reachability from a set of origin hosts: hop distances and earliest arrival times."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from flowguard.functions.columns import all_not_null
from flowguard.graph.links import add_reverse_edges, to_undirected_edges
from flowguard.operators.lookup import Lookup
from flowguard.storage.merge import find_compaction_start
from flowguard.storage.workspace import materialize, release


def compute_hop_distances(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``ip`` with its nearest ``origin_ip`` and the distance in ``hops``.

    Edges are treated as undirected. Ties are broken by the smallest origin IP.
    """
    initial_state = struct(lit(0).alias("hops"), col("ip").alias("origin_ip"))
    next_hop = struct((col("best.hops") + 1).alias("hops"), "best.origin_ip")
    return _spread(
        origins,
        initial_state,
        add_reverse_edges(materialize(to_undirected_edges(links))),
        next_hop,
    )


def compute_earliest_arrivals(accesses: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each non-origin ``ip`` reachable from an origin via strictly time-ordered accesses.

    ``reached_at`` is the earliest arrival time and ``via_ip`` is the source of that access. Ties
    are broken by the smallest source IP.
    """
    edges = accesses.filter(all_not_null("timestamp")).select(
        "src_ip", "dst_ip", "timestamp"
    )
    initial_state = struct(
        lit(None).cast("timestamp_ntz").alias("reached_at"),
        lit(None).cast("string").alias("via_ip"),
    )
    arrival = struct(
        col("timestamp").alias("reached_at"), col("src_ip").alias("via_ip")
    )
    is_after_arrival = isnull("best.reached_at") | (
        col("timestamp") > col("best.reached_at")
    )
    reached = _spread(
        origins, initial_state, materialize(edges), arrival, usable=is_after_arrival
    )
    return reached.filter(all_not_null("reached_at"))


def _spread(
    origins: DataFrame,
    initial_state: Column,
    edges: DataFrame,
    message: Column,
    usable: Column | None = None,
) -> DataFrame:
    """Propagate messages along edges until convergence, keeping each host's minimum as ``best``.

    Only hosts that improved in the previous iteration send messages, and messages to the same host
    are combined before the shuffle. Each iteration stores only that frontier. The number of
    iterations is unbounded.
    """
    seeds = origins.filter(all_not_null("ip")).select("ip").distinct()
    frontier = Lookup(seeds.withColumn("best", initial_state))
    visited = [frontier]
    while frontier.row_count:
        active_edges = frontier.join(edges, {"ip": col("src_ip")}, where=usable)
        candidates = Lookup(
            _min_per_host(
                active_edges.select(col("dst_ip").alias("ip"), message.alias("best"))
            )
        )
        if to_compact := visited[
            find_compaction_start([lookup.row_count for lookup in visited]) :
        ]:
            visited[-len(to_compact) :] = [
                Lookup(_min_per_host(_union_lookups(to_compact)))
            ]
            release(*(lookup.stored for lookup in to_compact))
        existing = candidates.join(_union_lookups(visited), ["ip"], "semi")
        frontier = Lookup(
            existing.withColumn("improved", lit(False))
            .union(candidates.table.withColumn("improved", lit(True)))
            .groupBy("ip")
            .agg(F.min(struct("best", "improved")).alias("least"))
            .filter("least.improved")
            .select("ip", "least.best")
        )
        release(candidates.stored)
        visited.append(frontier)
    return _min_per_host(_union_lookups(visited)).select("ip", "best.*")


def _union_lookups(lookups: list[Lookup]) -> DataFrame:
    return reduce(DataFrame.union, (lookup.table for lookup in lookups))


def _min_per_host(hosts: DataFrame) -> DataFrame:
    return hosts.groupBy("ip").agg(F.min("best").alias("best"))
