"""PageRank implemented as iterative joins, without collecting scores to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowguard.functions.columns import explode_rows
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize, release

_ITERATIONS_PER_CHECKPOINT = 5
_SINK = -1


def page_rank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 20_000,
) -> DataFrame:
    """Compute each linked ``ip``'s ``score``, ``in_degree`` and ``out_degree``; scores sum to 1.

    Dangling nodes (hosts with no outgoing edges) distribute their score across all hosts. They all
    behave identically, so they are lumped into one sink node until the last iteration (Ipsen and
    Selee). Flow data has many dangling nodes, so this greatly shrinks the iterated graph. A hub's
    edges are split into shards of about ``edges_per_shard``, each joined in a separate task.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    host_transitions = materialize(_build_transitions(links, damping, edges_per_shard))
    node_transitions = materialize(
        host_transitions.groupBy("sender", "shard", "node", "shards").agg(
            F.sum("weight").alias("weight"), F.sum("uniform").alias("uniform")
        )
    )
    updated_score = F.sum(col("score") * col("weight") + col("uniform") * (1 - damping))
    shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")

    def propagate_scores(
        scores: DataFrame, edges: DataFrame, *group_keys: str
    ) -> DataFrame:
        senders = scores.select(col("node").alias("sender"), shard_ids, "score")
        # Without the hint, Spark may broadcast the edges and join in only a few score partitions.
        contributions = edges.join(senders.hint("shuffle_hash"), ["sender", "shard"])
        return contributions.groupBy(*group_keys).agg(updated_score.alias("score"))

    scores = node_transitions.groupBy("node", "shards").agg(
        F.sum("uniform").alias("score")
    )
    checkpoints: list[DataFrame] = []
    for iteration in range(1, iterations):
        scores = propagate_scores(scores, node_transitions, "node", "shards")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
            release(*checkpoints)
            checkpoints = [scores]
    host_scores = propagate_scores(
        scores, host_transitions, "ip", "in_degree", "out_degree"
    )
    return host_scores.select("ip", "score", "in_degree", "out_degree")


def _build_transitions(
    links: DataFrame, damping: float, edges_per_shard: int
) -> DataFrame:
    """Build edges from each ``sender`` node's ``shard`` to a host, with that host's ``node`` ID.

    ``weight`` is the fraction of the sender's score propagated along the edge. The sink has an edge
    to every host, which also carries the host's ``uniform`` teleport probability.
    """
    edges = materialize(links.select("src_ip", "dst_ip").distinct())
    has_out_edges = col("out_degree") > 0
    node_id = when(has_out_edges, monotonically_increasing_id()).otherwise(_SINK)
    hosts = Lookup(_compute_degrees(edges).withColumn("node", node_id))
    host_count = max(hosts.row_count, 1)
    fan_out = when(has_out_edges, col("out_degree")).otherwise(host_count)
    shard_count = ceil(fan_out / edges_per_shard)

    def to_transitions(out_edges: DataFrame, teleport_probability: Column) -> DataFrame:
        return out_edges.select(
            col("node").alias("sender"),
            pmod(xxhash64("dst_ip"), shard_count).alias("shard"),
            (damping / fan_out).alias("weight"),
            teleport_probability.alias("uniform"),
            col("dst_ip").alias("ip"),
        )

    host_edges = hosts.join(edges, {"ip": col("src_ip")})
    sink_edges = hosts.table.select(col("ip").alias("dst_ip")).withColumns(
        {"node": lit(_SINK), "out_degree": lit(0)}
    )
    transitions = to_transitions(host_edges, lit(0.0)).union(
        to_transitions(sink_edges, lit(1 / host_count))
    )
    return hosts.join(transitions, ["ip"], costly=True).withColumn(
        "shards", shard_count
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = explode_rows(
        {"ip": col("src_ip"), "outgoing": lit(True)},
        {"ip": col("dst_ip"), "outgoing": lit(False)},
    )
    is_outgoing = col("outgoing")
    return (
        edges.select(endpoints)
        .groupBy("ip")
        .agg(
            count_if(~is_outgoing).alias("in_degree"),
            count_if(is_outgoing).alias("out_degree"),
        )
    )
