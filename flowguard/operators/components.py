"""Connected components by randomised contraction (Bögeholz, Brand and Todor)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize_result, release


def label_components(edges_df: DataFrame) -> Lookup:
    """Label each ``node`` that has an edge with its ``component``, identified by an arbitrary member.

    Nodes merge into a neighbour chosen by hash until no edges remain. Each iteration shrinks the
    graph by a constant factor regardless of topology, so even a long chain takes O(log n) iterations.
    The mappings are then composed in reverse order, which keeps the total data written linear in
    the graph size. Only the result is retained in the shared workspace.

    Args:
        edges_df: Two columns of the same orderable type. Edges are undirected and deduplicated;
            self-loops and edges with a null endpoint are ignored.
    """
    edges = Lookup(_to_undirected_edges(edges_df.toDF("left", "right")))
    mappings = []
    while edges.row_count:
        mappings.append(_elect_leaders(edges.table, seed=len(mappings)))
        edges = _contract_edges(edges, mappings[-1])
    labels = (
        mappings.pop() if mappings else Lookup(edges.table.toDF("node", "component"))
    )
    release(edges.stored)
    for mapping in reversed(mappings):
        labels = _compose_mappings(mapping, labels)
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right"), greatest("left", "right")
    valid_edges = edges.filter(col("left") != col("right"))
    return valid_edges.select(*endpoints).toDF("left", "right").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Map each node to a leader in three hops, each to the lowest hash among a node and its neighbours."""

    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    min_endpoint = least(rank_by_hash("left"), rank_by_hash("right")).alias("lower")
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint
    )
    next_hop = Lookup(
        endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
    )
    return _compose_mappings(next_hop, next_hop, moves=2)


def _contract_edges(edges: Lookup, leaders: Lookup) -> Lookup:
    """Materialize the edges between leaders and release the input edges."""
    contracted = materialize_result(
        lambda: _to_undirected_edges(
            _map_to_leaders(leaders, edges.table, "left", "right")
        ),
        Lookup,
    )
    release(edges.stored)
    return contracted


def _compose_mappings(first: Lookup, second: Lookup, moves: int = 1) -> Lookup:
    """Materialize ``first`` followed by ``moves`` applications of ``second``, and release both inputs."""
    composed = materialize_result(
        lambda: _map_to_leaders(second, first.table, *["component"] * moves), Lookup
    )
    release(*{first.stored, second.stored})
    return composed


def _map_to_leaders(leaders: Lookup, df: DataFrame, *columns: str) -> DataFrame:
    """Replace the node in each column with its leader, if it has one."""
    for column in columns:
        df = leaders.join(
            df, {"node": col(column)}, "left", rename={"component": "leader"}
        )
        df = df.withColumn(column, coalesce("leader", column)).drop("leader")
    return df
