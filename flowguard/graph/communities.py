"""Host community detection using the Louvain method (Blondel et al.) with synchronous updates."""

from itertools import count
from math import isclose

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, max_by, sqrt, struct, when

from flowguard.functions.numbers import total
from flowguard.graph.components import relabel_groups
from flowguard.graph.links import add_reverse_edges
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize, materialize_result, release


def find_communities(
    links: DataFrame, resolution: float = 1.0, min_gain: float = 0.005
) -> DataFrame:
    """Group hosts into communities with much more internal traffic than expected by chance.

    Hosts move between communities until modularity improves by no more than ``min_gain``. Whole
    communities are then merged, and the two phases alternate until no merge improves modularity.

    Edge weight is the square root of the flow count, so a single high-traffic pair can't dominate.
    Widely used services don't cause communities to merge, since their edges are expected under the
    null model. A higher ``resolution`` gives smaller communities.

    Returns:
        Every linked ``ip`` with its community's smallest address and size, and ``inside_share``,
        the fraction of the host's flows that stay within the community.
    """

    def run_louvain() -> DataFrame:
        edges = materialize(
            add_reverse_edges(links)
            .groupBy("src_ip", "dst_ip")
            .agg(F.count("*").alias("flows"), ceil(sqrt(F.count("*"))).alias("weight"))
        )
        louvain = _Louvain(
            max(edges.agg(total("weight")).first()[0], 1), resolution, min_gain
        )
        membership = _init_singleton_communities(
            edges.groupBy("src_ip").agg(F.sum("weight"))
        )
        while True:
            membership = louvain.move(edges, membership) or membership
            if not (merged := louvain.merge(edges, membership)):
                break
            membership = merged

        intra_community_flows = when(col("option") == col("community"), col("flows"))
        hosts = (
            _join_edge_communities(edges, membership)
            .groupBy(col("src_ip").alias("ip"), "community")
            .agg((total(intra_community_flows) / F.sum("flows")).alias("inside_share"))
        )
        return relabel_groups(materialize(hosts), "community")

    return materialize_result(run_louvain)


class _Louvain:
    """The local-moving and aggregation phases of the Louvain method.

    Each phase takes and returns the ``ip``, ``strength`` and ``community`` of all nodes.
    """

    def __init__(self, total_weight: int, resolution: float, min_gain: float):
        self._chance = resolution / total_weight
        self._min_gain = min_gain * total_weight

    def move(self, edges: DataFrame, membership: Lookup) -> Lookup | None:
        """Reassign nodes until a pass in each direction yields no more than the minimum gain.

        Return the best membership found, or None if no pass improves modularity.
        """
        initial, best, scores = membership, membership, []
        for iteration in count():
            next_membership, score = self._pass(
                edges, membership, towards_larger=iteration % 2 == 0
            )
            if (
                scores
                and score > max(scores)
                and not isclose(score, max(scores), abs_tol=1e-9)
            ):
                best, membership = membership, best
            if membership is not initial:
                release(membership.stored)
            scores.append(score)
            if len(scores) > 2 and max(scores) - max(scores[:-2]) <= self._min_gain:
                return None if best is initial else best
            membership = next_membership

    def merge(self, edges: DataFrame, membership: Lookup) -> Lookup | None:
        """Recursively contract communities to nodes and cluster them; return None if no gain."""
        coarse_edges = materialize(
            _join_edge_communities(edges, membership)
            .filter("community != option")
            .groupBy("community", "option")
            .agg(F.sum("weight"))
            .toDF("src_ip", "dst_ip", "weight")
        )
        coarse_membership = self.move(
            coarse_edges,
            _init_singleton_communities(_compute_community_volumes(membership)),
        )
        if not coarse_membership:
            return None
        coarse_membership = (
            self.merge(coarse_edges, coarse_membership) or coarse_membership
        )
        renames = {"community": "merged", "strength": "volume"}
        nodes = coarse_membership.join(
            membership.table, {"ip": col("community")}, rename=renames
        )
        return Lookup(nodes.select("ip", "strength", col("merged").alias("community")))

    def _pass(
        self, edges: DataFrame, membership: Lookup, towards_larger: bool
    ) -> tuple[Lookup, float]:
        """Move every node to its best neighbouring community, and score the input membership.

        A pass allows moves only into larger communities, or only into smaller ones. Otherwise two
        neighbours would keep swapping communities.
        """
        candidate = col("option")
        current = col("community")
        strength = col("strength")
        candidates = (
            membership.join(edges, {"ip": col("dst_ip")})
            .select(col("src_ip").alias("ip"), current.alias("option"), "weight")
            .union(membership.table.select("ip", current, lit(0)))
            .groupBy("ip", candidate)
            .agg(F.sum("weight").alias("weight"))
        )
        candidates = membership.join(candidates, ["ip"], costly=True)
        volumes = Lookup(_compute_community_volumes(membership))
        for community, volume_alias in ((current, "own_volume"), (candidate, "volume")):
            join_key = {"community": community}
            candidates = volumes.join(
                candidates, join_key, rename={"volume": volume_alias}, costly=True
            )

        is_current = candidate == current
        is_larger = expr("(volume, option) > (own_volume, community)")
        volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
        gain = col("weight") - self._chance * strength * volume_without_node
        best_community = max_by(candidate, struct(gain, is_current, candidate))
        score_observation = Observation()
        next_membership = Lookup(
            candidates.filter(is_current | (is_larger == towards_larger))
            .groupBy("ip", strength)
            .agg(
                best_community.alias("community"),
                F.max(when(is_current, gain)).alias("score"),
            )
            .observe(score_observation, total("score").alias("score"))
            .drop("score")
        )
        release(volumes.stored)
        return next_membership, score_observation.get["score"]


def _init_singleton_communities(strengths: DataFrame) -> Lookup:
    return Lookup(strengths.toDF("ip", "strength").withColumn("community", col("ip")))


def _compute_community_volumes(membership: Lookup) -> DataFrame:
    return membership.table.groupBy("community").agg(F.sum("strength").alias("volume"))


def _join_edge_communities(edges: DataFrame, membership: Lookup) -> DataFrame:
    """Add each edge's source community as ``community`` and its target community as ``option``."""
    labeled_edges = membership.join(
        edges, {"ip": col("dst_ip")}, rename={"community": "option"}
    )
    return membership.join(
        labeled_edges.drop("strength"), {"ip": col("src_ip")}, costly=True
    )
