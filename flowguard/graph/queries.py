"""Graph queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.detection.detectors import detect_cases
from flowguard.detection.rules import EXFILTRATION
from flowguard.enrichment.queries import enriched_flows
from flowguard.functions.addresses import is_internal
from flowguard.graph.communities import find_communities
from flowguard.graph.components import connected_components
from flowguard.graph.links import filter_answered_flows, filter_remote_accesses
from flowguard.graph.lookalikes import find_similar_hosts
from flowguard.graph.pagerank import page_rank
from flowguard.graph.reach import compute_earliest_arrivals, compute_hop_distances
from flowguard.graph.relays import find_relayed_accesses
from flowguard.sources.tables import read_flows, read_table


def remote_access_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the remote-access graph to show a breach's blast radius."""
    return connected_components(
        filter_remote_accesses(read_table(spark, data_dir, "flows"))
    )


def hops_from_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute remote-access hop distances from exfiltrating hosts, to triage the nearest first."""
    flows = enriched_flows(spark, data_dir)
    origins = detect_cases(flows, [EXFILTRATION]).select(col("src_ip").alias("ip"))
    return compute_hop_distances(
        filter_remote_accesses(read_table(spark, data_dir, "flows")), origins
    )


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from watchlist IPs via chained logins, with earliest arrival times."""
    accesses = filter_remote_accesses(read_flows(spark, data_dir))
    return compute_earliest_arrivals(accesses, read_table(spark, data_dir, "watchlist"))


def stepping_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find remote logins relayed to a third host within five minutes, a common intrusion pattern."""
    return find_relayed_accesses(filter_remote_accesses(read_flows(spark, data_dir)))


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over answered flows to prioritize alerts on high-ranking hosts."""
    return page_rank(filter_answered_flows(read_table(spark, data_dir, "flows")))


def host_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest network segments by grouping internal hosts that mostly talk to each other."""
    flows = filter_answered_flows(read_table(spark, data_dir, "flows"))
    return find_communities(flows.filter(is_internal("src_ip") & is_internal("dst_ip")))


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of internal hosts whose target sets have a Jaccard similarity of at least 0.5."""
    return find_similar_hosts(read_table(spark, data_dir, "flows"))
