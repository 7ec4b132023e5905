"""Helpers for deriving host graph edges from flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from flowguard.functions.columns import explode_rows

# SSH, SMB and RDP.
REMOTE_ACCESS_PORTS = (22, 445, 3389)


def filter_answered_flows(flows: DataFrame) -> DataFrame:
    """Keep flows between two distinct non-null addresses that received a response."""
    return flows.filter((col("src_ip") != col("dst_ip")) & (col("bytes_received") > 0))


def filter_remote_accesses(
    flows: DataFrame, ports: Sequence[int] = REMOTE_ACCESS_PORTS
) -> DataFrame:
    """Keep answered flows to remote-access ports, which let one host control another."""
    return filter_answered_flows(flows).filter(col("dst_port").isin(*ports))


def add_reverse_edges(links: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each edge from ``src_ip`` to ``dst_ip`` along with its reverse."""
    source, target = col("src_ip"), col("dst_ip")
    directions = explode_rows(
        {"src_ip": source, "dst_ip": target}, {"src_ip": target, "dst_ip": source}
    )
    return links.select(directions, *extra_columns)


def to_undirected_edges(links: DataFrame) -> DataFrame:
    """Return distinct undirected edges without self-loops; ``src_ip`` is the smaller address."""
    return (
        links.filter(col("src_ip") != col("dst_ip"))
        .select(
            least("src_ip", "dst_ip").alias("src_ip"),
            greatest("src_ip", "dst_ip").alias("dst_ip"),
        )
        .distinct()
    )
