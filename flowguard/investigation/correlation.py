"""Correlation of detections: scans followed by uploads, and floods from a common origin."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, struct

from flowguard.detection.detectors import get_case_flows
from flowguard.detection.rules import FLOOD, FloodRule
from flowguard.detection.tallies import build_group_key
from flowguard.detection.volumes import detect_unanswered_floods
from flowguard.functions.columns import alias_columns, all_not_null
from flowguard.functions.times import (
    HOUR,
    epoch_seconds,
    hour_start,
    seconds_between,
    time_bucket,
)
from flowguard.operators.address_plan import AddressPlan
from flowguard.operators.lookup import Lookup
from flowguard.operators.similarity import find_similar_sets
from flowguard.traffic.summaries import volume_rollup_aggs, volume


def correlate_scans_with_uploads(
    scans: DataFrame, uploads: DataFrame, max_delay_seconds: int = 48 * HOUR
) -> DataFrame:
    """Join each scan of a host to that host's uploads in the following ``max_delay_seconds``.

    Joining on host and time bucket avoids a Cartesian product over a host's full history.

    Args:
        scans: Output of ``detection.scans.detect_targeted_scans``.
        uploads: Output of ``detection.volumes.detect_nightly_uploads``.
    """
    bucket = time_bucket(epoch_seconds("first_at"), max_delay_seconds)
    keyed_scans = scans.select(
        col("src_ip").alias("scanner_ip"),
        col("dst_ip").alias("host_ip"),
        col("first_at").alias("scan_at"),
        explode(array(bucket, bucket + 1)).alias("slot"),
    )
    keyed_uploads = uploads.select(
        col("src_ip").alias("host_ip"),
        bucket.alias("slot"),
        col("dst_ip").alias("receiver_ip"),
        col("first_at").alias("upload_at"),
        "total_bytes_sent",
    )
    follows_scan = seconds_between("scan_at", "upload_at").between(1, max_delay_seconds)
    pairs = Lookup(keyed_uploads).join(
        keyed_scans, ["host_ip", "slot"], where=follows_scan, costly=True
    )
    return pairs.drop("slot")


def attribute_flood_origins(
    flows: DataFrame, networks: DataFrame, rule: FloodRule = FLOOD
) -> DataFrame:
    """Aggregate each flood in the enriched flows by source network owner."""
    sources = (
        get_case_flows(flows, [rule])
        .groupBy(*alias_columns(build_group_key([rule])), "src_ip")
        .agg(*volume())
    )
    return (
        AddressPlan(networks, "owner_name")
        .attach(sources, "src_ip", "owner_name")
        .groupBy(*rule.keys, "owner_name")
        .agg(*volume_rollup_aggs(distinct_sources=count("src_ip")))
        .drop("total_bytes_received")
    )


def find_related_floods(
    flows: DataFrame, min_jaccard: float = 0.1, rule: FloodRule = FLOOD
) -> DataFrame:
    """Find pairs of unanswered floods with similar source IP sets; ``a`` is the earlier flood."""
    flood_keys = ["hour_start", "dst_ip"]
    unanswered = flows.filter(all_not_null("src_ip") & (col("bytes_received") == 0))
    sources = (
        Lookup(detect_unanswered_floods(flows, rule).select(flood_keys))
        .join(
            unanswered.withColumn("hour_start", hour_start("timestamp")),
            flood_keys,
            "semi",
        )
        .select(struct(*flood_keys).alias("set_id"), col("src_ip").alias("member"))
    )
    return find_similar_sets(sources, min_jaccard).select(
        col("set_a.dst_ip").alias("dst_ip_a"),
        col("set_a.hour_start").alias("hour_start_a"),
        col("set_b.dst_ip").alias("dst_ip_b"),
        col("set_b.hour_start").alias("hour_start_b"),
        col("shared").alias("shared_sources"),
        "jaccard",
    )
