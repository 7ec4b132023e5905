"""Host profiles and changes in host behaviour between the archive and the live feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from flowguard.functions.addresses import is_internal
from flowguard.functions.columns import all_not_null, explode_rows
from flowguard.functions.numbers import total
from flowguard.operators.lookup import Lookup


def profile_hosts(flows: DataFrame) -> DataFrame:
    """Build a host inventory: traffic in and out, peer count, main port and first and last seen.

    Flows are pre-aggregated to one row per unordered host pair. Each row counts as one peer for
    both endpoints, which avoids the shuffle for a distinct count.
    """
    is_forward = col("src_ip") <= col("dst_ip")

    def by_direction(forward_column: str, reverse_column: str) -> Column:
        return when(is_forward, col(forward_column)).otherwise(col(reverse_column))

    pairs = flows.groupBy(
        by_direction("src_ip", "dst_ip").alias("a"),
        by_direction("dst_ip", "src_ip").alias("b"),
    ).agg(
        count_if(is_forward).alias("a_flows"),
        (count("*") - count_if(is_forward)).alias("b_flows"),
        total(by_direction("bytes_sent", "bytes_received")).alias("a_bytes"),
        total(by_direction("bytes_received", "bytes_sent")).alias("b_bytes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )

    def host_row(host: str, peer: str) -> dict[str, Column]:
        return {
            "ip": col(host),
            "flows_out": col(f"{host}_flows"),
            "flows_in": col(f"{peer}_flows"),
            "peers": (col(host) != col(peer)).cast("int"),
            "bytes_out": col(f"{host}_bytes"),
            "bytes_in": col(f"{peer}_bytes"),
        }

    metric_columns = ["flows_out", "flows_in", "peers", "bytes_out", "bytes_in"]
    hosts = (
        pairs.select(
            explode_rows(host_row("a", "b"), host_row("b", "a")),
            "first_seen",
            "last_seen",
        )
        .filter(all_not_null("ip"))
        .groupBy("ip")
        .agg(
            *(total(name).alias(name) for name in metric_columns),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return hosts.join(_get_top_service_ports(flows), "ip", "left").select(
        "ip", *metric_columns, "main_port", "first_seen", "last_seen"
    )


def _get_top_service_ports(flows: DataFrame) -> DataFrame:
    """Return the port each host responds on most often, breaking ties by lowest port number."""
    return (
        flows.filter(all_not_null("dst_ip", "dst_port") & (col("bytes_received") > 0))
        .groupBy(col("dst_ip").alias("ip"), "dst_port")
        .count()
        .groupBy("ip")
        .agg(min_by("dst_port", struct(-col("count"), "dst_port")).alias("main_port"))
    )


def find_new_external_targets(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Find internal-to-external host pairs that appear in the feed but not in the archive.

    ``new_to_all`` flags destinations that the archive contains as neither source nor destination.
    """
    pair_keys = ["src_ip", "dst_ip"]
    is_outbound = is_internal("src_ip") & ~is_internal("dst_ip")
    known_external_ips = Lookup(
        archive.select(explode(array(*pair_keys)).alias("dst_ip"))
        .filter(~is_internal("dst_ip"))
        .distinct()
        .withColumn("known", lit(True))
    )
    new_pairs = (
        feed.filter(is_outbound)
        .groupBy(pair_keys)
        .agg(
            count_distinct("flow_id").alias("flow_count"),
            F.min("received_at").alias("first_received_at"),
        )
        .join(
            archive.filter(is_outbound).select(pair_keys).distinct(), pair_keys, "anti"
        )
    )
    return (
        known_external_ips.join(new_pairs, ["dst_ip"], "left", costly=True)
        .withColumn("new_to_all", isnull("known"))
        .drop("known")
    )


def find_new_service_ports(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Find ports on which an internal host responds in the feed but not in the archive.

    Feed records with ``dst_port`` above ``src_port`` are excluded, because their destination is a
    client port rather than a service.
    """
    service_keys = ["dst_ip", "protocol", "dst_port"]
    has_response = (
        all_not_null(*service_keys)
        & is_internal("dst_ip")
        & (col("bytes_received") > 0)
    )
    return (
        feed.filter(has_response & (col("dst_port") <= col("src_port")))
        .groupBy(service_keys)
        .agg(
            count_distinct("src_ip").alias("clients"),
            count("*").alias("records"),
            F.min("received_at").alias("first_received_at"),
        )
        .join(
            archive.filter(has_response).select(service_keys).distinct(),
            service_keys,
            "anti",
        )
    )


def compute_port_mix_drift(
    archive: DataFrame, feed: DataFrame, min_flows: int = 20
) -> DataFrame:
    """Compute the drift in each source's destination port distribution from archive to feed.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    Proportions are compared as integers over a common denominator, so both bounds are exact.
    """

    def tag_origin(df: DataFrame, in_feed: int) -> DataFrame:
        return df.filter(all_not_null("src_ip", "dst_port")).select(
            "src_ip",
            "dst_port",
            lit(1 - in_feed).alias("old"),
            lit(in_feed).alias("new"),
        )

    source_window = Window.partitionBy("src_ip")
    archive_count = col("old")
    feed_count = col("new")
    archive_total = col("archive_flows").cast("decimal(18,0)")
    feed_total = col("feed_flows").cast("decimal(18,0)")
    distance = F.sum(
        F.abs(archive_count * feed_total - feed_count * archive_total)
    ).cast("double")
    return (
        tag_origin(archive, 0)
        .unionByName(tag_origin(feed, 1))
        .groupBy("src_ip", "dst_port")
        .agg(F.sum(archive_count).alias("old"), F.sum(feed_count).alias("new"))
        .withColumn("archive_flows", F.sum(archive_count).over(source_window))
        .withColumn("feed_flows", F.sum(feed_count).over(source_window))
        .filter(least("archive_flows", "feed_flows") >= min_flows)
        .groupBy("src_ip", "archive_flows", "feed_flows")
        .agg(
            try_divide(distance, (2 * archive_total * feed_total).cast("double")).alias(
                "drift"
            ),
            count_if(archive_count == 0).alias("new_ports"),
        )
    )
