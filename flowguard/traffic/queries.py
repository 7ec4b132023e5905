"""Traffic reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.enrichment.queries import enriched_flows
from flowguard.sources.tables import read_flows, read_table
from flowguard.traffic import bandwidth, distributions, hosts, sessions, summaries


def top_talkers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by bytes sent for each date."""
    return summaries.get_top_senders(read_flows(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow, source and byte counts by date, protocol and port category, with subtotals."""
    return summaries.rollup_by_day(read_flows(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic by day of week and hour, to check whether nighttime traffic is low."""
    return summaries.build_weekly_profile(read_flows(spark, data_dir))


def hourly_traffic_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly entropy of flow sources, destinations and ports."""
    return summaries.compute_hourly_entropy(read_flows(spark, data_dir))


def zone_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic volume between the zones of the address plan."""
    flows = read_table(spark, data_dir, "flows")
    return summaries.build_zone_matrix(flows, read_table(spark, data_dir, "networks"))


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a host inventory with one row per IP address in the archive."""
    return hosts.profile_hosts(read_flows(spark, data_dir))


def new_external_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outbound host pairs that appear in the feed but not in the archive."""
    feed = read_table(spark, data_dir, "flow_feed")
    return hosts.find_new_external_targets(feed, read_table(spark, data_dir, "flows"))


def new_internal_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly responding internal ports, which may indicate new software or a backdoor."""
    feed = read_table(spark, data_dir, "flow_feed")
    return hosts.find_new_service_ports(feed, read_table(spark, data_dir, "flows"))


def service_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift in each source's service usage between the archive and the feed."""
    archive = read_table(spark, data_dir, "flows")
    return hosts.compute_port_mix_drift(
        archive, read_table(spark, data_dir, "flow_feed")
    )


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host pair's sessions, split by inactivity gaps of more than 30 minutes."""
    return sessions.sessionize_flows(read_flows(spark, data_dir))


def peak_concurrent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent connections per destination."""
    return sessions.compute_peak_concurrency(read_flows(spark, data_dir))


def service_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail percentiles of flow size, for setting per-service thresholds."""
    return distributions.compute_size_percentiles(read_table(spark, data_dir, "flows"))


def label_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature statistics per label, showing how attacks differ from other traffic."""
    return distributions.compute_feature_signatures(enriched_flows(spark, data_dir))


def border_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound bits per second at the network border in five-minute buckets."""
    return bandwidth.compute_border_bandwidth(read_flows(spark, data_dir))
