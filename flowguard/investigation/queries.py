"""Investigation queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.detection.detectors import detect_cases, get_case_flows
from flowguard.detection.scans import detect_targeted_scans
from flowguard.detection.volumes import detect_nightly_uploads
from flowguard.enrichment.queries import enriched_flows
from flowguard.investigation import blocklist, correlation
from flowguard.investigation.allow_rules import apply_allow_rules
from flowguard.investigation.leases import device_uploads
from flowguard.investigation.watchlist import Watchlist
from flowguard.schema import FLOW_COLUMNS
from flowguard.sources.tables import read_flows, read_table
from flowguard.storage.workspace import new_folder_path


def case_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flow that contributed to a case, tagged with the case's anomaly type."""
    return get_case_flows(enriched_flows(spark, data_dir)).select(
        "anomaly_type", *FLOW_COLUMNS
    )


def suppress_allowed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases from all detectors, each with the allow rule that suppresses it, if any."""
    cases = detect_cases(enriched_flows(spark, data_dir)).select(
        "anomaly_type",
        "src_ip",
        "dst_ip",
        "hour",
        col("flows").alias("total_connections"),
    )
    return apply_allow_rules(cases, read_table(spark, data_dir, "allow_rules"))


def scanned_then_exfiltrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely compromises: hosts that upload to an external IP within two days of being scanned."""
    flows = enriched_flows(spark, data_dir)
    return correlation.correlate_scans_with_uploads(
        detect_targeted_scans(flows), detect_nightly_uploads(flows)
    )


def flood_source_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each flood to its source network owners, for filtering and abuse reporting."""
    networks = read_table(spark, data_dir, "networks")
    return correlation.attribute_flood_origins(
        enriched_flows(spark, data_dir), networks
    )


def flood_shared_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of floods that share at least 10% of their sources, suggesting a common botnet."""
    return correlation.find_related_floods(read_flows(spark, data_dir))


def device_uploads_by_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and off-hours bytes sent per device rather than per IP address."""
    return device_uploads(
        enriched_flows(spark, data_dir), read_table(spark, data_dir, "leases")
    )


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archived traffic of each watchlist entry during its validity period."""
    return Watchlist(read_table(spark, data_dir, "watchlist")).hits(
        read_flows(spark, data_dir)
    )


def build_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the malicious IPs as a CIDR blocklist and evaluate it against the live feed."""
    cases = suppress_allowed_cases(spark, data_dir).filter("NOT suppressed")
    addresses = blocklist.find_malicious_ips(cases, enriched_flows(spark, data_dir))
    cidrs = blocklist.write_blocklist(addresses, new_folder_path(spark, "blocklist"))
    records = read_table(spark, data_dir, "flow_feed").select(
        "src_ip", "dst_ip", "label"
    )
    return blocklist.count_blocked_traffic(cidrs, records)
