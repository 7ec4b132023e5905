"""Detection queries over a data directory, using the default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.detection import evaluation, rhythms, scans, volumes
from flowguard.detection.detectors import (
    count_cases,
    detect,
    compute_rule_metrics,
    detect_cases,
)
from flowguard.detection.rules import EXFILTRATION, FLOOD, PORT_SCAN
from flowguard.enrichment.queries import enriched_flows
from flowguard.sources.tables import read_flows


def detect_port_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources contacting over 50 distinct ports in one hour of the day, across all dates."""
    return detect(enriched_flows(spark, data_dir), PORT_SCAN)


def detect_ddos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unresponsive targets receiving over 1 MB from over 400 sources in one night hour."""
    return detect(enriched_flows(spark, data_dir), FLOOD)


def detect_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect internal hosts sending one target over 100 MB at night with little return traffic."""
    return detect(enriched_flows(spark, data_dir), EXFILTRATION)


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases that each detector finds in the archive."""
    return count_cases(detect_cases(enriched_flows(spark, data_dir)))


def port_scan_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute port scan metrics per source and hour, including groups below the threshold."""
    return compute_rule_metrics(enriched_flows(spark, data_dir), PORT_SCAN)


def ddos_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flood metrics per target and night hour, including groups below the thresholds."""
    return compute_rule_metrics(enriched_flows(spark, data_dir), FLOOD)


def exfiltration_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nighttime upload metrics per internal source and target, flagged or not."""
    return compute_rule_metrics(enriched_flows(spark, data_dir), EXFILTRATION)


def detector_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix, precision and recall."""
    return evaluation.compute_confusion_matrix(enriched_flows(spark, data_dir))


def attack_flow_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of flows with each detector's label that belong to one of its cases."""
    return evaluation.compute_flow_coverage(enriched_flows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TP, FP and FN at five thresholds per rule, including a flood rule allowing replies."""
    return evaluation.sweep_thresholds(enriched_flows(spark, data_dir))


def learn_detector_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each detector's F1 score against the labels."""
    return evaluation.find_best_thresholds(enriched_flows(spark, data_dir))


def port_scan_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources contacting over 50 distinct ports in a one-hour tumbling window."""
    return scans.detect_hourly_scans(read_flows(spark, data_dir))


def port_scan_sliding_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources contacting over 50 distinct ports in a 60-minute sliding window."""
    return scans.detect_sliding_window_scans(read_flows(spark, data_dir))


def slow_port_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-host scans that are throttled to stay below the hourly threshold."""
    return scans.detect_slow_scans(read_flows(spark, data_dir))


def host_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources probing the same port on more than 50 unresponsive hosts in an hour."""
    return scans.detect_host_sweeps(read_flows(spark, data_dir))


def scan_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge port scans into incidents so that a multi-hour scan is reported once."""
    return scans.merge_scan_hours(read_flows(spark, data_dir))


def scan_time_to_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scan's minimum time to detect and what blocking it then would have prevented."""
    return scans.compute_detection_delays(read_flows(spark, data_dir))


def scan_exposed_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open ports discovered by scanners, which should be patched or closed first."""
    return scans.find_exposed_services(read_flows(spark, data_dir))


def ddos_unanswered_any_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect floods at any time of day using only unanswered flows."""
    return volumes.detect_unanswered_floods(read_flows(spark, data_dir))


def exfiltration_nightly_outbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect internal hosts uploading more than 100 MB to an external target in a single night."""
    return volumes.detect_nightly_uploads(enriched_flows(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily upload spikes relative to each source's baseline from the preceding week."""
    return volumes.detect_daily_spikes(read_flows(spark, data_dir))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periodic connections typical of malware command-and-control beaconing."""
    return rhythms.detect_beacons(read_flows(spark, data_dir))


def login_port_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely brute-force attempts: over 20 SSH or RDP connections in five minutes."""
    return rhythms.detect_login_bursts(read_flows(spark, data_dir))
