"""Data quality queries over a data directory. Any writes go to a new workspace directory."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.quality.cleaning import deduplicate_flows
from flowguard.quality.repair import repair_logged_flows
from flowguard.quality.report import (
    QualityReport,
    count_daily_defects,
    compute_label_shares,
)
from flowguard.quality.validation import audit_files, split_off_bad_lines
from flowguard.sources.tables import read_flows, read_table
from flowguard.storage.workspace import new_folder_path
from flowguard.storage.writers import write_parquet


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of flows per label, most frequent first."""
    return QualityReport.of(read_table(spark, data_dir, "flows")).labels()


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and null count. Unparseable timestamps count as null."""
    return QualityReport.of(read_flows(spark, data_dir)).columns()


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for the byte, duration and packet counters."""
    return QualityReport.of(read_table(spark, data_dir, "flows")).statistics()


def anomaly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow counts per known label and the percentage labelled as anomalous."""
    return compute_label_shares(read_table(spark, data_dir, "flows"))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects per date to show when an exporter started producing bad data."""
    return count_daily_defects(read_table(spark, data_dir, "flows"))


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header validity, field count errors and time range of each CSV file."""
    return audit_files(read_table(spark, data_dir, "flow_lines"))


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split CSV lines into valid flows and quarantined lines, and return the quarantine table."""
    lines = read_table(spark, data_dir, "flow_lines")
    _, quarantine = split_off_bad_lines(lines, new_folder_path(spark, "validated"))
    return quarantine


def repair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows with normalized timestamps, IP addresses, protocols, flags and labels."""
    return repair_logged_flows(read_table(spark, data_dir, "flows"))


def drop_repeated_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flows without duplicates or mirror records, and return the written table."""
    deduplicated = deduplicate_flows(read_table(spark, data_dir, "flows"))
    return write_parquet(deduplicated, new_folder_path(spark, "cleaned"))
