"""Entry points that run each job end to end on a data directory, in a new workspace directory.

CSV inputs are restored from the archived log lines. Incremental jobs receive their input in
several batches, as they would in production. Jobs that produce a report print it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowguard.enrichment.features import enrich
from flowguard.enrichment.queries import enriched_flows
from flowguard.functions.times import epoch_seconds
from flowguard.plans.case_table import CaseTable
from flowguard.plans.dated_store import DatedFlowStore
from flowguard.plans.flow_state import FlowStateTable
from flowguard.plans.flow_store import (
    load_new_files,
    summarize_loaded_files,
    build_protocol_report,
)
from flowguard.plans.log_jobs import (
    detect_in_logs,
    export_logs,
    ingest_logs,
    transform_logs,
)
from flowguard.plans.sharing import export_pseudonymized
from flowguard.sources.batches import split_into_batches
from flowguard.sources.csv_logs import read_flow_csv
from flowguard.sources.log_lines import restore_csv_files
from flowguard.sources.tables import read_flows, read_table, with_parsed_time
from flowguard.storage.workspace import new_folder_path
from flowguard.storage.writers import write_flow_store

# Default retention cutoff: the first date for which individual flows are retained.
RETENTION_START = date(2025, 3, 10)


def _restore_logs(spark: SparkSession, data_dir: str) -> str:
    return restore_csv_files(
        read_table(spark, data_dir, "flow_lines"), new_folder_path(spark, "logs")
    )


def load_flow_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV data line into a typed flow, with nulls for unparseable values."""
    return read_flow_csv(spark, _restore_logs(spark, data_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report for the CSV logs, with one row per metric."""
    report = ingest_logs(spark, _restore_logs(spark, data_dir))
    report.show()
    return report.figures()


def transform_flow_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows from the CSV logs, enriched with feature columns."""
    result = transform_logs(spark, _restore_logs(spark, data_dir))
    result.show()
    return result.flows


def detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's top ten cases and total case count for the CSV logs."""
    detections = detect_in_logs(spark, _restore_logs(spark, data_dir))
    detections.show()
    return detections.strongest()


def detect_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the CSV logs, write the flows and cases, and return the summary."""
    return export_logs(
        spark, _restore_logs(spark, data_dir), new_folder_path(spark, "export")
    )


def store_enriched_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched flows partitioned by protocol and sorted by time, and return the table."""
    return write_flow_store(
        enriched_flows(spark, data_dir),
        new_folder_path(spark, "flow-store"),
        derived_by=enrich,
    )


def protocol_report_from_store(
    spark: SparkSession, data_dir: str, protocol: str = "UDP"
) -> DataFrame:
    """Write the enriched flows and report on one protocol, reading only its partition."""
    return build_protocol_report(store_enriched_flows(spark, data_dir), protocol)


def incremental_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files incrementally in batches and summarize what each added to the store."""
    base_dir = new_folder_path(spark, "incremental-load")
    batches = split_into_batches(
        read_table(spark, data_dir, "flow_lines"), col("file_id")
    )
    for batch_id, lines in enumerate(batches):
        restore_csv_files(lines, f"{base_dir}/inbox/delivery-{batch_id}")
        store = load_new_files(spark, f"{base_dir}/inbox", f"{base_dir}/store")
    return summarize_loaded_files(store)


def upsert_flow_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches and return the table of each flow's latest record."""
    table = FlowStateTable(spark, new_folder_path(spark, "flow-state"))
    feed = read_table(spark, data_dir, "flow_feed")
    for batch in split_into_batches(feed, epoch_seconds("received_at")):
        table.merge(batch)
    return table.read()


def maintain_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed day by day and return all cases, open and withdrawn."""
    table = CaseTable(spark, new_folder_path(spark, "case-table"))
    table.catch_up(read_table(spark, data_dir, "flow_feed"))
    return table.read()


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by date, backfill the feed, and return the daily summary."""
    store = DatedFlowStore(spark, new_folder_path(spark, "dated-store"))
    store.add(read_flows(spark, data_dir), "archive")
    store.refresh_daily()
    store.add(
        with_parsed_time(read_table(spark, data_dir, "flow_feed")),
        "feed",
        backfill=True,
    )
    store.refresh_daily()
    return store.daily.read()


def age_out_old_flows(
    spark: SparkSession, data_dir: str, before: date = RETENTION_START
) -> DataFrame:
    """Write the archive partitioned by date, expire old flows, and return their hourly rollup."""
    store = DatedFlowStore(spark, new_folder_path(spark, "dated-store"))
    store.add(read_flows(spark, data_dir), "archive")
    store.age_out(before)
    return store.hourly.read().drop("flow_date", "added_flows")


def export_pseudonymized_flows(
    spark: SparkSession, data_dir: str, secret: str = "example-secret"
) -> DataFrame:
    """Export the archive with pseudonymized IPs. Pass your own secret before sharing the output."""
    flows = read_table(spark, data_dir, "flows")
    return export_pseudonymized(flows, new_folder_path(spark, "pseudonymized"), secret)
