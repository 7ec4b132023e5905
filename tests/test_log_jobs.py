"""Tests for the jobs that process a directory of CSV logs, and for their outputs."""

from flowguard import QualityReport, export_logs, ingest_logs, transform_logs
from flowguard.enrichment.features import PREVIEW_COLUMNS
from flowguard.plans.flow_store import load_new_files, summarize_loaded_files
from flowguard.session import session_settings
from tests.support import make_flood_flows, flow, parsed, rows, scan, write_log


def test_quality_report_includes_size_columns_labels_and_statistics(spark, tmp_path):
    flows = [flow(packets=1), flow(packets=3), flow("noon", packets=None, label=None)]
    write_log(tmp_path / "log.csv", flows)
    report = ingest_logs(spark, str(tmp_path))
    assert rows(report.overview()) == [(3, 1)]
    assert ("timestamp", "timestamp_ntz", True, 1) in rows(report.columns())
    assert report.labels().collect() == [("normal", 2, 66.67), (None, 1, 33.33)]
    assert ("packets", 2, 2.0, 2**0.5, 1, 3) in rows(report.statistics())


def test_header_only_partitions_are_counted(spark, tmp_path):
    for name, flows in {"a": scan(3), "b": [], "c": []}.items():
        write_log(tmp_path / f"{name}.csv", flows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert rows(ingest_logs(spark, str(tmp_path)).overview()) == [(3, 3)]


def test_label_percentages_round_half_up(spark):
    flows_df = parsed(spark, [flow(label="rare")] * 23 + [flow()] * 137)
    assert rows(QualityReport.of(flows_df).labels(), "pct") == [(14.38,), (85.63,)]


def test_preview_returns_ten_flows(spark, tmp_path):
    write_log(tmp_path / "log.csv", scan(12))
    preview_df = transform_logs(spark, str(tmp_path)).preview()
    assert (preview_df.count(), tuple(preview_df.columns)) == (10, PREVIEW_COLUMNS)


def test_export_overwrites_flows_cases_and_summary_from_previous_run(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "output"
    write_log(log_dir / "log.csv", make_flood_flows(401, protocol="UDP"))
    export_logs(spark, str(log_dir), str(output_dir))
    (output_dir / "summary" / "half-written.csv").write_text("anomaly_type,cases")

    write_log(log_dir / "log.csv", scan(51, src_ip="narrow") + scan(60, src_ip="wide"))
    export_logs(spark, str(log_dir), str(output_dir))

    (summary_file,) = (output_dir / "summary").glob("*.csv")
    assert summary_file.name == "summary.csv"
    assert summary_file.read_text().split() == [
        "anomaly_type,cases_detected",
        "port_scan,2",
        "ddos,0",
        "exfiltration,0",
    ]
    assert [path.name for path in (output_dir / "flows").glob("protocol=*")] == [
        "protocol=TCP"
    ]
    flows_df = spark.read.parquet(str(output_dir / "flows"))
    assert (flows_df.count(), len(flows_df.drop("long_protocol").columns)) == (111, 19)
    scans_df = spark.read.parquet(str(output_dir / "cases" / "port_scan"))
    assert [case.src_ip for case in scans_df.collect()] == ["wide", "narrow"]
    floods_df = spark.read.parquet(str(output_dir / "cases" / "ddos"))
    assert floods_df.count() == 0 and "distinct_sources" in floods_df.columns


def test_files_are_loaded_exactly_once_across_reruns_and_interruptions(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"

    def run_load():
        summary_df = summarize_loaded_files(
            load_new_files(spark, str(input_dir), str(store_dir))
        )
        return rows(summary_df, "file_id", "flow_count")

    write_log(input_dir / "file_id=1" / "log.csv", scan(3))
    assert run_load() == run_load() == [(1, 3)]

    # Simulate a crash after the rows were written but before the checkpoint commit.
    for commit_file in (store_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    write_log(input_dir / "file_id=2" / "log.csv", scan(2))
    assert run_load() == [(1, 3), (2, 2)]


def test_backlog_loads_in_micro_batches_and_preserves_long_protocols(spark, tmp_path):
    protocols = ["TCP", "x" * 2000]
    for index, protocol in enumerate(protocols):
        write_log(tmp_path / "inbox" / f"{index}.csv", [flow(protocol=protocol)])
    stored_df = load_new_files(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/store", batch_bytes=1
    )
    assert rows(stored_df, "protocol") == [(protocol,) for protocol in protocols]
    assert len(list(tmp_path.glob("store/checkpoint/commits/[0-9]"))) == 2
