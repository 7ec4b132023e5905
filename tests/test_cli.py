"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from flowguard.cli import main
from flowguard.plans.dated_store import DatedFlowStore
from flowguard.plans.flow_state import FlowStateTable
from flowguard.storage import versioned
from flowguard.streaming.feed import FeedInbox
from tests.support import (
    NIGHT,
    NOON,
    to_feed_records,
    flow,
    make_df,
    rows,
    scan,
    write_log,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a command and returns its stdout with spaces removed."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        # Each command normally runs in a new process, which doesn't own paths written earlier.
        versioned._own_paths.clear()
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def logs(tmp_path):
    upload = flow(NIGHT, src_ip="172.16.0.1", bytes_sent=10**9)
    write_log(tmp_path / "logs" / "log.csv", [*scan(20), upload, flow("noon")])
    return tmp_path / "logs"


@pytest.fixture
def records(spark, tmp_path):
    records_dir = tmp_path / "inbox" / "records" / "first"
    make_df(spark, to_feed_records(scan(20, NIGHT), NIGHT), "flow_feed").write.parquet(
        str(records_dir)
    )
    return records_dir


def test_ingest_and_transform_print_reports(run, logs):
    assert "|normal|22|100.0|" in run("ingest", logs)
    assert "port_category:string" in run("transform", logs)


def test_ingest_saves_metrics_for_every_label(spark, run, tmp_path):
    write_log(
        tmp_path / "logs" / "log.csv", [flow(label=f"note {n}") for n in range(150)]
    )
    run("ingest", tmp_path / "logs", "--save", tmp_path / "report")
    assert (
        spark.read.parquet(f"{tmp_path}/report").filter("metric = 'pct'").count() == 150
    )


def test_detect_report_includes_rules_with_no_cases(run, logs):
    report = run("detect", logs, "--port-limit", 19)
    assert "|port_scan|1|" in report and "|ddos|0|" in report
    assert "|10.0.0.1|12|20|20|100.0|normal|" in report


def test_export_accepts_custom_internal_prefix(run, logs, tmp_path):
    summary = run("export", logs, tmp_path / "output", "--internal-prefix", "172.16.")
    assert "|exfiltration|1|" in summary


def test_audit_and_validate_accept_raw_csv_files(spark, run, logs, tmp_path):
    assert "log.csv|true|22|0|" in run("audit", logs)
    assert "|bad_timestamp|1|" in run("validate", logs, tmp_path / "checked")
    assert rows(spark.read.parquet(f"{tmp_path}/checked/quarantine"), "line_no") == [
        (23,)
    ]


def test_load_populates_protocol_store(spark, run, logs, tmp_path):
    run("load", logs, tmp_path / "store")
    assert spark.read.parquet(f"{tmp_path}/store/flows").count() == 22


def test_backfill_and_age_out_maintain_dated_store(spark, run, logs, tmp_path):
    run("backfill", logs, tmp_path / "store", "--delivery", "first", "--initial")
    assert "flow_date=2025-03-09" in run(
        "age-out", tmp_path / "store", "--before", "2025-03-10"
    )
    assert DatedFlowStore(spark, f"{tmp_path}/store").flows.read().count() == 1


def test_merge_and_cases_accept_feed_records(spark, run, records, tmp_path):
    run("merge", records, tmp_path / "state")
    assert FlowStateTable(spark, f"{tmp_path}/state").read().count() == 20
    assert "|open|20|20|" in run(
        "cases", records, tmp_path / "cases", "--port-limit", 19
    )


def test_stream_runs_multiple_jobs_on_one_inbox(spark, run, records, tmp_path):
    FeedInbox(spark, f"{tmp_path}/inbox").advance_clock(NOON)
    run(
        "stream",
        tmp_path / "inbox",
        tmp_path / "live",
        "enrich",
        "port-scan",
        "--port-limit",
        19,
    )
    assert spark.read.parquet(f"{tmp_path}/live/enrich/table").count() == 20
    assert rows(
        spark.read.parquet(f"{tmp_path}/live/port-scan/table"), "distinct_ports"
    ) == [(20,)]


def test_score_uses_models_saved_by_train(spark, run, logs, tmp_path):
    run("train", logs, tmp_path / "models")
    run("score", logs, tmp_path / "models", "--save", tmp_path / "scored")
    scored_df = spark.read.parquet(f"{tmp_path}/scored")
    assert (
        rows(scored_df.dropna(subset="score"), "predicted_label") == [("normal",)] * 22
    )


def test_lists_named_queries_and_saves_results(spark, run, awkward_dir, tmp_path):
    assert "weekly_traffic_profile" in run("queries")
    run("query", "weekly_traffic_profile", awkward_dir, "--save", tmp_path / "week")
    assert spark.read.parquet(f"{tmp_path}/week").count() == 168
