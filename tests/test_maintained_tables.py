"""Tests for incrementally updated tables, including batch replays and crash recovery."""

from contextlib import nullcontext
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from flowguard.plans.case_table import CaseTable
from flowguard.plans.dated_store import DatedFlowStore
from flowguard.plans.flow_state import FlowStateTable
from tests.support import (
    NIGHT,
    NOON,
    after,
    to_feed_records,
    make_flood_flows,
    flow,
    make_df,
    parsed,
    rows,
    scan,
    stopped_before_commit,
)

DAY = 86400
SUNDAY, MONDAY, TUESDAY = (date(2025, 3, day) for day in (9, 10, 11))


@pytest.fixture
def store(spark, tmp_path):
    store = DatedFlowStore(spark, str(tmp_path))
    store.add(parsed(spark, [*scan(3), flow(after(NOON, DAY)), flow(None)]), "archive")
    return store


def test_merge_keeps_latest_record_per_flow_regardless_of_batch_order(spark, tmp_path):
    table = FlowStateTable(spark, str(tmp_path))
    initial_df = make_df(spark, to_feed_records(scan(3), NOON), "flow_feed")
    updates = to_feed_records(
        [flow(packets=None)], after(NOON, 60), first_id=9, flow_id=1
    )

    table.merge(make_df(spark, updates, "flow_feed"))
    with stopped_before_commit():
        table.merge(initial_df)
    assert rows(table.read(), "flow_id", "first_received_at") == [(1, after(NOON, 60))]

    table.merge(initial_df)
    table.merge(initial_df)
    assert rows(
        table.read(), "flow_id", "record_id", "packets", "first_received_at"
    ) == [
        (0, 0, 2, NOON),
        (1, 9, None, NOON),
        (2, 2, 2, NOON),
    ]


def count_rows_written(table_dir, action) -> int:
    files_before = set(table_dir.rglob("*.parquet"))
    action()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(table_dir.rglob("*.parquet")) - files_before
    )


def test_reopening_table_with_different_layout_raises(spark, store, tmp_path):
    with pytest.raises(ValueError, match="another layout"):
        FlowStateTable(spark, f"{tmp_path}/flows").read()


def test_small_upsert_writes_only_updated_rows(spark, tmp_path):
    table = FlowStateTable(spark, str(tmp_path))
    table.merge(make_df(spark, to_feed_records(scan(5000), NOON), "flow_feed"))
    updates_df = make_df(spark, to_feed_records(scan(3), after(NOON, 1)), "flow_feed")
    assert count_rows_written(tmp_path, lambda: table.merge(updates_df)) == 3
    assert table.read().count() == 5000


def test_catch_up_completes_partial_day_incrementally_and_rejects_changed_history(
    spark, tmp_path
):
    def catch_up(records):
        CaseTable(spark, str(tmp_path)).catch_up(make_df(spark, records, "flow_feed"))

    first_batch = to_feed_records(
        scan(3000) + make_flood_flows(401, dst_ip="web"), NIGHT
    )
    second_batch = to_feed_records(
        [*scan(2, first_port=3000), flow(NIGHT, dst_ip="web")], NOON
    )
    catch_up(first_batch)
    assert (
        count_rows_written(tmp_path, lambda: catch_up(first_batch + second_batch)) < 10
    )
    cases_df = CaseTable(spark, str(tmp_path)).read()
    assert rows(cases_df, "anomaly_type", "score", "total_connections") == [
        ("port_scan", 3001, 3002)
    ]
    with pytest.raises(ValueError, match="had 3 records"):
        catch_up(first_batch + second_batch + second_batch[:1])


def test_daily_groups_and_values_are_not_broadcast(spark, tmp_path, monkeypatch):
    original_broadcast = broadcast
    broadcast_row_counts = []

    def broadcast_spy(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    table = CaseTable(spark, str(tmp_path))
    daytime_flows = make_flood_flows(2000, NOON)
    table.apply(SUNDAY, make_df(spark, daytime_flows + scan(40, src_ip=None), "flows"))
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    table.apply(
        MONDAY,
        make_df(spark, daytime_flows + scan(40, first_port=21, src_ip=None), "flows"),
    )

    assert rows(table.read()) == [("port_scan", None, None, 12, MONDAY, "open", 60, 80)]
    assert sum(broadcast_row_counts) < len(daytime_flows)


@pytest.mark.parametrize("commit", [2, 3])
def test_cases_are_opened_updated_and_withdrawn_after_crash_recovery(
    spark, tmp_path, commit
):
    def apply_batch(day, flows):
        CaseTable(spark, str(tmp_path)).apply(day, make_df(spark, flows, "flows"))

    monday_flows = [*scan(30, first_port=31), flow(NIGHT, dst_ip="web")]
    apply_batch(SUNDAY, scan(30) + make_flood_flows(401, dst_ip="web"))
    with stopped_before_commit(commit):
        apply_batch(MONDAY, monday_flows)
    with pytest.raises(ValueError, match="not finished"):
        apply_batch(TUESDAY, [])
    apply_batch(MONDAY, monday_flows)
    apply_batch(MONDAY, monday_flows)

    cases_df = CaseTable(spark, str(tmp_path)).read()
    assert rows(
        cases_df, "anomaly_type", "opened_on", "status", "score", "total_connections"
    ) == [
        ("ddos", SUNDAY, "withdrawn", 402, 402),
        ("port_scan", MONDAY, "open", 60, 60),
    ]


def test_backfill_is_idempotent_and_writes_only_affected_partitions(spark, store):
    def backfill():
        late_flows = [
            flow(after(NOON, DAY), src_ip="10.0.0.2"),
            flow(after(NOON, 2 * DAY)),
        ]
        store.add(parsed(spark, late_flows), "late", backfill=True)
        store.refresh_daily()

    def list_sunday_files():
        return [
            table.read([str(SUNDAY)]).inputFiles()
            for table in (store.flows, store.daily)
        ]

    store.refresh_daily()
    files_before = list_sunday_files()
    with stopped_before_commit(2):
        backfill()
    backfill()
    backfill()

    assert list_sunday_files() == files_before
    assert rows(store.daily.read()) == [
        (None, 1, 0, 1, 100, "kept"),
        (SUNDAY, 3, 0, 1, 300, "kept"),
        (MONDAY, 2, 1, 2, 200, "refreshed"),
        (TUESDAY, 1, 1, 1, 100, "new"),
    ]


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_age_out_does_not_lose_or_duplicate_flows_after_crash(store, tmp_path, commit):
    with stopped_before_commit(commit):
        store.age_out(before=MONDAY)
    assert store.flows.read().count() == 5

    store.age_out(before=MONDAY)
    store.age_out(before=MONDAY)
    assert rows(store.hourly.read(), "hour_start", "flow_count", "distinct_ports") == [
        (NOON, 3, 3)
    ]
    assert rows(store.flows.read(), "flow_date") == [(None,), (MONDAY,)]
    assert not list(tmp_path.glob(f"flows/data/*/flow_date={SUNDAY}"))


@pytest.mark.parametrize("finished", [True, False])
def test_daily_summary_counts_aged_out_flows_exactly_once(spark, store, finished):
    with nullcontext() if finished else stopped_before_commit(2):
        store.age_out(before=MONDAY)
    store.add(
        parsed(spark, [flow(NIGHT, src_ip="10.0.0.2")]), "very late", backfill=True
    )
    store.refresh_daily()
    assert (SUNDAY, 4, 1, 2, 400, "refreshed") in rows(store.daily.read())


def test_late_flows_for_aged_out_date_are_rolled_up_on_next_run(spark, store):
    store.age_out(before=MONDAY)
    store.add(
        parsed(spark, [flow(NIGHT), *scan(2, first_port=3)]), "very late", backfill=True
    )
    store.age_out(before=MONDAY)
    assert rows(store.hourly.read(), "hour_start", "flow_count", "distinct_ports") == [
        (NIGHT, 1, 1),
        (NOON, 5, 4),
    ]
