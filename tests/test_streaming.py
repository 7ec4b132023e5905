"""Tests for streaming jobs. Jobs restart from their checkpoints to process newly delivered files."""

import itertools
from functools import partial
from unittest.mock import patch

import pytest

from flowguard import PortScanRule
from flowguard.operators import lookup
from flowguard.session import session_settings
from flowguard.streaming import activity, alerts, records
from flowguard.streaming.feed import Feed, FeedInbox
from flowguard.streaming.job import MaintainedTable, catch_up, keep_running
from tests.support import (
    NIGHT,
    NOON,
    after,
    to_feed_records,
    flow,
    make_df,
    rows,
    scan,
    stopped_before_commit,
)

HOUR = 3600


class Collector:
    """Test harness that writes flows to a feed inbox and runs streaming jobs on it."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.inbox = FeedInbox(spark, f"{base_dir}/inbox")
        self.first_ids = itertools.count(0, 1000)

    def deliver(self, flows, received_at, **overrides):
        first_id = next(self.first_ids)
        staging_path = f"{self.folder}/staged-{first_id}"
        feed_records = to_feed_records(flows, received_at, first_id, **overrides)
        make_df(self.spark, feed_records, "flow_feed").coalesce(1).write.parquet(
            staging_path
        )
        self.inbox.deliver(staging_path, str(first_id))

    def run(self, job, name="job", batch_bytes=None):
        output = job(self.inbox.open(batch_bytes), f"{self.folder}/{name}")
        catch_up(output)
        return output.read()


@pytest.fixture
def collector(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Collector(spark, tmp_path)


def test_scan_alert_waits_for_late_records_and_untimely_records_are_quarantined(
    collector,
):
    job = partial(alerts.hourly_alerts, rule=PortScanRule())
    collector.deliver(
        [*scan(50, NIGHT), flow(after(NIGHT, 2 * HOUR))], after(NIGHT, 2 * HOUR)
    )
    assert rows(collector.run(job)) == []

    collector.deliver([flow(NIGHT, dst_port=51)], after(NIGHT, 2 * HOUR))
    collector.deliver(
        [flow(NIGHT, dst_port=52), flow(None, dst_port=53), flow(NOON)], NOON
    )
    assert rows(collector.run(job), "hour_start", "distinct_ports") == [(NIGHT, 51)]
    assert rows(collector.run(records.untimely_records, "aside"), "dst_port") == [
        (52,),
        (53,),
    ]


def test_backlog_is_processed_one_file_per_batch_before_clock_advances(
    collector, tmp_path
):
    for file_index in range(4):
        collector.deliver(
            scan(15, NIGHT, first_port=100 * file_index), after(NIGHT, file_index)
        )
    collector.inbox.advance_clock(NOON)
    alerts_df = collector.run(
        partial(alerts.hourly_alerts, rule=PortScanRule()), batch_bytes=1
    )
    assert rows(alerts_df, "hour_start", "distinct_ports") == [(NIGHT, 60)]
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) >= 5
    assert rows(collector.run(records.untimely_records, "aside")) == []


def test_distinct_reports_deduplicates_across_restarts_and_keeps_revisions(collector):
    collector.deliver([flow(flag=None)], NOON, flow_id=1)
    assert collector.run(records.distinct_reports).count() == 1
    resent_flows = [flow(flag=None), flow(flag=None, packets=9)]
    collector.deliver(resent_flows, after(NOON, 1000 * HOUR), flow_id=1)
    assert rows(collector.run(records.distinct_reports), "packets") == [(2,), (9,)]


def test_each_delivery_extends_deduplication_window_across_restarts(collector):
    arrival_times = [
        after(NIGHT, seconds) for seconds in (0, 2 * HOUR, 4 * HOUR, 6 * HOUR + 0.5)
    ]
    collector.deliver([flow(flag=None)] * 2, arrival_times[0], flow_id=1)
    collector.deliver([flow(flag=None), flow(packets=9)], arrival_times[1], flow_id=1)
    with stopped_before_commit(2):
        collector.run(records.fresh_reports)
    for received_at in arrival_times[2:]:
        collector.deliver([flow(flag=None)], received_at, flow_id=1)
    emitted_rows = rows(collector.run(records.fresh_reports), "received_at", "packets")
    assert emitted_rows == [
        (arrival_times[0], 2),
        (arrival_times[1], 9),
        (arrival_times[3], 2),
    ]


def test_exfiltration_alert_survives_restart_and_is_retracted_when_rule_no_longer_matches(
    collector,
):
    collector.deliver(
        [flow(NIGHT, bytes_sent=150_000_000, bytes_received=1_000_000)], NOON
    )
    with stopped_before_commit():
        collector.run(alerts.exfiltration_alerts)
    assert rows(collector.run(alerts.exfiltration_alerts), "total_connections") == [
        (1,)
    ]

    collector.deliver([flow(NIGHT)], NOON)
    assert rows(collector.run(alerts.exfiltration_alerts)) == []


def test_connection_is_joined_with_late_arriving_probe(collector):
    inbound = {"src_ip": "203.0.113.1", "dst_ip": "10.0.0.1"}
    connections = [flow(after(NOON, gap), **inbound) for gap in (0, 600, 601)]
    collector.deliver(connections, after(NOON, HOUR))
    assert rows(collector.run(alerts.probe_alerts)) == []
    collector.deliver(
        [flow(flag="SYN", bytes_received=0, **inbound)], after(NOON, 2 * HOUR)
    )
    assert rows(collector.run(alerts.probe_alerts), "gap_seconds") == [(600,)]


def test_target_baseline_survives_failure_between_alert_and_baseline_commits(collector):
    collector.deliver([flow(NIGHT)] * 2, NIGHT)
    collector.deliver([flow(NOON)] * 18, NOON)
    assert rows(collector.run(alerts.rate_spike_alerts)) == []

    evening = after(NOON, 6 * HOUR)
    collector.deliver([flow(evening)] * 31, evening)
    with stopped_before_commit(2):
        collector.run(alerts.rate_spike_alerts)
    collector.inbox.advance_clock(after(evening, 4 * HOUR))
    spikes_df = collector.run(alerts.rate_spike_alerts)
    assert rows(spikes_df, "hour_start", "baseline") == [(NOON, 2.0), (evening, 6.0)]


def test_late_record_merges_sessions_and_clock_advance_closes_them(collector):
    collector.deliver([flow(NIGHT), flow(after(NIGHT, 1800))], after(NIGHT, 1800))
    assert rows(collector.run(activity.host_sessions)) == []

    collector.deliver(
        [flow(after(NIGHT, 900)), flow(after(NIGHT, 2701))], after(NIGHT, 2 * HOUR)
    )
    collector.inbox.advance_clock(NOON)
    sessions_df = collector.run(activity.host_sessions)
    assert rows(sessions_df, "started_at", "records") == [
        (NIGHT, 3),
        (after(NIGHT, 2701), 1),
    ]


def test_newer_records_close_session_when_feed_has_no_clock(collector):
    collector.deliver([flow(NIGHT)], NIGHT)
    collector.deliver([flow(NOON)], NOON)
    sessions_df = collector.run(
        lambda feed, path: activity.host_sessions(Feed(feed.records), path)
    )
    assert rows(sessions_df, "started_at") == [(NIGHT,)]


def test_feed_health_updates_current_hour(collector):
    collector.deliver([flow()], NOON)
    assert rows(collector.run(activity.feed_health), "records", "late") == [(1, 0)]
    collector.deliver([flow(NIGHT)], after(NOON, 60))
    assert rows(collector.run(activity.feed_health), "records", "late") == [(2, 1)]


def test_sensor_silence_stays_open_until_sensor_resumes(collector):
    collector.deliver([flow()], NIGHT, sensor_id=1)
    collector.deliver([flow()], NOON, sensor_id=2)
    assert rows(collector.run(activity.sensor_silences)) == [(1, NIGHT, None)]
    collector.deliver([flow()], after(NOON, 0.5), sensor_id=1)
    assert rows(collector.run(activity.sensor_silences)) == [
        (1, NIGHT, after(NOON, 0.5))
    ]


def test_enriched_store_preserves_long_protocol(collector):
    collector.deliver([flow(), flow(protocol="x" * 2000)], NOON)
    assert rows(collector.run(records.enriched_store), "protocol") == [
        ("TCP",),
        ("x" * 2000,),
    ]


def test_watchlist_join_salts_hot_key_when_broadcast_is_disabled(
    spark, collector, no_broadcasts
):
    for _ in range(3):
        collector.deliver([flow(src_ip="busy", dst_ip="busy")] * 900, NOON)
    watchlist_df = make_df(spark, [(1, "busy", "botnet", 90, NIGHT, None)], "watchlist")
    original_salt_hot_keys = lookup._salt_hot_keys
    salt_counts = []

    def record_salt_counts(*args):
        salted_df, lookup_df = original_salt_hot_keys(*args)
        if "record_id" in salted_df.columns:
            salt_counts.append(salted_df.select("_row_salt").distinct().count())
        return salted_df, lookup_df

    with patch.object(lookup, "_salt_hot_keys", record_salt_counts):
        assert (
            collector.run(
                partial(alerts.watchlist_alerts, indicators=watchlist_df)
            ).count()
            == 5400
        )
    assert salt_counts == [2]


def test_job_failure_stops_other_running_jobs(spark, collector, tmp_path):
    def fail_batch(_batch_df, _batch_id):
        raise OSError("disk full")

    collector.deliver([flow()], NOON)
    feed = collector.inbox.open()
    healthy_job = records.enriched_store(feed, f"{tmp_path}/healthy")
    failing_job = MaintainedTable(
        feed.records, f"{tmp_path}/failing", "append", fail_batch, healthy_job.read
    )
    with pytest.raises(Exception, match="disk full"):
        keep_running(healthy_job, failing_job, every="1 second")
    assert spark.streams.active == []
