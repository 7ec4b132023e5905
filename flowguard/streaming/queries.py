"""Queries that replay a data directory's feed through a streaming job and return its result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowguard.detection.rules import FLOOD, PORT_SCAN
from flowguard.sources.tables import read_table
from flowguard.storage.workspace import new_folder_path
from flowguard.streaming import activity, alerts, records
from flowguard.streaming.feed import Feed, FeedInbox
from flowguard.streaming.job import Output
from flowguard.streaming.replay import replay


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Feed, str], Output],
    set_untimely_aside: bool = False,
) -> DataFrame:
    folder = new_folder_path(spark, "replay")
    inbox = FeedInbox(spark, f"{folder}/inbox")
    feed = inbox.open()
    output = job(feed, f"{folder}/result")
    side_outputs = (
        [records.untimely_records(feed, f"{folder}/untimely")]
        if set_untimely_aside
        else []
    )
    replay(read_table(spark, data_dir, "flow_feed"), inbox, output, *side_outputs)
    return output.read()


def stream_enrich_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append enriched records to the flow store and return its contents."""
    return _run_replay(spark, data_dir, records.enriched_store)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's flow reports with exact duplicates removed."""
    return _run_replay(spark, data_dir, records.distinct_reports)


def stream_drop_resends_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flow reports re-sent within two hours, using bounded state."""
    return _run_replay(spark, data_dir, records.fresh_reports)


def stream_port_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port-scan alerts per clock hour."""
    job = partial(alerts.hourly_alerts, rule=PORT_SCAN)
    return _run_replay(spark, data_dir, job, set_untimely_aside=True)


def stream_ddos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flood alerts per nighttime clock hour."""
    job = partial(alerts.hourly_alerts, rule=FLOOD)
    return _run_replay(spark, data_dir, job, set_untimely_aside=True)


def stream_exfiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host pairs whose final cumulative nighttime totals indicate exfiltration."""
    return _run_replay(spark, data_dir, alerts.exfiltration_alerts)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each record endpoint whose address was on the watchlist at the time."""
    job = partial(
        alerts.watchlist_alerts, indicators=read_table(spark, data_dir, "watchlist")
    )
    return _run_replay(spark, data_dir, job)


def stream_probe_then_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external sources that connect to a port within ten minutes of probing it."""
    return _run_replay(spark, data_dir, alerts.probe_alerts)


def stream_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a destination's traffic exceeds five times its recent baseline."""
    return _run_replay(spark, data_dir, alerts.rate_spike_alerts)


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's sessions, split by inactivity gaps of more than 15 minutes."""
    return _run_replay(spark, data_dir, activity.host_sessions)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed volume, data quality and latency metrics per sensor and hour."""
    return _run_replay(spark, data_dir, activity.feed_health)


def stream_sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 30 minutes without a record from a sensor."""
    return _run_replay(spark, data_dir, activity.sensor_silences)
