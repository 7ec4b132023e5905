"""Live feed monitoring: host sessions, feed health metrics and sensor silences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lead,
    unix_seconds,
    window,
)

from flowguard.functions.columns import all_not_null
from flowguard.functions.numbers import total
from flowguard.functions.times import (
    MINUTE,
    date_of,
    epoch_seconds,
    from_epoch_seconds,
    add_seconds,
    seconds_between,
    time_bucket,
)
from flowguard.operators.ordered import cumulative_window
from flowguard.schema import BIGINT, TIME, build_schema
from flowguard.storage.merge import get_latest_per_key, upsert
from flowguard.storage.versioned import VersionedTable
from flowguard.storage.workspace import materialize
from flowguard.streaming.feed import MAX_DELAY, Feed, to_event_time
from flowguard.streaming.job import AppendedTable, MaintainedTable, Output

_ACTIVITY_SCHEMA = build_schema(sensor_id=BIGINT, first=TIME, last=TIME)
_SILENCE_SCHEMA = build_schema(sensor_id=BIGINT, silent_from=TIME, resumed_at=TIME)


def host_sessions(feed: Feed, folder: str, max_gap: int = 15 * MINUTE) -> Output:
    """Sessionize on-time records by source IP, splitting on gaps longer than ``max_gap`` seconds.

    A session is emitted once no further record can extend it or merge it with another session.
    """
    flows = feed.timely().filter(all_not_null("src_ip"))
    # Timestamps have second precision, so adding 500 ms keeps a gap of exactly max_gap in-session.
    session_window = F.session_window(
        "event_time", f"{max_gap * 1000 + 500} milliseconds"
    )
    sessions = (
        feed.with_watermark(
            flows.select("src_ip", "event_time", "timestamp", "bytes_sent")
        )
        .groupBy("src_ip", session_window)
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("records"),
            total("bytes_sent").alias("total_bytes_sent"),
        )
    )
    return AppendedTable(sessions.drop("session_window"), folder)


def feed_health(feed: Feed, folder: str) -> Output:
    """Compute record counts, data quality and latency metrics per sensor and arrival hour.

    The current hour is included and updated every batch; only its date partition is rewritten.
    """
    timestamp = col("timestamp")
    received_at = col("received_at")
    delay = floor(seconds_between(timestamp, received_at)).cast("bigint")
    hourly_metrics = (
        feed.parsed()
        .withColumn("arrival", to_event_time("received_at"))
        .withWatermark("arrival", f"{MAX_DELAY} seconds")
        .groupBy("sensor_id", window("arrival", "1 hour"))
        .agg(
            from_epoch_seconds(unix_seconds("window.start")).alias("hour_start"),
            count("*").alias("records"),
            count_if(timestamp.isNull()).alias("untimed"),
            count_if(received_at < timestamp).alias("early"),
            count_if(received_at > add_seconds(timestamp, MAX_DELAY)).alias("late"),
            count_if(~all_not_null("src_ip", "dst_ip")).alias("missing_address"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .drop("window")
        .withColumn("received_on", date_of("hour_start"))
    )
    table = VersionedTable(
        hourly_metrics.sparkSession,
        f"{folder}/table",
        hourly_metrics.schema,
        "received_on",
    )

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["sensor_id", "hour_start"], version=["records"])

    return MaintainedTable(
        hourly_metrics,
        folder,
        "update",
        apply=lambda updates, _: upsert(
            table, materialize(updates), get_latest_metrics
        ),
        result=lambda: table.read().drop("received_on"),
    )


def sensor_silences(feed: Feed, folder: str, max_gap: int = 30 * MINUTE) -> Output:
    """Detect periods of more than ``max_gap`` seconds with no records from a sensor.

    A silence is reported as soon as other sensors' records show that the gap has been exceeded,
    with a null ``resumed_at`` until it ends. State is stored in a table of activity periods per
    sensor. Merging batches into it is idempotent and order-independent.
    """
    spark = feed.records.sparkSession
    activity = VersionedTable(spark, f"{folder}/activity", _ACTIVITY_SCHEMA)
    silences = VersionedTable(spark, f"{folder}/table", _SILENCE_SCHEMA)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        activity.replace(_extend_activity(activity.read(), batch_df, max_gap))
        silences.replace(_find_silences(activity.read(), max_gap))

    arrivals = feed.records.select("sensor_id", "received_at")
    return MaintainedTable(arrivals, folder, "append", process_batch, silences.read)


def _extend_activity(
    activity: DataFrame, records: DataFrame, max_gap: int
) -> DataFrame:
    """Merge new records into each sensor's activity periods.

    A time bucket of ``max_gap`` seconds can't contain a silence, so only its first and last
    arrival times are needed.
    """
    bucket_ranges = (
        records.groupBy("sensor_id", time_bucket(epoch_seconds("received_at"), max_gap))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        .select(activity.columns)
    )
    sensor_window = cumulative_window(["sensor_id"], "first", "last")
    previous_end = F.max("last").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        activity.union(bucket_ranges)
        .withColumn("resumes", col("first") > add_seconds(previous_end, max_gap))
        .withColumn("period", count_if("resumes").over(sensor_window))
        .groupBy("sensor_id", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _find_silences(activity: DataFrame, max_gap: int) -> DataFrame:
    resumed_at = lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
    latest_arrival = activity.agg(F.max("last")).scalar()
    return activity.select(
        "sensor_id", col("last").alias("silent_from"), resumed_at.alias("resumed_at")
    ).filter(latest_arrival > add_seconds("silent_from", max_gap))
