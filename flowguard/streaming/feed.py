"""Live feed sources, watermarking and record timeliness checks."""

import io
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import StructType

from flowguard.functions.times import HOUR, epoch_seconds, add_seconds
from flowguard.schema import FEED_SCHEMA, TIME, build_schema
from flowguard.sources.file_streams import create_file_stream_reader
from flowguard.sources.tables import with_parsed_time
from flowguard.storage import files

# A record is timely if it arrives between zero and this many seconds after its flow's timestamp.
MAX_DELAY = 2 * HOUR

CLOCK_SCHEMA = build_schema(complete_until=TIME)


def to_event_time(time: str) -> Column:
    """Convert a wall-clock time to a timestamp for watermarking, ignoring the session time zone."""
    return timestamp_seconds(epoch_seconds(time))


def is_timely() -> Column:
    """Return whether a record with a parsed timestamp is timely. The result is never null."""
    deadline = add_seconds("timestamp", MAX_DELAY)
    return col("received_at").between(col("timestamp"), deadline).eqNullSafe(True)


@dataclass(frozen=True)
class Feed:
    """Input streams for streaming jobs, from ``FeedInbox`` files or any other source.

    Attributes:
        records: Feed records ordered by ``received_at``.
        clock: Heartbeats signalling that all records received before ``complete_until`` have been
            delivered. They advance the watermark to close hourly and session windows when no
            records arrive, such as at night or at the end of the feed.
    """

    records: DataFrame
    clock: DataFrame | None = None

    def parsed(self) -> DataFrame:
        """Return all records with parsed timestamps."""
        return with_parsed_time(self.records)

    def timely(self) -> DataFrame:
        """Return the timely records with parsed timestamps and an ``event_time`` column."""
        return (
            self.parsed()
            .filter(is_timely())
            .withColumn("event_time", to_event_time("timestamp"))
        )

    def untimely(self) -> DataFrame:
        """Return the records that fail the timeliness check, with their original values."""
        with_raw_df = self.records.withColumn("_logged", struct(*self.records.columns))
        return with_parsed_time(with_raw_df).filter(~is_timely()).select("_logged.*")

    def with_watermark(self, timely_df: DataFrame) -> DataFrame:
        """Add a watermark to rows derived from timely records. Heartbeats also advance it.

        No timely record can fall behind the watermark, so results don't depend on batch boundaries.
        """
        delay = f"{MAX_DELAY + 1} seconds"
        if self.clock is None:
            return timely_df.withWatermark("event_time", delay)
        heartbeats = self.clock.select(
            to_event_time("complete_until").alias("event_time"),
            lit(True).alias("_tick"),
        )
        # A batch with a heartbeat makes every column nullable, and the state schema must not vary.
        nullable_columns = {
            field.name: when(isnotnull("event_time"), col(field.name))
            for field in timely_df.schema
            if not field.nullable
        }
        # Reference the event time so that Spark doesn't push this filter below the watermark.
        is_record = isnull("_tick") | isnull("event_time")
        return (
            timely_df.withColumns(nullable_columns)
            .unionByName(heartbeats, allowMissingColumns=True)
            .withWatermark("event_time", delay)
            .filter(is_record)
            .drop("_tick")
        )


@dataclass(frozen=True)
class FeedInbox:
    """Landing directory where the collector delivers Parquet files, under ``records``.

    Heartbeats use the same directory and file stream, so a heartbeat is never processed ahead of
    the records it covers, regardless of how a backlog is split into batches.
    """

    spark: SparkSession
    folder: str

    def open(self, batch_bytes: int | None = None) -> Feed:
        """Return a feed that streams existing and future deliveries.

        Args:
            batch_bytes: Read a backlog in batches of about this size instead of all at once. Files
                are read in modification time order, which must match their records' arrival order.
        """
        records_dir = f"{self.folder}/records"
        files.make_folder(self.spark, records_dir)
        schema = StructType([*FEED_SCHEMA, *CLOCK_SCHEMA])
        df = (
            create_file_stream_reader(self.spark, batch_bytes)
            .schema(schema)
            .parquet(records_dir)
        )
        is_heartbeat = isnotnull("complete_until")
        return Feed(
            df.filter(~is_heartbeat).select(FEED_SCHEMA.names),
            df.filter(is_heartbeat).select(CLOCK_SCHEMA.names),
        )

    def deliver(self, staging_dir: str, name: str) -> None:
        """Publish a fully written directory of Parquet files to the inbox."""
        files.publish(self.spark, staging_dir, f"{self.folder}/records/{name}")

    def advance_clock(self, complete_until: datetime) -> None:
        """Write a heartbeat marking all records received before ``complete_until`` as delivered."""
        buffer = io.BytesIO()
        pq.write_table(pa.table({"complete_until": [complete_until]}), buffer)
        folder = f"{self.folder}/records/until-{complete_until:%Y%m%dT%H%M%S}"
        files.write_bytes(self.spark, folder, "notice.parquet", buffer.getvalue())
