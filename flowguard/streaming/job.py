"""Shared sinks, triggers and checkpointing for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowguard.session import session_settings
from flowguard.storage import files
from flowguard.storage.workspace import temporary_steps
from flowguard.storage.writers import read_flow_store, with_partition_protocol

Settings = Mapping[str, str] | None

STATE_SETTINGS = {
    # Keep state on disk with changelog checkpointing, so it can exceed the executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume source's records into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class Output(ABC):
    """A streaming job output, stored in ``folder`` together with its checkpoint."""

    stream: DataFrame
    folder: str

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed batch."""

    def start(
        self, every: str | None = None, settings: Settings = None
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, with exactly-once semantics.

        Args:
            every: Processing-time trigger interval, such as ``"1 minute"``. By default the query
                processes all available data and then stops.
            settings: Spark settings that apply only to this query.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_settings(
            self.stream.sparkSession, {**STATE_SETTINGS, **(settings or {})}
        ):
            return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class AppendedTable(Output):
    """An append-only, exactly-once Parquet sink for rows that are final when emitted."""

    stream: DataFrame
    folder: str
    by_protocol: bool = False

    def writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream
        if self.by_protocol:
            writer = with_partition_protocol(self.stream).writeStream.partitionBy(
                "protocol"
            )
        return writer.format("parquet").option("path", f"{self.folder}/table")

    def read(self) -> DataFrame:
        spark = self.stream.sparkSession
        schema = self.stream.schema
        if not files.list_names(spark, f"{self.folder}/table"):
            return spark.createDataFrame([], schema)
        if self.by_protocol:
            return read_flow_store(spark, f"{self.folder}/table", schema)
        return (
            spark.read.schema(schema)
            .parquet(f"{self.folder}/table")
            .select(schema.names)
        )


@dataclass(frozen=True)
class MaintainedTable(Output):
    """A table updated incrementally through ``foreachBatch``.

    Spark retries interrupted batches, so ``apply`` must be idempotent.
    """

    stream: DataFrame
    folder: str
    output_mode: str
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def writer(self) -> DataStreamWriter:
        apply_with_cleanup = temporary_steps()(self.apply)
        return self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            apply_with_cleanup
        )

    def read(self) -> DataFrame:
        return self.result()


@contextmanager
def _run_queries(
    outputs: Sequence[Output], every: str | None = None, settings: Settings = None
) -> Iterator[list[StreamingQuery]]:
    queries: list[StreamingQuery] = []
    try:
        for output in outputs:
            queries.append(output.start(every, settings))
        yield queries
    finally:
        for query in queries:
            query.stop()


def catch_up(*outputs: Output, settings: Settings = None) -> None:
    """Run the output queries concurrently until they have processed all available data."""
    with _run_queries(outputs, settings=settings) as queries:
        for query in queries:
            query.awaitTermination()


def keep_running(*outputs: Output, every: str) -> None:
    """Run the output queries concurrently on a trigger interval until one fails or is stopped."""
    with _run_queries(outputs, every) as queries:
        for query in cycle(queries):
            if query.awaitTermination(timeout=1):
                return
