"""The current state of every flow, maintained from a feed with duplicate and updated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowguard.schema import BIGINT, PARSED_FLOW, TIME, build_schema
from flowguard.sources.tables import with_parsed_time
from flowguard.storage.merge import append_and_compact, get_latest_per_key
from flowguard.storage.versioned import VersionedTable

_SCHEMA = build_schema(
    flow_id=BIGINT,
    record_id=BIGINT,
    sensor_id=BIGINT,
    received_at=TIME,
    first_received_at=TIME,
    **PARSED_FLOW,
)


class FlowStateTable:
    """A table of the most recently received record for each ``flow_id``.

    Each batch is appended as its own part and parts are compacted as they grow, so write volume
    scales with batch size regardless of how flow IDs are distributed. ``read`` deduplicates across
    the few remaining parts (merge-on-read).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def merge(self, records: DataFrame) -> None:
        """Atomically upsert a batch of flow records.

        Keeps the record with the latest ``received_at``, breaking ties by highest ``record_id``.
        Merges are therefore idempotent and batches may arrive in any order.
        """
        updates = with_parsed_time(records).withColumn(
            "first_received_at", col("received_at")
        )
        append_and_compact(
            self._table, _get_latest_records(updates), _get_latest_records
        )

    def read(self) -> DataFrame:
        """Return each flow's latest record and the time the flow was first received."""
        return _get_latest_records(self._table.read())


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_per_key(
        records,
        keys=["flow_id"],
        version=["received_at", "record_id"],
        first_received_at=F.min("first_received_at"),
    )
