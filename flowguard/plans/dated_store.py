"""A date-partitioned flow store that handles late-arriving flows and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, floor, hour, lit, when
from pyspark.sql.types import StructType

from flowguard.functions.numbers import total
from flowguard.functions.times import date_of, hour_start
from flowguard.schema import BOOLEAN, DATE, FLOW_COLUMNS, PARSED_FLOW, build_schema
from flowguard.storage.versioned import NULL_PARTITION, VersionedTable
from flowguard.traffic.summaries import volume

_SCHEMA = build_schema(**PARSED_FLOW, backfilled=BOOLEAN, flow_date=DATE)
_HOUR_KEY = ("flow_date", "hour_start", "src_ip", "protocol")


class DatedFlowStore:
    """Four tables partitioned by date; flows without a timestamp go to the null partition.

    Attributes:
        flows: The full flow records.
        daily: One summary row per date.
        hourly: Hourly rollups of expired flows.
        ports: The same rollups by port, so late-arriving flows can be merged into ``hourly``.

    Every operation touches only the affected partitions and is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        def open_table(
            name: str, schema: StructType, time_col: str | None = None
        ) -> VersionedTable:
            three_hour_bucket = floor(hour(time_col) / 3) if time_col else None
            return VersionedTable(
                spark, f"{path}/{name}", schema, "flow_date", three_hour_bucket
            )

        self.flows = open_table("flows", _SCHEMA, time_col="timestamp")
        empty_flows = self.flows.read(partitions=())
        empty_ports = _aggregate_by_port(empty_flows)
        self.ports = open_table("ports", empty_ports.schema, time_col="hour_start")
        self.hourly = open_table(
            "hourly", _aggregate_by_hour(empty_ports).schema, time_col="hour_start"
        )
        self.daily = open_table(
            "daily", _aggregate_by_date(empty_flows, empty_ports).schema
        )
        if self.hourly.partitions() - self.ports.partitions():
            raise ValueError(
                f"{path} has hourly summaries without their figures by port"
            )

    def add(self, flows: DataFrame, batch_id: str, backfill: bool = False) -> None:
        """Append flows with parsed timestamps to their date partitions, once per ``batch_id``."""
        dated_flows = flows.select(
            *FLOW_COLUMNS,
            lit(backfill).alias("backfilled"),
            date_of("timestamp").alias("flow_date"),
        )
        self.flows.append(dated_flows, change=batch_id)

    def refresh_daily(self) -> None:
        """Recompute the daily summary for dates that have received flows since the last refresh.

        Expired flows are still counted, through their hourly rollups.
        """
        current_parts = {*self.flows.parts(), *self.ports.parts()}
        if stale_dates := {
            part.partition for part in current_parts - self.daily.inputs()
        }:
            unaggregated = self.flows.read_parts(
                set(self.flows.parts(stale_dates)) - self.ports.inputs()
            )
            self.daily.replace(
                _aggregate_by_date(unaggregated, self.ports.read(stale_dates)),
                stale_dates,
                inputs=current_parts,
            )

    def age_out(self, before: date) -> None:
        """Replace flows dated earlier than ``before`` with their hourly rollups.

        The rollups are written first and record their input files, which a rerun skips. The flow
        files are then deleted if this process wrote them. Files from earlier runs are left for the
        store's owner to clean up, and ``flows.retired_folders()`` lists them.
        """
        dates = self.flows.partitions() - {NULL_PARTITION}
        expired_dates = {day for day in dates if day < before.isoformat()}
        if not expired_dates:
            return
        expired_parts = self.flows.parts(expired_dates)
        if pending_parts := set(expired_parts) - self.ports.inputs():
            self.ports.append(
                _aggregate_by_port(self.flows.read_parts(pending_parts)),
                inputs=expired_parts,
            )
        self.hourly.replace(
            _aggregate_by_hour(self.ports.read(expired_dates)), expired_dates
        )
        self.flows.drop(expired_dates)


def _aggregate_by_date(flows: DataFrame, port_rollups: DataFrame) -> DataFrame:
    columns = ["flow_date", "src_ip", "flow_count", "added_flows", "total_bytes_sent"]
    per_flow = flows.select(
        *columns[:2], lit(1), col("backfilled").cast("int"), "bytes_sent"
    )
    flow_count = F.sum("flow_count")
    backfill_count = F.sum("added_flows")
    state = (
        when(backfill_count == 0, "kept")
        .when(backfill_count == flow_count, "new")
        .otherwise("refreshed")
    )
    return (
        port_rollups.select(columns)
        .union(per_flow)
        .groupBy("flow_date")
        .agg(
            flow_count.alias("flow_count"),
            backfill_count.alias("added_flows"),
            count_distinct("src_ip").alias("distinct_sources"),
            total("total_bytes_sent").alias("total_bytes_sent"),
            state.alias("state"),
        )
    )


def _aggregate_by_port(flows: DataFrame) -> DataFrame:
    with_hour = flows.withColumn("hour_start", hour_start("timestamp"))
    backfill_count = count_if("backfilled").alias("added_flows")
    return with_hour.groupBy(*_HOUR_KEY, "dst_port").agg(backfill_count, *volume())


def _aggregate_by_hour(port_rollups: DataFrame) -> DataFrame:
    return port_rollups.groupBy(*_HOUR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("flow_count", "added_flows")),
        count_distinct("dst_port").alias("distinct_ports"),
        *(
            F.sum(name).alias(name)
            for name in ("total_bytes_sent", "total_bytes_received")
        ),
    )
