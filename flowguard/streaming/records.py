"""Streaming jobs that enrich, deduplicate or quarantine feed records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from flowguard.enrichment.features import enrich
from flowguard.functions.times import HOUR, epoch_seconds, add_seconds, time_bucket
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import cumulative_window
from flowguard.schema import FLOW_COLUMNS
from flowguard.storage.merge import append_and_compact
from flowguard.storage.versioned import VersionedTable
from flowguard.storage.workspace import materialize
from flowguard.streaming.feed import Feed
from flowguard.streaming.job import AppendedTable, MaintainedTable, Output


def enriched_store(feed: Feed, folder: str) -> Output:
    """Enrich all records, including late ones, and append to a table partitioned by protocol."""
    flows = enrich(feed.parsed().select("record_id", *FLOW_COLUMNS))
    return AppendedTable(flows, folder, by_protocol=True)


def distinct_reports(feed: Feed, folder: str) -> Output:
    """Deduplicate flow reports, keeping the first occurrence. Revised reports count as distinct.

    Duplicates can arrive arbitrarily late, so every report stays in state, which is unbounded.
    Unlike streaming deduplication, an aggregation combines duplicates before the shuffle, which
    avoids skew when a sensor keeps re-sending the same record.
    """
    reports = feed.records.select("flow_id", *FLOW_COLUMNS)
    output_table = VersionedTable(
        reports.sparkSession, f"{folder}/table", reports.schema
    )
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    new_reports = (
        reports.withColumn("seen", current_timestamp())
        .groupBy(reports.columns)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
        .filter("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even if the batch is already stored: Spark only commits state if it is run.
        append_and_compact(output_table, materialize(batch_df), change=batch_id)

    return MaintainedTable(
        new_reports, folder, "update", process_batch, output_table.read
    )


def fresh_reports(feed: Feed, folder: str, ttl_seconds: int = 2 * HOUR) -> Output:
    """Emit each report immediately, unless it was last delivered within ``ttl_seconds``.

    Every delivery resets the TTL, which Spark's built-in deduplication doesn't do. Recent delivery
    times are therefore kept in a state table, and expired rows are evicted during compaction.
    """
    dedup_keys = ["flow_id", *FLOW_COLUMNS]
    spark = feed.records.sparkSession
    deliveries = feed.records.select("flow_id", "received_at", *FLOW_COLUMNS)
    output_table = VersionedTable(spark, f"{folder}/table", deliveries.schema)
    state_table = VersionedTable(spark, f"{folder}/recent", deliveries.schema)

    def drop_expired(state_df: DataFrame) -> DataFrame:
        max_received_at = state_df.agg(F.max("received_at")).scalar()
        return state_df.filter(
            add_seconds("received_at", ttl_seconds) >= max_received_at
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Within one TTL-sized bucket, every delivery of a report after the first is a duplicate.
        bucket = time_bucket(epoch_seconds("received_at"), ttl_seconds).alias("slot")
        bounds = F.min("received_at").alias("first"), F.max("received_at").alias(
            "received_at"
        )
        buckets = Lookup(batch_df.groupBy(*dedup_keys, bucket).agg(*bounds))
        prior_deliveries = buckets.join(state_table.read(), ["flow_id"], "semi")
        window = cumulative_window(dedup_keys, "first").rowsBetween(
            Window.unboundedPreceding, -1
        )
        deduped_df = (
            buckets.table.unionByName(prior_deliveries, allowMissingColumns=True)
            .withColumn(
                "expired", add_seconds(F.max("received_at").over(window), ttl_seconds)
            )
            .filter("first IS NOT NULL AND (expired IS NULL OR first > expired)")
        )
        # Write output before state, so a retry either finds it committed or computes the same rows.
        append_and_compact(
            output_table,
            deduped_df.withColumn("received_at", col("first")),
            change=batch_id,
        )
        append_and_compact(state_table, buckets.table, drop_expired, batch_id)

    return MaintainedTable(
        deliveries, folder, "append", process_batch, output_table.read
    )


def untimely_records(feed: Feed, folder: str) -> Output:
    """Quarantine records excluded from hourly alerts: too late, too early or with no timestamp."""
    return AppendedTable(feed.untimely(), folder)
