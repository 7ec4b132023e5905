"""Incremental file ingestion and queries for the enriched flow store, partitioned by protocol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    regexp_extract,
)

from flowguard.enrichment.features import enrich
from flowguard.functions.numbers import total
from flowguard.sources.csv_logs import stream_flow_csv
from flowguard.storage.writers import read_flow_store, with_partition_protocol

# Extracts the file ID from an input file's path.
FILE_ID_PATTERN = r".*/file_id=(-?\d+)/"


def load_new_files(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    file_id_pattern: str = FILE_ID_PATTERN,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Append the CSV files under ``input_dir`` that aren't loaded yet, and return the store.

    Flows are written to ``flows`` with their ``file_path`` and the ``file_id`` parsed from it, if
    any. ``checkpoint`` records a run's input files up front, and its rows become visible only once
    all are written. Each file is therefore loaded exactly once, even if a run is interrupted or
    repeated. ``batch_bytes`` commits a backlog in micro-batches of that size.
    """
    file_id = regexp_extract("file_path", file_id_pattern, 1).try_cast("bigint")
    flows = enrich(stream_flow_csv(spark, input_dir, batch_bytes)).withColumn(
        "file_id", file_id
    )
    (
        with_partition_protocol(flows)
        .writeStream.trigger(availableNow=True)
        .option("checkpointLocation", f"{store_dir}/checkpoint")
        .start(f"{store_dir}/flows", format="parquet", partitionBy="protocol")
        .awaitTermination()
    )
    return read_flow_store(spark, f"{store_dir}/flows", flows.schema)


def summarize_loaded_files(flows: DataFrame) -> DataFrame:
    """Summarize the flows loaded from each file, for reconciliation with the sender."""
    return flows.groupBy("file_id").agg(
        count("*").alias("flow_count"),
        count_if(isnull("timestamp")).alias("untimed_flows"),
        total("bytes_sent").alias("total_bytes_sent"),
        F.max("timestamp").alias("last_time"),
    )


def build_protocol_report(flows: DataFrame, protocol: str) -> DataFrame:
    """Aggregate one protocol's traffic by port category, off-hours flag and internal-source flag.

    Partition pruning limits the scan to that protocol's files.
    """
    return (
        flows.filter(col("protocol") == protocol)
        .groupBy("port_category", "is_off_hours", "is_internal_src")
        .agg(
            count("*").alias("flow_count"),
            count_distinct("src_ip").alias("distinct_sources"),
            F.sum("bytes_sent").alias("total_bytes_sent"),
            avg("bytes_per_packet").alias("avg_bytes_per_packet"),
        )
    )
