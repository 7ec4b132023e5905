"""Writers for output tables. Each overwrites any output from a previous or interrupted run."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, octet_length, when
from pyspark.sql.types import StructField, StructType

from flowguard.functions.times import HOUR, epoch_seconds, time_bucket
from flowguard.schema import PROTOCOLS, TEXT
from flowguard.storage import files

# Folder names are limited to 255 bytes, and escaping can triple a protocol's length. Longer
# protocols share an overflow partition, with the full value stored in a separate column.
_MAX_PARTITION_PROTOCOL_LENGTH = 80
_LONG_PROTOCOL = "long_protocol"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path``, including stale partitions, and read it back.

    Reading with the original schema keeps partition values such as ``"6"`` as strings.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path, partitionBy=partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def repartition_by_protocol(flows: DataFrame) -> DataFrame:
    """Rebalance and sort flows so a write partitioned by protocol yields few, time-ordered files.

    Common protocols are distributed across tasks by hour, while each rare protocol is colocated.
    Spark splits any partitions that are still too large.
    """
    hour = when(
        col("protocol").isin(*PROTOCOLS), time_bucket(epoch_seconds("timestamp"), HOUR)
    )
    # Empty and null protocols share a partition folder, so they must sort as the same value.
    protocol = nullif("protocol", lit(""))
    return (
        flows.withColumns({"protocol": protocol, "_hour": hour})
        .hint("rebalance", "protocol", "_hour")
        .drop("_hour")
        .sortWithinPartitions("protocol", "timestamp")
    )


def write_flow_store(
    flows: DataFrame,
    path: str,
    derived_by: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write flows as Parquet partitioned by protocol and return the stored table.

    ``derived_by`` is the projection that produced the feature columns, such as ``enrich``. It is
    reapplied after repartitioning, so Spark computes those columns only after the shuffle and sort.
    It must not read ``protocol``, which by then holds the partition value.
    """
    repartitioned_df = repartition_by_protocol(with_partition_protocol(flows))
    write_parquet(
        derived_by(repartitioned_df) if derived_by else repartitioned_df,
        path,
        ["protocol"],
    )
    return read_flow_store(flows.sparkSession, path, flows.schema)


def with_partition_protocol(flows: DataFrame) -> DataFrame:
    """Map overlong protocols to the overflow partition. ``read_flow_store`` reverses this."""
    protocol = col("protocol")
    is_overflow = (octet_length(protocol) > _MAX_PARTITION_PROTOCOL_LENGTH) | (
        protocol == _LONG_PROTOCOL
    )
    partition_value = when(is_overflow, _LONG_PROTOCOL).otherwise(protocol)
    return flows.withColumns(
        {"protocol": partition_value, _LONG_PROTOCOL: when(is_overflow, protocol)}
    )


def read_flow_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a flow table partitioned by protocol, restoring overlong protocol values."""
    storage_schema = StructType([*schema, StructField(_LONG_PROTOCOL, TEXT)])
    stored_df = spark.read.schema(storage_schema).parquet(path)
    if not files.exists(spark, f"{path}/protocol={_LONG_PROTOCOL}"):
        return stored_df.select(schema.names)
    # Use a union to preserve partition pruning for filters on protocol.
    is_overflow = col("protocol").eqNullSafe(_LONG_PROTOCOL)
    restored_df = stored_df.filter(is_overflow).withColumn(
        "protocol", col(_LONG_PROTOCOL)
    )
    return stored_df.filter(~is_overflow).union(restored_df).select(schema.names)


def write_small_csv(report: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``folder`` with a single CSV file ``name``, with a header, and read it back."""
    spark = report.sparkSession
    report.coalesce(1).write.mode("overwrite").csv(folder, header=True)
    (part_file,) = files.list_names(spark, folder)
    files.publish(spark, f"{folder}/{part_file}", f"{folder}/{name}")
    return spark.read.csv(f"{folder}/{name}", schema=report.schema, header=True)
