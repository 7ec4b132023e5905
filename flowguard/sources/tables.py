"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.functions.times import parse_time
from flowguard.operators.projection import with_column_once
from flowguard.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema, without transformations."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def with_parsed_time(df: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string column. Invalid values become null; no rows are dropped."""
    return with_column_once(df, "timestamp", parse_time("timestamp"))


def read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow archive with parsed timestamps, the input to most analyses."""
    return with_parsed_time(read_table(spark, data_dir, "flows"))
