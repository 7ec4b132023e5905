"""Readers for CSV flow logs: a header, then twelve fields per line, mapped to columns by position.

Spark's CSV parser fails the entire read if one line has too many fields, e.g. in a log with missing
line breaks. The CSV source is therefore only used to skip headers and blank lines. Column
expressions extract the first twelve fields of each line and ignore the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

from flowguard.functions.columns import any_of
from flowguard.operators.projection import with_column_once
from flowguard.schema import FLOW_COLUMNS, FLOW_SCHEMA, TEXT, build_schema
from flowguard.sources.file_streams import create_file_stream_reader
from flowguard.sources.tables import with_parsed_time

# Read each line as one column named after the expected header. The separator never occurs in a line.
_LINE_COLUMN = ",".join(FLOW_COLUMNS)
_LINE_SCHEMA = build_schema(**{_LINE_COLUMN: TEXT})
_FILE_OPTIONS = {
    "sep": "\r",
    "quote": "",
    "header": "true",
    "recursiveFileLookup": "true",
}
# Matches a comma followed by either a fully quoted field or everything up to the next comma.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def read_flow_csv(
    spark: SparkSession,
    path: str,
    *,
    corrupt_column: str | None = None,
    strict_header: bool = False,
) -> DataFrame:
    """Read a log file, or all files under a folder, as typed flow records.

    Blank lines and each file's header are skipped; every other line produces a row. Empty, missing
    or unparsable fields become null and extra fields are ignored, so no records are dropped.

    Args:
        corrupt_column: Name of an extra column holding the raw text of lines that have the wrong
            field count or an unparsable number.
        strict_header: Fail if a file's header doesn't match the unquoted column names in order.
    """
    reader = spark.read.options(**_FILE_OPTIONS, enforceSchema=not strict_header)
    lines = with_fields(reader.schema(_LINE_SCHEMA).csv(path).toDF("raw_line"))
    columns = _typed_fields()
    if corrupt_column:
        cast_failures = (
            isnotnull(field(name)) & isnull(typed_field(name)) for name in FLOW_COLUMNS
        )
        corrupt_record = when(
            ~col("full_width") | any_of(cast_failures), col("raw_line")
        )
        columns.append(corrupt_record.alias(corrupt_column))
    return with_parsed_time(lines.select(columns))


def stream_flow_csv(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream new log files, parsing them like ``read_flow_csv`` and adding ``file_path``.

    ``batch_bytes`` sets an approximate micro-batch size limit to reduce reprocessing on failure.
    """
    reader = create_file_stream_reader(spark, batch_bytes).options(**_FILE_OPTIONS)
    lines = reader.schema(_LINE_SCHEMA).csv(folder).select("*", "_metadata.file_path")
    lines = with_fields(lines.toDF("raw_line", "file_path"))
    return with_parsed_time(lines.select(*_typed_fields(), "file_path"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``raw_line`` into ``fields`` and add ``full_width``, true for exactly twelve fields."""
    line = col("raw_line")
    split_limit = len(FLOW_COLUMNS) + 1
    newline_delimited = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    fields = when(line.contains('"'), split(unquoted, "\n", split_limit))
    split_df = with_column_once(
        lines, "fields", fields.otherwise(split(line, ",", split_limit))
    )
    return split_df.withColumn("full_width", size("fields") == len(FLOW_COLUMNS))


def field(column: str) -> Column:
    """Extract a flow column from ``with_fields`` output as a string; null if empty or missing."""
    return expr(_text_sql(column))


def typed_field(column: str) -> Column:
    """Cast a ``field`` to its schema type. Unlike a plain cast, padded numbers become null."""
    field_sql = _text_sql(column)
    data_type = FLOW_SCHEMA[column].dataType
    cast_sql = f"if(trim({field_sql}) = {field_sql}, try_cast({field_sql} AS {data_type.simpleString()}), NULL)"
    return expr(field_sql if data_type == TEXT else cast_sql)


def _text_sql(column: str) -> str:
    field_sql = f"get(fields, {FLOW_COLUMNS.index(column)})"
    return f"if({field_sql} = '', NULL, {field_sql})"


def _typed_fields() -> list[Column]:
    return [typed_field(name).alias(name) for name in FLOW_COLUMNS]
