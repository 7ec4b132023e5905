"""Schema validation of raw CSV lines, before malformed values are silently converted to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count_if,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from flowguard.functions.columns import any_of, alias_columns, all_not_null
from flowguard.functions.times import parse_time
from flowguard.operators.projection import with_column_once
from flowguard.schema import FLOW_COLUMNS, FLOW_SCHEMA
from flowguard.sources.csv_logs import field, typed_field, with_fields
from flowguard.sources.log_lines import with_line_roles
from flowguard.storage.workspace import materialize, temporary_steps
from flowguard.storage.writers import write_parquet

REQUIRED_COLUMNS = ("timestamp", "src_ip", "dst_ip")

_NUMERIC_COLUMNS = [
    item.name for item in FLOW_SCHEMA if isinstance(item.dataType, IntegralType)
]


def _value(column: str) -> Column:
    return parse_time(field(column)) if column == "timestamp" else typed_field(column)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its typed ``flow`` and first failure ``reason``, null if valid."""

    def is_malformed(column: str) -> Column:
        return field(column).isNotNull() & isnull(f"flow.{column}")

    data_lines = with_fields(with_line_roles(lines).filter(col("role") == "data"))
    flow = struct(*alias_columns({column: _value(column) for column in FLOW_COLUMNS}))
    reason = (
        when(~col("full_width"), "field_count")
        .when(is_malformed("timestamp"), "bad_timestamp")
        .when(any_of(map(is_malformed, _NUMERIC_COLUMNS)), "bad_number")
        .when(~all_not_null(*map(field, REQUIRED_COLUMNS)), "missing_value")
    )
    return with_column_once(data_lines, "flow", flow).select(
        "file_id", "line_no", reason.alias("reason"), "raw_line", "flow"
    )


@temporary_steps()
def split_off_bad_lines(
    lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as flows to ``clean`` and invalid lines to ``quarantine``; return both.

    Validation runs once, so each line goes to exactly one output. A rerun overwrites both.
    """
    is_valid = col("reason").isNull()
    validated = materialize(
        validate_lines(lines).withColumn("raw_line", when(~is_valid, col("raw_line")))
    )
    return (
        write_parquet(
            validated.filter(is_valid).select("flow.*"), f"{output_dir}/clean"
        ),
        write_parquet(
            validated.filter(~is_valid).drop("flow").hint("rebalance"),
            f"{output_dir}/quarantine",
        ),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's header validity, data line count, field count errors and time range.

    Columns are mapped by position, so a file with a reordered header loads without any error.
    """
    is_data = col("role") == "data"
    header = array_join(array(*map(field, FLOW_COLUMNS)), ",", null_replacement="")
    is_valid_header = (
        (col("role") == "header")
        & col("full_width")
        & header.rlike(rf"(?i)^{','.join(FLOW_COLUMNS)}\z")
    )
    return (
        with_fields(with_line_roles(lines))
        .withColumn("time", when(is_data, _value("timestamp")))
        .groupBy("file_id")
        .agg(
            bool_or(is_valid_header).alias("header_ok"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & ~col("full_width")).alias("wrong_width_lines"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
