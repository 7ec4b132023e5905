"""Shared test data builders and assertions. All flows built here are synthetic."""

import io
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowguard.catalog import load_sql_definition
from flowguard.enrichment.features import enrich
from flowguard.operators.lookup import BROADCAST_SETTING
from flowguard.schema import FLOW_COLUMNS, TABLE_SCHEMAS
from flowguard.sources.tables import with_parsed_time
from flowguard.storage import files

NIGHT = datetime(2025, 3, 9, 2)
NOON = datetime(2025, 3, 9, 12)
HEADER = ",".join(FLOW_COLUMNS)
NO_BROADCASTS = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def after(start: datetime, seconds: float) -> datetime:
    return start + timedelta(seconds=seconds)


def flow(at: datetime | str | None = NOON, **changes) -> dict:
    """Build a raw flow record with benign defaults and the given field overrides."""
    return {
        "timestamp": at.isoformat(" ") if isinstance(at, datetime) else at,
        "src_ip": "10.0.0.1",
        "dst_ip": "203.0.113.1",
        "src_port": 40000,
        "dst_port": 443,
        "protocol": "TCP",
        "bytes_sent": 100,
        "bytes_received": 200,
        "duration_ms": 10,
        "packets": 2,
        "flag": "ACK",
        "label": "normal",
    } | changes


def scan(
    ports: int, at: datetime | str | None = NOON, first_port: int = 1, **changes
) -> list[dict]:
    return [flow(at, dst_port=first_port + index, **changes) for index in range(ports)]


def make_flood_flows(
    num_sources: int, at: datetime = NIGHT, first_source: int = 0, **changes
) -> list[dict]:
    fields = {"dst_ip": "10.0.0.80", "bytes_sent": 5000, "bytes_received": 0} | changes
    source_ids = range(first_source, first_source + num_sources)
    return [
        flow(at, src_ip=f"100.64.{n // 200}.{n % 200}", **fields) for n in source_ids
    ]


def to_feed_records(
    flows: Iterable[dict], received_at: datetime, first_id: int = 0, **changes
) -> list[dict]:
    """Convert flows to feed records with sequential IDs starting at ``first_id``."""
    return [
        {"record_id": n, "flow_id": n, "sensor_id": 1, "received_at": received_at}
        | row
        | changes
        for n, row in enumerate(flows, first_id)
    ]


def csv_line(row: dict) -> str:
    fields = ("" if row[name] is None else str(row[name]) for name in FLOW_COLUMNS)
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a table name or a DDL string."""
    spark_schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def parsed(spark: SparkSession, flows: Iterable[dict]) -> DataFrame:
    return with_parsed_time(make_df(spark, flows, "flows"))


def make_enriched_df(spark: SparkSession, flows: Iterable[dict]) -> DataFrame:
    return enrich(parsed(spark, flows))


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using float values only to break ties."""

    def sort_key(row: tuple):
        exact_keys = [
            (0,) if v is None else (1,) if isinstance(v, float) else (2, v) for v in row
        ]
        return exact_keys, [v for v in row if isinstance(v, float)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that ``df`` matches the named SQL definition and return the row count."""
    columns, expected = run_sql(data_dir, load_sql_definition(query_name))
    assert df.columns == columns
    assert_same_rows(rows(df), expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle in its plan."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        name, children = node.nodeName(), node.children()
        if name == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        elif name == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(children.size()):
            yield from iter_shuffle_counts(children.apply(index))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def write_log(path: Path, flows: Iterable[dict], header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *map(csv_line, flows)]) + "\n", encoding="utf-8")


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_commit(commit_number: int = 1) -> Iterator[None]:
    """Fail the job in the block just before its ``commit_number``-th table version is committed."""
    write_text = files.write_text
    commit_counter = itertools.count(1)

    def write_or_fail(
        spark: SparkSession, directory: str, name: str, text: str
    ) -> None:
        if directory.endswith("manifests") and next(commit_counter) == commit_number:
            raise SimulatedJobFailure("stopped for the test")
        write_text(spark, directory, name, text)

    with patch.object(files, "write_text", write_or_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped for the test"
        ):
            yield
