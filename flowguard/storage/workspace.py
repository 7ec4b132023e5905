"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from flowguard.storage.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Stored = TypeVar("Stored")

_BUCKET_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowguard-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    app_id = spark.conf.get("spark.app.id")
    return f"{get_shared_folder(spark)}/flowguard/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write ``rows`` to an intermediate table in the shared folder and read it back.

    This truncates the lineage: downstream stages, including retries after executor loss, read the
    written table. Unlike caching, it uses no memory, and column pruning still applies. The table is
    deleted on application exit, or earlier by ``release`` or ``temporary_steps``.

    With ``bucket_by``, grouping by that column avoids a shuffle. Each task writes one file per
    bucket it has rows for, so choose a column with few distinct values per task.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, "step")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    # Ensure that cleanup can never delete pre-existing data.
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    writer = rows.write.format("parquet").option("compression", "zstd")
    if bucket_by is None:
        writer.save(folder)
        table = spark.read.schema(rows.schema).parquet(folder)
    else:
        table_name = f"step_{uuid.uuid4().hex}"
        num_buckets = min(int(spark.conf.get(setting)) for setting in _BUCKET_SETTINGS)
        path = fs.makeQualified(hadoop_path).toString()
        writer.bucketBy(num_buckets, bucket_by).saveAsTable(table_name, path=path)
        table = spark.table(table_name)
        # The DataFrame already has the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")

    def delete_files() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    fs.deleteOnExit(hadoop_path)
    _cleanup_callbacks[table] = delete_files
    if (cleanup_stack := _cleanup.get()) is not None:
        cleanup_stack.callback(delete_files)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only after dependent results are written."""
    for table in tables:
        _cleanup_callbacks.pop(table)()


def materialize_result(
    build_fn: Callable[[], DataFrame],
    write_fn: Callable[[DataFrame], Stored] = materialize,
) -> Stored:
    """Write the result of ``build_fn``, then delete the intermediate tables it materialized."""
    with temporary_steps() as cleanup_stack:
        result = build_fn()
        deferred_cleanup = cleanup_stack.pop_all()
    with deferred_cleanup:
        return write_fn(result)


@contextmanager
def temporary_steps() -> Iterator[ExitStack]:
    """Delete all tables materialized within this context when it exits.

    Use in jobs that write their own results, so that intermediate tables don't accumulate in a
    long-running application.
    """
    with ExitStack() as cleanup_stack:
        token = _cleanup.set(cleanup_stack)
        try:
            yield cleanup_stack
        finally:
            _cleanup.reset(token)
