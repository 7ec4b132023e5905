"""Run this package's Python functions on executors over size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from flowguard.llm.arrays import lengths_to_bounds
from flowguard.storage.files import resolve_hadoop_path
from flowguard.storage.workspace import new_folder_path

CHUNK_BYTES = 2**20

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it was already submitted as an archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    fs, archive_path = resolve_hadoop_path(
        spark, new_folder_path(spark, "library") + ".zip"
    )
    stream = fs.create(archive_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(archive_path)
    spark.sparkContext.addPyFile(fs.makeQualified(archive_path).toString())
    _shipped_contexts.add(spark.sparkContext)


def chunks(rows: Rows, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Rows]:
    """Yield consecutive slices, each holding at most ``chunk_bytes`` of ``text`` plus one row."""
    byte_offsets = lengths_to_bounds(pc.binary_length(rows["text"]).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(rows)]):
        yield rows.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after distributing this library to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split the rows with ``chunks`` and map each chunk to the columns returned by ``func``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, chunk_bytes):
                yield pa.record_batch(func(chunk))

    return map_batches(df, process_batches, schema)
