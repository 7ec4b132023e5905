"""Structured Streaming file source configuration."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, the file source ignores new files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that recursively discovers all unprocessed files.

    ``batch_bytes`` splits a backlog into micro-batches of roughly that size, oldest files first, to
    reduce reprocessing on failure. Each batch contains at least one file.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, **rate_limit
    )
