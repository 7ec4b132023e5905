"""Convert raw CSV files to and from line archive rows: ``file_id``, ``line_no``, ``raw_line``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import cumulative_window
from flowguard.storage.workspace import materialize

LINES_PER_PART = 100_000


def _has_content() -> Column:
    return trim("raw_line") != ""


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a log file or folder, using each file's path as its ``file_id``.

    Large files are read as parallel blocks. Lines are numbered within each block, then offset by
    the line counts of the preceding blocks, so ``line_no`` is sequential from 1 within each file.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("lines").over(cumulative_window(["file_id"], "block"))
    block_offsets = Lookup(
        lines.groupBy("file_id", "block")
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select("file_id", "block", (cumulative_lines - col("last")).alias("shift"))
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return block_offsets.join(lines, ["file_id", "block"]).select(
        "file_id", line_no, "raw_line"
    )


def with_line_roles(lines: DataFrame) -> DataFrame:
    """Add a ``role`` column: ``blank``, ``header`` (a file's first non-blank line) or ``data``."""
    headers = Lookup(
        lines.filter(_has_content())
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"), lit("header").alias("role"))
    )
    default_role = when(_has_content(), "data").otherwise("blank")
    joined_df = headers.join(lines, ["file_id", "line_no"], "left")
    return joined_df.withColumn("role", coalesce("role", default_role))


def restore_csv_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write archived lines back to CSV files for reingestion and return ``folder``.

    Output is partitioned as ``file_id=<id>/part=<n>``. Large files are split into parts that each
    repeat the header, so no single task has to write an entire file.
    """
    partitioned_lines = lines.withColumn("part", floor(col("line_no") / lines_per_part))
    first_lines = (
        partitioned_lines.filter(_has_content())
        .groupBy("file_id", "part")
        .agg(F.min(struct("line_no", "raw_line")).alias("first"))
    )
    repeated_headers = (
        first_lines.withColumn(
            "header", F.min("first").over(Window.partitionBy("file_id"))
        )
        .filter(col("first.line_no") != col("header.line_no"))
        .select("file_id", "part", "header.*")
    )
    (
        partitioned_lines.unionByName(repeated_headers)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .select("file_id", "part", "raw_line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_id", "part")
        .text(folder)
    )
    return folder
