"""File system utilities that complement Spark's readers and writers.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
This module never deletes files.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it doesn't exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a staged file or folder to ``target``, which must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not publish {staging_path} as {target}")


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 text file."""
    write_bytes(spark, folder, name, text.encode())


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Atomically create a small file, so readers never see a partial write."""
    staging_path = f"{folder}/_{uuid.uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, staging_path)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{name}")


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, path = resolve_hadoop_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
