"""Spark session setup for the CLI, and temporary session config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders make executors request classes over the network during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default cache size of 100 generated classes is too small for jobs with many steps.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_settings_lock = RLock()


def build_session(
    app_name: str = "flowguard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "ERROR",
) -> SparkSession:
    """Get or create a session. Master and parallelism default to the cluster configuration."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit.

    Settings are session-wide, so a lock serializes access across threads. Keep the block short.
    """
    with _settings_lock, ExitStack() as stack:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
