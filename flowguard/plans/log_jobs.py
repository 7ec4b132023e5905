"""Batch jobs for a directory of CSV logs: ingest, transform, detect and export."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flowguard.detection.detectors import Detections, detect_all
from flowguard.detection.rules import DEFAULT_RULES, Rule
from flowguard.enrichment.features import PREVIEW_COLUMNS, enrich
from flowguard.functions.addresses import INTERNAL_PREFIXES
from flowguard.quality.report import QualityReport
from flowguard.sources.csv_logs import read_flow_csv
from flowguard.storage.workspace import temporary_steps
from flowguard.storage.writers import write_flow_store, write_parquet, write_small_csv


@dataclass(frozen=True)
class JobSettings:
    """Site-specific settings: detection rules, internal IP prefixes and header validation."""

    rules: Sequence[Rule] = DEFAULT_RULES
    internal_prefixes: Sequence[str] = INTERNAL_PREFIXES
    strict_header: bool = False


DEFAULT_SETTINGS = JobSettings()


@dataclass(frozen=True)
class TransformResult:
    """The result of ``transform_logs``."""

    flows: DataFrame

    def preview(self, num_rows: int = 10) -> DataFrame:
        """Return the timestamp, features and label of up to ``num_rows`` flows."""
        return self.flows.select(*PREVIEW_COLUMNS).limit(num_rows)

    def show(self) -> None:
        """Print the schema and the preview."""
        self.flows.printSchema()
        self.preview().show(truncate=False)


def ingest_logs(
    spark: SparkSession, input_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> QualityReport:
    """Load the logs and compute a data quality report in a single pass."""
    flows = read_flow_csv(spark, input_dir, strict_header=settings.strict_header)
    return QualityReport.of(flows).computed()


def transform_logs(
    spark: SparkSession, input_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> TransformResult:
    """Load the logs and add the feature columns."""
    flows = read_flow_csv(spark, input_dir, strict_header=settings.strict_header)
    return TransformResult(enrich(flows, settings.internal_prefixes))


def detect_in_logs(
    spark: SparkSession, input_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> Detections:
    """Run the detection rules in a single pass over the logs, materializing only the cases."""
    return detect_all(transform_logs(spark, input_dir, settings).flows, settings.rules)


@temporary_steps()
def export_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline and return the written summary.

    Writes ``flows`` (enriched, Parquet partitioned by protocol), ``cases/<rule>`` (Parquet, even
    if empty) and ``summary/summary.csv`` under ``output_dir``. A rerun overwrites each output. The
    logs are read once; the rules run on the stored table, where they benefit from column pruning.
    """
    flows = transform_logs(spark, input_dir, settings).flows
    detections = detect_all(
        write_flow_store(flows, f"{output_dir}/flows"), settings.rules
    )
    outputs = {
        f"{output_dir}/cases/{name}": cases
        for name, cases in detections.by_rule().items()
    }
    # Write concurrently, since each small write alone would leave most of the cluster idle.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_parquet), cases, path)
            for path, cases in outputs.items()
        ]
    for future in futures:
        future.result()
    return write_small_csv(detections.summary(), f"{output_dir}/summary", "summary.csv")
