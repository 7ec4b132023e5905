"""Enrichment queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.enrichment.features import enrich
from flowguard.sources.tables import read_flows


def enriched_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived flows and add the seven time, traffic and port features."""
    return enrich(read_flows(spark, data_dir))
