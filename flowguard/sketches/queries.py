"""Approximate queries over a data directory. Any writes go to a new workspace directory."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.detection.rules import FLOOD, PORT_SCAN
from flowguard.enrichment.queries import enriched_flows
from flowguard.sketches.distinct import (
    build_daily_source_sketches,
    detect_approx_cases,
    estimate_weekly_source_counts,
)
from flowguard.sketches.frequencies import (
    estimate_counter_quantiles,
    find_heavy_hitter_pairs,
)
from flowguard.sketches.sampling import estimate_by_protocol, sample_by_size
from flowguard.sources.tables import read_flows, read_table
from flowguard.storage.workspace import new_folder_path
from flowguard.storage.writers import write_parquet


def approx_port_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the port-scan rule with an approximate distinct port count."""
    cases = detect_approx_cases(enriched_flows(spark, data_dir), PORT_SCAN)
    return cases.withColumnRenamed("distinct_ports", "approx_ports").drop(
        "avg_bytes_sent"
    )


def approx_ddos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flood rule with an approximate distinct source count."""
    cases = detect_approx_cases(enriched_flows(spark, data_dir), FLOOD).drop(
        "total_bytes_sent_back"
    )
    return cases.withColumnRenamed("distinct_sources", "approx_sources")


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the four counters for each protocol."""
    return estimate_counter_quantiles(read_table(spark, data_dir, "flows"))


def heavy_hitter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host pairs that account for at least 0.1 percent of all flows."""
    return find_heavy_hitter_pairs(read_table(spark, data_dir, "flows"))


def source_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily source sketches per destination and estimate rolling 7-day counts from them."""
    sketches = build_daily_source_sketches(read_flows(spark, data_dir))
    return estimate_weekly_source_counts(
        write_parquet(sketches, new_folder_path(spark, "source-sketches"))
    )


def sampled_traffic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a size-weighted sample of the flows and use it to estimate bytes sent per protocol."""
    flows = read_table(spark, data_dir, "flows")
    sample = write_parquet(sample_by_size(flows), new_folder_path(spark, "sample"))
    return estimate_by_protocol(flows, sample)
