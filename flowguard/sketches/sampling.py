"""Threshold sampling (Duffield, Lund and Thorup) for unbiased byte totals from a small sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, rand

from flowguard.functions.numbers import total

DEFAULT_THRESHOLD = 100_000


def sample_by_size(
    flows: DataFrame, threshold: int = DEFAULT_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Sample each flow with probability ``bytes_sent / threshold`` and add its ``weight`` in bytes.

    Flows of at least ``threshold`` bytes are always included. Write the sample before reusing it.
    """
    bytes_sent = col("bytes_sent")
    sample = flows.filter(bytes_sent > 0).filter(rand(seed) * threshold < bytes_sent)
    return sample.withColumn("weight", greatest(bytes_sent, lit(threshold)))


def estimate_by_protocol(
    flows: DataFrame, sample: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimate bytes sent per protocol from the sample, alongside counts from the full table."""
    bytes_sent = col("bytes_sent")
    return (
        flows.filter(bytes_sent > 0)
        .select("protocol", bytes_sent)
        .unionByName(sample.select("protocol", "weight"), allowMissingColumns=True)
        .groupBy("protocol")
        .agg(
            count(bytes_sent).alias("flow_count"),
            count_if(bytes_sent >= threshold).alias("large_flows"),
            count("weight").alias("kept_flows"),
            total("weight").alias("estimated_bytes"),
        )
    )
