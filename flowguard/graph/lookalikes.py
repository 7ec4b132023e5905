"""Host similarity based on shared targets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowguard.functions.addresses import is_internal
from flowguard.functions.columns import all_not_null
from flowguard.operators.similarity import find_similar_sets


def find_similar_hosts(
    flows: DataFrame, min_jaccard: float = 0.5, min_targets: int = 5
) -> DataFrame:
    """Find all pairs of internal hosts whose target sets meet the Jaccard similarity threshold.

    Only hosts with at least ``min_targets`` targets are compared.
    """
    targets = flows.filter(is_internal("src_ip") & all_not_null("dst_ip")).select(
        col("src_ip").alias("set_id"), col("dst_ip").alias("member")
    )
    pairs = find_similar_sets(targets, min_jaccard, min_size=min_targets)
    return pairs.toDF("ip_a", "ip_b", "shared_targets", "jaccard")
