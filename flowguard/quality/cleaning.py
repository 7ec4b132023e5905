"""Deduplication of flow records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from flowguard.functions.columns import alias_columns, all_not_null
from flowguard.operators.lookup import Lookup
from flowguard.operators.portions import (
    KEY_HASH,
    ROWS_PER_TASK,
    repartition_and_split_hot_keys,
)
from flowguard.schema import FLOW_COLUMNS


def deduplicate_flows(
    flows: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Collapse exact duplicates into one row with a ``copies`` count, and drop mirror records.

    A connection logged at both endpoints appears twice, with addresses and ports swapped. The
    record with the higher destination port is the mirror: it makes a server look as if it were
    scanning its clients' ephemeral ports.

    Duplicates and mirrors share a connection key, so one shuffle co-locates both, in tasks of
    about ``rows_per_task`` rows. Hot keys are split across tasks instead to avoid skew.
    """
    is_to_client = col("dst_port") > col("src_port")
    has_full_key = all_not_null(
        "timestamp", "protocol", "src_ip", "dst_ip", "src_port", "dst_port"
    )
    is_request = has_full_key & ~is_to_client
    is_reply = has_full_key & is_to_client

    def select_ip(to_client_col: str, default_col: str) -> Column:
        return when(is_to_client, col(to_client_col)).otherwise(col(default_col))

    connection_key = {
        "timestamp": col("timestamp"),
        "protocol": col("protocol"),
        "client_ip": select_ip("dst_ip", "src_ip"),
        "server_ip": select_ip("src_ip", "dst_ip"),
        "client_port": greatest("src_port", "dst_port"),
        "server_port": least("src_port", "dst_port"),
    }
    regular, skewed = repartition_and_split_hot_keys(
        flows, connection_key.values(), rows_per_task
    )
    has_request = bool_or(is_request).over(
        Window.partitionBy(KEY_HASH, *connection_key.values())
    )
    flagged = _count_duplicates(regular).withColumn("mirror", is_reply & has_request)
    deduplicated = flagged.filter("NOT mirror").drop("mirror")
    if skewed is not None:
        requests = Lookup(
            skewed.filter(is_request).select(alias_columns(connection_key)).distinct()
        )
        without_mirrors = requests.join(skewed, connection_key, "anti", where=is_reply)
        for subset in repartition_and_split_hot_keys(
            without_mirrors, FLOW_COLUMNS, rows_per_task
        ):
            if subset is not None:
                deduplicated = deduplicated.unionByName(_count_duplicates(subset))
    return deduplicated.drop(KEY_HASH)


def _count_duplicates(flows: DataFrame) -> DataFrame:
    return flows.groupBy(KEY_HASH, *FLOW_COLUMNS).agg(count("*").alias("copies"))
