"""Connected components of the host graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowguard.functions.columns import alias_columns
from flowguard.operators.components import label_components
from flowguard.operators.lookup import Lookup


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``ip`` with its weakly connected component's smallest address and size."""
    labels = label_components(links.select("src_ip", "dst_ip"))
    return relabel_groups(labels.table.toDF("ip", "component"), "component")


def relabel_groups(hosts: DataFrame, label_column: str) -> DataFrame:
    """Replace the arbitrary label in ``label_column`` with the group's smallest address and size.

    ``hosts`` is read twice, so it should be materialized.
    """
    aggregates = {f"{label_column}_ip": F.min("ip"), f"{label_column}_size": count("*")}
    labeled_hosts = Lookup(
        hosts.groupBy(label_column).agg(*alias_columns(aggregates))
    ).join(hosts, [label_column])
    return labeled_hosts.select(
        "ip", *aggregates, *hosts.drop("ip", label_column).columns
    )
