"""Detection of relay (stepping-stone) hosts, which access another host shortly after a login."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, when

from flowguard.functions.columns import all_not_null, explode_rows
from flowguard.functions.times import MINUTE, epoch_seconds, time_bucket
from flowguard.operators.lookup import Lookup


def find_relayed_accesses(
    accesses: DataFrame, max_delay_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find paths (``from_ip``, ``via_ip``, ``to_ip``) where one access closely followed another.

    Each outbound access is attributed to the host's latest inbound access in the preceding
    ``max_delay_seconds``, with ties broken by the smallest source IP. Accesses back to that
    source are excluded.
    """
    timestamped = accesses.filter(all_not_null("timestamp")).withColumn(
        "second", epoch_seconds("timestamp")
    )
    return (
        Lookup(_find_latest_inbound_accesses(timestamped, max_delay_seconds))
        .join(timestamped, ["src_ip", "second"], where=col("from_ip") != col("dst_ip"))
        .groupBy("from_ip", col("src_ip").alias("via_ip"), col("dst_ip").alias("to_ip"))
        .agg(
            count("*").alias("relayed_flows"),
            F.min("timestamp").alias("first_at"),
            F.min("delay").alias("min_delay_seconds"),
        )
    )


def _find_latest_inbound_accesses(
    accesses: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Find the source and delay of the latest prior inbound access per host and outbound second.

    The window sorts only a host's distinct seconds, in time buckets of ``max_delay_seconds``.
    Inbound accesses are replicated into the next bucket so buckets can be processed independently.
    """
    src_ip = col("src_ip")
    dst_ip = col("dst_ip")
    bucket = time_bucket("second", max_delay_seconds)
    events = explode_rows(
        {"src_ip": src_ip, "slot": bucket, "from_ip": lit(None).cast("string")},
        {"src_ip": dst_ip, "slot": bucket, "from_ip": src_ip},
        {"src_ip": dst_ip, "slot": bucket + 1, "from_ip": src_ip},
    )
    bucket_window = Window.partitionBy("src_ip", "slot").orderBy("second")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    inbound_access = when(all_not_null("from_ip"), struct("second", "from_ip"))
    return (
        accesses.select("second", events)
        .groupBy("src_ip", "slot", "second")
        .agg(
            F.min("from_ip").alias("from_ip"),
            bool_or(isnull("from_ip")).alias("departs"),
        )
        .withColumn("latest", F.max(inbound_access).over(preceding_window))
        .withColumn("delay", col("second") - col("latest.second"))
        .filter(col("departs") & (col("delay") <= max_delay_seconds))
        .select("src_ip", "second", "latest.from_ip", "delay")
    )
