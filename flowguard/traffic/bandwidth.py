"""Bandwidth usage at the network border over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from flowguard.functions.addresses import is_internal
from flowguard.functions.columns import all_not_null, explode_rows
from flowguard.functions.times import (
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
)


def compute_border_bandwidth(
    flows: DataFrame, bucket_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute active border flows and inbound and outbound bits per second for each time bucket.

    A flow's bytes are prorated over its duration (at least one millisecond). Each flow produces at
    most three rows: its first bucket, its last bucket and the range between them. Identical ranges
    are aggregated before being exploded. Totals use no subtraction, so a very large flow leaves no
    residual floating-point error.
    """
    bucket_ms = 1000 * bucket_seconds
    is_outbound = is_internal("src_ip")
    sent, received = (
        greatest(name, lit(0)) for name in ("bytes_sent", "bytes_received")
    )
    border_flows = flows.filter(
        all_not_null("timestamp") & (is_outbound != is_internal("dst_ip"))
    ).select(
        (epoch_seconds("timestamp") * 1000).alias("start"),
        greatest("duration_ms", lit(1)).alias("length"),
        when(is_outbound, received).otherwise(sent).alias("inbound"),
        when(is_outbound, sent).otherwise(received).alias("outbound"),
    )
    start = col("start")
    end = col("start") + col("length")
    first_bucket = time_bucket(start, bucket_ms)
    last_bucket = time_bucket(end - 1, bucket_ms)

    def prorate(low: Column, high: Column, overlap_ms: Column) -> dict[str, Column]:
        return {"low": low, "high": high, "share": overlap_ms / col("length")}

    bucket_ranges = explode_rows(
        prorate(
            first_bucket,
            first_bucket,
            least(end, (first_bucket + 1) * bucket_ms) - start,
        ),
        prorate(first_bucket + 1, last_bucket - 1, lit(bucket_ms)),
        prorate(
            greatest(first_bucket + 1, last_bucket),
            last_bucket,
            end - last_bucket * bucket_ms,
        ),
    )
    directions = ("inbound", "outbound")
    return (
        border_flows.select(*directions, bucket_ranges)
        .filter("low <= high")
        .groupBy("low", "high")
        .agg(
            count("*").alias("flows"),
            *(F.sum(col(name) * col("share")).alias(name) for name in directions),
        )
        .withColumn("slot", explode(sequence("low", "high")))
        .groupBy(from_epoch_seconds(col("slot") * bucket_seconds).alias("slot_start"))
        .agg(
            F.sum("flows").alias("active_flows"),
            *(
                (F.sum(name) * 8 / bucket_seconds).alias(f"{name}_bps")
                for name in directions
            ),
        )
    )
