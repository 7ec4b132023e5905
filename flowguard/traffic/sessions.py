"""Flow sessionization and concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count_if,
    lit,
    shiftright,
)

from flowguard.functions.columns import all_not_null
from flowguard.functions.numbers import shift_left, total
from flowguard.functions.times import (
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
)
from flowguard.operators.ordered import compute_peak_overlap, cumulative_window
from flowguard.traffic.summaries import volume_rollup_aggs, volume


def sessionize_flows(flows: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Group flows into sessions per source and destination, splitting on gaps over ``max_gap``.

    Flows in the same bucket of ``max_gap`` seconds always share a session, so buckets are sorted
    instead of flows, with their ports packed into 64-bit bitmaps. The number of rows sorted per
    host pair therefore depends on how long it was active, not on its flow count.
    """
    pair_keys = ["src_ip", "dst_ip"]
    second, port = col("second"), col("dst_port")
    buckets = (
        flows.filter(all_not_null("timestamp", *pair_keys))
        .withColumn("second", epoch_seconds("timestamp"))
        .groupBy(
            *pair_keys,
            time_bucket(second, max_gap).alias("slot"),
            shiftright(port, 6).alias("word"),
        )
        .agg(
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            bit_or(shift_left(lit(1), port.bitwiseAND(63))).alias("ports"),
            *volume(),
        )
    )
    sort_keys = ["first", "word"]
    window = (
        Window.partitionBy(pair_keys)
        .orderBy(sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("pause", col("first") - F.max("last").over(window))
        .withColumn(
            "session",
            count_if(col("pause") > max_gap).over(
                cumulative_window(pair_keys, *sort_keys)
            ),
        )
        .groupBy(*pair_keys, "session", "word")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *volume_rollup_aggs(ports=bit_count(bit_or("ports"))),
        )
        .groupBy(*pair_keys, "session")
        .agg(
            from_epoch_seconds(F.min("first")).alias("started_at"),
            from_epoch_seconds(F.max("last")).alias("ended_at"),
            *volume_rollup_aggs(distinct_ports=total("ports")),
        )
        .drop("session")
    )


def compute_peak_concurrency(flows: DataFrame) -> DataFrame:
    """Compute each destination's peak number of concurrent flows and when it was first reached.

    Flows start on whole seconds and peaks occur at a flow start, so rounding durations up doesn't
    affect the result.
    """
    valid_df = flows.filter(
        all_not_null("timestamp", "dst_ip") & (col("duration_ms") > 0)
    )
    duration_seconds = ceil(col("duration_ms") / 1000)
    return compute_peak_overlap(
        valid_df, ["dst_ip"], epoch_seconds("timestamp"), duration_seconds
    ).select(
        "dst_ip",
        col("peak").alias("peak_open"),
        from_epoch_seconds("peak_second").alias("peak_at"),
        col("row_count").alias("flow_count"),
    )
