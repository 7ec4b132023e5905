"""Detect attacks from the timing of connections to a service rather than their byte volume."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, sqrt, try_divide, zeroifnull

from flowguard.functions.columns import all_not_null
from flowguard.functions.numbers import total
from flowguard.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
)
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import compute_peak_overlap
from flowguard.operators.portions import KEY_HASH, ROWS_PER_TASK

# SSH and RDP.
LOGIN_PORTS = (22, 3389)

_CHANNEL_KEYS = ["src_ip", "dst_ip", "dst_port"]


def detect_beacons(
    flows: DataFrame,
    contact_limit: int = 20,
    max_variation: float = 0.1,
    crowded_above: int = DAY,
) -> DataFrame:
    """Detect channels with more than ``contact_limit`` contacts at near-constant intervals.

    ``gap_variation`` is the intervals' coefficient of variation (standard deviation / mean). It
    needs only their count, sum and sum of squares. Integer arithmetic keeps it exactly 0 for equal
    intervals.

    Flows are first counted by channel hash, which gives an upper bound on each channel's contacts.
    This prunes most infrequent channels before the shuffle. The rest are sorted per channel, or per
    channel and day for hot keys with more than ``crowded_above`` flows. ``flows`` is scanned twice,
    or three times if there are hot keys.
    """
    hashed_flows = flows.filter(all_not_null(*_CHANNEL_KEYS)).withColumn(
        KEY_HASH, F.hash(*_CHANNEL_KEYS)
    )
    flow_count = col("count")
    observation = Observation()
    key_counts = (
        hashed_flows.groupBy(KEY_HASH)
        .count()
        .observe(observation, total(flow_count).alias("flows"))
    )
    frequent_keys = Lookup(key_counts.filter(flow_count > contact_limit))
    hot_keys = Lookup(frequent_keys.table.filter(flow_count > crowded_above))

    # Repeated flows compress well, so partitions sized by shuffle bytes would hold too many rows.
    parallelism = flows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(observation.get["flows"] / ROWS_PER_TASK))
    non_skewed_flows = hot_keys.join(
        frequent_keys.possible_matches(hashed_flows, [KEY_HASH]), [KEY_HASH], "anti"
    )
    hot_key_stats = _aggregate_intervals_by_day(
        hot_keys.join(hashed_flows, [KEY_HASH], "semi")
    )
    channel_stats = _aggregate_intervals(non_skewed_flows, num_partitions).unionByName(
        hot_key_stats
    )

    interval_count = col("contacts") - 1
    span = col("span")
    scaled_stddev = sqrt(
        interval_count * col("squares") - span.cast("decimal(12,0)") * span
    )
    return channel_stats.select(
        *_CHANNEL_KEYS,
        "contacts",
        from_epoch_seconds("first").alias("first_at"),
        try_divide(span, interval_count).alias("mean_gap_seconds"),
        try_divide(scaled_stddev, span).alias("gap_variation"),
    ).filter((col("contacts") > contact_limit) & (col("gap_variation") < max_variation))


def _select_contact_seconds(flows: DataFrame) -> DataFrame:
    timestamped_flows = flows.filter(all_not_null("timestamp"))
    return timestamped_flows.select(
        *_CHANNEL_KEYS, epoch_seconds("timestamp").alias("second")
    )


def _aggregate_intervals(flows: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each channel's contact count, start time, time span and sum of squared intervals."""
    second, interval = col("second"), col("gap")
    previous_second = lag(second).over(
        Window.partitionBy(_CHANNEL_KEYS).orderBy(second)
    )
    return (
        _select_contact_seconds(flows)
        .repartition(num_partitions, *_CHANNEL_KEYS)
        .withColumn("gap", (second - previous_second).cast("decimal(12,0)"))
        .filter(interval.isNull() | (interval > 0))
        .groupBy(_CHANNEL_KEYS)
        .agg(
            count("*").alias("contacts"),
            F.min(second).alias("first"),
            (F.max(second) - F.min(second)).alias("span"),
            total(interval * interval).alias("squares"),
        )
    )


def _aggregate_intervals_by_day(flows: DataFrame) -> DataFrame:
    """Compute the same statistics as ``_aggregate_intervals`` for channels of any size.

    Windows are partitioned by channel and day to limit skew. Intervals that cross day boundaries
    are added afterwards.
    """
    second = col("second")
    daily_window = Window.partitionBy(*_CHANNEL_KEYS, "day").orderBy(second)
    daily_stats = (
        _select_contact_seconds(flows)
        .distinct()
        .withColumn("day", time_bucket(second, DAY))
        .withColumn("gap", second - lag(second).over(daily_window))
        .groupBy(*_CHANNEL_KEYS, "day")
        .agg(
            count("*").alias("contacts"),
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            total(col("gap") * col("gap")).alias("squares"),
        )
    )
    previous_second = lag("last").over(Window.partitionBy(_CHANNEL_KEYS).orderBy("day"))
    return (
        daily_stats.withColumn(
            "gap", zeroifnull(col("first") - previous_second).cast("decimal(12,0)")
        )
        .groupBy(_CHANNEL_KEYS)
        .agg(
            F.sum("contacts").alias("contacts"),
            F.min("first").alias("first"),
            (F.max("last") - F.min("first")).alias("span"),
            F.sum(col("squares") + col("gap") * col("gap")).alias("squares"),
        )
    )


def detect_login_bursts(
    flows: DataFrame,
    limit: int = 20,
    span: int = 5 * MINUTE,
    ports: Sequence[int] = LOGIN_PORTS,
) -> DataFrame:
    """Detect channels with over ``limit`` connections to a login port within ``span`` seconds."""
    logins = flows.filter(
        col("dst_port").isin(*ports) & all_not_null("timestamp", *_CHANNEL_KEYS)
    )
    return (
        compute_peak_overlap(
            logins, _CHANNEL_KEYS, epoch_seconds("timestamp"), lit(span)
        )
        .filter(col("peak") > limit)
        .select(
            *_CHANNEL_KEYS,
            col("peak").alias("peak_flows"),
            from_epoch_seconds("peak_second").alias("peak_at"),
            col("row_count").alias("flow_count"),
        )
    )
