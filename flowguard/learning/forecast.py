"""Forecasts of hourly flow counts per host."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expm1,
    floor,
    get,
    greatest,
    lit,
    log1p,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from flowguard.functions.columns import all_not_null
from flowguard.functions.times import (
    HOUR,
    hour_start,
    add_seconds,
    seconds_between,
    timestamp_ntz_literal,
)
from flowguard.storage.workspace import materialize

_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_flows(
    flows: DataFrame,
    start: datetime,
    horizon_hours: int = 96,
    min_active_hours: int = 10,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Forecast flow counts per source for ``horizon_hours`` from the hour-aligned ``start``.

    The model is fitted to ln(1 + flows) over all earlier flows, weighted by recency. Only sources
    with at least ``min_active_hours`` are forecast. A host's baseline is a constant level plus a
    host-specific multiple of the global seasonality. The estimate is then shrunk towards the host's
    own mean for that hour, first by day type (weekday or weekend) and then by day of week.
    Shrinkage is fitted per host, so it captures patterns such as scheduled backups but not noise.

    Returns:
        ``src_ip``, ``hour_start``, ``actual_flows`` for comparison, and ``forecast_flows``.
    """
    origin = timestamp_ntz_literal(start.isoformat())
    hours_ahead = col("ahead")
    hourly = materialize(
        flows.filter(all_not_null("timestamp", "src_ip"))
        .groupBy("src_ip", hour_start("timestamp").alias("hour_start"))
        .count()
        .withColumn("ahead", (seconds_between(origin, "hour_start") / HOUR).cast("int"))
        .withColumn("day", floor((hours_ahead + start.hour) / 24))
        .filter(hours_ahead < horizon_hours)
    )
    start_hour_of_week = start.weekday() * 24 + start.hour
    history = hourly.filter(hours_ahead < 0).withColumn(
        "cell", pmod(hours_ahead + start_hour_of_week, _HOURS_PER_WEEK)
    )
    profiles = _aggregate_by_hour_of_week(
        history, start, min_active_hours, half_life_days
    )
    profiles = _fit_global_seasonality(materialize(profiles))
    for slot in (_day_type_hour_index(), col("cell")):
        profiles = _shrink_to_slot_mean(profiles.withColumn("slot", slot))

    weeks = explode(sequence(lit(0), lit(horizon_hours // _HOURS_PER_WEEK)))
    hour_offset = (
        pmod(col("cell") - start_hour_of_week, _HOURS_PER_WEEK)
        + col("week") * _HOURS_PER_WEEK
    )
    return (
        profiles.withColumn("week", weeks)
        .withColumn("ahead", hour_offset)
        .filter(hours_ahead < horizon_hours)
        .join(hourly.filter(hours_ahead >= 0), ["src_ip", "ahead"], "left")
        .select(
            "src_ip",
            add_seconds(origin, hours_ahead * HOUR).alias("hour_start"),
            zeroifnull("count").alias("actual_flows"),
            expm1("guess").alias("forecast_flows"),
        )
    )


def _compute_day_weights(
    history: DataFrame, half_life_days: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the day offsets from the first flow to the forecast start (day 0), and their weights.

    Weights decay exponentially with age. Days before logging began contain only flows with bad
    timestamps and are down-weighted by how far their activity falls below a typical day's. After
    that, low-activity days keep their full weight and unusually busy days are down-weighted.
    Collects one row per date to the driver.
    """
    activity_by_day = dict(
        history.groupBy("day").agg(F.sum(log1p("count"))).collect()
    ) or {0: 1.0}
    days = np.arange(min(activity_by_day), 1)
    activity = np.array([activity_by_day.get(day, 0.0) for day in days.tolist()])
    recency = 0.5 ** (np.maximum(max(activity_by_day) - days, 0) / half_life_days)
    median_activity = np.quantile(
        activity, 0.5, weights=recency * activity**0.5, method="inverted_cdf"
    )
    relative_activity = (activity / median_activity) ** 2
    ramp_up_weights = np.maximum.accumulate(recency * np.minimum(relative_activity, 1))
    return days, ramp_up_weights / np.maximum(relative_activity, 1)


def _aggregate_by_hour_of_week(
    history: DataFrame, start: datetime, min_active_hours: int, half_life_days: float
) -> DataFrame:
    """Aggregate the history into weighted sums, with one row per host and hour of the week."""
    days, weights = _compute_day_weights(history, half_life_days)
    weight_sums = np.zeros((2, 7, 24))
    for power in (1, 2):
        full_day_weights = np.bincount(
            (days[:-1] + start.weekday()) % 7, weights[:-1] ** power, 7
        )
        weight_sums[power - 1] = full_day_weights[:, None]
        weight_sums[power - 1, start.weekday(), : start.hour] += weights[-1] ** power

    # Safe to broadcast: there is only one row per calendar day.
    day_weights = broadcast(
        history.sparkSession.createDataFrame(pa.table({"day": days, "w": weights}))
    )
    activity = log1p("count")
    hour_of_week = col("cell")
    sums = struct(F.sum(col("w") * activity), F.sum(col("w") * activity**2))
    hour_sums = try_element_at("cells", hour_of_week)
    return (
        history.join(day_weights, "day")
        .groupBy("src_ip", hour_of_week)
        .agg(sums.alias("sums"), count("*").alias("active"))
        .groupBy("src_ip")
        .agg(
            map_from_entries(collect_list(struct(hour_of_week, "sums"))),
            F.sum("active"),
        )
        .toDF("src_ip", "cells", "active")
        .filter(col("active") >= min_active_hours)
        .select(
            "*",
            posexplode(lit(weight_sums[0].ravel().tolist())).alias("cell", "weight"),
        )
        .select(
            "src_ip",
            hour_of_week,
            "weight",
            get(lit(weight_sums[1].ravel().tolist()), hour_of_week).alias(
                "squared_weight"
            ),
            zeroifnull(hour_sums["col1"]).alias("activity"),
            zeroifnull(hour_sums["col2"]).alias("squared_activity"),
        )
    )


def _day_type_hour_index() -> Column:
    """Map the hour of the week to 0-23 on weekdays and 24-47 on weekends."""
    return col("cell") % 24 + when(col("cell") >= 5 * 24, 24).otherwise(0)


def _weighted_host_mean(value: Column) -> Column:
    """Return the weighted mean of ``value`` over each host's hours, ignoring nulls."""
    host_window = Window.partitionBy("src_ip")
    weight = when(value.isNotNull(), col("weight"))
    return try_divide(
        F.sum(weight * value).over(host_window), F.sum(weight).over(host_window)
    )


def _fit_global_seasonality(profiles: DataFrame) -> DataFrame:
    """Add ``guess``, each host's least-squares fit to the mean activity of all hosts."""
    indexed = profiles.withColumn("kind", _day_type_hour_index())
    global_mean = try_divide(F.sum("activity"), F.sum("weight")).alias("rhythm")
    seasonality = col("rhythm")
    host_activity = try_divide("activity", "weight")
    slope = try_divide(
        _weighted_host_mean(host_activity * seasonality),
        _weighted_host_mean(seasonality**2) + 1e-12,
    )
    return (
        indexed.join(broadcast(indexed.groupBy("kind").agg(global_mean)), "kind")
        .withColumn(
            "rhythm", zeroifnull(seasonality - _weighted_host_mean(seasonality))
        )
        .withColumn(
            "guess",
            greatest(
                _weighted_host_mean(host_activity) + slope * seasonality, lit(0.0)
            ),
        )
    )


def _shrink_to_slot_mean(profiles: DataFrame) -> DataFrame:
    """Shrink ``guess`` towards its ``slot`` mean by the fraction of the residual not due to noise.

    Noise is estimated from within-slot variance, so slots observed only once are left unchanged.
    """
    sum_columns = ("weight", "squared_weight", "activity", "squared_activity")
    weight, squared_weight, activity, squared_activity = (
        F.sum(name).over(Window.partitionBy("src_ip", "slot")) for name in sum_columns
    )
    degrees_of_freedom = try_divide(weight**2, squared_weight) - 1
    slot_mean = when(degrees_of_freedom > 0.5, activity / weight)
    noise_variance = try_divide(
        try_divide(squared_activity, weight) - slot_mean**2, degrees_of_freedom
    )
    residual = col("gap")
    shrinkage = greatest(
        1
        - try_divide(
            _weighted_host_mean(col("noise")), _weighted_host_mean(residual**2)
        ),
        lit(0),
    )
    with_residuals = profiles.withColumns(
        {"gap": slot_mean - col("guess"), "noise": F.abs(noise_variance)}
    )
    return with_residuals.withColumn(
        "guess", col("guess") + zeroifnull(shrinkage * residual)
    )
