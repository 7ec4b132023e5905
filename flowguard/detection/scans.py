"""Scans that the hour-of-day rule misses or conflates: hourly, sliding-window, slow and horizontal.

All functions expect flows with parsed timestamps. Scanners are rare, so most functions first find
candidates with a lightweight aggregation and then analyze only the candidates' flows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from flowguard.detection.rules import PORT_SCAN
from flowguard.functions.addresses import is_internal
from flowguard.functions.columns import all_not_null, explode_rows
from flowguard.functions.times import (
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    hour_start,
    add_seconds,
    seconds_between,
    time_bucket,
)
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import cumulative_window

_SOURCE_HOUR_KEYS = ["src_ip", "hour_start"]


def _with_hour_start(flows: DataFrame, *required_columns: str) -> DataFrame:
    return flows.filter(all_not_null("timestamp", *required_columns)).withColumn(
        "hour_start", hour_start("timestamp")
    )


def _find_keys_over_port_limit(
    flows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the group keys with more than ``limit`` distinct destination ports."""
    port_counts = flows.groupBy(*keys).agg(count_distinct("dst_port").alias("ports"))
    return port_counts.filter(col("ports") > limit).drop("ports")


def filter_flows_over_port_limit(
    flows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Keep flows whose group has more than ``limit`` distinct destination ports."""
    return Lookup(_find_keys_over_port_limit(flows, keys, limit)).join(
        flows, keys, "semi"
    )


def detect_hourly_scans(flows: DataFrame, limit: int = PORT_SCAN.limit) -> DataFrame:
    """Detect sources over the port limit in a clock hour and count the hosts they targeted."""
    return (
        filter_flows_over_port_limit(
            _with_hour_start(flows, "src_ip"), _SOURCE_HOUR_KEYS, limit
        )
        .groupBy(_SOURCE_HOUR_KEYS)
        .agg(
            count_distinct("dst_port").alias("distinct_ports"),
            count_distinct("dst_ip").alias("distinct_targets"),
            count("*").alias("total_connections"),
            avg("bytes_sent").alias("avg_bytes_sent"),
        )
    )


def detect_sliding_window_scans(
    flows: DataFrame, limit: int = PORT_SCAN.limit, window_seconds: int = HOUR
) -> DataFrame:
    """Detect sources over the port limit in any sliding window, with their peak and first alert.

    Time is bucketed into slots of ``window_seconds``. Within a slot, a port is counted until its
    last flow from the previous slot expires, and again from its first flow in the current slot.
    The sliding count is therefore a running sum of at most three deltas per port, and each slot
    can be computed independently.
    """
    candidate_flows = filter_flows_over_port_limit(flows, ["src_ip"], limit).filter(
        all_not_null("timestamp", "dst_port")
    )
    second = col("second")
    slot = time_bucket("second", window_seconds)
    null_second = lit(None).cast("bigint")
    port_intervals = (
        candidate_flows.withColumn("second", epoch_seconds("timestamp"))
        .select(
            "src_ip",
            "dst_port",
            explode_rows(
                {"slot": slot, "enters": second, "expires": null_second},
                {
                    "slot": slot + 1,
                    "enters": null_second,
                    "expires": second + window_seconds,
                },
            ),
        )
        .groupBy("src_ip", "slot", "dst_port")
        .agg(F.min("enters").alias("enters"), F.max("expires").alias("expires"))
    )
    enters_at = col("enters")
    expires_at = col("expires")
    has_gap = ~(enters_at <= expires_at).eqNullSafe(True)
    deltas = explode_rows(
        {
            "second": when(expires_at.isNotNull(), col("slot") * window_seconds),
            "step": lit(1),
        },
        {"second": when(has_gap, expires_at), "step": lit(-1)},
        {"second": when(has_gap, enters_at), "step": lit(1)},
    )
    return (
        port_intervals.select("src_ip", "slot", deltas)
        .filter(second.isNotNull())
        .groupBy("src_ip", "slot", "second")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "ports", F.sum("step").over(cumulative_window(["src_ip", "slot"], "second"))
        )
        .filter(col("ports") > limit)
        .groupBy("src_ip")
        .agg(
            F.max("ports").alias("peak_ports"),
            from_epoch_seconds(max_by(second, struct("ports", -second))).alias(
                "peak_at"
            ),
            from_epoch_seconds(F.min(second)).alias("first_alert_at"),
        )
    )


def detect_slow_scans(flows: DataFrame, limit: int = PORT_SCAN.limit) -> DataFrame:
    """Detect source-target pairs that exceed the port limit overall but in no single clock hour."""
    pair_keys = ["src_ip", "dst_ip"]
    candidate_flows = _with_hour_start(
        filter_flows_over_port_limit(flows, pair_keys, limit), "dst_port"
    )
    is_total_row = col("hour_start").isNull()
    return (
        candidate_flows.groupingSets(
            [pair_keys, [*pair_keys, "hour_start"]], *pair_keys, "hour_start"
        )
        .agg(
            count_distinct("dst_port").alias("ports"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .groupBy(pair_keys)
        .agg(
            F.max("ports").alias("distinct_ports"),
            F.max(when(~is_total_row, col("ports"))).alias("peak_hour_ports"),
            count("hour_start").alias("active_hours"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .filter((col("distinct_ports") > limit) & (col("peak_hour_ports") <= limit))
    )


def detect_host_sweeps(flows: DataFrame, limit: int = 50) -> DataFrame:
    """Detect sources probing one port on more than ``limit`` unresponsive hosts in a clock hour."""
    sweep_keys = ["src_ip", "dst_port", "hour_start"]
    return (
        _with_hour_start(flows, "src_ip", "dst_ip", "dst_port")
        .groupBy(*sweep_keys, "dst_ip")
        .agg(
            count("*").alias("flows"),
            count_if(col("bytes_received") > 0).alias("answers"),
        )
        .groupBy(sweep_keys)
        .agg(
            count_if(col("answers") == 0).alias("silent_targets"),
            count_if(col("answers") > 0).alias("answering_targets"),
            F.sum("flows").alias("flow_count"),
        )
        .filter(col("silent_targets") > limit)
    )


def merge_scan_hours(flows: DataFrame, limit: int = PORT_SCAN.limit) -> DataFrame:
    """Merge consecutive clock hours in which a source exceeds the port limit into one incident."""
    hourly_flows = _with_hour_start(flows, "src_ip")
    row_number = F.row_number().over(Window.partitionBy("src_ip").orderBy("hour_start"))
    run_window = Window.partitionBy("src_ip", "run")
    alerts = (
        _find_keys_over_port_limit(hourly_flows, _SOURCE_HOUR_KEYS, limit)
        .withColumn("run", time_bucket(epoch_seconds("hour_start"), HOUR) - row_number)
        .select(
            *_SOURCE_HOUR_KEYS,
            F.min("hour_start").over(run_window).alias("started_at"),
            add_seconds(F.max("hour_start").over(run_window), HOUR).alias("ended_at"),
            count("*").over(run_window).alias("alert_hours"),
        )
    )
    return (
        Lookup(alerts)
        .join(hourly_flows, _SOURCE_HOUR_KEYS)
        .groupBy("src_ip", "started_at", "ended_at", "alert_hours")
        .agg(
            count("*").alias("flow_count"),
            count_distinct("dst_port").alias("distinct_ports"),
            count_distinct("dst_ip").alias("distinct_targets"),
        )
    )


def compute_detection_delays(
    flows: DataFrame, limit: int = PORT_SCAN.limit
) -> DataFrame:
    """Compute when each clock-hour scan exceeded the port limit and how many flows followed."""
    scan_flows = filter_flows_over_port_limit(
        _with_hour_start(flows, "src_ip", "dst_port"), _SOURCE_HOUR_KEYS, limit
    )
    per_port_keys = [*_SOURCE_HOUR_KEYS, "dst_port"]
    per_second_keys = [*_SOURCE_HOUR_KEYS, "second"]
    # This yields at most 3600 rows per scan, regardless of its flow count.
    per_second_counts = (
        scan_flows.withColumn("second", col("timestamp"))
        .groupingSets([per_port_keys, per_second_keys], *per_port_keys, "second")
        .agg(F.min("timestamp").alias("at"), count("*").alias("flows"))
        .groupBy(*_SOURCE_HOUR_KEYS, "at")
        .agg(
            count("dst_port").alias("new_ports"),
            F.sum(when(col("dst_port").isNull(), col("flows"))).alias("flows"),
        )
    )
    is_over_limit = (
        F.sum("new_ports").over(cumulative_window(_SOURCE_HOUR_KEYS, "at")) > limit
    )
    alerted_flow_count = when(col("alarmed_at").isNotNull(), col("flows"))
    return (
        per_second_counts.withColumn("alarmed_at", when(is_over_limit, col("at")))
        .groupBy(_SOURCE_HOUR_KEYS)
        .agg(
            F.min("at").alias("first_at"),
            F.min("alarmed_at").alias("detected_at"),
            seconds_between(F.min("at"), F.min("alarmed_at"))
            .cast("bigint")
            .alias("delay_seconds"),
            (F.sum(alerted_flow_count) - min_by("flows", "alarmed_at")).alias(
                "flows_after"
            ),
        )
    )


def find_exposed_services(flows: DataFrame, limit: int = PORT_SCAN.limit) -> DataFrame:
    """Find internal hosts and ports that answered a scanner during the clock hour of its scan.

    Only unanswered flows count towards the port limit, to avoid flagging busy servers as scanners.
    """
    hourly_flows = _with_hour_start(flows, "src_ip", "dst_port")
    reply_bytes = col("bytes_received")
    return (
        Lookup(
            _find_keys_over_port_limit(
                hourly_flows.filter(reply_bytes == 0), _SOURCE_HOUR_KEYS, limit
            )
        )
        .join(
            hourly_flows.filter((reply_bytes > 0) & is_internal("dst_ip")),
            _SOURCE_HOUR_KEYS,
            "semi",
        )
        .groupBy("dst_ip", "dst_port")
        .agg(
            count_distinct("src_ip").alias("scanners"),
            count("*").alias("answered_flows"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def detect_targeted_scans(flows: DataFrame, limit: int = PORT_SCAN.limit) -> DataFrame:
    """Detect source-target pairs over the port limit in a clock hour, with the first timestamp."""
    pair_keys = ["src_ip", "dst_ip"]
    return (
        _with_hour_start(filter_flows_over_port_limit(flows, pair_keys, limit))
        .groupBy(*pair_keys, "hour_start")
        .agg(
            count_distinct("dst_port").alias("ports"),
            F.min("timestamp").alias("first_at"),
        )
        .filter(col("ports") > limit)
    )
