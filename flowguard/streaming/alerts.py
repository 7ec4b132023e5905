"""Streaming alerts on the live feed."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
    unix_seconds,
    window,
)

from flowguard.detection import tallies
from flowguard.detection.rules import (
    EXFILTRATION,
    ExfiltrationRule,
    FloodRule,
    Grain,
    PortScanRule,
)
from flowguard.enrichment.features import enrich
from flowguard.functions.addresses import is_internal
from flowguard.functions.columns import alias_columns, all_not_null
from flowguard.functions.times import MINUTE, from_epoch_seconds, time_bucket
from flowguard.investigation.watchlist import Watchlist
from flowguard.operators.lookup import Lookup
from flowguard.schema import BIGINT, DOUBLE, TEXT, TIME, build_schema
from flowguard.storage.merge import append_and_compact, get_latest_per_key, upsert
from flowguard.storage.versioned import VersionedTable
from flowguard.storage.workspace import materialize
from flowguard.streaming.feed import Feed
from flowguard.streaming.job import AppendedTable, MaintainedTable, Output

_LEVEL_SCHEMA = build_schema(dst_ip=TEXT, level=DOUBLE, as_of=TIME)
_SPIKE_SCHEMA = build_schema(
    dst_ip=TEXT, hour_start=TIME, records=BIGINT, baseline=DOUBLE
)


def hourly_alerts(feed: Feed, folder: str, rule: PortScanRule | FloodRule) -> Output:
    """Evaluate a rule over hourly windows of on-time records, emitting alerts as windows close.

    State is keyed by hour, group and port or source, so distinct counts are exact and no single
    state entry grows during an attack. State is evicted when the window closes.
    """
    rule = replace(rule, grain=Grain.CLOCK_HOUR)
    rules = [rule]
    flow_metrics = feed.with_watermark(
        tallies.compute_flow_metrics(enrich(feed.timely()), rules, ["event_time"])
    )
    value_metrics = tallies.aggregate_by_value(
        flow_metrics, rules, window("event_time", "1 hour")
    )
    alerts = tallies.aggregate_by_group(value_metrics, rules, "window").filter(
        rule.flagged()
    )
    return AppendedTable(
        alerts.select(*rule.keys, *alias_columns(rule.figures())), folder
    )


def exfiltration_alerts(
    feed: Feed, folder: str, rule: ExfiltrationRule = EXFILTRATION
) -> Output:
    """Track IP pairs whose running totals, including late records, match the exfiltration rule.

    A pair is removed from the table if later flows bring it back below a threshold.
    """
    totals = (
        tallies.compute_flow_metrics(enrich(feed.parsed()), [rule])
        .groupBy(*rule.keys)
        .agg(*tallies.sum_metrics())
    )
    alerts = VersionedTable(totals.sparkSession, f"{folder}/table", totals.schema)

    def get_active_alerts(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, rule.keys, version=["flows"]).filter(
            rule.flagged()
        )

    return MaintainedTable(
        totals,
        folder,
        "update",
        apply=lambda updates, _: upsert(alerts, updates, get_active_alerts),
        result=lambda: alerts.read().select(*rule.keys, *alias_columns(rule.figures())),
    )


def watchlist_alerts(feed: Feed, folder: str, indicators: DataFrame) -> Output:
    """Alert on records that match a watchlist address, including late records.

    Each micro-batch is joined separately, so skewed addresses are distributed across tasks even
    when the watchlist is too large to broadcast. Restart the job to load an updated watchlist.
    """
    watchlist = Watchlist(indicators)
    records = feed.parsed()
    schema = watchlist.alerts(records).schema
    alerts = VersionedTable(records.sparkSession, f"{folder}/table", schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_and_compact(alerts, watchlist.alerts(batch_df), change=batch_id)

    return MaintainedTable(records, folder, "append", process_batch, alerts.read)


def probe_alerts(feed: Feed, folder: str, max_gap: int = 10 * MINUTE) -> Output:
    """Join answered inbound connections to all recent unanswered probes of the same port.

    Either record may arrive first. The join key includes a time bucket, so a source that probes one
    port for hours is distributed across tasks and never compared against its entire history.
    """
    is_inbound = is_internal("dst_ip") & ~is_internal("src_ip")
    inbound = feed.timely().filter(all_not_null("dst_port") & is_inbound)
    join_keys = ["src_ip", "dst_ip", "dst_port"]
    bucket = time_bucket(unix_seconds("event_time"), max_gap)

    def build_join_side(
        alias: str, condition: Column, bucket_expr: Column
    ) -> DataFrame:
        df = inbound.filter(condition).select("record_id", *join_keys, "event_time")
        return feed.with_watermark(df.withColumn("slot", bucket_expr)).alias(alias)

    is_unanswered_syn = (col("flag") == "SYN") & (col("bytes_received") == 0)
    probes = build_join_side(
        "probe", is_unanswered_syn, explode(array(bucket, bucket + 1))
    )
    connections = build_join_side("connection", col("bytes_received") > 0, bucket)
    probed_at = col("probe.event_time")
    connected_at = col("connection.event_time")
    join_conditions = [
        col(f"connection.{key}") == col(f"probe.{key}") for key in (*join_keys, "slot")
    ]
    join_conditions += [
        connected_at > probed_at,
        connected_at <= probed_at + expr(f"INTERVAL {max_gap} SECONDS"),
    ]
    alerts = connections.join(probes, join_conditions).select(
        "connection.record_id",
        col("probe.record_id").alias("probe_record_id"),
        *(f"connection.{key}" for key in join_keys),
        from_epoch_seconds(unix_seconds(connected_at)).alias("connected_at"),
        (unix_seconds(connected_at) - unix_seconds(probed_at)).alias("gap_seconds"),
    )
    return AppendedTable(alerts, folder)


def rate_spike_alerts(
    feed: Feed, folder: str, spike_factor: float = 5.0, smoothing: float = 0.25
) -> Output:
    """Alert when a target's hourly on-time record count exceeds ``spike_factor`` times its baseline.

    The baseline is an exponentially weighted moving average, initialized from the target's first
    hour. Each later hour with records updates it with weight ``smoothing``. Each batch writes only
    the baselines it updated.
    """
    hourly_counts = (
        feed.with_watermark(
            feed.timely().filter(all_not_null("dst_ip")).select("dst_ip", "event_time")
        )
        .groupBy("dst_ip", window("event_time", "1 hour"))
        .agg(count("*").alias("records"))
        .withColumn("hour_start", from_epoch_seconds(unix_seconds("window.start")))
    )
    spark = hourly_counts.sparkSession
    baselines = VersionedTable(spark, f"{folder}/levels", _LEVEL_SCHEMA)
    alerts = VersionedTable(spark, f"{folder}/table", _SPIKE_SCHEMA)

    def get_latest_baselines(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["dst_ip"], version=["as_of"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_lookup = Lookup(batch_df)
        if not batch_lookup.row_count:
            return
        current_baselines = get_latest_baselines(
            batch_lookup.join(baselines.read(), ["dst_ip"], "semi")
        )
        targets = materialize(
            _advance_levels(current_baselines, batch_lookup.table, smoothing)
        )
        spikes = (
            targets.select(
                "dst_ip", "levels", posexplode("hours").alias("index", "hour")
            )
            .select("dst_ip", "hour.*", get("levels", "index").alias("baseline"))
            .filter(col("records") > spike_factor * col("baseline"))
        )
        # Commit alerts first, so a retry either skips them or recomputes them from the old baselines.
        append_and_compact(alerts, spikes, change=batch_id)
        latest_values = (
            element_at(name, -1) for name in ("levels", "hours.hour_start")
        )
        updated_baselines = targets.select("dst_ip", *latest_values).toDF(
            *_LEVEL_SCHEMA.names
        )
        append_and_compact(baselines, updated_baselines, get_latest_baselines, batch_id)

    return MaintainedTable(hourly_counts, folder, "append", process_batch, alerts.read)


def _advance_levels(
    baselines: DataFrame, hourly_counts: DataFrame, smoothing: float
) -> DataFrame:
    """Update each target's moving average with its newly finalized hourly counts.

    Returns the sorted ``hours`` and, in ``levels``, the baseline before each hour and after the last.
    """

    def append_baseline(acc: Column, hour: Column) -> Column:
        ewma = (1 - smoothing) * element_at(acc, -1) + smoothing * hour["records"]
        return array_append(acc, coalesce(ewma, hour["records"]))

    closed_hours = hourly_counts.select(
        "dst_ip", struct("hour_start", "records").alias("hour")
    )
    return (
        baselines.unionByName(closed_hours, allowMissingColumns=True)
        .groupBy("dst_ip")
        .agg(
            F.max("level").alias("level"),
            sort_array(collect_list("hour")).alias("hours"),
        )
        .select(
            "dst_ip",
            "hours",
            aggregate("hours", array("level"), append_baseline).alias("levels"),
        )
    )
