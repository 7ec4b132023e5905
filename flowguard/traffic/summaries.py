"""Traffic aggregations by time, protocol and zone. All expect flows with parsed timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    first,
    floor,
    grouping,
    grouping_id,
    hour,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from flowguard.enrichment.features import with_port_category
from flowguard.functions.addresses import is_internal
from flowguard.functions.columns import alias_columns, all_not_null
from flowguard.functions.numbers import total
from flowguard.functions.times import date_of, hour_start
from flowguard.operators.address_plan import AddressPlan
from flowguard.schema import ATTACK_LABELS

VOLUME_COLUMNS = ("flow_count", "total_bytes_sent", "total_bytes_received")


def volume() -> list[Column]:
    """Return aggregate expressions for the flow count and total bytes sent and received."""
    metrics = F.count("*"), total("bytes_sent"), total("bytes_received")
    return alias_columns(dict(zip(VOLUME_COLUMNS, metrics, strict=True)))


def volume_rollup_aggs(**distinct_counts: Column) -> list[Column]:
    """Return aggregates that sum ``volume`` rows, with any distinct counts after the flow count."""
    flow_count, *byte_totals = (F.sum(name).alias(name) for name in VOLUME_COLUMNS)
    return [flow_count, *alias_columns(distinct_counts), *byte_totals]


def _with_flow_date(flows: DataFrame) -> DataFrame:
    return flows.withColumn("flow_date", date_of("timestamp"))


def aggregate_daily_senders(flows: DataFrame) -> DataFrame:
    """Aggregate traffic volume by date and source, skipping null timestamps and sources."""
    valid_df = _with_flow_date(flows.filter(all_not_null("timestamp", "src_ip")))
    return valid_df.groupBy("flow_date", "src_ip").agg(*volume())


def get_top_senders(flows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top sources by bytes sent, with their share of the daily total.

    The daily total is ranked as an extra row ahead of its sources, so each task can discard all
    but its local top rows before the window shuffle.
    """
    sent = col("total_bytes_sent")
    window = Window.partitionBy("flow_date").orderBy(
        isnotnull("src_ip"), sent.desc(), "src_ip"
    )
    return (
        _with_flow_date(flows.filter(all_not_null("timestamp", "src_ip")))
        .groupingSets([["flow_date"], ["flow_date", "src_ip"]], "flow_date", "src_ip")
        .agg(*volume())
        .withColumn("row", row_number().over(window))
        .filter(col("row") <= top_n + 1)
        .withColumn("place", col("row") - 1)
        .withColumn("day_share", try_divide(sent, first(sent).over(window)))
        .filter(col("place") > 0)
        .select("flow_date", "place", "src_ip", sent, "flow_count", "day_share")
    )


def rollup_by_day(flows: DataFrame) -> DataFrame:
    """Roll up volume by date, protocol and port category; ``depth`` counts the grouped dimensions.

    Flows are pre-aggregated per source, so only those rows are replicated for each rollup level.
    """
    dimensions = ["flow_date", "protocol", "port_category"]
    depth = len(dimensions) - bit_count(grouping_id())
    rollup_df = (
        with_port_category(_with_flow_date(flows))
        .groupBy(*dimensions, "src_ip")
        .agg(*volume())
        .rollup(*dimensions)
        .agg(
            *volume_rollup_aggs(distinct_sources=count_distinct("src_ip")),
            depth.alias("depth"),
        )
    )
    return rollup_df.select("depth", *rollup_df.columns[:-1])


def build_weekly_profile(flows: DataFrame) -> DataFrame:
    """Aggregate traffic for each of the 168 hours of the week, including hours with no flows."""
    metrics = {
        "flow_count": F.count("*"),
        "internal_flows": count_if(is_internal("src_ip")),
        "attack_flows": count_if(col("label").isin(*ATTACK_LABELS)),
        "total_bytes_sent": total("bytes_sent"),
    }
    hour_of_week = col("slot")
    weekly_df = (
        flows.filter(all_not_null("timestamp"))
        .groupBy(((dayofweek("timestamp") - 1) * 24 + hour("timestamp")).alias("slot"))
        .agg(struct(*alias_columns(metrics)).alias("traffic"))
        .agg(
            map_from_entries(collect_list(struct(hour_of_week, "traffic"))).alias(
                "slots"
            ),
            F.sum("traffic.flow_count").alias("all_flows"),
        )
    )
    traffic = try_element_at("slots", hour_of_week)
    return weekly_df.withColumn(
        "slot", explode(sequence(lit(0), lit(7 * 24 - 1)))
    ).select(
        (floor(hour_of_week / 24) + 1).cast("int").alias("day_of_week"),
        (hour_of_week % 24).alias("hour"),
        *(zeroifnull(traffic[name]).alias(name) for name in metrics),
        try_divide(zeroifnull(traffic["flow_count"]), "all_flows").alias("flow_share"),
    )


def compute_hourly_entropy(flows: DataFrame) -> DataFrame:
    """Compute the Shannon entropy, in bits, of sources, destinations and ports per clock hour.

    A scan raises port entropy; a flood raises source entropy and lowers destination entropy.
    """
    columns = {
        "src_entropy": "src_ip",
        "dst_entropy": "dst_ip",
        "port_entropy": "dst_port",
    }

    def entropy(column: str) -> Column:
        count = when(isnotnull(column), col("flows"))
        bits = log2(F.sum(count)) - F.sum(count * log2(count)) / F.sum(count)
        return when((F.count(count) == 1) | (bits < 0), 0.0).otherwise(bits)

    grouping_sets = [["hour_start", column] for column in columns.values()]
    return (
        flows.filter(all_not_null("timestamp"))
        .withColumn("hour_start", hour_start("timestamp"))
        .groupingSets(grouping_sets, "hour_start", *columns.values())
        .agg(F.count("*").alias("flows"), (grouping("src_ip") == 0).alias("by_source"))
        .groupBy("hour_start")
        .agg(
            F.sum(when(col("by_source"), col("flows"))).alias("flow_count"),
            *(entropy(column).alias(name) for name, column in columns.items()),
        )
    )


def build_zone_matrix(flows: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate volume by source and destination zone. Unmatched addresses get a null zone."""
    zones = AddressPlan(networks, "zone_name")
    pair_volumes = flows.groupBy("src_ip", "dst_ip").agg(*volume())
    source_volumes = (
        zones.attach(pair_volumes, "dst_ip", "dst_zone")
        .groupBy("src_ip", "dst_zone")
        .agg(*volume_rollup_aggs())
    )
    return (
        zones.attach(source_volumes, "src_ip", "src_zone")
        .groupBy("src_zone", "dst_zone")
        .agg(*volume_rollup_aggs(distinct_sources=F.count("src_ip")))
    )
