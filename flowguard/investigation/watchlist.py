"""Point-in-time matching of traffic against a watchlist of malicious IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)

from flowguard.functions.columns import all_not_null, explode_rows
from flowguard.functions.numbers import total
from flowguard.functions.times import epoch_seconds
from flowguard.operators.ordered import cumulative_window
from flowguard.operators.timeline import Timeline, with_period_bounds


class Watchlist:
    """A watchlist table, indexed once for matching against flows with parsed timestamps."""

    def __init__(self, indicators: DataFrame):
        self._periods = with_period_bounds(indicators, "ip", "valid_from", "valid_to")
        smallest_id_first = bitwise_not("indicator_id").alias("precedence")
        priority = struct("confidence", smallest_id_first, "indicator_id", "category")
        self._timeline = Timeline(self._periods, "ip", priority)

    def alerts(self, records: DataFrame) -> DataFrame:
        """Return one row per feed record and watchlisted side, with the highest-confidence indicator.

        Matching is stateless, so ``records`` may be a stream with arbitrarily late data.
        """
        return self._listed_sides(records).select(
            "record_id",
            "side",
            "in_force.indicator_id",
            "ip",
            "in_force.category",
            "in_force.confidence",
            col("timestamp").alias("flow_time"),
        )

    def hits(self, flows: DataFrame) -> DataFrame:
        """Return flow count, distinct peers, bytes and first/last timestamps per matched indicator.

        To avoid duplicating flows for every indicator on their IP, flows are pre-aggregated per
        timeline span and then rolled up per indicator. Each peer is counted once, in the interval
        (``stretch``) whose previous contact, if any, precedes the indicator's start.
        """
        span_keys = ["ip", "span_start", "span_end"]
        rollup_aggs = [
            F.sum("flow_count").alias("flow_count"),
            F.sum("peers").alias("peers"),
            F.sum("total_bytes").alias("total_bytes"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ]
        traffic = (
            self._timeline.spans_around(self._contacts(flows), "stretch")
            .groupBy(*span_keys, col("previous").alias("position"))
            .agg(*rollup_aggs)
        )
        indicators = self._timeline.tile(self._periods).select(
            *span_keys, col("start").alias("position"), "indicator_id", "category"
        )
        running_window = cumulative_window(
            span_keys, "position", isnull("indicator_id")
        )
        span_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        span_metrics = {
            "flow_count": F.sum("flow_count").over(span_window),
            "peers": F.sum("peers").over(running_window),
            "total_bytes": F.sum("total_bytes").over(span_window),
            "first_at": F.min("first_at").over(span_window),
            "last_at": F.max("last_at").over(span_window),
        }
        return (
            traffic.unionByName(indicators, allowMissingColumns=True)
            .withColumns(span_metrics)
            .filter(all_not_null("indicator_id", "flow_count"))
            .groupBy("indicator_id", "ip", "category")
            .agg(*rollup_aggs)
        )

    def _listed_sides(self, flows: DataFrame) -> DataFrame:
        src_ip, dst_ip = col("src_ip"), col("dst_ip")
        sides = explode_rows(
            {"side": lit("src"), "ip": src_ip, "peer": dst_ip},
            {"side": lit("dst"), "ip": dst_ip, "peer": src_ip},
        )
        timestamped = flows.filter(all_not_null("timestamp")).withColumn(
            "second", epoch_seconds("timestamp")
        )
        return self._timeline.attach(timestamped.select("*", sides), "second", "inner")

    def _contacts(self, flows: DataFrame) -> DataFrame:
        """Aggregate traffic by watchlisted IP, peer and interval, adding the previous contact's interval."""
        is_self_loop_duplicate = (col("side") == "dst") & equal_null("ip", "peer")
        previous_interval = lag("stretch").over(
            Window.partitionBy("ip", "peer").orderBy("stretch")
        )
        traffic = flows.select(
            "timestamp", "src_ip", "dst_ip", "bytes_sent", "bytes_received"
        )
        return (
            self._listed_sides(traffic)
            .filter(~is_self_loop_duplicate)
            .groupBy("ip", "peer", "stretch")
            .agg(
                count("*").alias("flow_count"),
                (total("bytes_sent") + total("bytes_received")).alias("total_bytes"),
                F.min("timestamp").alias("first_at"),
                F.max("timestamp").alias("last_at"),
            )
            .withColumns(
                {"peers": isnotnull("peer").cast("int"), "previous": previous_interval}
            )
        )
