"""Attribution of traffic to devices, whose IP addresses change between leases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct, when

from flowguard.functions.columns import all_not_null
from flowguard.functions.numbers import total
from flowguard.functions.times import epoch_seconds
from flowguard.operators.timeline import Timeline, with_period_bounds


def with_source_device(flows: DataFrame, leases: DataFrame) -> DataFrame:
    """Add ``device_id``, the device leasing the source IP at the time of the flow, or null.

    Overlapping leases are resolved by latest start time, then by highest lease ID.
    """
    periods = with_period_bounds(
        leases.withColumnRenamed("ip", "src_ip"), "src_ip", "starts_at", "ends_at"
    )
    lease_timeline = Timeline(
        periods, "src_ip", struct("starts_at", "lease_id", "device_id")
    )
    flows_with_lease = lease_timeline.attach(
        flows.withColumn("_second", epoch_seconds("timestamp")), "_second"
    )
    return flows_with_lease.select(*flows.columns, "in_force.device_id")


def device_uploads(flows: DataFrame, leases: DataFrame) -> DataFrame:
    """Aggregate total and off-hours bytes sent per device over enriched flows from internal IPs."""
    internal_flows = flows.filter(
        all_not_null("timestamp") & (col("is_internal_src") == 1)
    )
    off_hours_bytes = when(col("is_off_hours") == 1, col("bytes_sent"))
    return (
        with_source_device(internal_flows, leases)
        .groupBy("device_id")
        .agg(
            count("*").alias("flow_count"),
            count_distinct("src_ip").alias("addresses"),
            total("bytes_sent").alias("total_bytes_sent"),
            total(off_hours_bytes).alias("night_bytes_sent"),
        )
    )
