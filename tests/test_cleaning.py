"""Tests for repairing malformed flow fields and deduplicating flows."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from flowguard.quality.cleaning import deduplicate_flows
from flowguard.quality.repair import repair_logged_flows
from flowguard.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    flow,
    make_df,
    get_physical_plan,
    rows,
    scan,
    write_tables,
)

REPAIRABLE_VALUES = [
    ("timestamp", " 2025-03-09T2:30:00.250", "2025-03-09 02:30:00"),
    ("timestamp", "09/03/2025 02:30:00", "2025-03-09 02:30:00"),
    ("src_ip", "::ffff:010.0.00.1", "10.0.0.1"),
    ("dst_ip", "10.0.0.100:8080 ", "10.0.0.100"),
    ("protocol", "17", "UDP"),
    ("protocol", "tcp ", "TCP"),
    ("flag", "syn-ack", "SYN-ACK"),
    ("label", "Normal ", "normal"),
]
UNREPAIRABLE_VALUES = [
    ("timestamp", "2025-03-09"),
    ("timestamp", "2025-03-09 02:30:00+01:00"),
    ("timestamp", "30/02/2025 02:30:00"),
    ("src_ip", "2001:db8::1"),
    ("src_ip", " 10.0.0.300"),
    ("dst_ip", None),
    ("protocol", "IPv6/ICMP"),
    ("label", "Unreviewed"),
]


def test_repairs_value_only_if_result_is_valid(spark):
    cases = REPAIRABLE_VALUES + [
        (column, text, text) for column, text in UNREPAIRABLE_VALUES
    ]
    repaired_df = repair_logged_flows(
        make_df(spark, [flow() | {name: old} for name, old, _ in cases], "flows")
    )
    assert [row.asDict() for row in repaired_df.collect()] == [
        flow() | {name: new, "repaired": "" if old == new else name}
        for name, old, new in cases
    ]
    assert set(rows(repair_logged_flows(repaired_df), "repaired")) == {("",)}


def test_counts_duplicates_and_treats_only_server_to_client_record_as_mirror(spark):
    reverse_flow = flow(
        src_ip="203.0.113.1", dst_ip="10.0.0.1", src_port=443, dst_port=40000
    )
    flows = [
        flow(),
        flow(),
        reverse_flow,
        reverse_flow,
        flow(None),
        reverse_flow | {"timestamp": None},
    ]
    deduped_df = deduplicate_flows(make_df(spark, flows, "flows"))
    assert rows(deduped_df, "timestamp", "dst_port", "copies") == [
        (None, 443, 1),
        (None, 40000, 1),
        (reverse_flow["timestamp"], 443, 2),
    ]
    assert deduplicate_flows(deduped_df).count() == 3


def test_deduplication_shuffles_once_without_upstream_buffering(spark, tmp_path):
    flows_df = read_table(spark, write_tables(tmp_path, flows=scan(100)), "flows")
    plan_tree = get_physical_plan(deduplicate_flows(flows_df)).partition("\n\n")[0]
    assert plan_tree.count("Exchange") == 1
    assert not re.search("Aggregate|Sort|Join", plan_tree.partition("Exchange")[2])


@pytest.mark.parametrize("varying", ["src_port", "bytes_sent"])
def test_partition_size_stays_bounded_for_large_input(spark, varying):
    values_df = spark.range(40_000).select(col("id").cast("int").alias(varying))
    flows_df = values_df.crossJoin(make_df(spark, [flow()], "flows").drop(varying))
    deduped_df = deduplicate_flows(flows_df, rows_per_task=1000)
    partition_sizes = [
        size for _, size in deduped_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 1500


def test_deduplication_matches_reference_sql_for_skewed_connections(
    spark, tmp_path, either_join
):
    hosts = ("10.0.0.1", "203.0.113.1", None)
    ports = (443, 40000, None)
    key_combinations = [
        flow(
            src_ip=src_ip,
            dst_ip=dst_ip,
            src_port=src_port,
            dst_port=dst_port,
            protocol=protocol,
        )
        for src_ip, dst_ip, src_port, dst_port in product(hosts, hosts, ports, ports)
        for protocol in ("TCP", "UDP", None)
    ]
    reverse_flow = flow(
        src_ip="203.0.113.1", dst_ip="10.0.0.1", src_port=443, dst_port=40000
    )
    hot_flows = [
        flow(),
        flow(src_port=None),
        *(reverse_flow | {"protocol": p} for p in ("TCP", "6", None)),
    ]
    variants = [
        record | {"packets": packets} for record in hot_flows for packets in range(30)
    ]
    data_dir = write_tables(
        tmp_path, flows=key_combinations + 50 * hot_flows + variants
    )
    deduped_df = deduplicate_flows(
        read_table(spark, data_dir, "flows"), rows_per_task=200
    )
    assert assert_matches_reference_sql(deduped_df, "drop_repeated_flows", data_dir)
