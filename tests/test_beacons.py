"""Tests for detecting beacons (channels with periodic contacts). All flows are synthetic."""

import random
from datetime import datetime
from itertools import pairwise
from math import inf
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from flowguard.detection import rhythms
from flowguard.detection.rhythms import detect_beacons
from flowguard.functions.times import DAY
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    flow,
    parsed,
    rows,
    get_shuffle_row_counts,
)

HOST, SITE = "10.0.0.1", "203.0.113.1"


def make_beacon_flows(num_contacts: int, **changes) -> list[dict]:
    return [flow(after(NOON, 60 * n), **changes) for n in range(num_contacts)]


def test_infrequent_channels_are_filtered_before_single_flow_shuffle(spark):
    infrequent_flows = [
        row
        for port in range(1000, 1100)
        for row in make_beacon_flows(20, dst_port=port)
    ]
    beacons_df = detect_beacons(
        parsed(spark, [*make_beacon_flows(500), *infrequent_flows])
    )
    assert sum(get_shuffle_row_counts(beacons_df)) < 2 * 500
    assert rows(beacons_df) == [(HOST, SITE, 443, 500, NOON, 60.0, 0.0)]


def test_hot_channel_is_deduplicated_before_shuffle(spark):
    copies = explode(sequence(lit(1), lit(5000)))
    beacons_df = detect_beacons(
        parsed(spark, make_beacon_flows(21)).withColumn("copy", copies)
    )
    assert sum(get_shuffle_row_counts(beacons_df)) < 1000
    assert rows(beacons_df) == [(HOST, SITE, 443, 21, NOON, 60.0, 0.0)]


def test_duplicate_and_incomplete_flows_do_not_count_as_contacts(spark):
    flows = [
        *make_beacon_flows(21) * 2,
        *make_beacon_flows(20, dst_port=80) * 2,
        *(
            flow(timestamp, dst_port=port)
            for timestamp in (None, "", "noon")
            for port in (80, 443)
        ),
        *[flow(dst_port=22), flow(None, dst_port=23)] * 30,
        *make_beacon_flows(30, src_ip=None),
        *make_beacon_flows(30, dst_ip=None),
        *make_beacon_flows(30, dst_port=None),
    ]
    assert rows(detect_beacons(parsed(spark, flows))) == [
        (HOST, SITE, 443, 21, NOON, 60.0, 0.0)
    ]


@pytest.mark.parametrize("flows", [[], [flow(src_ip=None)], make_beacon_flows(20)])
def test_returns_no_beacons_without_frequent_channels(spark, flows):
    assert rows(detect_beacons(parsed(spark, flows))) == []


@pytest.mark.parametrize("crowded_above", [30, DAY])
def test_hash_collision_does_not_merge_channels(spark, crowded_above):
    ip_a, ip_b = "10.2.106.152", "10.2.74.236"
    flows_df = parsed(
        spark,
        [*make_beacon_flows(21, src_ip=ip_a), *make_beacon_flows(22, src_ip=ip_b)],
    )
    assert (
        flows_df.select(F.hash("src_ip", "dst_ip", "dst_port")).distinct().count() == 1
    )
    beacons_df = detect_beacons(flows_df, crowded_above=crowded_above)
    assert rows(beacons_df, "src_ip", "contacts") == [(ip_a, 21), (ip_b, 22)]


@pytest.mark.parametrize("crowded_above", [0, 40, DAY])
def test_interval_stats_are_exact_for_any_skew_threshold(
    spark, either_join, crowded_above
):
    rng = random.Random(7)
    start = datetime(1969, 12, 31, 23)
    flows, expected = [], []
    spans = [40, 3 * DAY, 2_000_000 * DAY]
    for port, (size, span) in enumerate(
        (size, span) for size in (20, 40, 80) for span in spans
    ):
        seconds = rng.choices(range(span), k=size)
        flows += [flow(after(start, second), dst_port=port) for second in seconds]
        intervals = [
            later - earlier for earlier, later in pairwise(sorted(set(seconds)))
        ]
        if len(intervals) >= 20:
            stats = (
                after(start, min(seconds)),
                fmean(intervals),
                pstdev(intervals) / fmean(intervals),
            )
            expected.append((HOST, SITE, port, len(intervals) + 1, *stats))
    beacons_df = detect_beacons(
        parsed(spark, flows), max_variation=inf, crowded_above=crowded_above
    )
    assert_same_rows(rows(beacons_df), expected)


def test_partition_count_scales_with_flow_count(spark, monkeypatch):
    monkeypatch.setattr(rhythms, "ROWS_PER_TASK", 30)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    assert (
        detect_beacons(
            parsed(spark, make_beacon_flows(30 * num_tasks))
        ).rdd.getNumPartitions()
        == num_tasks
    )
