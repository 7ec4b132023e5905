"""Tests that approximate queries match exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from flowguard.sketches import queries
from flowguard.sketches.frequencies import find_heavy_hitter_pairs
from flowguard.sketches.sampling import sample_by_size
from tests.support import (
    NIGHT,
    NOON,
    after,
    make_flood_flows,
    flow,
    make_df,
    rows,
    scan,
    write_tables,
)

DAY = 86400


def test_approx_port_scan_estimates_distinct_ports(spark, tmp_path):
    flows = (
        3 * scan(46, src_ip="few")
        + 2 * scan(56, src_ip="some")
        + scan(5000, None, src_ip=None)
    )
    flows += [flow(src_ip="some", dst_port=None)]
    assert rows(
        queries.approx_port_scan(spark, write_tables(tmp_path, flows=flows))
    ) == [
        (None, None, pytest.approx(5000, rel=0.05), 5000),
        ("some", 12, pytest.approx(56, rel=0.05), 113),
    ]


def test_approx_ddos_estimates_sources_and_applies_exact_byte_filters(spark, tmp_path):
    flows = (
        make_flood_flows(3000, dst_ip=None)
        + 2 * make_flood_flows(364, dst_ip="few")
        + make_flood_flows(500, NOON, dst_ip="day")
    )
    flows += [
        *make_flood_flows(500, dst_ip="answering"),
        flow(NIGHT, dst_ip="answering", bytes_received=1),
    ]
    assert rows(queries.approx_ddos(spark, write_tables(tmp_path, flows=flows))) == [
        (None, 2, pytest.approx(3000, rel=0.05), 3000 * 5000, 3000)
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(1)
    sizes = {
        None: [-1],
        "TCP": [int(rng.lognormvariate(8, 3)) - 9 for _ in range(30_000)],
    }
    flows = [
        flow(protocol=key, bytes_sent=n, packets=None)
        for key in sizes
        for n in sizes[key]
    ]
    quantiles = queries.approx_flow_quantiles(
        spark, write_tables(tmp_path, flows=flows)
    ).collect()

    assert Counter(row.measure for row in quantiles) == dict.fromkeys(
        ["bytes_sent", "bytes_received", "duration_ms"], 10
    )
    for row in (row for row in quantiles if row.measure == "bytes_sent"):
        values = sorted(sizes[row.protocol])
        tolerance = row.n / 1000 + 1
        min_rank = bisect_left(values, row.approx_value) + 1
        max_rank = bisect_right(values, row.approx_value)
        assert row.n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= row.n * row.percent / 100 <= max_rank + tolerance


def test_finds_heavy_hitters_when_distinct_pairs_exceed_sketch_capacity(spark):
    flows = (
        make_flood_flows(1801)
        + [flow(src_ip="heavy")] * 100
        + [flow(src_ip="almost")] * 99
    )
    flows += [flow(src_ip=None)] * 500
    heavy_hitters_df = find_heavy_hitter_pairs(
        make_df(spark, flows, "flows").repartition(7), min_share=0.05
    )
    assert rows(heavy_hitters_df, "src_ip", "approx_flows", "total_flows") == [
        ("heavy", 100, 2000)
    ]


def test_weekly_counts_merge_sketches_over_seven_calendar_days(spark, tmp_path):
    sources_by_day = {
        day: range(300 * day, 300 * day + 900) for day in (0, 1, 2, 6, 7, 20)
    }
    flows = [flow(None), flow(src_ip=None)]
    for day, source_ids in sources_by_day.items():
        flows += 2 * make_flood_flows(
            len(source_ids), after(NOON, day * DAY), source_ids.start
        )
    counts_df = queries.source_count_rollup(spark, write_tables(tmp_path, flows=flows))

    def count_weekly_sources(end_day):
        return len(
            {
                n
                for day in range(end_day - 6, end_day + 1)
                for n in sources_by_day.get(day, [])
            }
        )

    assert [row[2:] for row in rows(counts_df)] == [
        (
            1800,
            pytest.approx(900, rel=0.05),
            pytest.approx(count_weekly_sources(day), rel=0.05),
        )
        for day in sources_by_day
    ]


def test_sampling_keeps_all_large_flows_and_estimates_small_flows(spark, tmp_path):
    flows = [flow(bytes_sent=10_000)] * 20_000 + [
        flow(bytes_sent=n) for n in (10**5, 0, -1, None)
    ]
    flows += [
        flow(protocol=None, bytes_sent=10**12),
        flow(protocol="GRE", bytes_sent=1),
    ]
    assert rows(
        queries.sampled_traffic_estimate(spark, write_tables(tmp_path, flows=flows))
    ) == [
        (None, 1, 1, 1, 10**12),
        ("GRE", 1, 0, 0, 0),
        (
            "TCP",
            20_001,
            1,
            pytest.approx(2001, rel=0.1),
            pytest.approx(200_100_000, rel=0.1),
        ),
    ]


def test_sampled_flow_weight_is_at_least_threshold(spark):
    flows_df = make_df(
        spark, [flow(bytes_sent=size) for size in [9] * 50 + [25]], "flows"
    )
    sample_df = sample_by_size(flows_df, threshold=10)
    assert set(rows(sample_df, "bytes_sent", "weight")) == {(9, 10), (25, 25)}
