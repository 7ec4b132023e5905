"""Tests for the three detection rules: thresholds, options and reported labels."""

import pytest

from flowguard import (
    ExfiltrationRule,
    FloodRule,
    Grain,
    PortScanRule,
    detect,
    detect_all,
)
from flowguard.detection.evaluation import sweep_thresholds
from tests.support import (
    NIGHT,
    NOON,
    after,
    make_enriched_df,
    make_flood_flows,
    flow,
    rows,
    scan,
)

DAY = 86400


def upload(dst_ip, bytes_sent, reply=1, at=NIGHT, **overrides) -> dict:
    return flow(
        at, dst_ip=dst_ip, bytes_sent=bytes_sent, bytes_received=reply, **overrides
    )


def test_port_scan_requires_over_fifty_distinct_ports_and_sorts_descending(spark):
    flows = 2 * scan(50, src_ip="fifty") + [flow(src_ip="fifty", dst_port=None)]
    flows += scan(51, src_ip="just over") + scan(70, src_ip="wide")
    assert [
        tuple(case)
        for case in detect(make_enriched_df(spark, flows), PortScanRule()).collect()
    ] == [
        ("wide", 12, 70, 70, 100.0, "normal"),
        ("just over", 12, 51, 51, 100.0, "normal"),
    ]


def test_groups_by_hour_of_day_unless_grain_is_clock_hour(spark):
    flows_df = make_enriched_df(
        spark, scan(30) + scan(30, after(NOON, DAY), first_port=100)
    )
    assert rows(detect(flows_df, PortScanRule()), "distinct_ports") == [(60,)]
    hourly_df = detect(flows_df, PortScanRule(limit=29, grain=Grain.CLOCK_HOUR))
    assert rows(hourly_df, "hour_start", "distinct_ports") == [
        (NOON, 30),
        (after(NOON, DAY), 30),
    ]


def test_flood_requires_many_sources_high_volume_no_replies_and_off_hours(spark):
    flows = [
        *make_flood_flows(401, dst_ip="flooded"),
        *make_flood_flows(400, dst_ip="too few sources"),
        *make_flood_flows(500, dst_ip="too few bytes", bytes_sent=2000),
        *make_flood_flows(401, dst_ip="replies unknown", bytes_received=None),
        *make_flood_flows(401, NOON, dst_ip="by day"),
    ]
    assert rows(detect(make_enriched_df(spark, flows), FloodRule())) == [
        ("flooded", 2, 401, 401 * 5000, 0, 401, "normal")
    ]


@pytest.mark.parametrize(
    ("tolerance", "cases"), [(0, 0), (199, 0), (200, 1), (None, 1)]
)
def test_single_reply_above_tolerance_suppresses_flood_detection(
    spark, tolerance, cases
):
    flows_df = make_enriched_df(
        spark, [*make_flood_flows(401, dst_ip="web"), flow(NIGHT, dst_ip="web")]
    )
    assert detect(flows_df, FloodRule(reply_tolerance=tolerance)).count() == cases


def test_exfiltration_requires_high_volume_high_ratio_internal_source_and_off_hours(
    spark,
):
    flows = [
        upload("leak", 100_000_001),
        upload("at the size limit", 100_000_000),
        upload("at the ratio limit", 200_000_000, reply=2_000_000),
        upload("diluted", 201_000_000, reply=1_000_000),
        upload("diluted", 0, reply=0),
        upload("by day", 10**9, at=NOON),
        upload("from outside", 10**9, src_ip="10.1.0.1"),
    ]
    assert rows(
        detect(make_enriched_df(spark, flows), ExfiltrationRule()), "dst_ip"
    ) == [("leak",)]


def test_exfiltration_includes_internal_destinations_unless_outbound_only(spark):
    flows_df = make_enriched_df(
        spark, [upload("10.0.0.9", 10**9), upload("203.0.113.9", 10**9)]
    )
    assert detect(flows_df, ExfiltrationRule()).count() == 2
    outbound_df = detect(flows_df, ExfiltrationRule(outbound_only=True))
    assert rows(outbound_df, "dst_ip") == [("203.0.113.9",)]


@pytest.mark.parametrize("other_labels", [0, 124, 125, 500])
def test_case_uses_label_of_earliest_flow(spark, other_labels):
    def make_scan_flows(src_ip, *first_labels, at=NOON):
        later_flows = scan(51, at and after(at, 1), src_ip=src_ip, label="a")
        return later_flows + [
            flow(at, src_ip=src_ip, label=label) for label in first_labels
        ]

    flows = [
        *make_scan_flows("before 1970", "z", at=NOON.replace(year=1960)),
        *make_scan_flows("tie", "é", None, "z"),
        *make_scan_flows("unlabelled", None),
        *make_scan_flows("untimed", None, "z", at=None),
        *(flow(label=f"note {number}") for number in range(other_labels)),
    ]
    cases_df = detect(make_enriched_df(spark, flows).repartition(5), PortScanRule())
    assert rows(cases_df, "src_ip", "label") == [
        ("before 1970", "z"),
        ("tie", "z"),
        ("unlabelled", None),
        ("untimed", "a"),
    ]


def test_ports_and_flows_are_not_double_counted_across_labels(spark):
    labels = ("normal", "port_scan", None)
    flows = [row for label in labels for row in scan(50, src_ip="fifty", label=label)]
    flows += [row for label in labels for row in scan(51, src_ip="mixed", label=label)]
    flows += scan(51, None, src_ip="never normal", label="z")
    assert rows(
        detect(make_enriched_df(spark, flows).repartition(3), PortScanRule())
    ) == [
        ("mixed", 12, 51, 153, 100.0, "normal"),
        ("never normal", None, 51, 51, 100.0, "z"),
    ]


def test_detects_cases_when_all_labels_are_null(spark):
    assert rows(
        detect(make_enriched_df(spark, scan(51, label=None)), PortScanRule()), "label"
    ) == [(None,)]


def test_detect_all_matches_individual_rule_results(spark):
    flows_df = make_enriched_df(
        spark, scan(51) + scan(52, src_ip=None) + make_flood_flows(401)
    )
    detections = detect_all(flows_df)
    for rule in detections.rules:
        assert (
            detections.by_rule()[rule.name].collect()
            == detect(flows_df, rule).collect()
        )
    assert detections.summary().collect() == [
        ("port_scan", 2),
        ("ddos", 1),
        ("exfiltration", 0),
    ]
    assert rows(detections.strongest(1), "anomaly_type", "cases_detected", "score") == [
        ("ddos", 1, 401),
        ("port_scan", 2, 52),
    ]


def test_detect_all_rejects_duplicate_rule_types(spark):
    with pytest.raises(ValueError, match="one of each kind"):
        detect_all(
            make_enriched_df(spark, []), [PortScanRule(), PortScanRule(limit=10)]
        )


def test_threshold_sweep_requires_same_grouping_per_rule_type(spark):
    trials = {
        "daily": (FloodRule(), [1]),
        "hourly": (FloodRule(grain=Grain.CLOCK_HOUR), [1]),
    }
    with pytest.raises(ValueError, match="same groups"):
        sweep_thresholds(make_enriched_df(spark, []), trials)


def test_unused_counters_do_not_cause_overflow(spark):
    large_flows = [flow(bytes_sent=2**62 + 1, bytes_received=2**62 + 1)] * 2
    assert (
        detect_all(make_enriched_df(spark, scan(51) + large_flows)).cases.count() == 1
    )
