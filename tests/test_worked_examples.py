"""Tests for named queries on small synthetic datasets with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from flowguard.catalog import discover_queries
from tests.support import (
    NIGHT,
    NOON,
    after,
    to_feed_records,
    assert_same_rows,
    make_flood_flows,
    flow,
    rows,
    scan,
    write_tables,
)

HOUR, DAY = 3600, 86400
SUNDAY = date(2025, 3, 9)
HOST = "10.0.0.1"
SITE = "203.0.113.1"
ONE_PM = after(NOON, HOUR)
TWO_PM = after(NOON, 2 * HOUR)
EXFILTRATION_FIELDS = {"bytes_sent": 2 * 10**8, "bytes_received": 10**6}

# Port scan: one true positive, one false positive and one false negative.
# DDoS: one flood missed because the target replied, and one daytime attack.
# Exfiltration: one true positive.
LABELED_FLOWS = [
    *scan(51, src_ip="found", label="port_scan"),
    flow(src_ip="found", dst_port=1),
    *scan(101, src_ip="audit"),
    *scan(11, src_ip="missed", label="port_scan"),
    *make_flood_flows(401, dst_ip="web", label="ddos"),
    flow(NIGHT, dst_ip="web"),
    flow(src_ip="by day", label="ddos"),
    flow(NIGHT, label="exfiltration", **EXFILTRATION_FIELDS),
]
NETWORKS = [
    (1, "100.64.0.0/16", "isp", "wide"),
    (3, "100.64.1.7/24", "isp", "listed again"),
    (2, "100.64.1.0/24", "lab", "narrow"),
]

# Maps each query name to (input tables, expected rows).
EXAMPLES = {
    "detector_confusion": (
        {"flows": LABELED_FLOWS},
        [
            ("port_scan", 1, 1, 1, 403, 0.5, 0.5),
            ("ddos", 0, 0, 1, 1, None, 0.0),
            ("exfiltration", 1, 0, 0, 1, 1.0, 1.0),
        ],
    ),
    "attack_flow_coverage": (
        {"flows": LABELED_FLOWS},
        [
            ("port_scan", 62, 62, 51, 102, 51 / 62),
            ("ddos", 402, 401, 0, 0, 0.0),
            ("exfiltration", 1, 1, 1, 0, 1.0),
        ],
    ),
    "threshold_sweep": (
        {"flows": LABELED_FLOWS},
        [
            ("port_scan", 10, 3, 2, 1, 0),
            *(("port_scan", limit, 2, 1, 1, 1) for limit in (25, 50)),
            ("port_scan", 100, 1, 0, 1, 2),
            ("port_scan", 200, 0, 0, 0, 2),
            *(("ddos", limit, 0, 0, 0, 1) for limit in (20, 100, 200, 400, 800)),
            *(("ddos_any_reply", limit, 1, 1, 0, 0) for limit in (20, 100, 200, 400)),
            ("ddos_any_reply", 800, 0, 0, 0, 1),
            *(("exfiltration", 10**power, 1, 1, 0, 0) for power in (6, 7, 8)),
            *(("exfiltration", 10**power, 0, 0, 0, 1) for power in (9, 10)),
        ],
    ),
    "learn_detector_thresholds": (
        {"flows": LABELED_FLOWS},
        [("port_scan", 11, 2, 1, 0, 0.8), ("exfiltration", 2 * 10**8, 1, 0, 0, 1.0)],
    ),
    "anomaly_share": (
        {
            "flows": [
                flow(label=label)
                for label in ("normal", "Normal", None, "ddos", "ddos")
            ]
        },
        [(5, 1, 0, 2, 0, 60.0)],
    ),
    "daily_quality_trend": (
        {
            "flows": [
                *[flow(flag=None)] * 3,
                flow(dst_port=65536, packets=-1),
                flow("", protocol="6"),
            ],
        },
        [(SUNDAY, 4, 3, 2, 1, 1, 0), (None, 1, 0, 0, 0, 0, 1)],
    ),
    "port_scan_clock_hour": (
        {
            "flows": [
                *scan(51),
                flow(dst_ip="b", dst_port=1, bytes_sent=152),
                *scan(50, ONE_PM),
            ]
        },
        [(HOST, NOON, 51, 2, 52, 101.0)],
    ),
    "port_scan_sliding_hour": (
        {"flows": scan(30) + scan(21, after(ONE_PM, -1), 100) + scan(35, ONE_PM, 200)},
        [(HOST, 56, ONE_PM, after(ONE_PM, -1))],
    ),
    "slow_port_scan": (
        {"flows": scan(50) + scan(2, TWO_PM, 50) + scan(51, dst_ip="at once")},
        [(HOST, SITE, 51, 50, 2, NOON, TWO_PM)],
    ),
    "host_sweep": (
        {
            "flows": [
                *(flow(dst_ip=str(n), bytes_received=None) for n in range(52)),
                flow(dst_ip="0"),
            ],
        },
        [(HOST, 443, NOON, 51, 1, 53)],
    ),
    "scan_incidents": (
        {
            "flows": scan(51, NIGHT)
            + scan(51)
            + scan(51, ONE_PM, 11, dst_ip="b")
            + scan(50, TWO_PM)
        },
        [
            (HOST, NIGHT, after(NIGHT, HOUR), 1, 51, 51, 1),
            (HOST, NOON, TWO_PM, 2, 102, 61, 2),
        ],
    ),
    "scan_time_to_detect": (
        {
            "flows": [
                *scan(50, after(NOON, 5)),
                *scan(2, after(NOON, 9), 50),
                *scan(3, after(NOON, 10)),
            ],
        },
        [(HOST, NOON, after(NOON, 5), after(NOON, 9), 4, 3)],
    ),
    "scan_exposed_services": (
        {
            "flows": [
                *scan(51, bytes_received=0),
                *(flow(t, dst_ip="10.0.0.9") for t in (NOON, NIGHT)),
            ],
        },
        [("10.0.0.9", 443, 1, 1, NOON, NOON)],
    ),
    "ddos_unanswered_any_hour": (
        {
            "flows": [
                *make_flood_flows(401, NOON, dst_ip=SITE),
                flow(),
                flow(bytes_received=None),
                *make_flood_flows(400),
            ]
        },
        [(SITE, NOON, 401, 2_005_000, 401, 1)],
    ),
    "exfiltration_nightly_outbound": (
        {
            "flows": [
                flow(after(NIGHT, 1), bytes_sent=403 * 10**6, bytes_received=10**6),
                flow(NIGHT, bytes_received=0),
                flow(NIGHT, dst_ip="10.0.0.9", **EXFILTRATION_FIELDS),
            ]
        },
        [(SUNDAY, HOST, SITE, 403_000_100, 201.0, 2, NIGHT)],
    ),
    "volume_spikes": (
        {
            "flows": [
                flow(after(NOON, -days_ago * DAY), bytes_sent=bytes_sent)
                for days_ago, bytes_sent in {8: 999, 7: 10, 2: 20, 1: 30, 0: 60}.items()
            ]
        },
        [(HOST, SUNDAY, 60, 3, 20.0, 4.0)],
    ),
    "beaconing_pairs": (
        {"flows": [flow(after(NOON, 60 * n + 3 * (n % 2))) for n in [*range(21), 0]]},
        [(HOST, SITE, 443, 21, NOON, 60.0, 0.05)],
    ),
    "login_port_bursts": (
        {
            "flows": [
                flow(after(NOON, offset), dst_port=22)
                for offset in [0, *[299] * 20, 300, 300]
            ]
        },
        [(HOST, SITE, 22, 22, after(NOON, 300), 23)],
    ),
    "case_evidence": (
        {
            "flows": [
                flow(NIGHT, **EXFILTRATION_FIELDS),
                flow(NOON, **EXFILTRATION_FIELDS),
            ]
        },
        [("exfiltration", NIGHT, *[*flow(**EXFILTRATION_FIELDS).values()][1:])],
    ),
    "suppress_allowed_cases": (
        {
            "flows": LABELED_FLOWS,
            "allow_rules": [(9, None, "a", None, ""), (4, "port_scan", "au", None, "")]
            + [(1, "port_scan", None, "", ""), (2, None, "10_", None, "")],
        },
        [
            ("port_scan", "audit", None, 12, 101, True, 4),
            ("port_scan", "found", None, 12, 52, False, None),
            ("exfiltration", HOST, SITE, None, 1, False, None),
        ],
    ),
    "scanned_then_exfiltrated": (
        {
            "flows": scan(51, NIGHT, src_ip="s", dst_ip=HOST)
            + [
                flow(after(NIGHT, days * DAY), **EXFILTRATION_FIELDS)
                for days in (0, 2, 3)
            ]
        },
        [("s", HOST, NIGHT, SITE, after(NIGHT, 2 * DAY), 2 * 10**8)],
    ),
    "flood_source_networks": (
        {
            "flows": make_flood_flows(401)
            + [flow(NIGHT, dst_ip="10.0.0.80", bytes_received=0)],
            "networks": NETWORKS,
        },
        [
            ("10.0.0.80", 2, "wide", 201, 201, 1_005_000),
            ("10.0.0.80", 2, "narrow", 200, 200, 1_000_000),
            ("10.0.0.80", 2, None, 1, 1, 100),
        ],
    ),
    "flood_shared_sources": (
        {
            "flows": [
                *make_flood_flows(550, dst_ip="z"),
                *make_flood_flows(550, NOON, 450, dst_ip="a"),
                *make_flood_flows(550, NOON, 901),
            ],
        },
        [("z", NIGHT, "a", NOON, 100, 0.1)],
    ),
    "device_uploads_by_lease": (
        {
            "flows": [flow(NIGHT), flow(NOON), flow(ONE_PM), flow(src_ip="10.0.0.2")],
            "leases": [(1, HOST, 7, NIGHT, None), (2, HOST, 8, NOON, ONE_PM)],
        },
        [(7, 2, 1, 200, 100), (8, 1, 1, 100, 0), (None, 1, 1, 100, 0)],
    ),
    "watchlist_hits": (
        {
            "flows": [flow(NIGHT), flow(NOON, src_ip=SITE)],
            "watchlist": [
                (1, SITE, "a", 50, NIGHT, NOON),
                (2, SITE, "b", 50, NIGHT, None),
            ],
        },
        [
            (1, SITE, "a", 1, 1, 300, NIGHT, NIGHT),
            (2, SITE, "b", 2, 2, 600, NIGHT, NOON),
        ],
    ),
    "build_blocklist": (
        {
            "flows": [
                flow(NIGHT, dst_ip=f"203.0.113.{n}", **EXFILTRATION_FIELDS)
                for n in (1, 2, 3, 4, "05")
            ],
            "flow_feed": to_feed_records(
                [
                    flow(),
                    flow(src_ip="203.0.113.2", dst_ip="203.0.113.3", label="ddos"),
                ],
                NOON,
            ),
        },
        [
            ("203.0.113.1/32", 1, 1, 0, 1),
            ("203.0.113.2/31", 2, 1, 1, 0),
            ("203.0.113.4/32", 1, 0, 0, 0),
        ],
    ),
    "top_talkers_daily": (
        {"flows": [flow(src_ip=ip) for ip in "abcdefghijkk"]},
        [(SUNDAY, 1, "k", 200, 2, 1 / 6)]
        + [
            (SUNDAY, rank, ip, 100, 1, 1 / 12) for rank, ip in enumerate("abcdefghi", 2)
        ],
    ),
    "traffic_rollup": (
        {
            "flows": [
                flow(protocol=None),
                flow(protocol=None, dst_port=None, bytes_sent=None),
            ]
        },
        [
            (0, None, None, None, 2, 1, 100, 400),
            (1, SUNDAY, None, None, 2, 1, 100, 400),
            (2, SUNDAY, None, None, 2, 1, 100, 400),
            (3, SUNDAY, None, "well_known", 1, 1, 100, 200),
            (3, SUNDAY, None, "ephemeral", 1, 1, 0, 200),
        ],
    ),
    "weekly_traffic_profile": (
        {
            "flows": [
                flow(),
                flow(after(NOON, 7 * DAY), src_ip="x", label="ddos"),
                flow(None),
            ]
        },
        [
            (
                day,
                hour,
                *((2, 1, 1, 200, 1.0) if (day, hour) == (1, 12) else (0, 0, 0, 0, 0.0)),
            )
            for day in range(1, 8)
            for hour in range(24)
        ],
    ),
    "hourly_traffic_entropy": (
        {"flows": [flow(src_ip=ip, dst_port=None) for ip in (*"aabc", None)]},
        [(NOON, 5, 1.5, 0.0, None)],
    ),
    "zone_traffic_matrix": (
        {
            "flows": [flow(src_ip="100.64.1.1", dst_ip="100.64.2.1"), flow(), flow()],
            "networks": NETWORKS,
        },
        [("lab", "isp", 1, 1, 100, 200), (None, None, 2, 1, 200, 400)],
    ),
    "host_profiles": (
        {
            "flows": [
                flow(NIGHT),
                flow(NOON, dst_port=80),
                flow(None, dst_ip=HOST, bytes_received=0),
            ],
        },
        [
            (HOST, 3, 1, 1, 300, 500, None, NIGHT, NOON),
            (SITE, 0, 2, 1, 400, 200, 80, NIGHT, NOON),
        ],
    ),
    "new_external_peers": (
        {
            "flows": [flow(), flow(src_ip="seen", dst_ip=HOST)],
            "flow_feed": to_feed_records(
                [flow(dst_ip=ip) for ip in (SITE, "seen", "new", "new")],
                NOON,
                flow_id=1,
            ),
        },
        [(HOST, "seen", 1, NOON, False), (HOST, "new", 1, NOON, True)],
    ),
    "new_internal_services": (
        {
            "flows": [
                flow(dst_ip=HOST),
                flow(dst_ip=HOST, dst_port=22, bytes_received=0),
            ],
            "flow_feed": to_feed_records(
                [flow(dst_ip=HOST, dst_port=p) for p in (443, 22, 22)], NOON
            ),
        },
        [(HOST, "TCP", 22, 1, 2, NOON)],
    ),
    "service_mix_drift": (
        {"flows": scan(2) * 10, "flow_feed": to_feed_records(scan(4) * 6, NOON)},
        [(HOST, 20, 24, 0.5, 2)],
    ),
    "flow_sessions": (
        {
            "flows": [
                flow(),
                flow(after(NOON, 1800), dst_port=80),
                flow(after(ONE_PM, 1)),
            ]
        },
        [
            (HOST, SITE, NOON, after(NOON, 1800), 2, 2, 200, 400),
            (HOST, SITE, after(ONE_PM, 1), after(ONE_PM, 1), 1, 1, 100, 200),
        ],
    ),
    "peak_concurrent_flows": (
        {
            "flows": [
                flow(duration_ms=1000),
                flow(duration_ms=1001),
                *[flow(after(NOON, 1))] * 2,
            ]
        },
        [(SITE, 3, after(NOON, 1), 4)],
    ),
    "service_percentiles": (
        {"flows": [flow(bytes_sent=10 * n) for n in range(1, 102)]},
        [("TCP", 443, 101, 510, 960, 1000, 1010, 1)],
    ),
    "label_signatures": (
        {
            "flows": [
                flow(bytes_sent=bytes_sent, duration_ms=None)
                for bytes_sent in (0, 200, 400)
            ]
        },
        [
            ("normal", "bytes_sent", 3, 200.0, 200.0, 200.0),
            ("normal", "bytes_received", 3, 200.0, 0.0, 200.0),
            ("normal", "duration_ms", 0, None, None, None),
            ("normal", "packets", 3, 2.0, 0.0, 2.0),
            ("normal", "ratio_bytes", 3, 1.0, 1.0, 1.0),
            ("normal", "bytes_per_packet", 3, 100.0, 100.0, 100.0),
            ("normal", "is_off_hours", 3, 0.0, 0.0, 0.0),
            ("normal", "is_internal_src", 3, 1.0, 0.0, 1.0),
        ],
    ),
    "border_bandwidth": (
        {
            "flows": [
                flow(
                    after(NOON, 200),
                    duration_ms=450_000,
                    bytes_sent=2700,
                    bytes_received=-1,
                ),
            ],
        },
        [
            (NOON, 1, 0.0, 16.0),
            (after(NOON, 300), 1, 0.0, 48.0),
            (after(NOON, 600), 1, 0.0, 8.0),
        ],
    ),
    "stepping_stones": (
        {
            "flows": [
                flow(after(NOON, offset), src_ip=source, dst_ip=target, dst_port=22)
                for offset, (source, target) in {
                    0: "ab",
                    7: "ba",
                    300: "bc",
                    301: "bd",
                }.items()
            ]
        },
        [("a", "b", "c", 1, after(NOON, 300), 300)],
    ),
    "mine_attack_signatures": (
        {
            "flows": [flow(protocol="UDP", flag="SYN", label="ddos")] * 4
            + [flow(protocol="UDP", flag="SYN"), flow(protocol="UDP"), flow(flag="SYN")]
        },
        [("ddos", "UDP", "SYN", None, None, None, None, None, 5, 4, 0.8, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, because a single small job leaves most cores idle."""
    queries = discover_queries()

    def run_query(name, data_dir):
        return rows(queries[name](spark, write_tables(data_dir, **EXAMPLES[name][0])))

    items = (item for item in request.session.items if item.module is request.module)
    query_names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
