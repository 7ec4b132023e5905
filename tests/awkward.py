"""Generate a small dataset of edge cases and malformed records.

All data, including the corrupted lines and malicious addresses, is synthetic test data.
"""

import random
from datetime import datetime

from tests.support import (
    HEADER,
    NIGHT,
    NOON,
    after,
    csv_line,
    make_flood_flows,
    flow,
    scan,
)

DAY = 86400
INTERNAL_IPS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.130",
    "192.168.0.1",
    "192.168.0.2",
    "10.0.0.1 ",
]
EXTERNAL_IPS = [
    "203.0.113.1",
    "203.0.113.200",
    "10.1.0.1",
    "0.0.0.0",
    "255.255.255.255",
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    " 10.0.0.1",
    "10.0.00.1",
    "10.0.0.256",
    "2001:db8::1",
    "ｈost",
    "𝐡ost",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "clock not set",
    "2025-03-09",
    "2025-03-09T02:30:00",
    "2025-03-09 2:30:00",
    "2025-03-09 02:30:00 ",
    "2025-03-09 24:00:00",
    "2025-03-09 23:59:60",
    "2025-02-29 02:30:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "2036-02-29 06:59:59",
]
# Every time threshold used by the jobs, plus one second below and above it.
BOUNDARY_OFFSETS = [
    limit + delta for limit in (1, 300, 600, 900, 1800, 3600) for delta in (-1, 0, 1)
]


def generate_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    flows = (
        _make_background_flows(rng)
        + _make_scan_flows(rng)
        + _make_flood_flows()
        + _make_upload_flows()
        + _make_periodic_flows(rng)
        + _make_graph_flows()
    )
    flows += rng.sample(flows, 40)
    rng.shuffle(flows)
    feed_flows = (
        _make_background_flows(rng)
        + _make_scan_flows(rng)
        + _make_flood_flows()
        + _make_upload_flows()
        + _make_probe_flows(rng)
    )
    return {
        "flows": flows,
        "flow_feed": _make_feed(rng, feed_flows),
        "flow_lines": _make_log_lines(rng, flows),
        "leases": _make_leases(rng),
        "watchlist": _make_watchlist(rng),
        "networks": NETWORKS,
        "allow_rules": ALLOW_RULES,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    hours = rng.choice([-3, 0, 0, 4, 10])
    days = rng.choice([-5, -4, -3, -1, 0, 0, 0, 1])
    return after(NIGHT, days * DAY + hours * 3600 + rng.choice(BOUNDARY_OFFSETS))


def _make_background_flows(rng: random.Random) -> list[dict]:
    addresses = 3 * (INTERNAL_IPS + EXTERNAL_IPS) + EDGE_CASE_ADDRESSES
    ports = [None, -1, 0, 22, 63, 64, 443, 445, 1023, 1024, 3389, 49151, 49152, 65536]
    counters = [None, -1, 0, 0, 1, 999, 1000, 1001, 600_000, 2**31 - 1]
    protocols = ["TCP", "TCP", "UDP", "UDP", None, "", "tcp", "TCP ", "06", "a/b=c%"]
    labels = [None, "normal", "normal", "Normal", "port_scan", "ddos", "exfiltration"]
    flows = [
        flow(
            (
                _random_timestamp(rng)
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_TIMESTAMPS)
            ),
            src_ip=rng.choice(addresses),
            dst_ip=rng.choice(addresses),
            src_port=rng.choice(ports),
            dst_port=rng.choice(ports),
            protocol=rng.choice(protocols),
            bytes_sent=rng.choice([*counters, rng.randrange(10**6), 2**40]),
            bytes_received=rng.choice(counters),
            duration_ms=rng.choice(counters),
            packets=rng.choice(counters),
            flag=rng.choice([None, "SYN", "ACK", "N/A", "SYN,ACK"]),
            label=rng.choice(labels),
        )
        for _ in range(1200)
    ]
    column_swaps = {"src_ip": "dst_ip", "src_port": "dst_port"}
    column_swaps |= {b: a for a, b in column_swaps.items()}
    return flows + [
        row | {a: row[b] for a, b in column_swaps.items()} for row in flows[:100]
    ]


def _make_scan_flows(rng: random.Random) -> list[dict]:
    flows = scan(50, src_ip="198.51.100.50") + scan(
        1, src_ip="198.51.100.50", label=None
    )
    flows += scan(51, src_ip="198.51.100.51", label="port_scan") + scan(51, src_ip=None)
    flows += scan(30, None, src_ip="198.51.100.2", label=None)
    flows += scan(30, "later", first_port=65530, src_ip="198.51.100.2", label="ｚ")
    for day in (0, 1):
        flows += scan(
            30, after(NOON, day * DAY), first_port=100 * day, src_ip="198.51.100.3"
        )
    for hour in (-4, -3, -2, -1, 0, 1, 3):
        flows += scan(
            52, after(NIGHT, hour * 3600), src_ip="198.51.100.4", dst_ip="10.0.9.9"
        )
    for source in range(5, 9):
        for _ in range(260):
            event_time = after(
                NIGHT, rng.randrange(-3, 3) * 1800 + rng.choice(BOUNDARY_OFFSETS)
            )
            flows.append(
                flow(
                    event_time,
                    src_ip=f"198.51.100.{source}",
                    dst_port=rng.randrange(80),
                )
            )
    for source, n_closed_ports in ((60, 50), (61, 51), (62, 52)):
        endpoints = {"src_ip": f"198.51.100.{source}", "dst_ip": "10.0.9.8"}
        flows += scan(n_closed_ports, first_port=100, bytes_received=0, **endpoints)
        flows += [
            flow(after(NOON, second), dst_port=80, **endpoints)
            for second in (-1, 3599, 3600)
        ]
    for port, n_unanswered in ((23, 50), (2323, 51)):
        reply_sizes = [0] * (n_unanswered - 1) + [None, 5]
        flows += [
            flow(
                src_ip="198.51.100.9",
                dst_ip=f"10.0.7.{n}",
                dst_port=port,
                bytes_received=reply_size,
            )
            for n, reply_size in enumerate(reply_sizes)
        ]
    return flows


def _make_flood_flows() -> list[dict]:
    def make_reply(
        event_time: datetime, dst_ip: str | None, bytes_received: int
    ) -> dict:
        return flow(
            event_time, dst_ip=dst_ip, src_ip=None, bytes_received=bytes_received
        )

    return [
        *make_flood_flows(400, dst_ip="10.0.8.1"),
        make_reply(NIGHT, "10.0.8.1", 0),
        *make_flood_flows(401, dst_ip=None, at=after(NIGHT, 2 * 3600), label="ddos"),
        *make_flood_flows(401, dst_ip="10.0.8.2", label="ddos"),
        make_reply(NIGHT, "10.0.8.2", 7),
        make_reply(NIGHT, "10.0.8.2", -7),
        *make_flood_flows(402, first_source=328, dst_ip="10.0.8.3"),
        make_reply(after(NIGHT, DAY), "10.0.8.3", 1),
        *make_flood_flows(
            402, first_source=329, dst_ip="10.0.8.2", at=NOON, label="ddos"
        ),
    ]


def _make_upload_flows() -> list[dict]:
    def make_upload(
        offset_seconds: int,
        dst_ip: str | None,
        bytes_sent: int | None,
        bytes_received: int | None,
    ) -> dict:
        fields = {
            "bytes_sent": bytes_sent,
            "bytes_received": bytes_received,
            "label": "exfiltration",
        }
        return flow(
            after(NIGHT, offset_seconds), src_ip="10.0.9.9", dst_ip=dst_ip, **fields
        )

    return [
        make_upload(0, "203.0.113.10", 100_000_000, 1),
        make_upload(0, "203.0.113.11", 100_000_001, 1),
        make_upload(0, "203.0.113.12", 200_000_000, 2_000_000),
        make_upload(0, "203.0.113.13", 201_000_000, 1_000_000),
        make_upload(DAY, "203.0.113.13", 0, None),
        make_upload(2 * DAY, "203.0.113.14", 10**9, 1),
        make_upload(2 * DAY + 1, "203.0.113.14", None, 1),
        make_upload(5 * 3600 - 1, "192.168.0.9", 10**9, 1),
        make_upload(5 * 3600, "203.0.113.15", 10**9, 1),
        make_upload(0, None, 10**11, 1),
    ]


def _make_periodic_flows(rng: random.Random) -> list[dict]:
    flows = []
    for host, (n_connections, interval, jitter) in enumerate(
        [(20, 60, 0), (21, 7200, 0), (40, 9000, 400)]
    ):
        event_times = (
            after(NIGHT, n * interval + rng.randint(0, jitter))
            for n in range(n_connections)
        )
        flows += [
            flow(event_time, src_ip=f"10.0.6.{host}") for event_time in event_times
        ]
    for host, (n_attempts, interval) in enumerate(
        [(20, 0), (21, 14), (30, 15), (60, 5)]
    ):
        event_times = (
            after(NIGHT, n * interval - 2 * 3600 - 100) for n in range(n_attempts)
        )
        flows += [
            flow(event_time, src_ip=f"198.51.100.{20 + host}", dst_port=22)
            for event_time in event_times
        ]
    return flows


def _make_graph_flows() -> list[dict]:
    """Build a login chain broken by tied timestamps, plus hosts with similar destination sets."""
    hosts = ["192.0.2.66", "10.0.9.9", *(f"10.0.5.{n}" for n in range(6))]
    flows = [
        flow(after(NOON, min(n, 4)), src_ip=hosts[n], dst_ip=hosts[n + 1], dst_port=445)
        for n in range(len(hosts) - 1)
    ]
    target_sets = [range(4), range(5), range(5), range(10), range(11), range(2, 8)]
    for host, targets in enumerate(target_sets):
        flows += [flow(src_ip=f"10.0.4.{host}", dst_ip=f"192.0.2.{n}") for n in targets]
    return flows


def _make_probe_flows(rng: random.Random) -> list[dict]:
    inbound_syn = {"src_ip": "203.0.113.1", "dst_ip": "10.0.0.1", "flag": "SYN"}
    return [
        flow(
            after(NIGHT, rng.choice(BOUNDARY_OFFSETS)),
            bytes_received=rng.choice([0, 1]),
            **inbound_syn,
        )
        for _ in range(60)
    ]


def _make_feed(rng: random.Random, flows: list[dict]) -> list[dict]:
    records = []
    for flow_id, row in enumerate(flows):
        has_edge_case_timestamp = row["timestamp"] in (*EDGE_CASE_TIMESTAMPS, "later")
        event_time = (
            NOON
            if has_edge_case_timestamp
            else datetime.fromisoformat(row["timestamp"])
        )
        is_background = row["src_port"] != 40000
        delays = [0, 0.5, 30, 7200] + ([-0.25, 7200.001, DAY] if is_background else [])
        revised_row = row | {"packets": None, "label": "revised"}
        for payload in rng.choice([[row]] * 8 + [[row, row], [row, revised_row, row]]):
            metadata = {
                "flow_id": (flow_id - 100) * 5000,
                "sensor_id": rng.choice([1, 1, 1, 2, 3]),
                "received_at": max(
                    after(event_time, rng.choice(delays)), after(NIGHT, -DAY)
                ),
            }
            records.append(metadata | payload)
    rng.shuffle(records)
    return [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]


def _make_log_lines(rng: random.Random, flows: list[dict]) -> list[tuple]:
    valid_line = csv_line(flow())
    numeric_edge_cases = ["+80", "-0", "007", " 443", "443 ", "1e3", "1.0", "1,024"]
    numeric_edge_cases += ["2147483648", "9" * 20, "-"]
    edge_case_lines = [
        *(
            "",
            "   ",
            ",",
            '""',
            "# note",
            HEADER,
            valid_line[:30],
            valid_line + ",",
            valid_line + valid_line,
        ),
        valid_line.replace(",", ";"),
        ",".join(f'"{field}"' for field in csv_line(flow(src_ip=None)).split(",")),
        csv_line(flow(flag="ACK," * 3000)),
        *(csv_line(flow(dst_port=text)) for text in numeric_edge_cases),
        *(csv_line(flow(bytes_received=text)) for text in numeric_edge_cases),
    ]
    quoted_header = ",".join(f'"{name}"' for name in HEADER.upper().split(","))
    files = {
        -1: [HEADER],
        2: ["", "  ", quoted_header],
        3: [csv_line(flow("2001-01-01 00:00:00"))],
        2**40: [HEADER.replace("src_ip,dst_ip", "dst_ip,src_ip")],
    }
    for line in [*map(csv_line, flows), *edge_case_lines]:
        rng.choice(list(files.values())).append(line)
    files |= {5: [HEADER + ","], 6: ["", " "], 7: [" " + HEADER, valid_line]}
    lines = [
        (file_id, 3 * n - 4, line)
        for file_id, file_lines in files.items()
        for n, line in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return lines


def _periods(rng: random.Random, addresses: list) -> list[tuple]:
    """Generate overlapping, empty, reversed and open-ended intervals, skewed to the first address."""
    periods = []
    for address in addresses[:1] * 150 + addresses * 4:
        start = after(_random_timestamp(rng), rng.choice([0, 0, -0.5, 0.5]))
        duration = rng.choice(
            [*BOUNDARY_OFFSETS, *BOUNDARY_OFFSETS, -60, 0.25, DAY, None]
        )
        periods.append(
            (address, start, None if duration is None else after(start, duration))
        )
    return periods


def _make_leases(rng: random.Random) -> list[tuple]:
    leases = [
        (lease_id, address, rng.choice([None, *range(30)]), start, end)
        for lease_id, (address, start, end) in enumerate(
            _periods(rng, [*INTERNAL_IPS[:4], None])
        )
    ]
    permanent_lease = (
        -1,
        INTERNAL_IPS[0],
        99,
        datetime(1960, 1, 1),
        datetime(9999, 12, 31),
    )
    return [*leases, *leases[:20], permanent_lease]


def _make_watchlist(rng: random.Random) -> list[tuple]:
    indicators = [
        (
            indicator_id,
            address,
            rng.choice([None, "botnet"]),
            rng.choice([None, 10, 90]),
            start,
            end,
        )
        for indicator_id, (address, start, end) in enumerate(
            _periods(rng, [*EXTERNAL_IPS[:3], "", None])
        )
    ]
    return [*indicators, (-1, "192.0.2.66", "scanner", 50, NOON, NIGHT)]


NETWORKS = [
    (1, "10.0.0.0/7", "campus", "IT"),
    (3, "10.0.0.77/24", "office", "Sales"),
    (2, "10.0.0.0/24", "office", "Finance"),
    (4, "10.0.0.2/32", None, None),
    (5, "10.0.1.128/25", "lab", "Lab"),
    (6, "10.0.1.130/31", "bench", "Lab"),
    (7, "100.64.0.0/23", "isp", "Réseau"),
    (8, "100.64.1.64/27", "isp", None),
    (9, "128.0.0.0/1", "upper half", "Anyone"),
    (10, "203.0.113.0/33", "bad", "Bad"),
    (11, "203.0.113.0/024", "bad", "Bad"),
    (12, " 203.0.113.0/24", "bad", "Bad"),
    (13, "203.0.113.1", "bad", "Bad"),
    (14, "2001:db8::/32", "bad", "Bad"),
    (15, None, "bad", "Bad"),
]

ALLOW_RULES = [
    (9, "port_scan", "", None, "any known source"),
    (4, None, "198.51.100.5", None, None),
    (3, None, "198.51.100.5", None, "repeated"),
    (5, "ddos", "", None, "floods have no source"),
    (6, "exfiltration", "10.0.9.", "203.0.113.1", "partner"),
    (7, "Exfiltration", None, None, "wrong case"),
    (8, None, "10_0", "%", "not wildcards"),
    (2, "ddos", None, "10.0.8.2.", "longer than the address"),
]
