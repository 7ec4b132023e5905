"""Explicit schemas for flow logs and related tables. Schema inference is never used."""

from pyspark.sql import types

TEXT = types.StringType()
INT = types.IntegerType()
BIGINT = types.LongType()
DOUBLE = types.DoubleType()
BOOLEAN = types.BooleanType()
DATE = types.DateType()
TIME = types.TimestampNTZType()


def build_schema(**columns: types.DataType) -> types.StructType:
    """Build a schema in which every column is nullable."""
    return types.StructType(
        [types.StructField(name, dtype) for name, dtype in columns.items()]
    )


# The twelve fields of a raw flow record, in file order. The timestamp is an unparsed string.
_LOGGED_FLOW = {
    "timestamp": TEXT,
    "src_ip": TEXT,
    "dst_ip": TEXT,
    "src_port": INT,
    "dst_port": INT,
    "protocol": TEXT,
    "bytes_sent": BIGINT,
    "bytes_received": BIGINT,
    "duration_ms": INT,
    "packets": INT,
    "flag": TEXT,
    "label": TEXT,
}
PARSED_FLOW = _LOGGED_FLOW | {"timestamp": TIME}

FLOW_SCHEMA = build_schema(**_LOGGED_FLOW)
FLOW_COLUMNS = tuple(_LOGGED_FLOW)
COUNTER_COLUMNS = ("bytes_sent", "bytes_received", "duration_ms", "packets")

PROTOCOLS = ("TCP", "UDP", "ICMP")
# TCP flags, ordered from a refused connection to a completed one. Non-TCP flows use N/A.
FLAGS = ("SYN", "RST", "SYN-ACK", "ACK", "PSH-ACK", "FIN", "N/A")
MAX_PORT = 65535

# Flow labels assigned by analysts.
NORMAL_LABEL = "normal"
ATTACK_LABELS = ("port_scan", "ddos", "exfiltration")
KNOWN_LABELS = (NORMAL_LABEL, *ATTACK_LABELS)

FEED_SCHEMA = build_schema(
    record_id=BIGINT, flow_id=BIGINT, sensor_id=BIGINT, received_at=TIME, **_LOGGED_FLOW
)

TABLE_SCHEMAS = {
    "flows": FLOW_SCHEMA,
    "flow_feed": FEED_SCHEMA,
    "flow_lines": build_schema(file_id=BIGINT, line_no=BIGINT, raw_line=TEXT),
    "leases": build_schema(
        lease_id=BIGINT, ip=TEXT, device_id=BIGINT, starts_at=TIME, ends_at=TIME
    ),
    "watchlist": build_schema(
        indicator_id=BIGINT,
        ip=TEXT,
        category=TEXT,
        confidence=INT,
        valid_from=TIME,
        valid_to=TIME,
    ),
    "networks": build_schema(
        network_id=BIGINT, cidr=TEXT, zone_name=TEXT, owner_name=TEXT
    ),
    "allow_rules": build_schema(
        rule_id=BIGINT, anomaly_type=TEXT, src_prefix=TEXT, dst_prefix=TEXT, reason=TEXT
    ),
}
