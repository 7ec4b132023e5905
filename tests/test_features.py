"""Tests for the seven per-flow features, covering boundary values and nulls."""

import pytest

from flowguard import enrich
from flowguard.schema import FLOW_COLUMNS
from tests.support import make_enriched_df, flow, parsed

EXAMPLES = {
    "hour": [({"at": "2025-03-09 02:30:00"}, 2), ({"at": "soon"}, None)],
    "day_of_week": [
        ({"at": "2025-03-09 00:00:00"}, 1),
        ({"at": "2025-03-08 23:59:59"}, 7),
        ({"at": None}, None),
    ],
    "is_off_hours": [
        ({"at": "2025-03-09 00:00:00"}, 1),
        ({"at": "2025-03-09 06:59:59"}, 1),
        ({"at": "2025-03-09 07:00:00"}, 0),
        ({"at": "2025-03-09 23:59:59"}, 0),
        ({"at": None}, None),
    ],
    "ratio_bytes": [
        ({"bytes_sent": 100, "bytes_received": 8}, 12.5),
        ({"bytes_received": 0}, -1.0),
        ({"bytes_received": -5}, -1.0),
        ({"bytes_received": None}, -1.0),
        ({"bytes_sent": None}, None),
    ],
    "bytes_per_packet": [
        ({"bytes_sent": 100, "packets": 8}, 12.5),
        ({"packets": 0}, 0.0),
        ({"packets": None}, 0.0),
        ({"bytes_sent": None}, None),
    ],
    "is_internal_src": [
        ({"src_ip": "192.168.1.2"}, 1),
        ({"src_ip": "10.0.9.2"}, 1),
        ({"src_ip": "10.1.0.1"}, 0),
        ({"src_ip": " 10.0.9.2"}, 0),
        ({"src_ip": None}, None),
    ],
    "port_category": [
        ({"dst_port": -1}, "well_known"),
        ({"dst_port": 1023}, "well_known"),
        ({"dst_port": 1024}, "registered"),
        ({"dst_port": 49151}, "registered"),
        ({"dst_port": 49152}, "ephemeral"),
        ({"dst_port": None}, "ephemeral"),
    ],
}


@pytest.mark.parametrize("feature", EXAMPLES)
def test_feature_matches_expected_values(spark, feature):
    inputs, expected = zip(*EXAMPLES[feature], strict=True)
    flows_df = make_enriched_df(spark, [flow(**overrides) for overrides in inputs])
    assert tuple(row[feature] for row in flows_df.collect()) == expected


def test_features_follow_source_columns_in_fixed_order(spark):
    assert make_enriched_df(spark, []).columns == [*FLOW_COLUMNS, *EXAMPLES]


def test_internal_ip_prefixes_are_configurable(spark):
    flows_df = parsed(spark, [flow(src_ip="172.16.0.1"), flow(src_ip="10.0.0.1")])
    assert [row.is_internal_src for row in enrich(flows_df, ["172.16."]).collect()] == [
        1,
        0,
    ]
