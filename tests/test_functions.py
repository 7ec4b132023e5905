"""Tests for the timestamp, IP address and numeric column functions."""

import ipaddress
from datetime import datetime

from flowguard.functions import times
from flowguard.functions.addresses import ipv4_number, is_cidr
from flowguard.functions.numbers import log_bucket
from tests.support import make_df


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


def test_parse_time_returns_null_for_invalid_or_malformed_timestamps(spark):
    invalid_values = [
        None,
        "",
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-03-09 2:30:00",
        " 2025-03-09 02:30:00",
        "2025-03-09 02:30:00\n",
        "2025-03-09 02:30:00.5",
        "2025-03-09 24:00:00",
        "2025-02-29 02:30:00",
    ]
    assert apply_column_function(spark, times.parse_time, invalid_values) == [
        None
    ] * len(invalid_values)


def test_time_functions_preserve_wall_clock_time_in_dst_gap_and_before_epoch(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1, 1, 1, 0, 59),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    seconds = [int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps]
    hour_starts = [ts.replace(minute=0, second=0) for ts in timestamps]

    assert (
        apply_column_function(spark, times.parse_time, map(str, timestamps))
        == timestamps
    )
    assert (
        apply_column_function(spark, times.hour_start, timestamps, "timestamp_ntz")
        == hour_starts
    )
    assert (
        apply_column_function(spark, times.epoch_seconds, timestamps, "timestamp_ntz")
        == seconds
    )
    assert (
        apply_column_function(spark, times.from_epoch_seconds, seconds, "bigint")
        == timestamps
    )


def test_ipv4_number_converts_only_valid_ipv4_addresses(spark):
    valid = ["0.0.0.0", "10.0.1.130", "255.255.255.255"]
    invalid = [
        None,
        "",
        "10.0.0",
        "10.0.0.256",
        "10.0.00.1",
        " 10.0.0.1",
        "10.0.0.1:80",
        "::1",
    ]
    expected = [int(ipaddress.ip_address(address)) for address in valid]
    assert apply_column_function(spark, ipv4_number, valid + invalid) == expected + [
        None
    ] * len(invalid)


def test_is_cidr_requires_prefix_length_from_0_to_32(spark):
    cidrs = ["0.0.0.0/0", "10.0.0.7/32", "10.0.0.0/33", "10.0.0.0/08", "10.0.0.0"]
    assert apply_column_function(spark, is_cidr, cidrs) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_log_bucket_preserves_order(spark):
    values = [-(2**63), -1000, -1, 0, 1, 2, 1000, 2**63 - 1]
    buckets = apply_column_function(
        spark, lambda value: log_bucket(value, 8), values, "bigint"
    )
    assert buckets == sorted(set(buckets))
