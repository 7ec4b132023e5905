"""Tests for matching flows against a watchlist. All IP addresses and indicators are synthetic."""

from unittest.mock import patch

from flowguard.investigation.watchlist import Watchlist
from flowguard.operators import lookup
from tests.support import (
    NIGHT,
    NOON,
    after,
    flow,
    make_df,
    parsed,
    rows,
    get_shuffle_row_counts,
)

WATCHLISTED_IP = "203.0.113.1"


def make_indicator(
    indicator_id: int, ip: str | None = WATCHLISTED_IP, since=NIGHT, until=None
) -> tuple:
    return (indicator_id, ip, None, None, since, until)


def test_large_watchlist_join_filters_unmatched_flows_before_shuffle(
    spark, no_broadcasts
):
    indicators = [make_indicator(n, f"203.0.113.{n}") for n in range(200)]
    unmatched_flows = [
        flow(src_ip=f"client-{n}", dst_ip=f"server-{n}") for n in range(5000)
    ]
    watchlist = Watchlist(make_df(spark, indicators, "watchlist"))
    hits_df = watchlist.hits(parsed(spark, [flow(), *unmatched_flows]))
    assert max(get_shuffle_row_counts(hits_df)) < len(unmatched_flows) / 10
    assert rows(hits_df) == [(1, WATCHLISTED_IP, None, 1, 1, 300, NOON, NOON)]


def test_typical_watchlist_requires_one_shuffle_per_lookup_table(spark):
    indicators = [
        make_indicator(n, f"203.0.113.{n % 5}", after(NIGHT, n), NOON)
        for n in range(20)
    ]
    with patch.object(
        lookup, "materialize", wraps=lookup.materialize
    ) as materialize_spy:
        Watchlist(make_df(spark, indicators, "watchlist"))
    assert [
        len(get_shuffle_row_counts(*call.args))
        for call in materialize_spy.call_args_list
    ] == [1, 1, 1]


def test_hits_count_duplicates_and_ignore_nulls_and_flows_outside_validity_period(
    spark, either_join
):
    three_days_later = after(NOON, 3 * 86400)
    indicators = [
        make_indicator(1, until=NOON),
        make_indicator(2, until=NOON),
        make_indicator(3, since=three_days_later),
        make_indicator(3, since=three_days_later),
        make_indicator(4, ip=None),
        make_indicator(5, since=NOON, until=NIGHT),
    ]
    flows = [
        flow(NIGHT),
        flow(NIGHT),
        flow(NIGHT, src_ip=None, bytes_sent=None),
        flow(NIGHT, dst_ip=None),
        flow(after(NIGHT, -1)),
        flow(NOON),
        flow(None),
        flow(three_days_later, src_ip=WATCHLISTED_IP),
    ]
    hits_df = Watchlist(make_df(spark, indicators, "watchlist")).hits(
        parsed(spark, flows)
    )
    assert rows(hits_df) == [
        (1, WATCHLISTED_IP, None, 3, 1, 800, NIGHT, NIGHT),
        (2, WATCHLISTED_IP, None, 3, 1, 800, NIGHT, NIGHT),
        (3, WATCHLISTED_IP, None, 2, 2, 600, three_days_later, three_days_later),
    ]
