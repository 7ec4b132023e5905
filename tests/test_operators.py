"""Tests comparing the skew-resistant operators with brute-force Python implementations."""

import ipaddress
import random
from datetime import datetime
from itertools import accumulate, combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
)

from flowguard.operators import similarity
from flowguard.operators.address_plan import AddressPlan
from flowguard.operators.components import label_components
from flowguard.operators.lookup import BROADCAST_SETTING, Lookup
from flowguard.operators.ordered import (
    compute_peak_overlap,
    with_running_totals,
    with_next_second,
)
from flowguard.operators.ranks import get_values_at_ranks
from flowguard.operators.timeline import Timeline, with_period_bounds
from flowguard.session import session_settings
from tests.support import after, make_df, sort_rows, get_physical_plan, rows

DAY = 86400


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(spark, either_join, how):
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 10 END")
    fact_df = spark.range(3000, numPartitions=6).withColumn("key", key)
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (1, None), (None, "c")], "key bigint, value string"
    )
    expected_df = fact_df.join(
        lookup_df, fact_df.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert rows(
        Lookup(lookup_df).join(fact_df, ["key"], how, nulls_match=True)
    ) == rows(expected_df)


def test_lookup_matches_int_and_bigint_join_keys(spark, either_join):
    lookup_df = make_df(spark, [(1,), (2,)], "id int")
    fact_df = make_df(spark, [(1,), (3,), (2**40,)], "id bigint")
    assert rows(Lookup(lookup_df).join(fact_df, ["id"], "semi")) == [(1,)]


def test_possible_matches_has_no_false_negatives_and_few_false_positives(spark):
    key = expr("nullif(id, 0)").alias("key")
    lookup = Lookup(spark.range(1000).select(key.cast("int").alias("key")))
    fact_df = spark.range(50_000).select(key)
    candidate_keys = {
        value for (value,) in rows(lookup.possible_matches(fact_df, ["key"]))
    }
    assert candidate_keys >= {None, *range(1, 1000)}
    assert len(candidate_keys) < 2000


@pytest.mark.parametrize("wrap", [concat, struct, array])
def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(
    spark, no_broadcasts, wrap
):
    def get_join_plan(text_length):
        lookup_df = spark.range(10).withColumn(
            "text", wrap(repeat(lit("x"), text_length))
        )
        with session_settings(spark, {BROADCAST_SETTING: "10000"}):
            return get_physical_plan(Lookup(lookup_df).join(spark.range(100), ["id"]))

    assert "SortMergeJoin" not in get_join_plan(text_length=10)
    assert "SortMergeJoin" in get_join_plan(text_length=1000)


def test_task_retry_does_not_duplicate_stored_rows_or_row_count(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    lookup = Lookup(
        spark.range(50_000, numPartitions=2).mapInArrow(fail_once, "id bigint")
    )
    assert lookup.row_count == lookup.stored.count() == 50_000


def test_hot_key_is_spread_across_partitions_when_broadcast_is_disabled(
    spark, no_broadcasts
):
    skewed_df = spark.range(90_000, numPartitions=32).select(
        expr("if(id % 3 = 0, 0, id) AS id")
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = Lookup(spark.range(90_000)).join(skewed_df, ["id"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 6


def test_running_totals_accumulate_across_blocks(spark, rng):
    values = {key: [rng.randint(-5, 9) for _ in range(40)] for key in "ab"}
    records = [(key, n, value) for key in values for n, value in enumerate(values[key])]
    totals_df = with_running_totals(
        make_df(spark, records, "key string, n int, value int"),
        ["key"],
        floor(col("n") / 7),
        "n",
        ["value"],
    )
    assert rows(totals_df, "key", "n", "running_value", "all_value") == [
        (key, n, running_total, sum(values[key]))
        for key in values
        for n, running_total in enumerate(accumulate(values[key]))
    ]


def test_next_second_is_found_across_day_boundaries(spark, rng):
    seconds = sorted(rng.sample(range(-5 * DAY, 15 * DAY), 30))
    df = make_df(
        spark, [("key", second) for second in seconds], "key string, second bigint"
    )
    result_df = with_next_second(df, "key", "second", "next")
    assert rows(result_df, "second", "next") == list(
        zip(seconds, [*seconds[1:], None], strict=True)
    )


def test_peak_overlap_counts_intervals_across_day_boundaries(spark, rng):
    records = [
        (rng.randrange(12), rng.randint(-2, 2) * DAY + rng.randint(-3, 3), length)
        for length in [1, 1, 1, 2, 5, DAY, 3 * DAY] * 40
    ]
    expected = []
    for key in range(12):
        intervals = [
            range(start, start + length)
            for row_key, start, length in records
            if row_key == key
        ]
        neg_peak, second = min(
            (-sum(x.start in other for other in intervals), x.start) for x in intervals
        )
        expected.append((key, -neg_peak, second, len(intervals)))
    df = make_df(spark, records, "key int, start bigint, length bigint")
    assert (
        rows(compute_peak_overlap(df, ["key"], col("start"), col("length"))) == expected
    )


@pytest.mark.parametrize("cells", [8, 1000])
def test_values_at_ranks_are_exact_regardless_of_pass_count(spark, rng, cells):
    groups = {
        None: [5],
        "crowded": [10**9 + rng.randrange(500) for _ in range(400)],
        "repeated": [0] * 300 + [rng.randint(-(10**6), 10**6) for _ in range(100)],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    ranks = {"last": lambda n: n, "middle": lambda n: floor(n / 2) + 1}
    sizes_df = make_df(spark, records, "key string, size bigint")
    assert rows(get_values_at_ranks(sizes_df, ["key"], "size", ranks, cells)) == [
        (key, name, value, len(values), sum(other > value for other in values))
        for key, values in groups.items()
        for name, value in (
            ("last", max(values)),
            ("middle", sorted(values)[len(values) // 2]),
        )
    ]


@pytest.mark.parametrize("min_jaccard", [0.1, 0.5, 1.0])
def test_similar_sets_finds_every_pair(spark, rng, monkeypatch, min_jaccard):
    monkeypatch.setattr(similarity, "_SETS_PER_CHUNK", 8)
    sets = [{0, *rng.sample(range(1, 30), rng.randint(0, 20))} for _ in range(60)]
    sets += [members | {1000 + n} for n, members in enumerate(sets[:10])] + sets[:10]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= min_jaccard
    ]
    memberships = [(n, member) for n, members in enumerate(sets) for member in members]
    df = make_df(spark, memberships + memberships[:50], "set_id int, member int")
    assert rows(similarity.find_similar_sets(df, min_jaccard, min_size=3)) == expected


@pytest.mark.parametrize("crowded_above", [0, 10, 1000])
def test_timeline_attaches_period_active_at_event_time(spark, rng, crowded_above):
    periods = []
    for rank in range(60):
        start = rng.randint(-DAY, DAY) + rng.choice([0, 0.5])
        length = rng.choice(
            [-5, 0, 1, 16, 300, 5000, 70_000, *([None] if rank < 9 else [])]
        )
        periods.append(
            (rng.choice("aaaaaaab"), rank, start, length and start + length or None)
        )
    bounds = {int(bound) for _, _, start, end in periods for bound in (start, end or 0)}
    events = [
        (key, bound + offset)
        for key in ("a", "b", None)
        for bound in bounds
        for offset in (-1, 0, 1)
    ]

    def get_active_rank(key, second):
        started = [
            (rank, end)
            for k, rank, start, end in periods
            if k == key and start <= second
        ]
        return max(
            (rank for rank, end in started if end is None or second < end), default=None
        )

    epoch = datetime(1970, 1, 1)
    records = [
        (k, rank, after(epoch, a), b and after(epoch, b)) for k, rank, a, b in periods
    ]
    periods_df = make_df(
        spark, records, "key string, rank int, since timestamp_ntz, until timestamp_ntz"
    )
    timeline = Timeline(
        with_period_bounds(periods_df, "key", "since", "until"),
        "key",
        struct("rank"),
        crowded_above,
    )
    left_joined_df = timeline.attach(
        make_df(spark, events, "key string, second bigint"), "second"
    )
    expected = sort_rows(
        (key, second, get_active_rank(key, second)) for key, second in events
    )
    assert rows(left_joined_df, "key", "second", "in_force.rank") == expected
    inner_joined_df = timeline.attach(
        make_df(spark, events, "key string, second bigint"), "second", "inner"
    )
    expected_matches = [row for row in expected if row[-1] is not None]
    assert rows(inner_joined_df, "key", "second", "in_force.rank") == expected_matches


def test_address_plan_uses_longest_prefix_match(spark, rng, either_join):
    base = int(ipaddress.ip_address("100.64.0.0"))
    addresses = [
        ipaddress.ip_address(base ^ rng.getrandbits(bits % 33)) for bits in range(200)
    ]
    cidrs = [f"{rng.choice(addresses)}/{length % 33}" for length in range(66)]
    networks = [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]

    def get_zone(address):
        return str(
            min(
                (-net.prefixlen, n) for n, net in enumerate(networks) if address in net
            )[1]
        )

    networks_df = make_df(
        spark, [(n, cidr, str(n), None) for n, cidr in enumerate(cidrs)], "networks"
    )
    hosts_df = make_df(
        spark, [(str(address),) for address in [*addresses, "printer"]], "ip string"
    )
    expected = [(str(address), get_zone(address)) for address in addresses] + [
        ("printer", None)
    ]
    assert rows(
        AddressPlan(networks_df, "zone_name").attach(hosts_df, "ip", "zone")
    ) == sort_rows(expected)


@pytest.mark.parametrize("n_links", [0, 150])
def test_components_match_brute_force_and_only_labels_remain_stored(
    spark, rng, either_join, stored_steps, n_links
):
    edges = [tuple(rng.sample(range(-100, 100), 2)) for _ in range(n_links)]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    steps_before = stored_steps()
    invalid_edges = [(500, 500), (501, None), (None, None)]
    labels = label_components(
        make_df(spark, [*edges, *edges, *invalid_edges], "a bigint, b bigint")
    )
    actual = rows(
        labels.table.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(members for _, members in actual) == sorted(map(sorted, expected))
    assert all(component in members for component, members in actual)
    assert len(stored_steps() - steps_before) == 1
