"""Tests for graph algorithms on difficult topologies: long chains, hubs and shared services."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from flowguard.graph.communities import find_communities
from flowguard.graph.components import connected_components
from flowguard.graph.pagerank import page_rank
from flowguard.graph.queries import host_communities
from flowguard.graph.reach import compute_earliest_arrivals, compute_hop_distances
from tests.support import NOON, after, flow, make_df, parsed, rows, write_tables

EDGE_SCHEMA = "src_ip string, dst_ip string"


def make_hosts_df(spark, *hosts):
    return make_df(spark, [(host,) for host in hosts], "ip string")


def test_long_chain_forms_single_component(spark):
    chain = [f"chain {n:04d}" for n in range(2000)]
    edges = [
        *pairwise(chain),
        *(("hub", f"spoke {n}") for n in range(50)),
        ("self", "self"),
    ]
    components_df = connected_components(make_df(spark, edges, EDGE_SCHEMA))
    assert Counter(rows(components_df, "component_ip", "component_size")) == {
        ("chain 0000", 2000): 2000,
        ("hub", 51): 51,
    }


def test_hop_distances_use_nearest_origin_and_break_ties_by_smallest_ip(
    spark, either_join
):
    edges_df = make_df(spark, [*pairwise("zpqra"), ("x", "y")], EDGE_SCHEMA)
    assert rows(
        compute_hop_distances(
            edges_df, make_hosts_df(spark, "z", "a", "a", "lone", None)
        )
    ) == [
        ("a", 0, "a"),
        ("lone", 0, "lone"),
        ("p", 1, "z"),
        ("q", 2, "a"),
        ("r", 1, "a"),
        ("z", 0, "z"),
    ]


def test_earliest_arrivals_use_indirect_path_when_direct_edge_is_too_late(spark):
    accesses = [
        ("o", "b", 9),
        ("o", "a", 1),
        ("a", "b", 2),
        ("b", "c", 3),
        ("c", "d", 3),
    ]
    flows = [
        flow(after(NOON, offset), src_ip=a, dst_ip=b)
        for a, b, offset in [*accesses, ("c", "o", 5)]
    ]
    flows.append(flow(None, src_ip="o", dst_ip="e"))
    assert rows(
        compute_earliest_arrivals(parsed(spark, flows), make_hosts_df(spark, "o"))
    ) == [
        ("a", after(NOON, 1), "o"),
        ("b", after(NOON, 2), "a"),
        ("c", after(NOON, 3), "b"),
    ]


def test_page_rank_matches_power_iteration_on_graph_with_hub(spark, either_join):
    rng = random.Random(3)
    edges = {(str(rng.randrange(10)), str(rng.randrange(30))) for _ in range(60)}
    edges |= {("0", str(n)) for n in range(1, 40)}
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = next_scores

    ranks_df = page_rank(
        make_df(spark, [*edges, *edges], EDGE_SCHEMA), iterations=7, edges_per_shard=8
    )
    assert dict(rows(ranks_df, "ip", "score")) == pytest.approx(scores, rel=1e-9)


def test_shared_server_does_not_merge_communities(spark, tmp_path):
    cliques = [[f"10.0.{subnet}.{n}" for n in range(6)] for subnet in range(4)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(host, "192.168.0.53") for clique in cliques for host in clique] * 3
    edges += [("10.0.0.0", "203.0.113.1"), ("10.0.9.9", None), ("10.0.9.9", "10.0.9.9")]
    data_dir = write_tables(
        tmp_path, flows=[flow(src_ip=a, dst_ip=b) for a, b in edges]
    )
    rows_by_ip = {row.ip: row for row in host_communities(spark, data_dir).collect()}

    assert set(rows_by_ip) == {
        "192.168.0.53",
        *(host for clique in cliques for host in clique),
    }
    for clique in cliques:
        assert {rows_by_ip[host].community_ip for host in clique} == {clique[0]}
        assert all(rows_by_ip[host].inside_share >= 5 / 8 for host in clique)


def test_isolated_host_pair_forms_community(spark):
    communities_df = find_communities(
        make_df(spark, [("a", "b"), ("c", "d")], EDGE_SCHEMA)
    )
    assert rows(communities_df, "community_ip") == [("a",), ("a",), ("c",), ("c",)]


def test_recovers_planted_communities_in_large_sparse_graph(spark, stored_steps):
    rng = random.Random(0)
    steps_before = stored_steps()
    hosts = [str(number) for number in rng.sample(range(6000), 6000)]

    def sample_neighbour(node):
        same_community = rng.random() < 0.75
        return (
            node // 300 * 300 + rng.randrange(300)
            if same_community
            else rng.randrange(6000)
        )

    edges = [(node, sample_neighbour(node)) for node in [*range(6000)] * 3]
    edges_df = make_df(
        spark, [(hosts[a], hosts[b]) for a, b in edges if a != b], EDGE_SCHEMA
    )
    assignments = find_communities(edges_df).collect()
    assert 18 <= len({row.community_ip for row in assignments}) <= 24
    assert sum(row.inside_share for row in assignments) / len(assignments) >= 0.7
    assert len(stored_steps() - steps_before) == 1


def test_hop_distances_store_one_row_per_host_on_long_chain(spark, stored_steps):
    steps_before = stored_steps()
    hosts = [f"{n:02}" for n in range(12)]
    hops_df = compute_hop_distances(
        make_df(spark, pairwise(hosts), EDGE_SCHEMA), make_hosts_df(spark, hosts[0])
    )
    assert rows(hops_df, "hops") == [(hops,) for hops in range(12)]
    step_dfs = [spark.read.parquet(str(path)) for path in stored_steps() - steps_before]
    assert sum(df.count() for df in step_dfs if "best" in df.columns) == 12
