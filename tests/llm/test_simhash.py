import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from flowguard.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    collect_retained_docs,
    split_words,
)
from tests.support import make_df, sort_rows, rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text, width=3):
    words = split_words(lower_ascii(text))
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    votes = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return to_signed_int64(sum(vote << bit for bit, vote in enumerate(votes)))


def find_close_pairs(values):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def find_connected_groups(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in groups[left]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


@pytest.fixture(scope="module")
def corpus():
    words = generate_text(1, 1500).split()
    variants = [
        " ".join([f"new{n}" for n in range(n_edits)] + words[n_edits:])
        for n_edits in range(0, 50, 2)
    ]
    texts = [
        *variants,
        variants[3].upper(),
        *[generate_text(2, 90)] * 30,
        *(generate_text(n, 90) for n in range(3, 20)),
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    fingerprints = [fingerprint(text) for _, text in input_rows]
    groups = find_connected_groups(fingerprints, find_close_pairs(fingerprints))
    assert max(map(len, groups.values())) > 5
    member_ids = [
        [i for (i, _), other in zip(input_rows, fingerprints) if other in groups[fp]]
        for fp in fingerprints
    ]
    canonical_ids = [
        min((i for i in ids if i is not None), default=None) for ids in member_ids
    ]
    return input_rows, fingerprints, canonical_ids, groups


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(width):
    texts = [text[:3000] for _, text in make_edge_case_rows() if text is not None] + [
        "a b c d",
        "",
    ]
    assert compute_fingerprints(pa.array(texts), width).tolist() == [
        fingerprint(t, width) for t in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(radius):
    masks = build_covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32
    for bits in combinations([1 << position for position in range(64)], radius):
        assert not all(map(sum(bits).__and__, masks))


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    bit_positions = rng.sample(range(63), 23) + [63]
    bit_flips = (rng.sample(bit_positions, rng.randint(2, 9)) for _ in range(400))
    values = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in flipped))
        for flipped in bit_flips
    }
    df = make_df(spark, [(value,) for value in values], "fingerprint bigint")
    expected = find_connected_groups(values, find_close_pairs(values))
    assert 20 < len(set(expected.values())) < 380
    assert (
        find_connected_groups(
            values, rows(find_near_duplicate_edges(df, radius=3, bucket_limit=8))
        )
        == expected
    )


def test_groups_match_brute_force(spark, corpus):
    input_rows, fingerprints, canonical_ids, _ = corpus
    expected = sort_rows(
        zip([doc_id for doc_id, _ in input_rows], fingerprints, canonical_ids)
    )
    assert rows(find_near_duplicate_groups(documents(spark, input_rows))) == expected


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    input_rows, fingerprints, canonical_ids, groups = corpus
    docs = documents(spark, input_rows)
    retained = collect_retained_docs(drop_near_duplicates(docs), docs)
    expected = {
        (canonical_id, groups[fp])
        for canonical_id, fp in zip(canonical_ids, fingerprints)
    }
    assert len(retained) == len(expected)
    assert {
        (row[0], groups[fingerprints[input_rows.index(row)]]) for row in retained
    } == expected


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
