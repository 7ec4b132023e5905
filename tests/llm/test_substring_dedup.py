import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from flowguard.llm.anchors import find_segments
from flowguard.llm.arrays import flatten_strings
from flowguard.llm.deep_shallow import sort_suffixes
from flowguard.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import sort_rows, rows


def brute_force(input_rows, window):
    texts = [(text or "").encode() for _, text in input_rows]
    counts = Counter(
        t[start : start + window] for t in texts for start in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(input_rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        retained = np.frombuffer(text, np.uint8)[~removed].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained


@pytest.mark.parametrize(("depth", "shallow"), [(5, 8), (40, 8), (45, 16), (200, 64)])
def test_deep_shallow_sort_matches_builtin_sort(depth, shallow):
    rng = random.Random(depth)
    phrases = [bytes(rng.choices(b"\x00a\xff", k=rng.randint(1, 70))) for _ in range(4)]
    text = b"".join(rng.choices(phrases, k=40))
    starts = np.arange(len(text))
    stops = np.minimum(
        starts + np.array(rng.choices([3, 50, 999], k=len(text))), len(text)
    )
    result = sort_suffixes(np.frombuffer(text, np.uint8), starts, stops, depth, shallow)
    suffixes = [text[a:b][:depth].ljust(depth, b"\0") for a, b in zip(starts, stops)]
    ordered = [suffixes[index] for index in np.argsort(result.rank)]
    assert ordered == sorted(suffixes)
    assert result.lcp[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


@pytest.mark.parametrize(("window", "anchor"), [(1, 1), (12, 3), (200, 32), (200, 200)])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(window, anchor):
    texts = [
        "",
        generate_text(1, 7000),
        "ab",
        "a" * 300,
        "shifted " + generate_text(1, 7000),
        "",
    ]
    data, offsets = flatten_strings(pa.array(texts))
    anchors, covered = {}, []
    for start, stop, anchor_start, digest in zip(
        *find_segments(data, offsets, window, anchor)
    ):
        for window_start in range(start, stop - window + 1):
            assert 0 <= anchor_start - window_start <= window - anchor
            selected = (anchor_start - window_start, digest)
            assert (
                anchors.setdefault(
                    data[window_start : window_start + window].tobytes(), selected
                )
                == selected
            )
            covered.append(window_start)
    assert covered == [
        p for a, b in zip(offsets, offsets[1:]) for p in range(a, b - window + 1)
    ]


def test_removal_matches_brute_force(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        passage[300:500],
    ]
    texts += [
        passage[600:700],
        passage[700:800],
        passage[600:800],
        "y" * 200,
        "z" * 201,
    ]
    texts += [
        generate_text(n, 30)
        + generate_text(2, 60 + n)
        + generate_text(-n, 9)
        + generate_text(3, 50)
        for n in range(4, 24)
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_repeated_substrings(documents(spark, input_rows), block_bytes=4000)
    assert rows(result) == sort_rows(brute_force(input_rows, 200))


def test_splitting_oversized_buckets_preserves_result(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab", k=rng.randint(0, 90))) for _ in range(40)]
    input_rows = list(
        enumerate([*texts, *[texts[1]] * 20, "ab" * 40, generate_text(1, 30)])
    )
    result = remove_repeated_substrings(
        documents(spark, input_rows), window=18, bucket_limit=2
    )
    assert rows(result) == sort_rows(brute_force(input_rows, 18))


def test_whole_characters_preserves_utf8_boundaries_and_uses_bucketed_scan(spark):
    docs = documents(spark, [(1, "é shared é"), (2, "© shared è")])
    result = remove_repeated_substrings(docs, window=8, whole_characters=True)
    assert rows(result, "kept") == sort_rows([("éé".encode(),), ("©è".encode(),)])
    assert "Bucketed: true" in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_deduplicates_large_periodic_text(spark):
    input_rows = [
        (1, f"<{'a' * 3_000_000}>"),
        (2, f"[{'word ' * 400_000}]"),
        (3, f"({'a' * 200})"),
    ]
    assert rows(
        remove_repeated_substrings(documents(spark, input_rows)), "spans", "kept"
    ) == [
        ([(1, 201)], b"()"),
        ([(1, 2_000_001)], b"[]"),
        ([(1, 3_000_001)], b"<>"),
    ]
