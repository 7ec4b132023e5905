import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from flowguard.llm import decontamination
from flowguard.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    collect_retained_docs,
)
from tests.support import make_df, sort_rows, rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "What is the sum of 2 and 2, if é equals 4?"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def expected_overlap(text, items, window):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := split_normalized_words(item)), window)
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1) if size
        }
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids - {"None"}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("benchmark_bytes", [10_000, 150])
def test_overlap_matches_brute_force_regardless_of_benchmark_sharding(
    spark, benchmark_bytes
):
    rng = random.Random(0)

    def generate_letters(count):
        return " ".join(rng.choices("abcdE", k=count))

    items = [(n, generate_letters(rng.randint(3, 12))) for n in range(5, 16)]
    items += [
        items[0],
        (5, "One!"),
        (None, "two, words"),
        (20, None),
        (21, "?!"),
        (22, "日本語"),
    ]
    input_rows = [
        *((n, generate_letters(n)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, input_rows)
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, 4, benchmark_bytes)
    expected = sort_rows(
        (doc_id, *expected_overlap(text, items, 4)) for doc_id, text in input_rows
    )
    assert rows(result_df.drop("spans")) == expected


def test_hash_collisions_do_not_cause_false_matches():
    with patch.object(decontamination, "_MULTIPLIER", np.uint64(0)):
        index = BenchmarkIndex(
            pa.table({"item_id": ["1", "2"], "text": ["a b c", "c a"]}), 2
        )
        matches = index.scan(pa.array(["b a c", "c a", "b c", "b", "c"]))
    assert matches.field("item_ids").to_pylist() == [[], ["2"], ["1"], [], []]


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [
        (1, generate_text(1, 40)),
        (2, None),
        (None, ""),
        (3, "What is the sum of 2 and 2, if"),
    ]
    contaminated_row = (
        4,
        f"Ünï: {QUESTION.replace('sum of', 'SUM--of')} Then {QUESTION}",
    )
    docs_df = documents(spark, [*clean_rows, contaminated_row, contaminated_row])
    benchmark_df = make_df(spark, [(0, QUESTION)], ITEM_SCHEMA)
    assert sort_rows(
        collect_retained_docs(decontaminate(docs_df, benchmark_df), docs_df)
    ) == sort_rows(clean_rows)
    edited_rows = collect_retained_docs(
        decontaminate(docs_df, benchmark_df, remove="spans"), docs_df
    )
    assert sort_rows(edited_rows) == sort_rows(clean_rows + [(4, "Ünï: ? Then ?")] * 2)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert rows(result_df) == [(1, 12, 0, [], [], False)]
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(0, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
