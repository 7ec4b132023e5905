import hashlib
import random
from os.path import commonprefix

from flowguard.llm.line_dedup import dedup_lines, remove_repeated_lines
from flowguard.llm.suffix_array import SuffixArray
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_docs,
    split_words,
)
from tests.support import make_df, sort_rows, rows

LONG_LINE = "x" * 50


def test_ranks_lcps_and_earlier_matches_agree_with_naive_suffix_sort(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(40)]
    texts += ["a" * 15, "ab" * 7, "abXab", texts[0], "Y"]
    digests = [[hashlib.md5(char.encode()).digest() for char in text] for text in texts]
    symbols = [
        (n, position, symbol)
        for n, row in enumerate(digests)
        for position, symbol in enumerate(row)
    ]
    suffixes = {
        (n, position): digests[n][
            position : position + len(texts[n][position:].split("X")[0])
        ]
        for n, position, _ in symbols
        if texts[n][position].islower()
    }
    sorted_suffixes = sorted(suffixes.values())

    symbols_df = make_df(spark, symbols, "sequence int, position int, symbol binary")
    suffix_array = SuffixArray.build(symbols_df, block_ranks=16)
    expected_ranks = [
        (*location, sorted_suffixes.index(suffix))
        for location, suffix in suffixes.items()
    ]
    assert rows(suffix_array.suffixes) == expected_ranks
    lcp_by_rank = {
        r: len(commonprefix(sorted_suffixes[r - 1 : r + 1]))
        for *_, r in expected_ranks
        if r
    }
    assert dict(rows(suffix_array.lcp())) == {
        rank: lcp for rank, lcp in lcp_by_rank.items() if lcp
    }
    max_match_lengths = {
        location: max(
            [0]
            + [
                len(commonprefix([suffix, s]))
                for loc, s in suffixes.items()
                if loc < location
            ]
        )
        for location, suffix in suffixes.items()
    }
    expected = [
        (*location, length) for location, length in max_match_lengths.items() if length
    ]
    assert rows(suffix_array.earlier_matches()) == expected


def test_removes_duplicate_line_runs_after_first_occurrence(spark):
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        ("new\nb\nc\nend", "new\nend"),
        ("a\nalone\nd", "a\nalone\nd"),
        ("a\nb\nc\nd", ""),
        (" \n\na\n\n \nb\n\nrest\n", " \n\nrest\n"),
        (
            f"{LONG_LINE}\n{LONG_LINE[1:]}\nbetween\n{LONG_LINE[1:]}\nand\n{LONG_LINE}",
            None,
        ),
        ("z\nz\nz\nz\nz", "z"),
        ("c\nd\ne\nf", "e\nf"),
        ("top\nb\nc\nd\ne\nA\nb \nc", "top\nA\nb \nc"),
    ]
    cases[5] = (cases[5][0], cases[5][0].removesuffix(f"\n{LONG_LINE}"))
    input_rows = (
        [(n, text) for n, (text, _) in enumerate(cases)]
        + make_edge_case_rows()
        + [(None, "c\nd\nlast")]
    )
    expected_texts = (
        [text for _, text in cases]
        + [text for _, text in make_edge_case_rows()]
        + ["last"]
    )

    def count_nonblank_lines(text):
        return sum(bool(split_words(line)) for line in (text or "").split("\n"))

    result = remove_repeated_lines(documents(spark, input_rows)).collect()
    assert sort_rows(row[:4] for row in result) == sort_rows(
        (
            doc_id,
            expected_text,
            count_nonblank_lines(text),
            count_nonblank_lines(text) - count_nonblank_lines(expected_text),
        )
        for (doc_id, text), expected_text in zip(input_rows, expected_texts)
    )
    assert [row.runs for row in result if row.doc_id == 8] == [[(1, 3), (2, 3)]]


def test_removes_short_lines_only_when_frequent(spark, either_join):
    footer = "All rights reserved."
    input_rows = [(n, f"Yes.\nown {n}\n{footer}") for n in range(7)] + [(7, footer)]
    docs_df = documents(spark, [*input_rows, input_rows[1]])
    expected = [input_rows[0], *((n, f"Yes.\nown {n}") for n in (1, *range(1, 7)))]
    assert sort_rows(collect_retained_docs(dedup_lines(docs_df), docs_df)) == expected


def test_removes_frequent_line_from_run_below_min_lines(spark):
    texts = ["a\nMenu\nb", "a\nMenu\nc", "Menu\nd\na\nMenu\nb\ne"]
    docs_df = documents(spark, list(enumerate(texts)))
    result = (
        remove_repeated_lines(docs_df, min_lines=3, min_copies=4)
        .orderBy("doc_id")
        .collect()
    )
    expected = [(texts[0], []), ("a\nc", [(1, 1)]), ("d\ne", [(0, 1), (2, 3)])]
    assert [(row.text, row.runs) for row in result] == expected


def test_drops_documents_emptied_by_deduplication(spark, no_broadcasts):
    line = generate_text(1, 20)
    input_rows = [
        (2, line),
        (1, line),
        (1, line),
        (3, f"own\n{line}"),
        (4, None),
        (5, ""),
        (None, line),
    ]
    docs_df = documents(spark, input_rows)
    expected = [(1, line), (1, line), (3, "own"), (4, None), (5, "")]
    assert sort_rows(collect_retained_docs(dedup_lines(docs_df), docs_df)) == expected


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
