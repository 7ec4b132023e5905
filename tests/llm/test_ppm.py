from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from flowguard.llm.ppm import (
    build_context_trie,
    compute_log_probabilities,
    score_documents,
)
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import make_df, sort_rows, rows

HELD_OUT_DDL = ", held_out boolean"


def symbols(text, order):
    padded = b"\xff" * order + lower_ascii(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def train_reference_ppm(training_texts, order):
    counts_by_context = defaultdict(Counter)
    for (context, byte), n in Counter(
        s for text in training_texts for s in symbols(text, order)
    ).items():
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += n

    @cache
    def log_probability(context, byte):
        escape_probability, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in counts_by_context[context[start:]].items()
                if b not in excluded
            }
            if byte in counts:
                return log10(
                    escape_probability
                    * counts[byte]
                    / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded.update(counts)
        return log10(escape_probability / (256 - len(excluded)))

    return lambda text: sum(log_probability(*symbol) for symbol in symbols(text, order))


@pytest.mark.parametrize("order", [0, 4])
def test_scores_match_reference_model(spark, order):
    texts = [
        *((n, generate_text(n, 40)) for n in range(30)),
        *make_edge_case_rows(),
        (2000, "KA lo qqq KALO"),
    ]
    input_rows = [
        (*row, (True, False, False, None, False)[n % 5]) for n, row in enumerate(texts)
    ]
    training_texts = [text for _, text, held_out in input_rows if held_out is False]
    score = train_reference_ppm(training_texts, order)

    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    unigram_counts = Counter(
        token for text in training_texts for token in tokenize(text)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    expected = [
        (
            doc_id,
            held_out is not False,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        + (sum(log10((n + 0.1) / smoothed_total) for n in token_counts), score(text))
        for doc_id, text, held_out in input_rows
        for token_counts in [[unigram_counts[token] for token in tokenize(text)]]
    ]
    result_df = score_documents(
        documents(spark, input_rows, HELD_OUT_DDL), order=order, block_bytes=3000
    )
    for row, expected_row in zip(
        rows(result_df.drop("bits_per_byte")), sort_rows(expected), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_byte_probabilities_sum_to_one_per_context(spark, no_broadcasts):
    counts = Counter(
        int.from_bytes(c + bytes([b])) for c, b in symbols("abracadabra barb", 2)
    )
    contexts = [int.from_bytes(context) for context in (b"ab", b"ra", b"zb", b"zz")]
    counts.update(
        {context << 8 | byte: 0 for context in contexts for byte in range(256)}
    )
    trie = build_context_trie(
        make_df(spark, counts.items(), "gram bigint, count bigint"), order=2
    )
    log_probabilities = dict(rows(compute_log_probabilities(trie)))
    for context in contexts:
        assert sum(
            10 ** log_probabilities[context << 8 | byte] for byte in range(256)
        ) == pytest.approx(1)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result_df = score_documents(
        documents(spark, [(1, "a b", True)], HELD_OUT_DDL), order=1
    )
    assert rows(result_df) == [
        pytest.approx((1, True, 3, 0, 0, 0.0, -4 * log10(256), 8.0))
    ]


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, [], HELD_OUT_DDL), order=1).count() == 0
