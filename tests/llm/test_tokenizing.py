from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowguard.llm.queries import tokenizer_file
from flowguard.llm.token_counts import MergeCounter, count_merges, count_tokens
from flowguard.llm.tokenizing import Encoder, WordCache
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_edge_case_rows
from tests.support import sort_rows, rows

FRAGMENTS = [*" \n\t\r\x1c\x85  　᠎́▁'.,7Σé語🙂", "  ", "the", "s", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_path = tokenizer_file(request.param)
    return Encoder(Path(tokenizer_path).read_bytes()), Tokenizer.from_file(
        tokenizer_path
    )


@pytest.fixture(scope="module")
def counters():
    model_path = tokenizer_file("piece_bpe_32k.model")
    return MergeCounter(Path(model_path).read_bytes()), SentencePieceProcessor(
        model_file=model_path
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=2)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_ids(*encoders, texts + EDGE_CASE_TEXTS[1:])


def test_multiword_token_is_not_split():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.add_tokens(["by the way"])
    assert_same_ids(
        Encoder(tokenizer.to_str().encode()),
        tokenizer,
        ["and by the way", "", "by the"],
    )


def test_cache_memoizes_words_and_evicts_infrequent_entries_when_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordCache(compute_lengths, capacity=60)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["d" * 50, "a"], ["bb", "a", "ccc"]):
        assert cache(pa.array(words, pa.binary())).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "d" * 50, "ccc"]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 0}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@given(texts=TEXTS)
@settings(max_examples=300, deadline=None, database=None)
def test_merge_counter_matches_sentencepiece_token_counts(counters, texts):
    counter, tokenizer = counters
    texts += [" " * len(texts[0]) + "x"]
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(tokenizer.encode(t)) for t in texts
    ]


def test_counts_tokens_per_document(spark, counters):
    input_rows = [*make_edge_case_rows(), (1, "a b c"), (2, "a b c d")]
    counts = [len(counters[1].encode(text or "")) for _, text in input_rows]
    expected = [
        (i, len((t or "").encode()), n, n > 3) for (i, t), n in zip(input_rows, counts)
    ]
    model_path = tokenizer_file("piece_bpe_32k.model")
    assert rows(
        count_tokens(documents(spark, input_rows), model_path, limit=3)
    ) == sort_rows(expected)
    assert count_tokens(documents(spark, []), model_path).count() == 0
