"""Tokenize a corpus with per-word caching.

Subword tokenizers never merge across the start of a word, and most words in a corpus are repeats.
Texts are therefore split into words, and only cache misses are passed to the tokenizer.
"""

import json
import re
from collections.abc import Callable, Collection
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowguard.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    byte_class,
    flatten_strings,
    to_list_array,
)

# Each chunk requires a full scan of the word cache, so chunks are larger than elsewhere.
TOKENIZING_CHUNK_BYTES = 4 * 2**20

_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 2048
_PROBE_TEXT = "It's a  test, of 12 345\n words .\n\n\tNew York...\nA.b,\nc \nd   ΟΔΟΣ é ́ 日本 語 'll end "


class SplitRule(NamedTuple):
    """A rule to split before ``byte`` when its neighbours match ``preceding`` and ``following``.

    Safe for most tokenizers. A vocabulary entry matching ``spanned_by`` spans the split and disables it.
    """

    preceding: str
    byte: str
    following: str
    spanned_by: str


# Matches only bytes that cannot start a whitespace character of any script in UTF-8.
_WORD_START = r"[^\x00-\x20\xC2\xE1-\xE3]"
# Vocabularies encode a space as Ġ or ▁, a newline as Ċ, and other whitespace as ĉ, č and Âł.
SPLIT_RULES = (
    SplitRule("[^ ]", " ", _WORD_START, spanned_by=r"[^\sĠ▁ĊĉčÂł][ Ġ▁]"),
    SplitRule("[!-~]", "\n", _WORD_START, spanned_by=r"[!-~][\nĊ]"),
    SplitRule("[a-z]", ".", r"\s", spanned_by=r"[a-z]\."),
    SplitRule("[a-z]", ",", r"\s", spanned_by="[a-z],"),
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local tokenizer file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def get_safe_split_rules(vocabulary: Collection[str]) -> list[SplitRule]:
    """Return the ``SPLIT_RULES`` whose split points are not spanned by any vocabulary entry."""
    return [
        rule
        for rule in SPLIT_RULES
        if not any(map(re.compile(rule.spanned_by).search, vocabulary))
    ]


def split_into_words(
    texts: pa.Array, rules: list[SplitRule]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split the texts using ``rules`` and return the words with each text's word bounds."""
    data, bounds = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for rule in rules:
        positions = np.flatnonzero(data[1:-1] == ord(rule.byte)) + 1
        valid_before, valid_after = (
            np.frombuffer(byte_class(c), bool) for c in (rule.preceding, rule.following)
        )
        is_boundary[positions] = (
            valid_before[data[positions - 1]] & valid_after[data[positions + 1]]
        )
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, bounds)


class WordCache:
    """Caches the results of a per-word function in size-bounded Arrow arrays.

    When capacity is exceeded, the least frequently used half of the entries is evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = _CACHE_BYTES
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._results = compute([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        encoded = words.dictionary_encode()
        hits = pc.index_in(self._words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_results = [
            self._compute(
                [word.decode(errors="replace") for word in batch.to_numpy(False)]
            )
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, *new_results])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[slots] += 1

        results = self._results.take(slots)
        while (
            len(self._uses)
            and self._words.nbytes + self._results.nbytes > self._capacity
        ):
            retained_slots = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) // 2
            ]
            self._words, self._results = self._words.take(
                retained_slots
            ), self._results.take(retained_slots)
            self._uses = self._uses[retained_slots] // 2
        return results.take(encoded.indices)


class Encoder:
    """Produces the same ids as running ``tokenizers`` on whole texts, without special tokens.

    A split rule is used only if it is safe for the vocabulary and preserves the ids of a probe text.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if json.loads(tokenizer_json)["model"].get("dropout"):
            raise ValueError(
                "a tokenizer with dropout gives other ids when a task is repeated"
            )
        self._cached = WordCache(self._encode_each)
        self._cuts = self._harmless_cuts()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` appended to each text, and each text's token bounds."""
        words, word_bounds = split_into_words(texts, self._cuts)
        encoded = self._cached(words)
        bounds = lengths_to_bounds(encoded.value_lengths().to_numpy())[word_bounds]
        token_ids = np.insert(encoded.flatten().to_numpy(), bounds[1:], end_id)
        return token_ids.astype("<u4", copy=False), bounds + np.arange(len(bounds))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_bounds(lengths)
        )

    def _harmless_cuts(self) -> list[SplitRule]:
        def encode_probe(rules: list[SplitRule]) -> pa.Array:
            return self._cached(
                split_into_words(pa.array([_PROBE_TEXT]), rules)[0]
            ).flatten()

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.lstrip or token.rstrip for token in added_tokens):
            return []
        return [
            rule
            for rule in get_safe_split_rules(self._tokenizer.get_vocab())
            if encode_probe([rule]) == encode_probe([])
        ]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: bytes) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(tokenizer_json)
