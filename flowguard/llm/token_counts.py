"""Count tokens for SentencePiece BPE models by merging pairs, without generating token ids."""

from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from flowguard.llm.arrays import sums
from flowguard.llm.documents import select_texts
from flowguard.llm.tasks import map_chunks
from flowguard.llm.tokenizing import (
    TOKENIZING_CHUNK_BYTES,
    WordCache,
    split_into_words,
    get_safe_split_rules,
    broadcast_tokenizer,
)

# SentencePiece's representation of a space.
_SPACE_MARKER = "▁"


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens SentencePiece would produce for each text, excluding BOS and EOS tokens.

    Empty texts have zero tokens, and strings such as ``<s>`` are plain text. No shuffle is needed.

    Args:
        model_file: Local path to a BPE model with byte fallback; other model types are rejected.

    Returns:
        One row per document with ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.
    """
    model = broadcast_tokenizer(docs.sparkSession, model_file)
    _get_merge_counter(model.value).check_model()

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        n_tokens = _get_merge_counter(model.value).count(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": chunk["n_bytes"],
            "n_tokens": n_tokens,
        }

    texts = select_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    token_counts = map_chunks(texts, count_chunk_tokens, schema, TOKENIZING_CHUNK_BYTES)
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def count_merges(word: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in a word, applying the lowest rank first and the leftmost on ties.

    Symbols start as characters and form a doubly linked list over their start positions. The heap
    holds pairs as (rank, start, middle, end); an entry is stale once either symbol has changed.
    """
    length, get_rank = len(word), ranks.get
    next_start = list(range(1, length + 2))
    prev_start = list(range(-1, length))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        n_merges += 1
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < length
            and (rank := get_rank(word[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    return n_merges


class MergeCounter:
    """Counts tokens as initial symbols minus merges. SentencePiece only normalises the texts."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARKER, " "
            ): processor.get_score(piece_id)
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(scores.values(), reverse=True))
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._cuts = get_safe_split_rules(scores)
        self._cached = WordCache(
            lambda words: pa.array(map(self._count_word, words), pa.int32())
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        space_marker = _SPACE_MARKER.encode()
        normalised = [
            self._model.normalize(text).replace(space_marker, b" ") if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        words, bounds = split_into_words(
            pa.array(normalised, pa.large_binary()), self._cuts
        )
        return pa.array(sums(self._cached(words).to_numpy(), bounds))

    def check_model(self) -> None:
        """Raise ``ValueError`` unless the model behaves as character-level BPE with byte fallback."""
        pieces = list(self._ranks)
        probes = ["".join(pieces[:500]), "".join(pieces[::20]), "\U0010fffd"]
        expected = [len(self._model.encode(probe)) for probe in probes]
        counts_match = self.count(pa.array(probes)).to_pylist() == expected
        if not (counts_match and self._alphabet.issuperset("".join(pieces))):
            raise ValueError("only BPE models with byte fallback can be counted")

    def _count_word(self, word: str) -> int:
        n_symbols = len(word)
        if not self._alphabet.issuperset(word):
            # Out-of-vocabulary characters fall back to their bytes, which never merge.
            n_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in word
            )
        return n_symbols - count_merges(word, self._ranks)


@lru_cache(maxsize=1)
def _get_merge_counter(model: bytes) -> MergeCounter:
    return MergeCounter(model)
