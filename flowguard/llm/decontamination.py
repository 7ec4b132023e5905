"""Detect and remove evaluation benchmark contamination in training documents.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased, so
matching ignores ASCII case, punctuation and whitespace. Every ``window``-word n-gram of a benchmark
item is added to a hash set, and shorter items are added whole. The set is broadcast, each task
scans its documents' windows, and hits are verified word by word. The corpus is never shuffled.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    arrow_udf,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from flowguard.llm import arrays
from flowguard.llm.documents import Documents, let, select_texts
from flowguard.llm.tasks import chunks, ship_library
from flowguard.operators.ordered import with_running_totals
from flowguard.storage.workspace import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The hash set takes about six times as much memory as the benchmark text it indexes.
DEFAULT_BENCHMARK_BYTES = 8 * 2**20

_WORD_BYTES = arrays.byte_class(WORD)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_BLOCKS = 1024
_HITS_SCHEMA = (
    "n_words bigint, item_ids array<string>,"
    " spans array<struct<start: bigint, stop: bigint, first_word: bigint, stop_word: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    benchmark_bytes: int = DEFAULT_BENCHMARK_BYTES,
) -> DataFrame:
    """Report the words in each document that are covered by a matching benchmark window.

    Args:
        benchmark: Items with ``item_id`` and ``text`` columns. Items without words never match.
            Items with a null id are matched but not listed, and duplicate ids are listed once.
        benchmark_bytes: Maximum size of benchmark text per broadcast, exceeded by at most one item.
            A larger benchmark is split into chunks, each requiring one pass over the documents.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings),
        ``spans`` (maximal runs of matched words, as UTF-8 byte offsets ``start`` and ``stop`` and
        as word indices) and ``contaminated``.
    """
    scanned_df = _with_benchmark_matches(
        select_texts(docs), col("text"), benchmark, window, benchmark_bytes
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop_word - span.first_word,
    )
    contaminated = (size("spans") > 0).alias("contaminated")
    return scanned_df.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans", contaminated
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = 10,
    benchmark_bytes: int = DEFAULT_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, or remove only the matched spans.

    Spans are computed on the input text; the remaining text is not rescanned. Uncontaminated rows,
    including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    documents = Documents(docs)
    scanned_df = _with_benchmark_matches(
        documents.table, documents.text, benchmark, window, benchmark_bytes
    )
    is_clean = size("spans") == 0
    if remove == "documents":
        return documents.restore(scanned_df.filter(is_clean))
    cleaned_text = let(
        documents.text.cast("binary"), lambda data: _remove_spans(data, col("spans"))
    )
    return documents.restore(
        scanned_df, text=when(is_clean, documents["text"]).otherwise(cleaned_text)
    )


class WindowSet:
    """Distinct benchmark windows of one length, sorted by hash and mapped to their source items."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.words, self.length = words, length
        hashes = self._hashes(words, starts)
        order = np.lexsort((items, hashes))
        hashes = hashes[order]
        starts = starts[order]
        items = items[order]
        is_new_window = np.append(True, ~self._same(words, starts[1:], starts[:-1]))
        is_new_item = is_new_window | np.append(True, np.diff(items) != 0)
        self.hashes = hashes[is_new_window]
        self.starts = starts[is_new_window]
        self.items = items[is_new_item]
        self.item_bounds = np.append(
            np.flatnonzero(is_new_window[is_new_item]), len(self.items)
        )

    def find(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` where ``words`` matches a window, and the matching window indices."""
        hashes = self._hashes(words, starts)
        first = np.searchsorted(self.hashes, hashes)
        n_candidates = np.searchsorted(self.hashes, hashes, "right") - first
        starts = np.repeat(starts, n_candidates)
        window_idx = arrays.concat_ranges(first, n_candidates)
        is_match = self._same(words, starts, self.starts[window_idx])
        return starts[is_match], window_idx[is_match]

    def _hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(self.length):
            hashes = (hashes + words[starts + i].astype(np.uint64)) * _MULTIPLIER
        return hashes

    def _same(
        self, words: np.ndarray, starts: np.ndarray, benchmark_starts: np.ndarray
    ) -> np.ndarray:
        equal = [
            words[starts + i] == self.words[benchmark_starts + i]
            for i in range(self.length)
        ]
        return np.logical_and.reduce(equal)


class BenchmarkIndex:
    """Benchmark items as dictionary-encoded words, with one ``WindowSet`` per window length."""

    def __init__(self, items: pa.Table, window: int):
        words = arrays.split_words(*arrays.flatten_strings(items["text"]), _WORD_BYTES)
        encoded = words.values.dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].combine_chunks()
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, window)
        self.sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            n_windows = word_counts[item_idx] - length + 1
            starts = arrays.concat_ranges(words.bounds[item_idx], n_windows)
            self.sets.append(
                WindowSet(word_ids, starts, np.repeat(item_idx, n_windows), length)
            )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matching item ids and matched spans for each text."""
        data, text_bounds = arrays.flatten_strings(texts)
        words = arrays.split_words(data, text_bounds, _WORD_BYTES)
        word_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        word_to_text = arrays.parent_indices(words.bounds)
        oov_prefix_sum = arrays.lengths_to_bounds(word_ids < 0)

        spans = [np.zeros((2, 0), np.int64)]
        matches = [np.zeros((2, 0), np.int64)]
        for window_set in self.sets:
            length = window_set.length
            starts = np.flatnonzero(oov_prefix_sum[length:] == oov_prefix_sum[:-length])
            starts = starts[word_to_text[starts] == word_to_text[starts + length - 1]]
            starts, window_idx = window_set.find(word_ids, starts)
            spans.append([starts, starts + length])
            text_idx, window_idx = np.unique([word_to_text[starts], window_idx], axis=1)
            n_items = (
                window_set.item_bounds[window_idx + 1]
                - window_set.item_bounds[window_idx]
            )
            item_idx = window_set.items[
                arrays.concat_ranges(window_set.item_bounds[window_idx], n_items)
            ]
            matches.append([np.repeat(text_idx, n_items), item_idx])

        text_idx, item_idx = np.unique(np.hstack(matches), axis=1)
        item_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        first_word, stop_word, span_bounds = arrays.merge_spans(
            *np.hstack(spans), words.bounds
        )
        text_starts = text_bounds[word_to_text[first_word]]
        merged_spans = pa.StructArray.from_arrays(
            [
                words.starts[first_word] - text_starts,
                words.stops[stop_word - 1] - text_starts,
                first_word,
                stop_word,
            ],
            ["start", "stop", "first_word", "stop_word"],
        )
        hits = {
            "n_words": np.diff(words.bounds),
            "item_ids": arrays.to_list_array(self.item_ids.take(item_idx), item_bounds),
            "spans": arrays.to_list_array(merged_spans, span_bounds),
        }
        return pa.record_batch(hits).to_struct_array()


def _with_benchmark_matches(
    rows: DataFrame,
    text: Column,
    benchmark: DataFrame,
    window: int,
    benchmark_bytes: int,
) -> DataFrame:
    """Match ``text`` against the benchmark, adding ``n_words``, ``item_ids`` and ``spans`` columns."""
    if window < 1:
        raise ValueError("a window has at least one word")
    ship_library(rows.sparkSession)
    columns = rows.columns
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, benchmark_bytes)
    ):
        index = rows.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, window))
        item_ids = col("hits.item_ids")
        spans = col("hits.spans")
        if chunk_idx:
            rows = materialize(rows)
            item_ids = concat("item_ids", item_ids)
            spans = _merge_spans(concat("spans", spans))
        item_ids = sort_array(array_distinct(array_compact(item_ids)))
        rows = rows.withColumn("hits", _match_benchmark(index, text)).select(
            *columns, "hits.n_words", item_ids.alias("item_ids"), spans.alias("spans")
        )
    return rows


def _match_benchmark(index: Broadcast, text: Column) -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        batches = chunks(pa.record_batch({"text": texts}))
        return pa.concat_arrays([index.value.scan(batch["text"]) for batch in batches])

    return scan(text)


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables of bounded size."""
    source = Documents(benchmark)
    items_df = source.table.select(
        source["item_id"].cast("string").alias("item_id"), source.text
    )
    items_df = items_df.withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text")) + 1
    )
    if (items_df.agg(F.sum("size")).first()[0] or 0) <= chunk_bytes:
        yield items_df.toArrow()
        return
    item_key = struct("item_id", "text")
    block = pmod(xxhash64(item_key), _ITEM_BLOCKS)
    cumulative_df = with_running_totals(
        items_df.distinct(), [], block, item_key, ["size"]
    )
    chunked_df = materialize(
        cumulative_df.withColumn("part", floor(col("running_size") / chunk_bytes))
    )
    for (chunk_id,) in chunked_df.select("part").distinct().collect():
        yield chunked_df.filter(col("part") == chunk_id).toArrow()


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge any that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = last.withField("stop", greatest(last.stop, span.stop)).withField(
            "stop_word", greatest(last.stop_word, span.stop_word)
        )
        merged_acc = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        should_merge = span.first_word <= last.stop_word
        return when(should_merge, merged_acc).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_span)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the spans from UTF-8 bytes and return the remaining text."""
    starts = array_prepend(spans.stop, lit(0).cast("bigint"))
    stops = array_append(spans.start, F.length(data).cast("bigint"))
    gaps = zip_with(
        starts, stops, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return concat_ws("", gaps)
