"""Document scoring with prediction by partial matching (Cleary and Witten; Moffat's method C).

A byte is predicted from the longest context in which it occurred during training. Each longer
context incurs an escape, weighted by its distinct byte count, and excludes those bytes from shorter
contexts.

An n-gram is packed into a big-endian integer. The trie is stored as one edge table per depth:
dropping a gram's low byte gives its context node, and dropping its high byte follows the suffix
link. A node has at most 256 edges and 256 incoming suffix links, so no step has a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, shiftright, when

from flowguard.functions.numbers import total
from flowguard.llm.arrays import (
    to_binary_array,
    byte_class,
    flatten_strings,
    concat_ranges,
    split_words,
)
from flowguard.llm.blocks import BLOCK_BYTES, TextBlocks
from flowguard.llm.documents import WORD, Documents
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize, materialize_result, release

MAX_ORDER = 6
# Never occurs in UTF-8. Used as the end-of-text marker and to pad the context before a text starts.
BOUNDARY = 0xFF

_WORD_BYTES = byte_class(WORD)
_SMOOTHING_COUNT = 0.1


def score_documents(
    docs: DataFrame,
    held_out: str = "held_out",
    order: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a PPM model on a subset of the documents and score all of them, lowercasing A-Z.

    A word unigram model with add-0.1 smoothing provides a baseline. Its tokens are the words plus
    one end-of-text token. Both models retain every n-gram or word in the training set. An empty
    text consists of the end marker only. With no training data, every byte has probability 1/256.

    Args:
        held_out: Name of a boolean column. Rows where it is true or null are scored but excluded
            from training. To score one corpus against another, pass their union.
        order: Maximum context length in bytes.

    Returns:
        One row per document with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
        in training), ``train_tokens``, the log10 probabilities ``base_score`` (unigram) and
        ``score`` (PPM), and the PPM code length ``bits_per_byte``, counting the end marker as a byte.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 0 to {MAX_ORDER}")
    documents = Documents(docs)
    is_training = coalesce(~documents[held_out], lit(False)).alias("training")
    texts_df = documents.table.select(documents.doc_id, documents.text, is_training)

    def aggregate_scores() -> DataFrame:
        blocks = TextBlocks(texts_df, block_bytes)
        join_keys = ["block", "offset"]
        word_scores = materialize(_aggregate_word_scores(blocks))
        byte_scores = _aggregate_byte_scores(blocks, order)
        return (
            blocks.table.drop("text")
            .join(word_scores, join_keys)
            .join(byte_scores, join_keys)
        )

    scores = materialize_result(aggregate_scores)
    n_tokens, vocab_size = (
        scores.filter("training").agg(total("n_tokens"), total("types")).first()
    )
    log_normalizer = float(
        np.log10(n_tokens + _SMOOTHING_COUNT * (round(vocab_size) + 1))
    )
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
        (-col("score") / log10(lit(2)) / col("n_symbols")).alias("bits_per_byte"),
    )


def build_context_trie(counts: DataFrame, order: int) -> list[Lookup]:
    """Build edge tables for depths 0 to ``order`` from the ``count`` of each highest-order ``gram``.

    Each edge stores its node's ``total`` count, its node's number of ``distinct`` bytes, and
    ``excluded``, the combined count of those bytes in the next shorter context.
    """
    count = col("count")
    context_window = Window.partitionBy(shiftright("gram", 8))
    levels: list[Lookup] = []
    for depth in range(order, -1, -1):
        suffix = _last_bytes("gram", depth)
        suffix_counts = counts.withColumn(
            "linked", F.sum(count).over(Window.partitionBy(suffix))
        )
        edges = suffix_counts.select(
            "gram",
            count,
            F.sum(count).over(context_window).alias("total"),
            count_if(count > 0).over(context_window).alias("distinct"),
            F.sum(when(count > 0, col("linked")).otherwise(0))
            .over(context_window)
            .alias("excluded"),
        )
        levels.insert(0, Lookup(edges))
        counts = (
            levels[0]
            .table.groupBy(suffix.alias("gram"))
            .agg(F.sum(count).alias("count"))
        )
    return levels


def compute_log_probabilities(trie: list[Lookup]) -> DataFrame:
    """Map each highest-order gram (``key``) to the log10 probability of its last byte (``value``)."""
    count = col("count")
    log_prob = col("value")
    found = col("found")

    def predict_or_escape(df: DataFrame) -> DataFrame:
        escape_count = col("distinct") - col("ruled_out")
        normalizer = col("total") - col("ruled_out_count") + escape_count
        step_log_prob = log10(
            when(count > 0, count).otherwise(escape_count) / normalizer
        )
        return df.select(
            "key",
            (
                log_prob + when(~found & (escape_count > 0), step_log_prob).otherwise(0)
            ).alias("value"),
            (found | (count > 0)).alias("found"),
            col("distinct").alias("ruled_out"),
            col("excluded").alias("ruled_out_count"),
        )

    initial_state = {"value": 0.0, "found": False, "ruled_out": 0, "ruled_out_count": 0}
    max_order_df = trie[-1].table.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    max_order_df = predict_or_escape(max_order_df.withColumnRenamed("gram", "key"))
    escaped_df = max_order_df.filter(~found)
    for depth in reversed(range(len(trie) - 1)):
        join_keys = {"gram": _last_bytes("key", depth + 1)}
        escaped_df = predict_or_escape(
            trie[depth].join(escaped_df, join_keys, "left", costly=True)
        )
    unseen_penalty = when(found, 0).otherwise(log10(256 - col("ruled_out")))
    predicted_df = max_order_df.filter(found).select("key", log_prob)
    return predicted_df.union(escaped_df.select("key", log_prob - unseen_penalty))


def byte_grams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return each byte and end marker packed with ``order`` context bytes, plus per-text bounds."""
    data, bounds = flatten_strings(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    padded = np.insert(lowercased, np.repeat(bounds, 7), BOUNDARY)
    int64_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    grams = int64_windows & 256 ** (order + 1) - 1
    text_idx = np.arange(len(bounds))
    padding_idx = concat_ranges(
        bounds[1:] + 7 * text_idx[:-1] + 1, np.full(len(bounds) - 1, 6)
    )
    return pa.array(np.delete(grams, padding_idx)), bounds + text_idx


def _last_bytes(gram_column: str, n_bytes: int) -> Column:
    return col(gram_column).bitwiseAND(256**n_bytes - 1)


def _aggregate_byte_scores(blocks: TextBlocks, order: int) -> DataFrame:
    """Sum the PPM log probabilities for each text.

    Grams that occur only in held-out texts enter the trie with count 0, so they are scored too.
    """

    def compute_terms(log_probs: np.ndarray) -> dict:
        return {"score": log_probs, "n_symbols": np.ones(len(log_probs), bool)}

    extract_grams = partial(byte_grams, order=order)
    gram_counts = materialize(blocks.tally(extract_grams, "bigint", counted="training"))
    trie = build_context_trie(blocks.totals(gram_counts).toDF("gram", "count"), order)
    model = materialize(compute_log_probabilities(trie))
    release(*(level.stored for level in trie))
    gram_log_probs = blocks.answer_from(gram_counts, model)
    return blocks.sum_by_text(
        gram_log_probs, extract_grams, compute_terms, "score double, n_symbols bigint"
    )


def _aggregate_word_scores(blocks: TextBlocks) -> DataFrame:
    """Sum the unigram statistics for each text.

    Each of a word's n training occurrences adds 1/n to ``types``, so its sum over the training set
    is the vocabulary size.
    """

    def compute_terms(counts: np.ndarray) -> dict:
        return {
            "n_tokens": np.ones(len(counts), bool),
            "n_known": counts > 0,
            "log_counts": np.log10(counts + _SMOOTHING_COUNT),
            "types": 1 / np.maximum(counts, 1),
        }

    word_counts = blocks.answer_with_totals(
        blocks.tally(_tokenize_words, "binary", "training"), 1
    )
    schema = "n_tokens bigint, n_known bigint, log_counts double, types double"
    return blocks.sum_by_text(word_counts, _tokenize_words, compute_terms, schema)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty end-of-text token."""
    words = split_words(*flatten_strings(texts), _WORD_BYTES)
    word_bytes, word_bounds = flatten_strings(words.values)
    token_bounds = np.insert(
        word_bounds, words.bounds[1:], word_bounds[words.bounds[1:]]
    )
    return to_binary_array(word_bytes, token_bounds), words.bounds + np.arange(
        len(words.bounds)
    )
