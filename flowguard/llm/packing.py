"""Pack documents into fixed-length training sequences, splitting only those that are too long.

``tokenize_and_split`` produces token pieces, ``pack`` assigns each a sequence and an offset, and
``assemble_sequences`` concatenates them. Only a length histogram is collected to the driver, and
only a plan of bounded size is broadcast back.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from flowguard.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
)
from flowguard.llm.documents import Documents, select_texts
from flowguard.llm.patterns import Plan, plan_sequences
from flowguard.llm.tasks import map_chunks
from flowguard.llm.tokenizing import (
    TOKENIZING_CHUNK_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from flowguard.operators.ordered import with_running_totals, cumulative_window
from flowguard.storage.workspace import materialize

# Longer sequences are planned in multi-token size buckets to bound the number of patterns.
MAX_SIZES = 2048

_NUMBERING_BLOCKS = 4096
_SLOT_COLUMNS = ("size", "first_piece", "stop_piece", "first_sequence", "per_sequence")


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Encode each text, append ``end_id``, and split after every ``max_tokens`` tokens.

    An empty text produces a single piece containing only ``end_id``.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (offset within the
        document), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit integers).
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        ids, doc_bounds = encoder_for(tokenizer_bc.value).encode(chunk["text"], end_id)
        n_pieces = -(-np.diff(doc_bounds) // max_tokens)
        doc_indices = parent_indices(lengths_to_bounds(n_pieces))
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_bounds = np.append(
            doc_bounds[doc_indices] + piece_indices * max_tokens, len(ids)
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": np.diff(piece_bounds),
            "ids": to_binary_array(ids, piece_bounds),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        select_texts(docs), tokenize_chunk, schema, TOKENIZING_CHUNK_BYTES
    )


def pack(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Each ``length`` must be between 1 and ``max_tokens``. Sequences are numbered from 0 and filled
    contiguously, longest piece first. Pieces of equal length are interchangeable, and duplicate
    rows each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    source = Documents(pieces.drop("sequence_id", "offset"))
    length = source["length"]
    bucket_width = -(-max_tokens // MAX_SIZES)
    capacity = max_tokens // bucket_width
    size = when(
        length.between(1, max_tokens), least(ceil(length / bucket_width), lit(capacity))
    )
    # Materialize the row ids so that piece order is stable across task retries.
    materialized = materialize(
        source.table.withColumns(
            {
                "size": size,
                "row": monotonically_increasing_id(),
                "block": spark_partition_id() % _NUMBERING_BLOCKS,
            }
        )
    )
    size_counts = dict(materialized.groupBy("size").count().collect())
    if None in size_counts:
        raise ValueError(
            f"{size_counts[None]} pieces don't have a length of 1 to {max_tokens}"
        )
    plan = plan_sequences(
        np.array([size_counts.get(size, 0) for size in range(capacity + 1)])
    )
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(plan)))

    with_ones = materialized.withColumn("one", lit(1))
    numbered = with_running_totals(with_ones, ["size"], col("block"), "row", ["one"])
    sequence_id = expr(
        "first_sequence + (running_one - 1 - first_piece) DIV per_sequence"
    )
    offset = (
        F.sum(length).over(cumulative_window(["sequence_id"], length.desc(), "row"))
        - length
    )
    assigned = (
        numbered.join(slots, "size")
        .filter("running_one > first_piece AND running_one <= stop_piece")
        .withColumn("sequence_id", sequence_id)
    )
    return source.restore(assigned, "sequence_id", offset.alias("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids``, ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build a lookup table that maps ranges of same-size pieces to ranges of sequence ids."""
    slots = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for count, sizes in plan:
        for size, per_sequence in sizes.items():
            slots.append(
                (
                    size,
                    assigned_counts[size],
                    assigned_counts[size] + count * per_sequence,
                    next_sequence_id,
                    per_sequence,
                )
            )
            assigned_counts[size] += count * per_sequence
        next_sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
