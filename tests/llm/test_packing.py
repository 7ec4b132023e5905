from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flowguard.llm.packing import assemble_sequences, tokenize_and_split, pack
from flowguard.llm.patterns import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from flowguard.llm.queries import tokenizer_file
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import make_df, sort_rows


def count_sequences(plan):
    return sum(count for count, _ in plan)


def get_sequence_lengths(packed_rows):
    """Return each sequence's length, asserting that its pieces and the sequence IDs are contiguous."""
    end_offsets = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@pytest.mark.parametrize("pieces", [0, 1, 30, 3000, 10**11])
@pytest.mark.parametrize("capacity", [1, 2, 97, 512])
def test_plan_packs_each_piece_once_with_little_padding(pieces, capacity):
    weights = np.exp(-3 * np.arange(capacity) / capacity)
    histogram = np.append(
        0, np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    )
    plan = plan_sequences(histogram)
    packed_counts = np.zeros_like(histogram)
    for count, sizes in plan:
        assert count > 0 and 0 < sum(sizes.elements()) <= capacity
        np.add.at(packed_counts, list(sizes.elements()), count)
    assert packed_counts.tolist() == histogram.tolist()
    assert (
        count_sequences(plan)
        <= 1.005 * (histogram @ np.arange(capacity + 1)) / capacity + 1
    )


def test_pattern_packing_outperforms_best_fit_decreasing():
    histogram = np.bincount([40] * 600 + [30] * 1200, minlength=101)
    patterns, repeats = fit_repeats(enumerate_patterns(histogram), histogram)
    assert patterns.T.tolist() == [[30, 30, 40]] and repeats == pytest.approx([600])
    assert (
        count_sequences(plan_sequences(histogram)),
        count_sequences(best_fit_decreasing(histogram)),
    ) == (600, 700)


def test_split_pack_and_assemble_preserve_all_tokens(spark):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    encode = Tokenizer.from_file(tokenizer_path).encode
    input_rows = [*make_edge_case_rows(), (-1, "a " * 127), (-2, "a " * 128)]
    input_rows += [(n, generate_text(n, n)) for n in range(99)]
    tokenized_docs = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in input_rows
    ]
    expected = [
        (doc_id, start // 128, start, len(piece), np.array(piece, "<u4").tobytes())
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 128)
        for piece in [token_ids[start : start + 128]]
    ]
    packed_df = pack(
        tokenize_and_split(
            documents(spark, input_rows), tokenizer_path, end_id=0, max_tokens=128
        ),
        128,
    )
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) == 128 and len(lengths) <= sum(lengths) / 128 + 3

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_handles_long_sequences_skewed_lengths_and_conflicting_columns(spark):
    lengths = [
        (5001,),
        (4999,),
        (1,),
        *[(1666,)] * 300,
        *((n,) for n in range(7, 5000, 61)),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("size", "row", "block", "one", "offset")
    }
    packed_rows = pack(
        make_df(spark, lengths, "length int").withColumns(conflicting_columns),
        max_tokens=5001,
    ).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*n, *["mine"] * 4) for n in lengths
    )
    assert max(get_sequence_lengths(packed_rows)) == 5001


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 8"):
        pack(make_df(spark, [(length,)], "length int"), max_tokens=8)


def test_handles_empty_input(spark):
    pieces_df = tokenize_and_split(
        documents(spark, []), tokenizer_file("word_bpe_49k.json"), end_id=0
    )
    assert assemble_sequences(pack(pieces_df)).count() == 0
