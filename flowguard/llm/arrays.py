"""Many byte strings or lists as one flat array and their bounds, for vectorised work in tasks.

Item ``i`` of such a pair is ``values[bounds[i]:bounds[i + 1]]``.
"""

import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa


@cache
def byte_class(pattern: str) -> bytes:
    """A table for ``bytes.translate`` that gives 1 for the bytes that match the pattern, else 0."""
    return bytes(bool(re.fullmatch(pattern, chr(byte))) for byte in range(256))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of items of these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the item that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each item's sum, in 64 bits."""
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def merge_spans(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans that overlap or touch within an item. Returns them and their bounds by item."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = (starts[1:] > stops[:-1]) | (
        np.diff(np.searchsorted(bounds, starts, "right")) > 0
    )
    return (
        starts[opens],
        stops[np.roll(opens, -1)],
        np.searchsorted(starts[opens], bounds),
    )


def flatten_strings(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of Arrow strings."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of each item's values as an Arrow array."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Copies of ``data[start:stop]``, which may overlap."""
    source = data.tobytes()
    return pa.array(
        (source[a:b] for a, b in zip(starts.tolist(), stops.tolist())), pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The items as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_span_lists(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Ascending spans of the flat values as a list per item, counted from the item's start."""
    by_item = np.searchsorted(starts, bounds)
    origin = bounds[parent_indices(by_item)]
    spans = pa.StructArray.from_arrays(
        [starts - origin, stops - origin], ["start", "stop"]
    )
    return to_list_array(spans, by_item)


class Words(NamedTuple):
    """The words of some texts with A-Z lowered, and where they lie in the texts' flat bytes."""

    values: pa.BinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: bytes) -> Words:
    """Find the maximal runs of the ``byte_class`` ``word_bytes`` in each text."""
    lowered = data.tobytes().lower()
    inside = np.frombuffer(lowered.translate(word_bytes), bool)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    stops = np.flatnonzero(inside & ~continues[1:]) + 1
    values = to_binary_array(
        np.frombuffer(lowered, np.uint8)[inside], lengths_to_bounds(stops - starts)
    )
    return Words(values, np.searchsorted(starts, bounds), starts, stops)
