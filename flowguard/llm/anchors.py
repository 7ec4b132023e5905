"""Split texts into segments so that identical windows land in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash, with ties going
to the leftmost. It depends only on the window's bytes. Adjacent windows usually share an anchor,
and a segment is the text covered by such a run of windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Windows per slice, sized to fit in the CPU cache.
_SLICE_SIZE = 2**15


class Segments(NamedTuple):
    """Segments in text order, as offsets into the byte buffer. Each window is in exactly one."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def find_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_size: int
) -> Segments:
    """Return the segments for all ``window``-byte windows that do not cross a text boundary."""
    if len(data) < window:
        return Segments(*np.zeros((4, 0), np.int64))
    slice_starts = range(0, len(data) - window + 1, _SLICE_SIZE)
    run_starts, anchors, hashes = np.hstack(
        [_find_anchor_runs(data, start, window, anchor_size) for start in slice_starts]
    )
    is_new_run = np.diff(anchors, prepend=-1) != 0
    run_starts = run_starts[is_new_run]
    anchors = anchors[is_new_run]
    hashes = hashes[is_new_run]

    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.sort(np.concatenate([run_starts, bounds, window_ends]))
    starts = split_points[:-1]
    stops = split_points[1:]
    starts, stops = starts[starts < stops], stops[starts < stops]
    in_text = starts < window_ends[np.searchsorted(bounds, starts, "right") - 1]
    run_idx = np.searchsorted(run_starts, starts[in_text], "right") - 1
    return Segments(
        starts[in_text], stops[in_text] + window - 1, anchors[run_idx], hashes[run_idx]
    )


def _find_anchor_runs(
    data: np.ndarray, start: int, window: int, anchor_size: int
) -> np.ndarray:
    """Return the start, anchor offset and anchor hash of each run in one slice of windows."""
    chunk = data[start : start + _SLICE_SIZE + window - 1]
    word_size = min(anchor_size, 8)
    words = np.ndarray(
        len(chunk) - word_size + 1, "<u8", chunk.tobytes() + bytes(7), strides=1
    )
    words = _mix_hashes(words & np.uint64(256**word_size - 1))
    hashes = (
        _widen_windows(
            words, word_size, anchor_size, lambda left, right: _mix_hashes(left) + right
        )
        * _MULTIPLIER
    )

    position_mask = np.uint64(2 ** (_SLICE_SIZE + window).bit_length() - 1)
    sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _widen_windows(sort_keys, 1, window - anchor_size + 1, np.minimum)
    run_starts = np.append(0, np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1)
    positions = (min_keys[run_starts] & position_mask).astype(np.int64)
    return np.stack(
        [start + run_starts, start + positions, hashes[positions].view(np.int64)]
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates over ``width`` positions to cover ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
