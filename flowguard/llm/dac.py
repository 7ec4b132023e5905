"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 holds every value's first
chunk, level 1 the second chunk of those that need one, and so on. A level's bitmap marks the chunks
that continue, and a chunk's rank (the set bits before it) indexes its continuation in the next level.

All fields are little-endian 64-bit words::

    number of levels, then each level's chunk width and chunk count
    per level: the packed chunks
               the continuation bitmap                                  (not in the last level)
               the rank directory: set bits before each 512-bit block   (not in the last level)
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from flowguard.llm.arrays import lengths_to_bounds

WORD = np.dtype("<u8")

_RANK_WORDS = 8
_FLAG_BITS = 1 + 1 / _RANK_WORDS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + _FLAG_BITS * (high < max_bits)) + bits,
                [high - low, *widths],
            )
            for high, (bits, widths) in best.items()
        )
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode the values as an array of 64-bit words."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            has_next = values >= 1 << width
            padded = np.pad(has_next, (0, -len(has_next) % 64))
            bitmap = np.packbits(padded, bitorder="little").view(WORD)
            directory = lengths_to_bounds(np.bitwise_count(bitmap))[:-1:_RANK_WORDS]
            sections += [bitmap, directory.astype(WORD)]
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD), *sections])


class _Level(NamedTuple):
    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


class DacReader:
    """Random-access decoder that fetches only the words it needs via ``read(first_word, n_words)``."""

    def __init__(self, read: Callable[[int, int], np.ndarray]):
        self._read = read
        self._levels: list[_Level] = []
        start = 1 + 2 * int(read(0, 1)[0])
        for width, count in read(1, start - 1).reshape(-1, 2).tolist():
            bitmap_words = -(-count // 64)
            bitmap_start = start + bitmap_words * width
            self._levels.append(
                _Level(width, count, start, bitmap_start, bitmap_start + bitmap_words)
            )
            start = bitmap_start + bitmap_words + -(-bitmap_words // _RANK_WORDS)

    def __len__(self) -> int:
        return self._levels[0].count

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)`` with one rank lookup per level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} numbers")
        return self._from_level(0, start, stop - start)

    def _from_level(self, depth: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, "<u4")
        level = self._levels[depth]
        start_group = start // 64
        stop_group = -(-(start + count) // 64)
        packed = self._read(
            level.chunks + start_group * level.width,
            (stop_group - start_group) * level.width,
        )
        values = _unpack(packed, level.width)[start % 64 :][:count]
        if depth + 1 < len(self._levels):
            rank_block, bit_offset = divmod(start, 64 * _RANK_WORDS)
            bitmap = self._read(
                level.bitmap + rank_block * _RANK_WORDS,
                stop_group - rank_block * _RANK_WORDS,
            )
            flags = np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
            rank = int(self._read(level.directory + rank_block, 1)[0]) + int(
                flags[:bit_offset].sum()
            )
            continued = np.flatnonzero(flags[bit_offset : bit_offset + count])
            values[continued] |= (
                self._from_level(depth + 1, rank, len(continued)) << level.width
            )
        return values

    def __getitem__(self, index: int) -> int:
        """Decode a single value without unpacking any other value's chunks."""
        if not 0 <= index < len(self):
            raise IndexError(f"{index} is not within {len(self)} numbers")
        value = shift = 0
        for level in self._levels:
            value |= self._bits(level.chunks, index * level.width, level.width) << shift
            if level is self._levels[-1] or not self._bits(level.bitmap, index, 1):
                break
            rank_block, bit_offset = divmod(index, 64 * _RANK_WORDS)
            local_rank = self._bits(
                level.bitmap, index - bit_offset, bit_offset
            ).bit_count()
            index = int(self._read(level.directory + rank_block, 1)[0]) + local_rank
            shift += level.width
        return value

    def _bits(self, section_start: int, start_bit: int, n_bits: int) -> int:
        word_idx, shift = divmod(start_bit, 64)
        words = self._read(section_start + word_idx, -(-(shift + n_bits) // 64))
        return int.from_bytes(words.tobytes(), "little") >> shift & (1 << n_bits) - 1


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the chunks so that each group of 64 fills ``width`` words."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), WORD)
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * width, 64)
        values = values.astype(WORD)
        words[word_idx] |= values << shift
        if shift + width > 64:
            words[word_idx + 1] |= values >> 64 - shift
    return words.T.ravel()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width).T.copy()
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word_idx, shift = divmod(lane * width, 64)
        values = words[word_idx] >> shift
        if shift + width > 64:
            values |= words[word_idx + 1] << 64 - shift
        lanes[lane] = values & (1 << width) - 1
    return lanes.T.ravel()
