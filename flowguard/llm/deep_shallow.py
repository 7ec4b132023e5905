"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a bounded depth.

Multikey quicksort is fast when suffixes differ early but slow when they share long prefixes. It
therefore stops at a shallow depth, and each group of remaining ties is sorted with a blind trie,
which needs only one full comparison per suffix.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flowguard.llm.arrays import concat_ranges

SHALLOW_BYTES = 64


class SuffixOrder(NamedTuple):
    """Each suffix's rank and, by rank, its longest common prefix (LCP) length with its predecessor."""

    rank: np.ndarray
    lcp: np.ndarray

    def classes(self, depth: int) -> np.ndarray:
        """Return a class id per suffix, shared by suffixes whose first ``depth`` bytes are equal."""
        return np.cumsum(self.lcp < depth)[self.rank]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_BYTES,
) -> SuffixOrder:
    """Sort the strings ``data[start:stop]`` by their first ``depth`` bytes, padded with zeros.

    ``shallow_depth`` must be a multiple of 8 because the quicksort uses 8-byte keys.
    """
    width = -(-depth // 8) * 8
    prefixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    prefixes *= np.arange(width) < np.minimum(stops - starts, depth)[:, None]

    order, tied_groups = _multikey_quicksort(
        prefixes.view(">u8")[:, : shallow_depth // 8].astype(np.uint64)
    )
    tails = [tail.tobytes() for tail in prefixes[:, shallow_depth:]]
    for group in tied_groups:
        order[group] = _blind_trie_sort(order[group].tolist(), tails)

    rank = np.empty_like(order)
    lcp = np.zeros_like(order)
    rank[order] = np.arange(len(order))
    mismatches = prefixes[order[1:]] != prefixes[order[:-1]]
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return SuffixOrder(rank, lcp)


def _multikey_quicksort(keys: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the sort order of the key rows and the slices of that order whose rows are tied.

    Each iteration applies a three-way partition to all unsorted ranges at once. The partition equal
    to the pivot advances to the next column.
    """
    order, tied_groups = np.arange(len(keys)), []
    low = np.array([0])
    size = np.array([len(keys)])
    column = np.array([0])
    while (unsorted := (size > 1) & (column < keys.shape[1])).any():
        low = low[unsorted]
        size = size[unsorted]
        column = column[unsorted]
        positions = concat_ranges(low, size)
        range_idx = np.repeat(np.arange(len(low)), size)
        row_idx = order[positions]
        key = keys[row_idx, column[range_idx]]
        pivot = keys[order[low + size // 2], column][range_idx]
        partition_ids = 3 * range_idx + (key >= pivot) + (key > pivot)
        order[positions] = row_idx[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(low)).reshape(
            -1, 3
        )
        low = (low[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes).ravel()
        size = partition_sizes.ravel()
        column = (column[:, None] + (0, 1, 0)).ravel()
        is_tied = (size > 1) & (column == keys.shape[1])
        tied_groups += map(slice, low[is_tied].tolist(), (low + size)[is_tied].tolist())
    return order, tied_groups


class _TrieNode(NamedTuple):
    """A blind trie node that stores its strings' first mismatch position, not their common prefix."""

    position: int
    children: dict


def _blind_trie_sort(indices: list[int], strings: list[bytes]) -> list[int]:
    """Sort indices by their strings, which must be of equal length. Duplicates share a leaf."""
    sentinel = {0: indices[:1]}
    for index in indices[1:]:
        string, node = strings[index], sentinel[0]
        while isinstance(node, _TrieNode):
            node = node.children.get(string[node.position]) or next(
                iter(node.children.values())
            )
        closest = strings[node[0]]
        if closest == string:
            node.append(index)
            continue
        xor_bit_length = (int.from_bytes(string) ^ int.from_bytes(closest)).bit_length()
        mismatch_pos = len(string) - (xor_bit_length + 7) // 8
        siblings, byte = sentinel, 0
        while (
            isinstance(node := siblings[byte], _TrieNode)
            and node.position < mismatch_pos
        ):
            siblings, byte = node.children, string[node.position]
        if not isinstance(node, _TrieNode) or node.position > mismatch_pos:
            node = siblings[byte] = _TrieNode(
                mismatch_pos, {closest[mismatch_pos]: node}
            )
        node.children[string[mismatch_pos]] = [index]

    sorted_indices, stack = [], [sentinel[0]]
    while stack:
        if isinstance(node := stack.pop(), _TrieNode):
            stack += (
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )
        else:
            sorted_indices += node
    return sorted_indices
