"""Exact substring deduplication using a sparse suffix array sorted in buckets.

Equal windows have equal anchors at equal offsets, so only suffixes that start at a repeated anchor
need sorting. They are shuffled by anchor and deep-shallow sorted in both directions. A window that
starts ``n`` bytes before its anchor is repeated if another suffix lies in the same LCP interval in
both directions: ``n`` bytes backwards and the rest of the window forwards. Hashes are used only for
bucketing; every match is found by comparing bytes.

An oversized bucket is never collected. Its identical segments are counted instead, and its distinct
segments are reprocessed with longer anchors, up to the full window length.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when

from flowguard.llm import arrays
from flowguard.llm.anchors import find_segments
from flowguard.llm.blocks import BLOCK_BYTES, TextBlocks
from flowguard.llm.deep_shallow import sort_suffixes
from flowguard.llm.documents import select_texts
from flowguard.storage.workspace import materialize, materialize_result

# Anchor length as a fraction of the window: first for the corpus, then for oversized buckets.
_ANCHOR_SHARES = (0.16, 0.5, 0.8, 1)
# Periodic text produces one segment per period, so limit how many are extracted per batch.
_SEGMENTS_PER_STEP = 2**16
_SEGMENT_SCHEMA = "anchor bigint, crowded boolean, lead int, text binary, home bigint, start bigint, stop bigint"
_VOTE_SCHEMA = "block bigint, start bigint, stop bigint, vote int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    whole_characters: bool = False,
    bucket_limit: int = 50_000,
    block_bytes: int = BLOCK_BYTES // 2,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or lie in the same document,
    but never cross document boundaries. Duplicate rows count as repeats. Matching runs on the
    original input, not on the text left after removal. ``bucket_limit`` and ``block_bytes`` affect
    partitioning only.

    Args:
        whole_characters: Preserve characters that would be only partially removed, so that ``kept``
            is valid UTF-8.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8
        byte offsets, and the remaining bytes as ``kept``.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    blocks = TextBlocks(select_texts(docs), block_bytes)
    votes = materialize_result(
        lambda: reduce(
            DataFrame.union,
            _generate_window_votes(blocks, window, bucket_limit, block_bytes),
        )
    )
    remove_spans = partial(
        _remove_repeated_spans, window=window, whole_characters=whole_characters
    )
    return blocks.meet(votes, remove_spans, _RESULT_SCHEMA)


def _generate_window_votes(
    blocks: TextBlocks, window: int, bucket_limit: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield votes for ranges of window start offsets. A window is repeated if its votes sum to 1.

    Each segment stores its source block (``home``) and the ``start`` and ``stop`` of its windows in
    that block. A representative of several identical segments has a null ``home``: those segments
    are already marked as repeated, so it is only used to match others.
    """

    def assign_vote(segments: DataFrame, value: int) -> DataFrame:
        return segments.filter("home IS NOT NULL").select(
            "home", "start", "stop", lit(value)
        )

    for anchor in sorted(
        {max(int(fraction * window), 1) for fraction in _ANCHOR_SHARES}
    ):
        lengths = {"window": window, "anchor": anchor}
        anchor_counts = blocks.answer_with_totals(
            blocks.tally(partial(_extract_anchor_hashes, **lengths), "bigint"), 2
        )
        extract_segments = partial(
            _iter_shared_segments, bucket_limit=bucket_limit, **lengths
        )
        segments = materialize(
            blocks.look_up(anchor_counts, extract_segments, _SEGMENT_SCHEMA)
        )
        shard = pmod("anchor", lit(blocks.n_shards)).alias("shard")
        yield (
            segments.filter(~col("crowded"))
            .select(shard, "lead", "text", "home", "start")
            .groupBy("shard")
            .applyInArrow(_make_repeated_window_finder(window, anchor), _VOTE_SCHEMA)
        )
        yield assign_vote(segments.filter("text IS NULL"), 1)

        oversized_df = segments.filter("crowded")
        if not oversized_df.count():
            return
        is_unique = count("*") == 1
        location_columns = (
            when(is_unique, F.max(name)).alias(name)
            for name in ("home", "start", "stop")
        )
        # Longer anchors produce more segments from the same text, so use smaller blocks.
        blocks = TextBlocks(
            oversized_df.groupBy("text").agg(*location_columns), -(-block_bytes // 8)
        )
        yield assign_vote(oversized_df, 1)
        yield assign_vote(blocks.table, -1)


def _extract_anchor_hashes(
    texts: pa.Array, window: int, anchor: int
) -> tuple[pa.Array, np.ndarray]:
    data, bounds = arrays.flatten_strings(texts)
    segments = find_segments(data, bounds, window, anchor)
    return pa.array(segments.hashes), np.searchsorted(segments.starts, bounds)


def _iter_shared_segments(
    chunk: pa.Table, get_counts: Callable, window: int, anchor: int, bucket_limit: int
) -> Iterator[dict]:
    """Yield the segments whose anchor occurs more than once in the corpus.

    Duplicates within the chunk are resolved locally and emitted as window ranges with null text.
    """
    data, bounds = arrays.flatten_strings(chunk["text"])
    segments = find_segments(data, bounds, window, anchor)
    anchor_counts = get_counts(pa.array(segments.hashes))
    block_column, offset_column = (
        ("home", "start") if "home" in chunk.column_names else ("block", "offset")
    )

    def locate_spans(
        starts: np.ndarray, stops: np.ndarray, null_mask: np.ndarray | None = None
    ) -> dict:
        row_idx = np.searchsorted(bounds, starts, "right") - 1
        locations = chunk.select([block_column, offset_column]).take(
            pa.array(row_idx, mask=null_mask)
        )
        shift = pc.subtract(locations[offset_column], bounds[row_idx])
        return {
            "home": locations[block_column],
            "start": pc.add(shift, starts),
            "stop": pc.add(shift, stops),
        }

    shared_idx = np.flatnonzero(anchor_counts > 1)
    for batch_idx in np.array_split(
        shared_idx, len(shared_idx) // _SEGMENTS_PER_STEP + 1
    ):
        starts, stops, anchors, hashes = (values[batch_idx] for values in segments)
        encoded = arrays.substrings(data, starts, stops).dictionary_encode()
        _, first_idx, n_copies = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        stops -= window - 1
        yield {
            "anchor": hashes[first_idx],
            "crowded": anchor_counts[batch_idx][first_idx] > bucket_limit,
            "lead": (anchors - starts)[first_idx].astype(np.int32),
            "text": encoded.dictionary,
            **locate_spans(starts[first_idx], stops[first_idx], null_mask=n_copies > 1),
        }
        is_duplicate = n_copies[encoded.indices] > 1
        yield locate_spans(
            *arrays.merge_spans(starts[is_duplicate], stops[is_duplicate], bounds)[:2]
        )


def _make_repeated_window_finder(
    window: int, anchor: int
) -> Callable[[pa.Table], pa.Table]:
    def find_repeated_windows(segments: pa.Table) -> pa.Table:
        encoded = segments["text"].combine_chunks().dictionary_encode()
        data, bounds = arrays.flatten_strings(encoded.dictionary)
        _, first_idx, n_copies = np.unique(
            encoded.indices, return_index=True, return_counts=True
        )
        anchor_offsets = segments["lead"].to_numpy()[first_idx]
        n_windows = np.diff(bounds) - window + 1
        anchors = bounds[:-1] + anchor_offsets
        end = len(data)
        forward_suffixes = sort_suffixes(data, anchors, bounds[1:], window)
        backward_suffixes = sort_suffixes(
            data[::-1], end - anchors - anchor, end - bounds[:-1], window
        )

        is_repeated = np.zeros(len(data), bool)
        for prefix_len in range(window - anchor + 1):
            candidates = np.flatnonzero(
                (anchor_offsets >= prefix_len)
                & (anchor_offsets - prefix_len < n_windows)
            )
            interval_keys = forward_suffixes.classes(window - prefix_len)[
                candidates
            ] * len(bounds)
            interval_keys += backward_suffixes.classes(prefix_len + anchor)[candidates]
            _, interval_idx, interval_sizes = np.unique(
                interval_keys, return_inverse=True, return_counts=True
            )
            is_repeated[anchors[candidates] - prefix_len] = (
                interval_sizes[interval_idx] * n_copies[candidates] > 1
            )

        starts = np.flatnonzero(is_repeated)
        starts, stops, _ = arrays.merge_spans(starts, starts + 1, bounds)
        spans = arrays.to_span_lists(starts, stops, bounds).take(encoded.indices)
        locations = segments.select(["home", "start"]).take(
            spans.value_parent_indices()
        )
        start, stop = (
            pc.add(locations["start"], endpoint)
            for endpoint in spans.flatten().flatten()
        )
        votes = np.ones(len(locations), np.int32)
        matches = pa.table(
            {"block": locations["home"], "start": start, "stop": stop, "vote": votes}
        )
        return matches.drop_null()

    return find_repeated_windows


def _remove_repeated_spans(
    block: pa.Table, votes: pa.Table, window: int, whole_characters: bool
) -> pa.Table:
    data, bounds = arrays.flatten_strings(block["text"])
    offsets = block["offset"].to_numpy()
    weights = votes["vote"].to_numpy()
    endpoints, endpoint_idx = np.unique(
        np.append(votes["start"], votes["stop"]), return_inverse=True
    )
    repeated_idx = np.flatnonzero(
        np.bincount(endpoint_idx, np.append(weights, -weights)).cumsum() > 0
    )
    starts = endpoints[repeated_idx]
    stops = endpoints[repeated_idx + 1] + window - 1
    shift = (bounds[:-1] - offsets)[np.searchsorted(offsets, starts, "right") - 1]
    starts, stops, _ = arrays.merge_spans(starts + shift, stops + shift, bounds)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        while is_continuation[starts].any() or is_continuation[stops].any():
            starts = starts + is_continuation[starts]
            stops = stops - is_continuation[stops]
        starts, stops = starts[starts < stops], stops[starts < stops]

    run_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    cumulative_removed = arrays.lengths_to_bounds(stops - starts)[
        np.searchsorted(starts, bounds)
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": arrays.to_span_lists(starts, stops, bounds),
            "kept": arrays.to_binary_array(
                remaining_bytes, bounds - cumulative_removed
            ),
        }
    )
