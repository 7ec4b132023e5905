"""Near-duplicate detection with SimHash fingerprints and covering LSH (Pagh, 2016).

Each bit position gets a non-zero label of ``radius + 1`` bits. Every non-zero vector of that length
defines a hash table, keyed by the positions whose label has an odd dot product with the vector. The
labels of any ``radius`` positions are all orthogonal to some vector, so two fingerprints within that
Hamming distance share a bucket in that vector's table. There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from flowguard.llm.arrays import (
    lengths_to_bounds,
    byte_class,
    flatten_strings,
    parent_indices,
    concat_ranges,
    split_words,
)
from flowguard.llm.documents import WORD, Documents
from flowguard.llm.tasks import map_batches, map_chunks
from flowguard.operators.components import label_components
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize

HASH_SEED = 42
MAX_RADIUS = 7

_WORD_BYTES = byte_class(WORD)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    A text shorter than ``shingle_words`` is treated as one shingle. A text without words has
    fingerprint zero and is matched like any other. ``bucket_limit`` affects partitioning only, not
    the result.

    Returns:
        One row per document with ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
        ``component_id`` (the smallest ID in its group, or null if the group has only null IDs).
    """
    fingerprints = _fingerprint_documents(Documents(docs), shingle_words)
    grouped_df = _find_group_representatives(fingerprints, radius, bucket_limit).join(
        fingerprints, ["fingerprint"], "left"
    )
    representative = coalesce("leader", "key")
    return grouped_df.select(
        "key.doc_id", "fingerprint", representative["doc_id"].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 1024
) -> DataFrame:
    """Keep the row with the smallest ID in each group from ``find_near_duplicate_groups``.

    Null IDs sort last. Ties are broken by the text hash, then by the hash of the whole row.
    """
    documents = Documents(docs)
    fingerprints = _fingerprint_documents(documents, shingle_words)
    members = _find_group_representatives(fingerprints, radius, bucket_limit).join(
        fingerprints, ["fingerprint"]
    )
    is_representative = col("key") == col("leader")
    duplicate_keys = materialize(
        members.groupBy("key", is_representative.alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    join_keys = {"key": documents.key}
    deduped_df = Lookup(duplicate_keys.select("key")).join(
        documents.table, join_keys, "anti"
    )
    tied_representatives = Lookup(duplicate_keys.filter("leads").select("key"))
    if tied_representatives.row_count:
        row = struct(*documents.columns)
        resolved_df = (
            tied_representatives.join(documents.table, join_keys, "semi")
            .groupBy(documents.key)
            .agg(min_by(row, xxhash64(row.cast("string"))).alias("row"))
        )
        deduped_df = deduped_df.union(resolved_df.select("row.*"))
    return documents.restore(deduped_df)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = split_words(*flatten_strings(texts), _WORD_BYTES)
    word_bytes, word_starts = flatten_strings(words.values)
    joined = np.insert(word_bytes, word_starts[1:], ord(" ")).tobytes()
    word_starts += np.arange(len(word_starts))

    n_words = np.diff(words.bounds)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    text_idx = parent_indices(lengths_to_bounds(n_shingles))
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + width[text_idx]] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined[start:stop], HASH_SEED) for start, stop in spans], "<u8"
    )

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include ``fixed_mask``.

    For any ``radius`` bits outside ``fixed_mask``, at least one mask excludes all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [
        bit
        for bit in (*(1 << i for i in range(63)), -(1 << 63))
        if not fixed_mask & bit
    ]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return sorted(
        {
            fixed_mask
            | sum(bit for bit in free_bits if (labels[bit] & v).bit_count() % 2)
            for v in vectors
        }
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return ``left``, ``right`` edges between the distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``radius`` would.

    A bucket with more than ``bucket_limit`` fingerprints is never collected. Its members agree on
    the masked bits, so it is split by a new covering family over the remaining bits. Each split
    halves the number of free bits, which bounds the bucket size.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"radius must be 0 to {MAX_RADIUS}, and bucket_limit at least 2 ** radius"
        )
    spark = distinct_df.sparkSession
    bucket_keys = ["mask", "bits"]
    pending_df, masks, bucket_dfs = (
        distinct_df.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        # The number of masks depends only on the radius.
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in build_covering_masks(radius, mask)
        ]
        masks_df = spark.createDataFrame(
            pa.table(list(zip(*mask_pairs)), names=["mask", "finer"])
        )
        entries = pending_df.join(broadcast(masks_df), "mask").select(
            "fingerprint",
            col("finer").alias("mask"),
            col("fingerprint").bitwiseAND(col("finer")).alias("bits"),
        )
        bucket_sizes = entries.groupBy(bucket_keys).count()
        oversized = Lookup(
            bucket_sizes.filter(col("count") > bucket_limit).select(bucket_keys)
        )
        within_limit_df = (
            oversized.join(entries, bucket_keys, "anti")
            if oversized.row_count
            else entries
        )
        bucket_dfs.append(
            within_limit_df.groupBy(bucket_keys).agg(
                collect_list("fingerprint").alias("members")
            )
        )
        if not oversized.row_count:
            break
        pending_df = materialize(
            oversized.join(entries, bucket_keys, "semi").drop("bits").distinct()
        )
        masks = [
            row.mask for row in oversized.table.select("mask").distinct().collect()
        ]
    candidates = (
        reduce(DataFrame.union, bucket_dfs)
        .filter(size("members") > 1)
        .select("members")
    )
    return map_batches(
        candidates,
        partial(_link_bucket_members, radius=radius),
        "left bigint, right bigint",
    )


def _fingerprint_documents(documents: Documents, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "key": chunk["key"],
            "fingerprint": compute_fingerprints(chunk["text"], shingle_words),
        }

    keyed_df = documents.table.select(documents.key, documents.text)
    schema = f"{keyed_df.schema['key'].simpleString()}, fingerprint: bigint"
    return materialize(map_chunks(keyed_df, fingerprint_chunk, schema))


def _find_group_representatives(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> Lookup:
    """Map each fingerprint in a multi-document group to that group's smallest key."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    components = label_components(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), radius, bucket_limit
        )
    )
    members = materialize(
        components.join(
            distinct_df,
            {"node": col("fingerprint")},
            "left",
            rename={"component": "group"},
        )
        .filter(col("group").isNotNull() | (col("copies") > 1))
        .select("fingerprint", "key", coalesce("group", "fingerprint").alias("group"))
    )
    representatives = Lookup(members.groupBy("group").agg(F.min("key").alias("leader")))
    return Lookup(
        representatives.join(members, ["group"]).select("fingerprint", "leader")
    )


def _link_bucket_members(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members pairwise and emit at most one edge each, to its union-find root."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bounds = lengths_to_bounds(batch["members"].value_lengths().to_numpy())
        bucket_end = bounds[1:][parent_indices(bounds)]
        fingerprints, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))
        left, offset = np.arange(len(members)), 1
        while len(left := left[left + offset < bucket_end[left]]):
            hamming_distances = np.bitwise_count(
                (members[left] ^ members[left + offset]).view(np.uint64)
            )
            match_idx = left[hamming_distances <= radius]
            roots = _union_trees(
                roots, node_ids[match_idx], node_ids[match_idx + offset]
            )
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"left": fingerprints[non_roots], "right": fingerprints[roots[non_roots]]}
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each ``left``, ``right`` pair and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
