"""Look up corpus-wide values for every word or n-gram without exploding to a row per occurrence.

Texts are materialized once, in blocks of bounded size. Each block sends its *distinct* keys and
their counts to shards, the shards respond with a value per key, and the responses are cogrouped
with the stored block. Nothing is broadcast and the texts are never shuffled. Even a hot key reaches
its shard only once per block.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, lit, pmod

from flowguard.llm.arrays import lengths_to_bounds, to_list_array, sums
from flowguard.llm.tasks import chunks, map_batches
from flowguard.storage.workspace import materialize

BLOCK_BYTES = 32 * 2**20

# Maps a batch of texts to their keys (64-bit integers or byte strings) and per-text bounds.
KeyExtractor = Callable[[pa.ChunkedArray], tuple[pa.Array, np.ndarray]]

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 64
_SHARDS_PER_BLOCK = 4
_KEY_CHUNK_BYTES = 2 * 2**20


class TextBlocks:
    """Rows with a ``text`` column, materialized with added ``block`` and ``offset`` columns.

    Offsets are in bytes and leave a gap between texts. Block and offset uniquely identify a row,
    even a duplicate, and are stable across downstream tasks because they are materialized.
    """

    def __init__(self, rows: DataFrame, block_bytes: int = BLOCK_BYTES):
        def assign_blocks(batches):
            partition_id = TaskContext.get().partitionId()
            end = 0
            for batch in batches:
                offsets = end + lengths_to_bounds(
                    pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
                )
                offsets, end = offsets[:-1], offsets[-1]
                batch = batch.append_column(
                    "block", (partition_id << 32) + offsets // block_bytes
                )
                yield batch.append_column("offset", offsets)

        blocks_df = map_batches(
            rows, assign_blocks, f"{rows.schema.toDDL()}, block bigint, offset bigint"
        )
        self.table = materialize(blocks_df, bucket_by="block")
        n_blocks = self.table.agg(approx_count_distinct("block")).first()[0]
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Use an odd shard count so that every bit of a numeric key affects its shard.
        self.n_shards = _SHARDS_PER_BLOCK * max(n_blocks, n_partitions) + 1

    def tally(
        self, extract_keys: KeyExtractor, key_type: str, counted: str | None = None
    ) -> DataFrame:
        """Count key occurrences per block, returning one row of arrays per block and shard.

        If ``counted`` names a column, keys from rows where it is false are listed but not counted.
        """
        n_shards = self.n_shards

        def count_chunk_keys(chunk: pa.Table) -> pa.Table:
            keys, bounds = extract_keys(chunk["text"])
            encoded = keys.dictionary_encode()
            indices = encoded.indices.to_numpy()
            if counted:
                indices = indices[np.repeat(chunk[counted].to_numpy(), np.diff(bounds))]
            counts = np.bincount(indices, minlength=len(encoded.dictionary))
            return pa.table({"key": encoded.dictionary, "value": counts})

        def count_block_keys(block: pa.Table) -> pa.Table:
            counts, _ = _sum_by_key(
                pa.concat_tables(map(count_chunk_keys, chunks(block, _KEY_CHUNK_BYTES)))
            )
            packed = _pack(counts, "shard", _hash_keys(counts["key"]) % n_shards)
            return packed.append_column(
                "block", pa.repeat(block["block"][0], len(packed))
            )

        schema = (
            f"shard bigint, key array<{key_type}>, value array<bigint>, block bigint"
        )
        return self.table.groupBy("block").applyInArrow(count_block_keys, schema)

    @staticmethod
    def totals(counts_df: DataFrame) -> DataFrame:
        """Return one row per distinct ``key``, with its corpus-wide count as ``value``."""
        schema = f"key {counts_df.schema['key'].dataType.elementType.simpleString()}, value bigint"
        return counts_df.groupBy("shard").applyInArrow(
            lambda rows: _sum_by_key(_unpack(rows))[0], schema
        )

    @staticmethod
    def answer_with_totals(counts_df: DataFrame, min_count: int) -> DataFrame:
        """Return corpus-wide counts for each block's keys, omitting those below ``min_count``."""

        def build_responses(requests: pa.Table) -> pa.Table:
            totals, indices = _sum_by_key(_unpack(requests))
            counts = totals["value"].to_numpy()[indices]
            return _pack_responses(requests, pa.array(counts, mask=counts < min_count))

        schema = counts_df.select("block", "key", "value").schema
        return counts_df.groupBy("shard").applyInArrow(build_responses, schema)

    def answer_from(self, counts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Return, per block, the ``value`` (a double) in ``lookup_df`` for each numeric ``key``."""

        def build_responses(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            indices = pc.index_in(pc.list_flatten(requests["key"]), lookup["key"])
            return _pack_responses(requests, lookup["value"].take(indices))

        sharded = lookup_df.withColumn(
            "shard", pmod("key", lit(self.n_shards))
        ).groupBy("shard")
        schema = "block bigint, key array<bigint>, value array<double>"
        return (
            counts_df.groupBy("shard")
            .cogroup(sharded)
            .applyInArrow(build_responses, schema)
        )

    def meet(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block, sorted by offset, with its matching ``rows`` and apply ``func``."""
        cogrouped = self.table.groupBy("block").cogroup(rows.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, block_rows: func(block.sort_by("offset"), block_rows), schema
        )

    def look_up(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, Callable], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Union the columns ``func(chunk, get_values)`` yields for each chunk; missing ones are null.

        ``get_values`` maps an Arrow array of the chunk's keys to response values, defaulting to 0.
        """

        def process_block(block: pa.Table, packed: pa.Table) -> pa.Table:
            lookup = _unpack(packed)
            values = np.append(lookup["value"].to_numpy(), 0)

            def get_values(keys: pa.Array) -> np.ndarray:
                return values[pc.index_in(keys, lookup["key"]).fill_null(-1).to_numpy()]

            results = (
                func(chunk, get_values) for chunk in chunks(block, _KEY_CHUNK_BYTES)
            )
            tables = map(pa.table, chain.from_iterable(results))
            return pa.concat_tables(tables, promote_options="default")

        return self.meet(responses_df, process_block, schema)

    def sum_by_text(
        self,
        responses_df: DataFrame,
        extract_keys: KeyExtractor,
        compute_terms: Callable[[np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Return each row's ``block``, ``offset`` and ``compute_terms`` summed over its keys' values."""

        def sum_chunk(chunk: pa.Table, get_values: Callable) -> Iterator[dict]:
            keys, bounds = extract_keys(chunk["text"])
            totals = {
                name: sums(term, bounds)
                for name, term in compute_terms(get_values(keys)).items()
            }
            yield {"block": chunk["block"], "offset": chunk["offset"], **totals}

        return self.look_up(
            responses_df, sum_chunk, f"block bigint, offset bigint, {schema}"
        )


def _hash_keys(keys: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_integer(keys.type):
        return keys.to_numpy()
    return np.fromiter(map(zlib.crc32, keys.to_numpy()), np.int64, len(keys))


def _sum_by_key(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sum values by key. Return the totals and each entry's index into them."""
    encoded = entries["key"].combine_chunks().dictionary_encode()
    indices = encoded.indices.to_numpy()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, indices, entries["value"].to_numpy())
    return pa.table({"key": encoded.dictionary, "value": totals}), indices


def _pack(entries: pa.Table, group_col: str, group_ids: np.ndarray) -> pa.Table:
    """Collect the entries' keys and values into lists, with one row per group id."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, sizes = np.unique(group_ids, return_counts=True)
    packed = {
        column: to_list_array(
            entries[column].take(order).combine_chunks(), lengths_to_bounds(sizes)
        )
        for column in ("key", "value")
    }
    return pa.table({group_col: unique_ids, **packed})


def _unpack(packed: pa.Table) -> pa.Table:
    return pa.table(
        {column: pc.list_flatten(packed[column]) for column in ("key", "value")}
    )


def _pack_responses(requests: pa.Table, values: pa.Array) -> pa.Table:
    """Pack the requested keys and their values by requesting block, dropping null values."""
    block_ids = requests["block"].take(pc.list_parent_indices(requests["key"]))
    entries = pa.table(
        {"block": block_ids, "key": pc.list_flatten(requests["key"]), "value": values}
    )
    entries = entries.drop_null()
    return _pack(entries, "block", entries["block"].to_numpy())
