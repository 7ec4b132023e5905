"""Store a corpus as one stream of token ids, in binary shards that support random access.

A store is a directory. ``shards/`` holds the shard files, and the Parquet table ``index/`` lists
each with the stream offset of its first token. A shard consists of little-endian 64-bit words::

    magic number, document count
    document ids, null flags for those ids, and each document's end offset in tokens
    tokens, encoded as directly addressable codes

Executors write shards under unique names, and Spark commits the index. Orphaned files from failed
or retried tasks are not indexed and are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    struct,
)

from flowguard.llm import dac
from flowguard.llm.arrays import to_binary_array, lengths_to_bounds
from flowguard.llm.documents import Documents
from flowguard.llm.tasks import chunks, map_batches
from flowguard.llm.tokenizing import (
    TOKENIZING_CHUNK_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from flowguard.operators.lookup import Lookup
from flowguard.operators.ordered import with_running_totals
from flowguard.storage.files import exists, resolve_hadoop_path, make_folder
from flowguard.storage.workspace import materialize

_MAGIC_NUMBER = int.from_bytes(b"TOKDAC01", "little")
_INDEX_SCHEMA = "shard string, start bigint, n_tokens bigint, n_documents bigint"
# Positions are matched to shards by an equi-join on segments of this many tokens.
_TOKENS_PER_SEGMENT = 2**20
_PARTS_PER_BLOCK = 1024


class TokenStore:
    """A persisted token store. Its file system must be accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")
        self._shards = _resolve_shard_uri(spark, store_dir)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        store_dir: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 2**22,
    ) -> "TokenStore":
        """Tokenize and write the documents in ascending ``doc_id`` order, each followed by ``end_id``.

        Null ids sort last, and duplicate ids are ordered by text hash. An empty text produces only
        ``end_id``. A new shard starts soon after ``shard_tokens`` is reached, but never within a
        document. Raises ``FileExistsError`` if the directory already contains a store.
        """
        spark = docs.sparkSession
        if exists(spark, f"{store_dir}/index"):
            raise FileExistsError(f"{store_dir} already holds a token store")
        make_folder(spark, f"{store_dir}/shards")
        shards_uri = _resolve_shard_uri(spark, store_dir)
        tokenizer = broadcast_tokenizer(spark, tokenizer_file)

        def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
            encoder, buffer = encoder_for(tokenizer.value), []
            for batch in batches:
                for chunk in chunks(batch, min(shard_tokens, TOKENIZING_CHUNK_BYTES)):
                    token_ids, bounds = encoder.encode(chunk["text"], end_id)
                    buffer.append((chunk["doc_id"], np.diff(bounds), token_ids))
                    if sum(len(token_ids) for *_, token_ids in buffer) >= shard_tokens:
                        yield buffer
                        buffer.clear()
            if buffer:
                yield buffer

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_number, encoded_chunks in enumerate(encode_shards(batches)):
                entry = _write_shard(shards_uri, *zip(*encoded_chunks))
                yield pa.RecordBatch.from_pylist([entry | {"number": shard_number}])

        documents = Documents(docs)
        sorted_docs = (
            documents.table.select(documents.key, documents.text)
            .select("key.*", "text")
            .repartitionByRange("anonymous", "doc_id", "hash")
            .sortWithinPartitions("anonymous", "doc_id", "hash")
        )
        schema = "shard string, n_tokens bigint, n_documents bigint, number bigint"
        shard_metadata = map_batches(
            sorted_docs.select("doc_id", "text"), write_shards, schema
        )
        shard_metadata = materialize(
            shard_metadata.withColumn("part", spark_partition_id())
        )
        block = floor(col("part") / _PARTS_PER_BLOCK)
        running_totals = with_running_totals(
            shard_metadata, [], block, struct("part", "number"), ["n_tokens"]
        )
        start = col("running_n_tokens") - col("n_tokens")
        index = running_totals.select(
            "shard", start.alias("start"), "n_tokens", "n_documents"
        )
        index.write.parquet(f"{store_dir}/index")
        return cls(spark, store_dir)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end id.
        """
        shards_uri = self._shards

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_shard(f"{shards_uri}/{entry['shard']}") as shard:
                    doc_ids, bounds = shard.documents()
                    token_ids = shard.tokens.slice(0, len(shard.tokens))
                columns = {"doc_id": doc_ids, "start": entry["start"] + bounds[:-1]}
                yield pa.record_batch(
                    columns
                    | {
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(token_ids, bounds),
                    }
                )

        n_partitions = int(
            self.index.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(
            self.index.repartitionByRange(n_partitions, "start"), decode_shards, schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Read the ``token_id`` at each ``position`` by random access, dropping out-of-range rows."""
        shards_uri = self._shards

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                token_ids = []
                for shard_name, shard_rows in groupby(
                    batch.to_pylist(), lambda row: row["shard"]
                ):
                    with open_shard(f"{shards_uri}/{shard_name}") as shard:
                        token_ids += [
                            shard.tokens[row["position"] - row["start"]]
                            for row in shard_rows
                        ]
                yield pa.record_batch(
                    {"position": batch["position"], "token_id": token_ids}
                )

        position = col("position")
        first = col("start")
        last = first + col("n_tokens") - 1
        segments = sequence(
            floor(first / _TOKENS_PER_SEGMENT), floor(last / _TOKENS_PER_SEGMENT)
        )
        matched = Lookup(self.index.withColumn("stretch", explode(segments))).join(
            positions.select(position.cast("bigint")),
            {"stretch": floor(position / _TOKENS_PER_SEGMENT)},
            where=position.between(first, last),
        )
        sorted_positions = matched.select(
            "shard", "start", "position"
        ).sortWithinPartitions("position")
        return map_batches(
            sorted_positions, fetch_tokens, "position bigint, token_id bigint"
        )


class Shard:
    """An open shard file. ``tokens[i]`` and ``tokens.slice(i, j)`` read directly from the file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic_number, self._n_documents = self._read(0, 2).tolist()
        if magic_number != _MAGIC_NUMBER:
            raise ValueError("this file is not a token shard")
        codes_offset = 2 + 3 * self._n_documents
        self.tokens = dac.DacReader(
            lambda start, count: self._read(codes_offset + start, count)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and each document's token bounds."""
        doc_ids, is_null, end_offsets = (
            self._read(2, 3 * self._n_documents).view("<i8").reshape(3, -1)
        )
        return pa.array(doc_ids, mask=is_null.astype(bool)), np.append(0, end_offsets)

    def _read(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * start), dac.WORD, count)


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    """Open a shard without Spark, for example from a training job's data loader."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        yield Shard(file)


def _write_shard(
    shards_uri: str, doc_ids: tuple, lengths: tuple, token_ids: tuple
) -> dict:
    """Write document chunks to a single shard file and return its index entry."""
    doc_ids = pa.concat_arrays(doc_ids)
    end_offsets = lengths_to_bounds(np.concatenate(lengths))[1:]
    header = [
        [_MAGIC_NUMBER, len(end_offsets)],
        doc_ids.fill_null(0),
        doc_ids.is_null().cast(pa.int64()),
        end_offsets,
    ]
    shard_name = f"{uuid.uuid4().hex}.dac"
    fs, path = FileSystem.from_uri(f"{shards_uri}/{shard_name}")
    with fs.open_output_stream(path) as file:
        file.write(np.concatenate(header, dtype="<i8"))
        file.write(dac.encode(np.concatenate(token_ids)))
    return {
        "shard": shard_name,
        "n_tokens": int(end_offsets[-1]),
        "n_documents": len(end_offsets),
    }


def _resolve_shard_uri(spark: SparkSession, store_dir: str) -> str:
    """Return the shard directory's fully qualified URI, which Spark and Arrow resolve identically."""
    fs, path = resolve_hadoop_path(spark, f"{store_dir}/shards")
    return fs.makeQualified(path).toUri().toASCIIString()
