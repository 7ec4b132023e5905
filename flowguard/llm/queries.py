"""Queries that run the corpus operators with production settings and return compact results.

The data directory contains ``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``.
Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from flowguard.llm.decontamination import find_contamination
from flowguard.llm.documents import select_texts
from flowguard.llm.extraction import extract_main_text
from flowguard.llm.line_dedup import remove_repeated_lines
from flowguard.llm.packing import tokenize_and_split, pack
from flowguard.llm.ppm import score_documents
from flowguard.llm.quality import evaluate_documents
from flowguard.llm.simhash import find_near_duplicate_groups
from flowguard.llm.substring_dedup import remove_repeated_substrings
from flowguard.llm.token_counts import count_tokens
from flowguard.llm.token_store import TokenStore
from flowguard.storage.workspace import new_folder_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path to a tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and host rejection status."""
    evaluated_df = evaluate_documents(read_corpus_table(spark, data_dir))
    return evaluated_df.withColumn("failed_rules", array_join("failed_rules", ","))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store and read back their locations and checksums."""
    docs = read_corpus_table(spark, data_dir)
    store_dir = new_folder_path(spark, "tokens")
    store = TokenStore.write(
        docs, store_dir, tokenizer_file("byte_bpe_50k.json"), end_id=2
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 4096-token context."""
    docs = read_corpus_table(spark, data_dir)
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), limit=4096)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each text and the amount removed."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir)).drop("runs")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a hash of the matching item IDs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in a packed 2048-token sequence."""
    return packing_manifest(read_corpus_table(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Build the sequence packing manifest, reducing token IDs to checksums before any shuffle."""
    pieces = tokenize_and_split(
        docs, tokenizer_file("word_bpe_49k.json"), end_id=0, max_tokens=2048
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), max_tokens=2048
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability, holding out about 10% of IDs and all null IDs."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    docs = select_texts(read_corpus_table(spark, data_dir))
    return score_documents(docs.withColumn("held_out", held_out))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return removal counts and a hash of each result."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
