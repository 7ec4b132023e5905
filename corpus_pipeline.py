"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Null
handling, tie-breaking and duplicate handling are documented on each operator in ``flowguard.llm``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowguard.llm.decontamination import decontaminate
from flowguard.llm.documents import Documents
from flowguard.llm.line_dedup import dedup_lines
from flowguard.llm.quality import drop_low_quality
from flowguard.llm.queries import packing_manifest, read_corpus_table
from flowguard.llm.simhash import drop_near_duplicates
from flowguard.storage.workspace import materialize_result, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule or come from a rejected host."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines (keeping the first), drop empty documents, and update ``n_chars``."""
    deduplicated = dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    corpus = Documents(deduplicated)
    return corpus.restore(corpus.table, n_chars=length(corpus["text"]).cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-gram with the data directory's benchmark table."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs
