"""Document-level and host-level quality filtering.

A host that mostly serves low-quality content is rejected entirely, including its documents that
pass the rules. Each host's failure rate is smoothed towards a beta prior fitted to all hosts, so a
small host isn't rejected for a few bad pages. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    when,
)

from flowguard.functions.columns import alias_columns
from flowguard.llm.documents import WORD, Documents, extract_host, let
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize

# Characters that are common in markup, tables and code but rare in prose.
SYMBOL = r"[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
BASE_RULES = ("too_short", "repeated_words")

_WINDOW_WORDS = 3
# Bounds on the prior's effective sample size, in documents per host.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is rejected if its smoothed failure rate is more than ``host_margin`` posterior standard
    deviations above ``max_host_failure_rate``.
    """

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_lines_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self) -> Column:
        """Return an array of failed rule names, based on the ``QUALITY_METRICS`` columns."""
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = map(
            col, QUALITY_METRICS
        )
        min_length, max_length = self.mean_word_length
        violations = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * n_repeat_words
            > self.max_repeated_word_percent * n_words,
            "symbols": n_symbols > self.max_symbols_per_word * n_words,
            "duplicate_lines": n_dup_lines
            > self.max_duplicate_lines_per_word * n_words,
            "word_length": ~n_chars.between(min_length * n_words, max_length * n_words),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Evaluate each document against the quality rules and join the host-level results.

    ``host_column`` holds host names or URLs. A document without a host is evaluated on the document
    rules alone and excluded from host statistics. A null or empty text has all metrics 0 and is too
    short. Duplicate rows are counted separately. A value exactly at a threshold passes.

    Returns:
        One row per document with ``doc_id``, the ``QUALITY_METRICS``, ``base_failed`` (fails any of
        the ``BASE_RULES``), ``kept`` (passes all rules and its host isn't rejected),
        ``failed_rules``, ``host``, ``host_failure_rate`` (smoothed) and ``host_rejected``.
    """
    documents = Documents(docs)
    checked_df = _apply_quality_rules(documents, [documents.doc_id], rules, host_column)
    evaluated_df = Lookup(evaluate_hosts(checked_df, rules)).join(
        checked_df, ["host"], "left"
    )
    is_rejected = coalesce("host_rejected", lit(False))
    return evaluated_df.select(
        "doc_id",
        *QUALITY_METRICS,
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        (~col("failed") & ~is_rejected).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``.

    Only the list of rejected hosts is joined back.
    """
    documents = Documents(docs)
    checked_df = _apply_quality_rules(documents, documents.columns, rules, host_column)
    rejected_hosts = Lookup(
        evaluate_hosts(checked_df, rules).filter("host_rejected").select("host")
    )
    return documents.restore(
        rejected_hosts.join(checked_df.filter(~col("failed")), ["host"], "anti")
    )


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``host_failure_rate`` and ``host_rejected`` per ``host`` from the ``failed`` flags."""
    host_stats = materialize(
        checked_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    alpha, beta = fit_beta_prior(host_stats)
    effective_count = col("documents") + alpha + beta
    rate = (col("failures") + alpha) / effective_count
    stddev = sqrt(rate * (1 - rate) / (effective_count + 1))
    is_rejected = rate - rules.host_margin * stddev > rules.max_host_failure_rate
    return host_stats.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta for the hosts' true failure rates by the method of moments.

    Hosts are weighted equally regardless of size. Sampling variance is subtracted from the observed
    variance. If the variance can't be estimated, as with a single host, the prior is uniform.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if variance is None or mean_inverse_size == 1 or mean in (0, 1):
        return 1.0, 1.0
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def measure(text: Column) -> Column:
    """Return a struct of ``QUALITY_METRICS`` for a non-null text."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL)),
            let(lines, _count_duplicates),
            _count_repeated_words(words),
        )
        return struct(
            *alias_columns(
                {name: n.cast("bigint") for name, n in zip(QUALITY_METRICS, values)}
            )
        )

    return let(regexp_extract_all(text, lit(WORD), 0), compute_metrics)


def _apply_quality_rules(
    documents: Documents,
    passthrough_columns: list,
    rules: QualityRules,
    host_column: str,
) -> DataFrame:
    """Add quality metrics and rule failures, materializing the metrics to avoid recomputation."""
    host = extract_host(documents[host_column]).alias("host")
    metrics_df = documents.table.select(
        *passthrough_columns, host, inline(array(measure(documents.text)))
    )
    return (
        materialize(metrics_df)
        .withColumn("failed_rules", rules.failures())
        .withColumn("failed", size("failed_rules") > 0)
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        def get_word_positions(entry: Column) -> Column:
            return sequence(entry["start"], entry["start"] + _WINDOW_WORDS - 1)

        positions = flatten(
            transform(F.filter(sorted_ngrams, is_duplicate), get_word_positions)
        )
        return size(array_distinct(positions))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        return when(
            _count_duplicates(ngrams) > 0, let(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), build_ngram)
    return when(size(words) > _WINDOW_WORDS, let(ngrams, count_from_ngrams)).otherwise(
        0
    )
