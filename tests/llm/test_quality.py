import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from flowguard.llm.documents import extract_host
from flowguard.llm.quality import (
    QUALITY_METRICS,
    drop_low_quality,
    fit_beta_prior,
    evaluate_documents,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_docs,
    split_words,
)
from tests.support import make_df, sort_rows, rows

SOURCE_DDL = ", source string"


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    covered_positions = {
        start + offset for start in repeated_starts for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(covered_positions),
        len(words) < 50 or 2 * len(covered_positions) > len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    words = [f"w{n}" for n in range(100)]
    texts = ["a a a", "a a a a", "a b c d a b c", "x\n \nx\nx \n \nx", "#*$%&|<>! a|b"]
    texts += [" ".join(words[:49]), " ".join(words[:50])]
    texts += [" ".join(words[:75] + words[:25]), " ".join(words[:74] + words[:25])]
    input_rows = [
        (doc_id, text, "a")
        for doc_id, text in [*enumerate(texts), *make_edge_case_rows()]
    ]
    evaluated_df = evaluate_documents(documents(spark, input_rows, SOURCE_DDL))
    expected = sort_rows(
        (doc_id, *expected_quality_metrics(text)) for doc_id, text, _ in input_rows
    )
    assert rows(evaluated_df, "doc_id", *QUALITY_METRICS, "base_failed") == expected
    assert [expected_quality_metrics(text)[-1] for text in texts[-4:]] == [
        True,
        False,
        False,
        True,
    ]


def test_rejects_host_only_with_sufficient_evidence(spark, either_join):
    counts_by_host = {
        "https://WWW.Spam.example/a": (2, 38),
        "small": (1, 2),
        None: (2, 30),
        "": (1, 30),
    }
    counts_by_host |= {f"good{n}.example": (18 - n, 2 + n) for n in range(6)}
    texts = [
        (generate_text(n, 60) if n < n_passing else "too short", host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for n in range(n_passing + n_failing)
    ]
    input_rows = [(doc_id, *fields) for doc_id, fields in enumerate(texts)]
    input_rows += [input_rows[40], (None, generate_text(1, 60), "small")]
    input_rows += [(999, generate_text(2, 60).replace(" ", " | "), "x")]
    docs_df = documents(spark, input_rows, SOURCE_DDL)
    evaluated_df = evaluate_documents(docs_df)

    assert set(rows(evaluated_df.filter("host_rejected"), "host", "kept")) == {
        ("spam.example", False)
    }
    failure_rates = dict(rows(evaluated_df, "host", "host_failure_rate"))
    assert (
        0.5 < failure_rates["spam.example"] < 38 / 40
        and failure_rates["good0.example"] > 2 / 20
    )
    assert failure_rates[None] is None
    assert (999, ["symbols"], False) in rows(
        evaluated_df, "doc_id", "failed_rules", "base_failed"
    )
    expected = [row[:2] for row in input_rows[40:-1] if row[1] != "too short"]
    assert sort_rows(
        collect_retained_docs(drop_low_quality(docs_df), docs_df)
    ) == sort_rows(expected)
    assert evaluated_df.filter("kept").count() == len(expected)


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(0)
    doc_counts = [rng.choice((3, 10, 200)) for _ in range(5000)]
    host_stats = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    prior = fit_beta_prior(
        make_df(spark, host_stats, "documents bigint, failures bigint")
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    expected_hosts = {
        "HTTP://u:p@WWW.A.org:80/x?y": "a.org",
        "b.org/c": "b.org",
        "//[::1]:8/": "[::1]",
    }
    expected_hosts |= {"src0": "src0", "/path": None, " ": None, None: None}
    urls_df = make_df(spark, [(url,) for url in expected_hosts], "url string")
    assert dict(rows(urls_df.select("url", extract_host(col("url"))))) == expected_hosts


def test_handles_empty_input(spark):
    docs_df = documents(spark, [], SOURCE_DDL)
    assert evaluate_documents(docs_df).count() == 0
    assert collect_retained_docs(drop_low_quality(docs_df), docs_df) == []
