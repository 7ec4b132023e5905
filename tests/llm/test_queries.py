"""Check the corpus queries on the sample data against SQL or Python reference implementations."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowguard.catalog import load_sql_definition
from flowguard.llm import queries
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_simhash import fingerprint
from tests.llm.test_substring_dedup import brute_force
from tests.support import assert_same_rows, sort_rows, rows


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "labels"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return database.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    ).fetchall()


def encode_texts(texts, filename, end_id):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(filename))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in texts
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name", ["host_quality", "repeated_lines", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, sample_dir, database, name):
    result = getattr(queries, name)(spark, sample_dir)
    expected = database.sql(load_sql_definition(name))
    assert result.columns == expected.columns
    assert_same_rows(rows(result), expected.fetchall())


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir, texts):
    expected = [(doc_id, f"{fingerprint(text) % 2**64:016x}") for doc_id, text in texts]
    assert (
        rows(queries.simhash_groups(spark, sample_dir), "doc_id", "fingerprint")
        == expected
    )


def test_stored_tokens(spark, sample_dir, texts):
    encoded_docs = encode_texts(texts, "byte_bpe_50k.json", end_id=2)
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert rows(queries.stored_tokens(spark, sample_dir)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(texts, offsets, encoded_docs)
    ]


def test_token_counts(spark, sample_dir, texts):
    model = SentencePieceProcessor(
        model_file=queries.tokenizer_file("piece_bpe_32k.model")
    )
    counts = [
        (doc_id, len(text.encode()), len(model.encode(text))) for doc_id, text in texts
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert rows(queries.token_counts(spark, sample_dir)) == expected


def test_packing_is_within_two_sequences_of_lower_bound(spark, sample_dir, texts):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sort_rows(row[:5] for row in packed_rows) == [
        (doc_id, start // 2048, start, len(chunk), checksum(chunk))
        for (doc_id, _), ids in zip(
            texts, encode_texts(texts, "word_bpe_49k.json", end_id=0)
        )
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    lengths = get_sequence_lengths(packed_rows)
    assert max(lengths) == 2048 and len(lengths) <= -(-sum(lengths) // 2048) + 2


def test_held_out_prose_has_lower_bits_per_byte_than_low_quality_text(
    spark, sample_dir, database
):
    scored = queries.ppm_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in scored
    )
    quality = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    low_quality_bpb, high_quality_bpb = (
        np.mean(
            [
                r.bits_per_byte
                for r in scored
                if r.held_out and quality.get(r.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert high_quality_bpb < min(low_quality_bpb, 3)


def test_page_texts_extracts_article_blocks(spark, sample_dir, database):
    def extract_article(page):
        content = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", content)
        )
        return "\n".join(filter(None, blocks))

    pages = database.sql("SELECT page_id, html FROM pages ORDER BY 1").fetchall()
    result = queries.page_texts(spark, sample_dir)
    assert rows(result, "page_id", "text") == [
        (page_id, extract_article(page)) for page_id, page in pages
    ]


def test_repeated_substrings(spark, sample_dir, texts):
    assert rows(queries.repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in brute_force(texts, 200)
    ]
