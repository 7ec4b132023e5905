"""Synthetic documents and helpers shared by the corpus operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ka lo mi ne ru sa ti vo é ñu ßa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two  WORDS",
    "ÄÖÜ İstanbul ΟΔΟΣ é ́   x   y 　 日本語 🙂🙂 \U0010fffd",
    "nul\x00byte \x1c sep \x85 next\x0bline\x0cfeed",
    "It's <|endoftext|> and <s> </s> <unk> <0x41> ▁ marks ▁▁ x  'll   12345 ",
    "  leading\n\n  indented   code();\t\ttabs \n trailing  ",
]
# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key host kept failed fingerprint count leader runs edit sequence hits spans item_ids".split(),
    *"n_words block offset size row input_0 _key_key TEXT Doc_Id a.b".split(),
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case and very long texts, null and duplicate IDs, and duplicate rows."""
    duplicate_row = (-7, generate_text(901, 80))
    null_id_row = (None, generate_text(902, 70))
    return [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(900, 30_000), "x" * 5000], first_id
        ),
        *(
            duplicate_row,
            duplicate_row,
            (-7, generate_text(903, 60)),
            null_id_row,
            null_id_row,
            (None, None),
        ),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ID, text and optional extra columns, plus columns with conflicting names."""
    df = make_df(
        spark, rows, f"doc_id bigint, text string{extra_columns_ddl}"
    ).coalesce(3)
    return df.select(
        "*", *(lit(n).alias(name) for n, name in enumerate(CONFLICTING_COLUMN_NAMES))
    )


def collect_retained_docs(result_df: DataFrame, docs_df: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) pairs, asserting that the schema and conflicting columns are unchanged."""
    assert result_df.dtypes == docs_df.dtypes
    rows = list(map(tuple, result_df.collect()))
    assert all(
        row[-len(CONFLICTING_COLUMN_NAMES) :]
        == tuple(range(len(CONFLICTING_COLUMN_NAMES)))
        for row in rows
    )
    return [row[:2] for row in rows]
