"""Helpers for accessing document table columns without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


class Documents:
    """A DataFrame with positional column aliases, so columns added by an operator can't collide."""

    def __init__(self, table: DataFrame):
        self._names = table.columns
        self.columns = [f"input_{position}" for position in range(len(self._names))]
        self.table = table.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        """Return the first input column whose name matches exactly."""
        if name not in self._names:
            raise ValueError(f"there is no column {name!r} among {self._names}")
        return F.col(self.columns[self._names.index(name)])

    @property
    def doc_id(self) -> Column:
        return self["doc_id"].cast("bigint").alias("doc_id")

    @property
    def text(self) -> Column:
        return coalesce(self["text"].cast("string"), lit("")).alias("text")

    @property
    def key(self) -> Column:
        """Composite key of document id and text hash that sorts by id, nulls last."""
        is_null_id = self["doc_id"].isNull().alias("anonymous")
        return struct(is_null_id, self.doc_id, xxhash64(self.text).alias("hash")).alias(
            "key"
        )

    def restore(
        self, df: DataFrame, *extra_cols: Column | str, **overrides: Column
    ) -> DataFrame:
        """Restore the input columns and names, apply ``overrides`` and append ``extra_cols``."""
        cols = [F.col(column) for column in self.columns]
        for name, col in overrides.items():
            cols[self._names.index(name)] = col
        return df.select(
            *(col.alias(name) for col, name in zip(cols, self._names)), *extra_cols
        )


def select_texts(table: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    documents = Documents(table)
    return documents.table.select(documents.doc_id, documents.text)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; null if missing."""
    return nullif(regexp_extract(lower(url.cast("string")), _HOST_PATTERN, 1), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array function's lambda for every element.
    """
    return transform(array(value), body)[0]
