"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Lines end at ``\\n`` and must match byte for byte; a line's id is its 128-bit hash. Blank lines
neither count towards nor interrupt a run: they are kept or removed with the preceding line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lag,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from flowguard.llm.documents import WORD, Documents, let
from flowguard.llm.suffix_array import SuffixArray
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize, materialize_result

_BEFORE_LINE_WITH_WORD = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 50, min_copies: int = 8
) -> DataFrame:
    """Remove non-trivial runs of lines that also occur earlier in the corpus.

    A run is removed if it has at least ``min_lines`` lines or ``min_chars`` characters. These
    thresholds only guard against coincidental matches: a line that occurs at least ``min_copies``
    times in the corpus is boilerplate, and all later occurrences are removed regardless of length.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same
    document; the two may overlap. Null ids sort last, and ties on id are broken by text hash. Rows
    with the same id and text are treated as one document and get the same result. Runs are detected
    on the original input only.

    Returns:
        One row per document with ``doc_id``, the remaining ``text`` (nulls are preserved),
        ``n_lines`` (non-blank lines), ``n_removed`` (non-blank lines removed) and the removed
        maximal ``runs``, each with a zero-based ``start`` and a ``length``. A boilerplate line
        outside the longer removed runs is listed as a separate run.
    """
    documents = Documents(docs)
    return _with_line_edits(documents, min_lines, min_chars, min_copies).select(
        documents.doc_id,
        col("edit.text"),
        size(_split_lines(documents.text)).cast("bigint").alias("n_lines"),
        col("edit.n_removed"),
        col("edit.runs"),
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 50, min_copies: int = 8
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_lines`` and drop rows that lose every line."""
    documents = Documents(docs)
    edited = _with_line_edits(documents, min_lines, min_chars, min_copies)
    should_keep = (col("edit.n_removed") == 0) | col("edit.text").rlike(WORD)
    return documents.restore(edited.filter(should_keep), text=col("edit.text"))


def _with_line_edits(
    documents: Documents, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    runs = Lookup(materialize_result(lambda: _find_maximal_runs(documents, min_copies)))
    joined = runs.join(documents.table, {"sequence": documents.key}, "left")
    noop_edit = struct(
        documents["text"].cast("string").alias("text"),
        lit(0).cast("bigint").alias("n_removed"),
        array().cast(joined.schema["runs"].dataType).alias("runs"),
    )
    edit = _delete_lines(
        documents.text, col("runs"), col("common"), min_lines, min_chars
    )
    edit = when(col("runs").isNull(), noop_edit).otherwise(edit)
    # Wrap the edit in a generator so it is evaluated once, however many expressions reference it.
    return joined.withColumn("edit", explode(array(edit)))


def _find_maximal_runs(documents: Documents, min_copies: int) -> DataFrame:
    """Find each document's ``runs`` that also occur earlier and can't be extended at either end.

    ``common`` holds the positions of its lines that occur at least ``min_copies`` times in the
    corpus, excluding first occurrences.
    """
    line_ids = transform(
        _split_lines(documents.text), lambda line: unhex(md5(_line_content(line)))
    )
    symbols = materialize(
        documents.table.select(documents.key.alias("sequence"), line_ids.alias("ids"))
        .distinct()
        .select("sequence", posexplode("ids").alias("position", "symbol"))
    )
    suffix_array = SuffixArray.build(symbols)
    frequent_symbols = Lookup(
        suffix_array.counts.filter(col("size") >= min_copies).select("symbol")
    )
    boilerplate = frequent_symbols.join(symbols, ["symbol"], "semi").select(
        "sequence", "position", col("position").alias("common")
    )
    end = col("position") + col("length")
    prev_end = lag(end, default=0).over(
        Window.partitionBy("sequence").orderBy("position")
    )
    run = struct(col("position").alias("start"), "length")
    return (
        suffix_array.earlier_matches()
        .join(boilerplate, ["sequence", "position"], "left")
        .withColumn("maximal", when(end > prev_end, run))
        .groupBy("sequence")
        .agg(
            sort_array(collect_list("maximal")).alias("runs"),
            collect_list("common").alias("common"),
        )
    )


def _split_lines(text: Column) -> Column:
    """Split text into non-blank lines, each with its trailing blank lines attached."""
    return F.filter(split(text, _BEFORE_LINE_WITH_WORD), lambda line: line.rlike(WORD))


def _line_content(line: Column) -> Column:
    return substring_index(line, "\n", 1)


def _filter_outside_runs(items: Column, runs: Column) -> Column:
    """Return the items not covered by any run. Runs must be sorted by both start and end."""
    starts = array_prepend(transform(runs, lambda run: run.start + run.length), 0)
    stops = array_append(runs.start, size(items))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: F.slice(items, start + 1, greatest(stop, start) - start),
    )
    return flatten(gaps)


def _delete_lines(
    text: Column,
    runs: Column,
    boilerplate_positions: Column,
    min_lines: int,
    min_chars: int,
) -> Column:
    """Remove the runs that meet a length threshold and the lines at ``boilerplate_positions``."""

    def meets_min_length(lines: Column, run: Column) -> Column:
        content = transform(F.slice(lines, run.start + 1, run.length), _line_content)
        return (run.length >= min_lines) | (length(concat_ws("", content)) >= min_chars)

    def add_boilerplate_runs(lines: Column, long_runs: Column) -> Column:
        remaining_positions = let(
            transform(lines, lambda _, i: i),
            lambda positions: _filter_outside_runs(positions, long_runs),
        )
        single_line_runs = transform(
            array_intersect(boilerplate_positions, remaining_positions),
            lambda position: struct(position.alias("start"), lit(1).alias("length")),
        )
        return sort_array(concat(long_runs, single_line_runs))

    def remove_runs(lines: Column, runs_to_remove: Column) -> Column:
        leading_blanks = regexp_extract(text, r"\A([\x20\x09-\x0D]*\n)?", 0)
        return let(
            _filter_outside_runs(lines, runs_to_remove),
            lambda remaining_lines: struct(
                concat(leading_blanks, array_join(remaining_lines, "\n")).alias("text"),
                (size(lines) - size(remaining_lines)).cast("bigint").alias("n_removed"),
                runs_to_remove.alias("runs"),
            ),
        )

    def build_edit(lines: Column) -> Column:
        long_runs = F.filter(runs, lambda run: meets_min_length(lines, run))
        runs_to_remove = let(
            long_runs, lambda long_runs: add_boilerplate_runs(lines, long_runs)
        )
        return let(
            runs_to_remove, lambda runs_to_remove: remove_runs(lines, runs_to_remove)
        )

    return let(_split_lines(text), build_edit)
