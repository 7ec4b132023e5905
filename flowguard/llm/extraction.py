"""Extract the main text of web pages using per-host wrapper induction.

Each task aligns its input pages into partial wrappers. Only these are shuffled, and they are merged
in two stages to handle skew: even a host with a third of all pages won't overload a single task. If
a host's wrapper grows too large, the host is split by layout and each layout gets a full wrapper.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from flowguard.llm.article import find_article_blocks
from flowguard.llm.documents import Documents, extract_host
from flowguard.llm.layouts import find_layouts, prune_unique_elements, with_shapes
from flowguard.llm.markup import tokens
from flowguard.llm.tasks import map_batches, map_chunks
from flowguard.llm.wrappers import (
    MAX_TERMS,
    OVERSIZED,
    Term,
    align,
    from_json,
    generalise,
    parse_page,
    to_json,
)
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize_result

_WRAPPER_SCHEMA = "host string, wrapper string"
_LEARNING_CHUNK_BYTES = 8 * 2**20
_MERGE_FAN_IN = 256
_WRAPPERS_PER_BATCH = 256


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text of each page, excluding boilerplate and reader comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by ``\\n``; a ``<br>`` ends a block. Null HTML is treated as empty. If a page has no host or is
    its host's only page, extraction relies on its own structure. Duplicate rows are preserved.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``. It is scanned twice, plus three
            more times if a host has to be split by layout.

    Returns:
        One row per page with ``page_id``, ``url``, ``text`` (empty if none) and ``n_chars``.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> dict:
        texts = map(
            main_text, chunk["text"].to_pylist(), (w.as_py() for w in chunk["wrapper"])
        )
        text_array = pa.array(texts, pa.string())
        return {"page_id": chunk["page_id"], "url": chunk["url"], "text": text_array}

    pages_with_wrappers = _with_wrappers(_select_pages_with_host(pages))
    schema = pages_with_wrappers.select("page_id", "url", "text").schema.toDDL()
    return map_chunks(pages_with_wrappers, extract_chunk, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def _with_wrappers(pages: DataFrame) -> DataFrame:
    """Join each page to its host's ``wrapper``, or to its layout's if the host's is oversized."""
    within_limit = col("wrapper") != to_json(OVERSIZED)
    host_wrappers = Lookup(_infer_wrappers(pages, MAX_TERMS), only=within_limit)
    oversized_hosts = host_wrappers.stored.filter(~within_limit).select("host")
    if oversized_hosts.isEmpty():
        return host_wrappers.join(pages, ["host"], "left")

    oversized_lookup = Lookup(oversized_hosts)
    pages_with_shapes = with_shapes(oversized_lookup.join(pages, ["host"], "semi"))
    layouts = materialize_result(lambda: find_layouts(pages_with_shapes), Lookup)
    # From here on, treat each layout as a separate host.
    layout_pages = layouts.join(
        pages_with_shapes.drop("paths"), ["host", "shape"], "left"
    )
    layout_pages = layout_pages.withColumn("host", concat_ws("/", "host", "layout"))
    layout_wrappers = Lookup(_infer_wrappers(layout_pages, max_terms=None))
    unsplit_pages = host_wrappers.join(
        oversized_lookup.join(pages, ["host"], "anti"), ["host"], "left"
    )
    return unsplit_pages.unionByName(
        layout_wrappers.join(layout_pages.select(pages.columns), ["host"], "left")
    )


def _infer_wrappers(pages: DataFrame, max_terms: int | None) -> DataFrame:
    """Infer one JSON-encoded ``wrapper`` per ``host`` by aligning all of its pages."""

    def infer_partial_wrappers(chunk: pa.RecordBatch) -> dict:
        wrappers: dict[str, Term] = {}
        for row in chunk.to_pylist():
            page = prune_unique_elements(
                parse_page(tokens(row["text"]))[0], set(row.get("own") or ())
            )
            wrappers[row["host"]] = generalise(
                wrappers.get(row["host"]), page, max_terms
            )
        return {
            "host": list(wrappers),
            "wrapper": list(map(to_json, wrappers.values())),
        }

    pages = pages.drop("page_id", "url").filter("host IS NOT NULL")
    wrappers = map_chunks(
        pages, infer_partial_wrappers, _WRAPPER_SCHEMA, _LEARNING_CHUNK_BYTES
    )
    merge = partial(_merge_by_host, max_terms=max_terms)
    for salt_cols in ([pmod(xxhash64("wrapper"), _MERGE_FAN_IN)], []):
        partitioned = wrappers.repartition("host", *salt_cols).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(partitioned, merge, _WRAPPER_SCHEMA)
    return wrappers


def main_text(html: str, wrapper: str | None) -> str:
    """Extract the article text of a single page, using its host's wrapper if available."""
    page, texts = parse_page(tokens(html))
    if wrapper:
        page = align(_parse_wrapper(wrapper), page)
    return "\n".join(texts[block] for block in find_article_blocks(page))


@lru_cache(maxsize=128)
def _parse_wrapper(wrapper: str) -> Term:
    return from_json(wrapper)


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    source = Documents(pages)
    url = source["url"].cast("string")
    html = make_valid_utf8(source["html"].cast("string"))
    columns = source["page_id"], url, extract_host(url), coalesce(html, lit(""))
    return source.table.select(*columns).toDF("page_id", "url", "host", "text")


def _merge_by_host(
    batches: Iterator[pa.RecordBatch], max_terms: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge each host's partial wrappers into one. Rows of the same host must be contiguous."""
    rows = (row for batch in batches for row in batch.to_pylist())
    merge = partial(generalise, max_terms=max_terms)
    merged = (
        (host, to_json(reduce(merge, (from_json(row["wrapper"]) for row in host_rows))))
        for host, host_rows in groupby(rows, itemgetter("host"))
    )
    while batch_rows := list(islice(merged, _WRAPPERS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), names=["host", "wrapper"])
