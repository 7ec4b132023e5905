"""Cluster each host's pages into layouts based on the elements they share.

An element is identified by its *path*, a hash of the tags from the root to it, and a page's *shape*
is its set of paths. Optional elements make shapes vary within a layout, so a layout is identified
by one path of its template. Results depend only on counts, never on row order or partitioning.
"""

from collections.abc import Container
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from flowguard.llm.markup import Tag, tokens
from flowguard.llm.tasks import map_chunks
from flowguard.llm.wrappers import GROUP, Term
from flowguard.operators.lookup import Lookup
from flowguard.storage.workspace import materialize, materialize_result, release

_ROOT = 0
# Pages that differ in at most this many shared paths count as one layout with optional elements.
_OPTIONAL_PATHS = 100
_LAYOUT_KEYS = ["host", "layout"]


def with_shapes(pages: DataFrame) -> DataFrame:
    """Add ``paths``, the (path, parent) pairs of the HTML in ``text``, and their hash ``shape``."""

    def add_paths(chunk: pa.RecordBatch) -> dict:
        paths_type = pa.list_(pa.struct({"path": pa.int64(), "parent": pa.int64()}))
        paths = pa.array(map(_extract_paths, chunk["text"].to_pylist()), paths_type)
        return dict(zip(chunk.column_names, chunk.columns), paths=paths)

    schema = (
        f"{pages.schema.toDDL()}, paths array<struct<path: bigint, parent: bigint>>"
    )
    return map_chunks(pages, add_paths, schema).withColumn("shape", xxhash64("paths"))


def find_layouts(pages_with_shapes: DataFrame) -> DataFrame:
    """Assign a ``layout`` to each ``host`` and ``shape``.

    The ``own`` column lists the paths that occur on no other page of that layout.
    """
    shapes = pages_with_shapes.groupBy("host", "shape", "paths").agg(
        count("*").alias("pages")
    )
    shapes = materialize(shapes.withColumn("layout", lit(_ROOT).cast("bigint")))
    while not (
        reassignments := materialize_result(lambda: _split_layouts(shapes))
    ).isEmpty():
        updated = shapes.join(reassignments, ["host", "shape"], "left")
        updated = materialize(
            updated.withColumn("layout", coalesce("new", "layout")).drop("new")
        )
        release(shapes, reassignments)
        shapes = updated
    unique_paths = (
        _count_paths(shapes)
        .filter("pages = 1")
        .groupBy("host", col("shapes").alias("shape"))
        .agg(collect_list("path").alias("own"))
    )
    return shapes.join(unique_paths, ["host", "shape"], "left").select(
        "host", "shape", "layout", "own"
    )


def prune_unique_elements(
    term: Term, unique_paths: Container[int], path: int = _ROOT
) -> Term:
    """Remove the elements at ``unique_paths`` from a page.

    They don't generalise to other pages, and the page itself supplies them at extraction time.
    """
    if not unique_paths:
        return term
    children = (
        (child, path if child.tag.name == GROUP else _hash_child_path(path, child.tag))
        for child in term.parts
    )
    return term._replace(
        parts=tuple(
            prune_unique_elements(child, unique_paths, p)
            for child, p in children
            if p not in unique_paths
        )
    )


def _hash_child_path(parent_path: int, tag: Tag) -> int:
    return int.from_bytes(
        blake2b(repr((parent_path, *tag)).encode(), digest_size=8).digest(), signed=True
    )


def _extract_paths(html: str) -> list[tuple[int, int]]:
    parents, path_stack = {}, [_ROOT]
    for token in tokens(html):
        if isinstance(token, Tag):
            path_stack.append(_hash_child_path(path_stack[-1], token))
            parents[path_stack[-1]] = path_stack[-2]
        elif token is None:
            path_stack.pop()
    return sorted(parents.items())


def _count_paths(shapes: DataFrame) -> DataFrame:
    """Count ``pages`` per layout and path, and XOR their shape hashes into ``shapes``."""
    return (
        shapes.select(*_LAYOUT_KEYS, "shape", "pages", inline("paths"))
        .groupBy(*_LAYOUT_KEYS, "path", "parent")
        .agg(F.sum("pages").alias("pages"), bit_xor("shape").alias("shapes"))
    )


def _split_layouts(shapes: DataFrame) -> DataFrame:
    """Split groups whose pages vary too much and return each reassigned shape's ``new`` layout.

    A path is *discriminative* if it occurs on more than one of a group's pages but on at most half,
    so a new group is at most half as large. Each page is assigned by whichever of its outermost
    discriminative paths always co-occurs with the most others, which favours page templates over
    standalone elements such as banners. Single-page groups are never split off.
    """
    totals = Lookup(shapes.groupBy(_LAYOUT_KEYS).agg(F.sum("pages").alias("total")))
    shared_paths = _count_paths(shapes).filter("pages > 1")
    discriminative = materialize(
        totals.join(shared_paths, _LAYOUT_KEYS, costly=True).filter(
            "2 * pages <= total"
        )
    )
    layouts_to_split = Lookup(
        discriminative.groupBy(_LAYOUT_KEYS)
        .count()
        .filter(col("count") > _OPTIONAL_PATHS)
    )
    if not layouts_to_split.row_count:
        return shapes.select("host", "shape", col("layout").alias("new")).limit(0)
    template_sizes = discriminative.groupBy(*_LAYOUT_KEYS, "shapes").agg(
        count("*").alias("size")
    )
    split_candidates = (
        layouts_to_split.join(discriminative, _LAYOUT_KEYS, "semi")
        .join(
            discriminative.select(*_LAYOUT_KEYS, col("path").alias("parent")),
            [*_LAYOUT_KEYS, "parent"],
            "anti",
        )
        .join(template_sizes, [*_LAYOUT_KEYS, "shapes"])
        .select(*_LAYOUT_KEYS, "path", struct("size", "pages", "path").alias("sign"))
    )
    paths = shapes.select(
        *_LAYOUT_KEYS, "shape", "pages", explode("paths.path").alias("path")
    )
    assignments = materialize(
        Lookup(split_candidates)
        .join(paths, [*_LAYOUT_KEYS, "path"])
        .groupBy(*_LAYOUT_KEYS, "shape", "pages")
        .agg(xxhash64("layout", F.max("sign")["path"]).alias("new"))
    )
    new_layouts = (
        assignments.groupBy("host", "new")
        .agg(F.sum("pages").alias("total"))
        .filter("total > 1")
    )
    return (
        Lookup(new_layouts)
        .join(assignments, ["host", "new"], "semi")
        .select("host", "shape", "new")
    )
