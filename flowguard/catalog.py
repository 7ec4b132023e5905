"""Catalog of named queries over a data directory and their reference SQL definitions.

Each package defines its queries in its ``queries`` module. Where a query can be expressed in SQL,
``sql/<name>.sql`` in the same package holds a DuckDB reference implementation that is not designed
to scale. The tests validate each query against that reference.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "quality",
    "enrichment",
    "detection",
    "investigation",
    "traffic",
    "streaming",
    "sketches",
    "graph",
    "learning",
)
_PACKAGE_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and a data directory path."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = importlib.import_module(f"{__package__}.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql_definition(name: str) -> str | None:
    """Return a query's reference SQL as one statement over the input tables, or None if undefined.

    A file declares its dependencies in a ``-- uses:`` line, and each is included as a CTE. With
    ``a as b``, later references to ``b`` resolve to ``a``, e.g. to run the detectors on CSV logs.
    """
    sql_files = {file.stem: file for file in _PACKAGE_ROOT.glob("*/sql/*.sql")}
    if name not in sql_files:
        return None
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        cte_name, _, alias = reference.partition(" as ")
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
