"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, isnotnull, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into the given rows, which must all have the same keys."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))
