"""Aggregation and scaling helpers for counters that may be null, negative or very large."""

from math import log

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, log1p, signum

from flowguard.functions.columns import ColumnOrName, as_column


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def log_bucket(value: ColumnOrName, steps_per_doubling: float) -> Column:
    """Return a log-scale bucket index that preserves ordering, including for negative values."""
    value = as_column(value).cast("double")
    return (signum(value) * log1p(F.abs(value)) * (steps_per_doubling / log(2))).cast(
        "int"
    )


def shift_right(value: ColumnOrName, bits: Column) -> Column:
    """Shift ``value`` right by ``bits``, equivalent to floor division by ``2 ** bits``."""
    return call_function("shiftright", as_column(value), bits)


def shift_left(value: ColumnOrName, bits: Column) -> Column:
    """Shift ``value`` left by ``bits``, equivalent to multiplying by ``2 ** bits``."""
    return call_function("shiftleft", as_column(value).cast("bigint"), bits)
