"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Flow logs have no time zone, so timestamps are ``timestamp_ntz``. Spark's ``to_timestamp``,
``date_trunc`` and ``timestampdiff`` all convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, lit, when

from flowguard.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string."""
    return lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal("1970-01-01 00:00:00")


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def date_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(time).cast("date")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    # Interval casts truncate towards zero, so use an origin earlier than any possible timestamp.
    origin = timestamp_ntz_literal("0000-01-01 00:00:00")
    return origin + (as_column(time) - origin).cast("interval hour")


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return as_column(time) + lit(seconds).cast("interval second")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds as an exact decimal, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 on the wall clock."""
    return (as_column(time) - _epoch()).cast("bigint")


def ceil_epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp like ``epoch_seconds``, but round fractional seconds up."""
    return ceil(seconds_between(_epoch(), time)).cast("bigint")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``epoch_seconds``."""
    return add_seconds(_epoch(), as_column(seconds))


def time_bucket(seconds: ColumnOrName, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing an epoch second."""
    return floor(as_column(seconds) / width)
