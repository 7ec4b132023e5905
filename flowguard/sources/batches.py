"""Split an archived table into consecutive batches for replay through an incremental job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx, when

DEFAULT_BATCHES = 3


def batch_number(df: DataFrame, order_col: Column, num_batches: int) -> Column:
    """Return a zero-based batch ID, bucketing rows about evenly by the integer ``order_col``."""
    if num_batches == 1:
        return lit(0)
    fractions = [index / num_batches for index in range(1, num_batches)]
    (bounds,) = df.agg(
        percentile_approx(order_col, fractions, 100 * num_batches)
    ).first()
    if not bounds:
        return lit(0)
    batch_exprs = (
        when(order_col <= bound, batch_id) for batch_id, bound in enumerate(bounds)
    )
    return coalesce(*batch_exprs, lit(len(bounds)))


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` consecutive batches. A batch may be empty."""
    batch_id = batch_number(df, order_col, num_batches)
    return [df.filter(batch_id == index) for index in range(num_batches)]
