"""Projection of columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Spark inlines a projected expression into every downstream filter that references it, and into
    the loop over a join's matches, so a parsed field would be re-parsed each time. Unpivoting that
    one column leaves the rows unchanged but acts as an optimizer barrier. Filters on other columns
    are still pushed down to the scan, and the column is still pruned if unused.
    """
    projected = df.withColumn(name, expression)
    other_cols = [column for column in projected.columns if column != name]
    return projected.unpivot(other_cols, name, "_unpivoted", name).select(
        projected.columns
    )
