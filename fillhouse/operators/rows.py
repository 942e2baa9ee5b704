"""Small row-level operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, row_number, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a plain projection inlines the projected expression at every reference in
    the filter. Catalyst does not do this through a generator.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(computed)))


def in_range_of(rows: DataFrame, column: str) -> Column:
    """Build a predicate that `column` is between its min and max in `rows`, as literals for Parquet data skipping."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    return col(column).between(lit(low), lit(high))


def keep_first(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order."""
    return top_per_key(rows, key_cols, order_by, 1).drop("rank")


def keep_last(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in sort order."""
    return keep_first(rows, key_cols, [desc(name) for name in order_by])


def top_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows for each key, with their `rank`.

    Spark also applies the limit before the shuffle (a partial WindowGroupLimit), so each task shuffles
    at most `limit` rows per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)
