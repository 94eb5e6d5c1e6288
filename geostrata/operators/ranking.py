"""Min, max and top-N row selection, globally or per group.

Each operator reduces rows map-side before the shuffle, so even a heavily skewed key shuffles only
a few rows per task.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def sort_key(columns: Sequence[str], nulls_last: Collection[str] = ()) -> Column:
    """Build a struct that sorts lexicographically by ``columns``.

    Structs sort nulls first, so each column in ``nulls_last`` is preceded by an is-null flag.
    """
    fields = (
        (
            f"`{name}` IS NULL AS `no_{name}`, `{name}`"
            if name in nulls_last
            else f"`{name}`"
        )
        for name in columns
    )
    return expr(f"struct({', '.join(fields)})")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns of each key's minimum row; nulls sort lowest."""
    return _select_row_per_key(df, keys, F.min(sort_key(order_by)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns of each key's maximum row; nulls sort lowest."""
    return _select_row_per_key(df, keys, F.max(sort_key(order_by)))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("picked")).select(*keys, "picked.*")


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with their row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows for each key, with their row number in ``place``.

    For limits up to 1,000, Spark also applies the ``row_number`` filter before the shuffle
    (a partial ``WindowGroupLimit``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= limit)
