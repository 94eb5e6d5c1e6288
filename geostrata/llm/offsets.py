"""Compute running totals per key, regardless of how many rows a key has.

A window partitioned by key alone would send all of a key's rows through one task. Instead, each row
has a ``bucket`` that increases with the sort order. Bucket totals are computed first, and the
running total within each bucket then starts from that bucket's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from geostrata.operators.joins import Lookup
from geostrata.session import get_shuffle_partitions


def hash_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Map a 64-bit hash to an order-preserving bucket, with a few buckets per shuffle partition."""
    return shiftright(hash_col, 62 - get_shuffle_partitions(spark).bit_length())


def compute_bucket_offsets(df: DataFrame, key: str, amount: Column) -> Lookup:
    """Compute the total (``bucket_amount``) and offset (``bucket_start``) per ``key`` and ``bucket``.

    Nullable keys must be wrapped in a struct.
    """
    totals = df.groupBy(key, "bucket").agg(F.sum(amount).alias("bucket_amount"))
    running_total = F.sum("bucket_amount").over(
        Window.partitionBy(key).orderBy("bucket")
    )
    bucket_offsets = totals.withColumn(
        "bucket_start", running_total - col("bucket_amount")
    )
    return Lookup.build(bucket_offsets, key, "bucket")


def add_offsets(
    df: DataFrame, bucket_offsets: Lookup, amount: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over the key's preceding rows, sorted by ``order_by``."""
    preceding_window = (
        Window.partitionBy(*bucket_offsets.keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("bucket_start") + coalesce(
        F.sum(amount).over(preceding_window), lit(0)
    )
    joined = bucket_offsets.select("bucket_start").join(df, spread_by=())
    return joined.withColumn("offset", offset).drop("bucket", "bucket_start")
