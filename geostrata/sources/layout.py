"""Strategies for distributing the rows of a partitioned write across tasks and output files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    count_distinct,
    input_file_name,
    pmod,
    struct,
    xxhash64,
)

from geostrata.operators.joins import Lookup
from geostrata.session import get_shuffle_partitions

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]

# About 100 MB of events in Parquet.
ROWS_PER_FILE = 1_500_000

# AQE splits at shuffle block boundaries, so each small table partition should get its own block.
_MIN_BLOCKS = 512


def balanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance in one shuffle, splitting large partitions across tasks but rarely small ones."""
    num_partitions = max(_MIN_BLOCKS, get_shuffle_partitions(rows.sparkSession))
    return rows.hint("rebalance", num_partitions, *partition_by)


def as_read(rows: DataFrame, _partition_by: Sequence[str]) -> DataFrame:
    """Skip the shuffle for rows already clustered by partition, e.g. read from the same table."""
    return rows


def size_based_layout(rows_per_file: int) -> Layout:
    """Return a layout that limits each partition to the number of files its row count requires.

    This costs an extra pass to count the rows per partition.
    """

    def repartition_by_size(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        partition_key = struct(*partition_by).alias("_partition")
        file_counts = rows.groupBy(partition_key).agg(
            _target_file_count(rows_per_file).alias("_files")
        )
        return (
            Lookup.build(file_counts, "_partition")
            .join(rows.select("*", partition_key), spread_by=rows.columns)
            .repartition("_partition", pmod(xxhash64(*rows.columns), "_files"))
            .select(*rows.columns)
        )

    return repartition_by_size


def with_file_key(
    rows: DataFrame,
    partition_by: Sequence[str],
    spread_by: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Add a ``_file`` key per partition, salted by ``spread_by`` to split large partitions."""
    keyed_df = rows.withColumn("_partition", xxhash64(*partition_by))
    file_counts = keyed_df.groupBy("_partition").agg(
        _target_file_count(rows_per_file).alias("_files")
    )
    file_key = xxhash64("_partition", pmod(xxhash64(spread_by), "_files")).alias(
        "_file"
    )
    large_partitions = broadcast(file_counts.where("_files > 1"))
    return keyed_df.join(large_partitions, "_partition", "left").select(
        *rows.columns, file_key
    )


def find_fragmented_partitions(
    table_df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Return the partitions of a stored table with more files than their row count requires."""
    is_fragmented = count_distinct("_file") > _target_file_count(rows_per_file)
    grouped = table_df.withColumn("_file", input_file_name()).groupBy(*partition_by)
    return (
        grouped.agg(is_fragmented.alias("_too_many"))
        .where("_too_many")
        .select(*partition_by)
    )


def _target_file_count(rows_per_file: int) -> Column:
    return ceil(count("*") / rows_per_file)
