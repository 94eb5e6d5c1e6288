"""Join a large, skewed table to a lookup table whose size is not known in advance."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from geostrata.session import materialize_with_metrics, get_shuffle_partitions

BROADCAST_LIMIT_KEY = "spark.geostrata.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Lets a join reuse inputs that are co-partitioned by only one of its join keys.
REUSE_PARTITIONING_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Salt hot keys into buckets a quarter the size of an average task, to balance load across tasks.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``keys`` and the measured size of each column.

    Tables up to ``spark.geostrata.broadcastLimitBytes`` are broadcast, which avoids shuffling the
    fact table. Above that limit both sides are shuffled and hot keys are salted across tasks.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    column_bytes: Mapping[str, int]

    @classmethod
    def scan(cls, df: DataFrame, *keys: str) -> Self:
        """Create a lookup by measuring a DataFrame that is cheap to re-read, such as a stored table."""
        sizes = (size.alias(name) for name, size in _column_size_aggregates(df).items())
        return cls(df, keys, df.agg(*sizes).first().asDict())

    @classmethod
    def build(cls, df: DataFrame, *keys: str) -> Self:
        """Create a lookup by checkpointing a derived DataFrame and measuring it in the same pass."""
        materialized, column_bytes = materialize_with_metrics(
            df, **_column_size_aggregates(df)
        )
        return cls(materialized, keys, column_bytes)

    @classmethod
    def large(cls, df: DataFrame, *keys: str) -> Self:
        """Create a lookup that is never broadcast, for tables about as large as the fact table."""
        return cls(df, keys, dict.fromkeys(df.columns, sys.maxsize))

    @property
    def size_bytes(self) -> int:
        return sum(self.column_bytes[name] for name in self.rows.columns)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= _get_broadcast_limit(self.rows.sparkSession)

    def select(self, *columns: str) -> Self:
        """Project the lookup to its join keys and ``columns``."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def where(self, condition: Column | str) -> Self:
        """Filter the lookup, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def narrowed_to(self, facts: DataFrame) -> Self:
        """Prune an oversized lookup to the keys in ``facts``, so that it may fit in a broadcast.

        Only key hashes are shuffled on the fact side. A hash collision just keeps an extra row.
        """
        if self.fits_broadcast:
            return self
        fact_hashes = facts.select(self._key_hash()).distinct().hint("merge")
        matched = self.rows.select("*", self._key_hash()).join(
            fact_hashes, "_hash", "left_semi"
        )
        return self.build(matched.select(*self.rows.columns), *self.keys)

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        where: Column | None = None,
        spread_by: Sequence[str] = ("event_id",),
    ) -> DataFrame:
        """Join ``facts`` (the left side) on the join keys and the optional ``where`` condition.

        ``spread_by`` lists the ``facts`` columns used to derive the salt, which should vary within
        a key. Leave it empty if no key can be hot, for example when keys are unique in ``facts``.
        """
        keys, lookup_df = self.keys, self.rows
        if self.fits_broadcast:
            lookup_df = broadcast(lookup_df)
        elif not spread_by or facts.isStreaming:
            # A stream's keys cannot be counted in advance, so rely on AQE to handle skew.
            lookup_df = lookup_df.hint("merge")
        else:
            facts, lookup_df = self._salted(facts, spread_by)
            keys, lookup_df = (*keys, "_salt"), lookup_df.hint("merge")

        key_aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        if where is not None:
            conditions.append(where)
        joined = facts.join(
            lookup_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
        )
        return joined.drop("_salt", *key_aliases.values())

    def join_in_groups(self, facts: DataFrame, group_col: str) -> DataFrame:
        """Left join the lookup to ``facts`` that must be partitioned by ``group_col`` anyway.

        Matching lookup rows are replicated to each group, so with ``REUSE_PARTITIONING_CONF`` the
        facts are shuffled only once. Groups must be bounded in size and ``group_col`` non-null.
        """
        matched = self.join(
            facts.select(group_col, *self.keys).distinct(), "inner", spread_by=()
        )
        partitioned_lookup = matched.repartition(group_col).hint("merge")
        return facts.repartition(group_col).join(
            partitioned_lookup, [group_col, *self.keys], "left"
        )

    def _key_hash(self) -> Column:
        typed_keys = (
            col(key).cast(self.rows.schema[key].dataType) for key in self.keys
        )
        return xxhash64(*typed_keys).alias("_hash")

    def _salted(
        self, facts: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return both sides with a ``_salt`` that splits each key into buckets of bounded size.

        Only a few keys per task can exceed one bucket, which bounds the broadcast hot-key list.
        """
        # Count by hash, which is narrower than the keys and also defined for nulls.
        key_hash = self._key_hash()
        counts = facts.groupBy(key_hash).count()
        total_buckets = _PARTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
        # A scalar subquery lets the count and the join reuse the shuffles upstream of the facts.
        bucket_size = counts.agg(F.sum("count") / total_buckets).scalar()
        buckets_per_key = counts.select(
            "_hash", ceil(col("count") / bucket_size).alias("_parts")
        )
        hot_keys = broadcast(buckets_per_key.where("_parts > 1"))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = (
                df.select("*", key_hash)
                .join(hot_keys, "_hash", "left")
                .fillna({"_parts": 1})
            )
            return joined.select(*df.columns, salt.alias("_salt"))

        return (
            with_salt(facts, pmod(xxhash64(*spread_by), "_parts")),
            with_salt(self.rows, expr("explode(sequence(0L, _parts - 1))")),
        )


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT_BYTES)))


def _column_size_aggregates(df: DataFrame) -> dict[str, Column]:
    return {
        field.name: expr(
            f"coalesce(sum({_size_in_bytes_sql(f'`{field.name}`', field.dataType)}), 0L)"
        )
        for field in df.schema
    }


def _size_in_bytes_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Return SQL estimating the in-memory size of ``value``: a word per field, plus its contents."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_in_bytes_sql(f"{value}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        acc, item = f"total{depth}", f"item{depth}"
        item_size = _size_in_bytes_sql(item, data_type.elementType, depth + 1)
        return f"24L + coalesce(aggregate({value}, 0L, ({acc}, {item}) -> {acc} + {item_size}), 0)"
    return "8L"
