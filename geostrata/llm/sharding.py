"""Sharding by vector bin packing, balancing bytes, tokens and rows simultaneously.

Each document group is represented as a vector of its shares of those three totals. In descending
size order, each group is assigned to the shard whose residual capacity has the highest dot product
with it (Panigrahy, Talwar, Uyeda and Wieder, 2011).

For parallelism, groups are bucketed into a few size tiers, and each tier is hash-partitioned into
lanes of bounded size. Each lane packs its own share of the capacity left by the larger tiers.
Only per-shard loads are collected to the driver between tiers.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from geostrata.llm.expressions import text_or_empty, word_count
from geostrata.llm.offsets import add_offsets, compute_bucket_offsets, hash_bucket
from geostrata.operators.joins import Lookup
from geostrata.session import materialize, materialize_with_metrics

_DIMENSIONS = ("bytes", "tokens", "rows")
_ASSIGNMENT_SCHEMA = (
    "group binary, part long, shard int, bytes long, tokens long, rows long"
)

# Maximum size ratio between groups in the same tier.
_TIER_RATIO = 1024

# Oversized groups are split into parts sized so that this many fill one shard.
_PARTS_PER_SHARD = 32


@dataclass(frozen=True)
class ShardPacker:
    """Assigns documents to shards, co-locating each group (by default, identical texts).

    A group is split only if it exceeds a shard's capacity and has more rows than there are shards.
    Null text is treated as empty, and null group keys form one group. A single document is never
    split, regardless of length. Duplicate rows each get a slot. Extra columns pass through
    regardless of name, and empty input produces empty output. Ties are broken by hash, so the
    result is independent of input partitioning.

    Attributes:
        shards: The number of shards.
        priorities: Weights of bytes, tokens and rows in the dot product. If a large group of short
            texts prevents balancing all three, the defaults sacrifice row balance.
        lane_groups: The number of groups that one task packs at a time.
    """

    shards: int = 16
    priorities: tuple[float, float, float] = (32.0, 1.0, 1.0)
    lane_groups: int = 50_000

    def __post_init__(self) -> None:
        if self.shards < 1 or self.lane_groups < 1:
            raise ValueError("shards and lane_groups must be positive")

    def assign(self, sized_docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot`` to the output of :func:`compute_document_sizes`.

        Slots are contiguous and zero-based within each shard.
        """
        sizes = materialize(sized_docs.select("group", "draw", *_DIMENSIONS))
        groups, totals = materialize_with_metrics(
            _sum_sizes_by(sizes, "group"), **_size_aggregates()
        )
        totals = {name: max(totals[name] or 0, 1) for name in _DIMENSIONS}
        share = greatest(*(col(name) / total for name, total in totals.items()))

        # Safe to broadcast: fewer than ``shards`` groups can exceed a shard in any one dimension.
        is_oversized = (share * self.shards > 1) & (col("rows") > self.shards)
        n_parts = ceil(share * self.shards * _PARTS_PER_SHARD).alias("parts")
        oversized = broadcast(groups.where(is_oversized).select("group", n_parts))
        part = coalesce(pmod("draw", "parts"), lit(0)).alias("part")
        group_parts = _sum_sizes_by(
            sizes.join(oversized, "group"), "group", part
        ).unionByName(groups.where(~is_oversized).withColumn("part", lit(0)))

        shard_lookup = Lookup.large(
            self._pack(group_parts.withColumn("share", share), totals), "group", "part"
        )

        def add_shard_and_bucket(df: DataFrame) -> DataFrame:
            with_part = df.join(oversized, "group", "left").select(*df.columns, part)
            with_shard = shard_lookup.join(with_part, spread_by=("draw",)).drop("part")
            return with_shard.withColumn(
                "bucket", hash_bucket(sized_docs.sparkSession, col("draw"))
            )

        bucket_offsets = compute_bucket_offsets(
            add_shard_and_bucket(sizes), "shard", col("rows")
        )
        with_offsets = add_offsets(
            add_shard_and_bucket(sized_docs),
            bucket_offsets,
            col("rows"),
            ("draw", "group"),
        )
        return with_offsets.withColumnRenamed("offset", "slot")

    def write(self, docs: DataFrame, path: str) -> None:
        """Write ``docs`` as ``doc`` structs to new ``shard=N`` partitions, sorted by ``slot``."""
        assigned = self.assign(compute_document_sizes(docs)).select(
            "shard", "slot", "doc"
        )
        assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

    def _pack(self, group_parts: DataFrame, totals: dict[str, int]) -> DataFrame:
        """Assign a ``shard`` to each (``group``, ``part``) pair."""
        group_parts = group_parts.withColumn(
            "tier", floor(-log(float(_TIER_RATIO), "share"))
        )
        scale = np.array(list(totals.values()), dtype=np.float64)
        priorities = np.array(self.priorities)
        residual = np.full((self.shards, len(scale)), 1 / self.shards)

        def pack(lane: pa.Table) -> pa.Table:
            return _pack_lane(lane, scale, residual, priorities)

        assignments = [
            group_parts.sparkSession.createDataFrame([], _ASSIGNMENT_SCHEMA).limit(0)
        ]
        for tier, count in sorted(group_parts.groupBy("tier").count().collect()):
            lane = pmod(
                xxhash64("group", "part"), lit(math.ceil(count / self.lane_groups))
            )
            lanes = (
                group_parts.where(col("tier") == tier)
                .withColumn("lane", lane)
                .groupBy("lane")
            )
            assignments.append(
                materialize(lanes.applyInArrow(pack, _ASSIGNMENT_SCHEMA))
            )
            for shard, *load in _sum_sizes_by(assignments[-1], "shard").collect():
                residual[shard] -= np.array(load) / scale
        return reduce(DataFrame.union, assignments).select("group", "part", "shard")


def compute_document_sizes(
    docs: DataFrame, group: Column | None = None, tokens: Column | None = None
) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add its ``group`` key and size columns.

    ``bytes`` is the UTF-8 length of the text plus one for a separator. By default, ``tokens`` is
    the word count and documents are grouped by identical text.
    """
    group_key = text_or_empty() if group is None else to_json(array(group))
    tokens = word_count() if tokens is None else coalesce(tokens.cast("long"), lit(0))
    return docs.select(
        struct("*").alias("doc"),
        unhex(sha2(group_key, 256)).alias("group"),
        xxhash64("doc_id", "text").alias("draw"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("bytes"),
        tokens.alias("tokens"),
        lit(1).cast("long").alias("rows"),
    )


def _size_aggregates() -> dict[str, Column]:
    return {name: F.sum(name) for name in _DIMENSIONS}


def _sum_sizes_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(total.alias(name) for name, total in _size_aggregates().items())
    )


def _pack_lane(
    groups: pa.Table, scale: np.ndarray, residual: np.ndarray, priorities: np.ndarray
) -> pa.Table:
    """Pack one lane's groups into its share of the ``residual`` capacity (one row per shard)."""
    groups = groups.sort_by(
        [(name, "descending") for name in ("share", "group", "part")]
    )
    demands = np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS]) / scale
    capacity = np.maximum(residual, 1e-12)
    capacity *= demands.sum(axis=0) / capacity.sum(axis=0)

    shard_ids = np.empty(len(demands), dtype=np.int32)
    for i, demand in enumerate(demands):
        shard_ids[i] = best_shard = (capacity @ (priorities * demand)).argmax()
        capacity[best_shard] -= demand
    return groups.select(["group", "part", *_DIMENSIONS]).add_column(
        2, "shard", [shard_ids]
    )
