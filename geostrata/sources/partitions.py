"""Sets of table partitions, such as those affected by a change.

A set holds only metadata, comparable in size to a directory listing; no data rows are collected.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from geostrata.sources import files


@dataclass(frozen=True)
class Partitions:
    """A set of partitions, each named by the URL-encoded JSON array of its ``columns`` values.

    This encoding distinguishes null from any string and needs no SQL escaping. An unpartitioned
    table is treated as a single partition.
    """

    columns: tuple[str, ...]
    names: frozenset[str] = frozenset()

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Collect the distinct partitions present in ``df``."""
        name_rows = (
            df.select(*columns)
            .distinct()
            .selectExpr(_partition_name_sql(columns))
            .collect()
        )
        return cls(tuple(columns), frozenset(name for (name,) in name_rows))

    def __len__(self) -> int:
        return len(self.names)

    def without(self, names: Iterable[str]) -> Self:
        """Return a copy that excludes the partitions in ``names``."""
        return replace(self, names=self.names.difference(names))

    def condition(self) -> str:
        """Return a SQL predicate that selects these partitions.

        It references only partition columns, which allows partition pruning.
        """
        return (
            f"{_partition_name_sql(self.columns)} IN ({self._literals()})"
            if self
            else "false"
        )

    def _literals(self) -> str:
        return ", ".join(f"'{name}'" for name in sorted(self.names))


@dataclass(frozen=True)
class PendingPartitions:
    """A directory of manifests listing the partitions that a job still has to process.

    Each addition writes its own small manifest, so an interrupted write cannot corrupt the others.
    Work starts only after the manifest is fully written, so a truncated one is ignored and its
    file name is reused.
    """

    spark: SparkSession
    path: str
    columns: tuple[str, ...]

    def read(self) -> Partitions:
        """Return all pending partitions."""
        return Partitions(self.columns, frozenset().union(*self._lists().values()))

    def add(self, partitions: Partitions) -> None:
        """Mark ``partitions`` as pending."""
        manifests = self._lists()
        if new_names := partitions.names.difference(*manifests.values()):
            file_name = next(
                name for name in map(str, count()) if name not in manifests
            )
            files.write_text(
                self.spark, f"{self.path}/{file_name}", json.dumps(sorted(new_names))
            )

    def clear(self) -> None:
        """Truncate the manifests to record that no partitions are pending."""
        for file_name in self._lists():
            files.write_text(self.spark, f"{self.path}/{file_name}", "")

    def _lists(self) -> dict[str, list[str]]:
        manifests = {}
        for file_name in files.list_names(self.spark, self.path):
            with suppress(json.JSONDecodeError):
                manifests[file_name] = json.loads(
                    files.read_text(self.spark, f"{self.path}/{file_name}")
                )
        return manifests


def collect_partition_names(partition_exprs: Mapping[str, str]) -> Column:
    """Return an aggregate of distinct partition names, given SQL for each partition column."""
    fields_sql = ", ".join(
        f"{expr} AS `{column}`" for column, expr in partition_exprs.items()
    )
    return F.expr(
        f"transform(collect_set(struct({fields_sql})), key -> {_partition_name_sql(partition_exprs, 'key.')})"
    )


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return a stable hash bucket of ``key``, for tables with no natural partition column."""
    return pmod(xxhash64(key), num_buckets).cast("int")


def _partition_name_sql(columns: Iterable[str], prefix: str = "") -> str:
    values_sql = ", ".join(f"string({prefix}`{name}`)" for name in columns)
    return f"url_encode(to_json(array({values_sql})))"
