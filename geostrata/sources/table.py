"""Table abstractions over a directory with a declared schema and partitioning."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, ClassVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, regexp_replace
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from geostrata import schemas
from geostrata.operators.dedup import chunked_except_all
from geostrata.session import (
    run_concurrently,
    materialize,
    attach_observation,
    preferring,
    get_shuffle_partitions,
)
from geostrata.sources import files, write_options
from geostrata.sources.layout import Layout, balanced
from geostrata.sources.partitions import Partitions, collect_partition_names

_NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"

# Spark reads these partition values back as null, so they are escaped with a "~" prefix.
_NULL_PARTITION_VALUES_SQL = f"('', '{_NULL_PARTITION_DIR}')"
_TO_FOLDER = "concat('~', {})"
_FROM_FOLDER = "substring({}, 2)"

# By default, Spark launches one task per directory during partition discovery.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

Transform = Callable[[DataFrame], DataFrame]
ObservedMetrics = dict[str, Any]


@dataclass(frozen=True)
class Table:
    """A plain Parquet table that supports one writer at a time.

    Existing rows are replaced only after the new rows are fully written, so a failed write leaves
    the table unchanged. New rows are staged next to the table, and if the job stops while swapping
    them in, the next job completes the swap. A partitioned ``rebuildable`` table skips the staging
    copy on a full overwrite: it relies on Spark's own staging, and an interrupted commit is
    recovered by rerunning the overwrite.

    Writes return the number of ``rows`` written and any ``aggregates`` over them, collected as
    observed metrics without an extra pass.
    """

    format: ClassVar[str] = "parquet"

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    layout: Layout = balanced
    rebuildable: bool = False

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with its columns in declared order."""
        return self._select(self._load(self.schema), _FROM_FOLDER)

    def read_as_stored(self) -> DataFrame:
        """Read the table with the schema inferred from its files, ignoring the declared one."""
        return self._load(None)

    def read_settled(self) -> DataFrame:
        """Complete any interrupted swap, then read the table for downstream processing."""
        self._finish_switch()
        return self.read()

    def read_for_update(self) -> DataFrame:
        """Like :meth:`read_settled`, but return an empty DataFrame if the table does not exist."""
        self._finish_switch()
        return (
            self.read()
            if self.exists()
            else schemas.empty_dataframe(self.spark, self.schema)
        )

    def read_leftovers(self) -> DataFrame:
        """Read any rows staged by an interrupted job. They remain until the next rewrite."""
        return self._staged.read_for_update()

    def append(self, rows: DataFrame, **aggregates: Column) -> ObservedMetrics:
        """Append ``rows`` to the table."""
        self._finish_switch()
        return self._save(
            rows, "append", write_options.isolated_append_options(), **aggregates
        )

    def append_missing(self, rows: DataFrame) -> ObservedMetrics:
        """Idempotently append the ``rows`` not yet stored, with ``EXCEPT ALL`` semantics."""
        existing_df = self.read_for_update()
        if not self.exists():
            return self.append(rows)
        if self.partition_by:
            existing_df = existing_df.where(
                Partitions.of(rows, self.partition_by).condition()
            )
        return self.append(
            chunked_except_all(rows.select(*self.schema.names), existing_df)
        )

    def replace(self, rows: DataFrame, **aggregates: Column) -> ObservedMetrics:
        """Overwrite the whole table. The schema may change, except for the partition columns."""
        self._finish_switch()
        needs_staging = self.exists() and not (self.rebuildable and self.partition_by)
        return (self._switch if needs_staging else self._overwrite)(
            rows, None, **aggregates
        )

    def replace_partitions(self, partitions: Partitions, rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows`` read from other tables. Rerun if interrupted."""
        self._finish_switch()
        self._overwrite(rows, partitions)

    def rewrite(self, partitions: Partitions, transform: Transform) -> None:
        """Rewrite ``partitions`` by applying ``transform``, leaving all other files untouched."""
        existing_df = self.read_for_update()
        if not self.exists():
            self.replace(transform(existing_df))
        elif partitions:
            self._switch(
                transform(existing_df.where(partitions.condition())), partitions
            )

    def upsert(self, rows: DataFrame, deduplicate: Transform) -> None:
        """Merge ``rows`` into their partitions, using ``deduplicate`` to keep one row per key.

        A key must always map to the same partition. If ``deduplicate`` selects by row values,
        such as a minimum or maximum, upserts are idempotent and order-independent.
        """
        rows = rows.select(*self.schema.names)
        if self.exists():
            rows = materialize(rows)
            partitions = Partitions.of(rows, self.partition_by)
            self.rewrite(
                partitions,
                lambda existing_df: deduplicate(existing_df.unionByName(rows)),
            )
        else:
            self.replace(deduplicate(rows))

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return an exactly-once streaming append writer. It must be the table's only writer."""
        writer = (
            self._arranged(rows)
            .writeStream.format(self.format)
            .option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _load(self, schema: StructType | None) -> DataFrame:
        with preferring(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(get_shuffle_partitions(self.spark))},
        ):
            return self.spark.read.load(
                self.path, self.format, schema, mergeSchema=True
            )

    @property
    def _staging(self) -> str:
        """The staging directory next to the table, dot-prefixed so that scans skip it."""
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}.{name}.staged"

    @property
    def _staged(self) -> "Table":
        return Table(self.spark, f"{self._staging}/rows", self.schema)

    def _switch(
        self, rows: DataFrame, partitions: Partitions | None, **aggregates: Column
    ) -> ObservedMetrics:
        """Like :meth:`_overwrite`, but write through a staging copy that is deleted afterwards."""
        metrics = self._staged._overwrite(rows, None, **aggregates)
        names = None if partitions is None else sorted(partitions.names)
        files.write_text(self.spark, f"{self._staging}/replaces", json.dumps(names))
        self._finish_switch()
        files.remove_work_dir(self.spark, self._staged.path)
        return metrics

    def _finish_switch(self) -> None:
        try:
            names = json.loads(files.read_text(self.spark, f"{self._staging}/replaces"))
        except json.JSONDecodeError:
            # No swap is pending: one starts only after the marker file is fully written.
            return
        partitions = (
            None if names is None else Partitions(self.partition_by, frozenset(names))
        )
        self._overwrite(self._staged.read(), partitions)
        files.write_text(self.spark, f"{self._staging}/replaces", "")

    def _overwrite(
        self, rows: DataFrame, partitions: Partitions | None, **aggregates: Column
    ) -> ObservedMetrics:
        """Overwrite ``partitions`` (or the whole table if ``None``) with ``rows``."""
        if not (self.partition_by and self.exists()):
            metrics = self._save(
                rows, "overwrite", write_options.STATIC_OVERWRITE, **aggregates
            )
            if self.partition_by and not metrics["rows"]:
                null_dirs = (
                    f"{name}={_NULL_PARTITION_DIR}" for name in self.partition_by
                )
                self._write_empty("/".join([self.path, *null_dirs]))
            return metrics

        names = collect_partition_names(
            {name: self._value(name, _FROM_FOLDER) for name in self.partition_by}
        )
        options = write_options.DYNAMIC_OVERWRITE
        metrics = self._save(rows, "overwrite", options, names=names, **aggregates)
        written = Partitions(self.partition_by, frozenset(metrics.pop("names")))
        if partitions is None:
            self._empty_partitions(f"NOT ({written.condition()})")
        elif unwritten := partitions.without(written.names):
            self._empty_partitions(unwritten.condition())
        return metrics

    def _empty_partitions(self, condition: str) -> None:
        """Truncate each matching partition, since dynamic overwrite skips those with no new rows."""
        parent_dir = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        partition_dirs = (
            self.read().where(condition).select(parent_dir).distinct().collect()
        )
        run_concurrently(
            self.spark,
            *(partial(self._write_empty, unquote(url)) for (url,) in partition_dirs),
        )

    def _write_empty(self, partition_dir: str) -> None:
        """Overwrite a partition with a single schema-only file."""
        empty_df = schemas.empty_dataframe(self.spark, self.schema).drop(
            *self.partition_by
        )
        empty_df.write.parquet(partition_dir, mode="overwrite")

    def _save(
        self, rows: DataFrame, mode: str, options: dict[str, str], **aggregates: Column
    ) -> ObservedMetrics:
        observed_df, observation = attach_observation(
            self._arranged(rows), rows=count("*"), **aggregates
        )
        writer = (
            observed_df.write.format(self.format)
            .mode(mode)
            .partitionBy(*self.partition_by)
        )
        parallelism_conf = write_options.FULL_PARALLELISM if self.partition_by else {}
        with preferring(
            rows.sparkSession, write_options.ZSTD_COMPRESSION | parallelism_conf
        ):
            writer.options(**options).save(self.path)
        return observation.get

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Convert ``rows`` to their stored form and distribute them across write tasks."""
        rows = self._select(rows, _TO_FOLDER)
        return self.layout(rows, self.partition_by) if self.partition_by else rows

    def _select(self, rows: DataFrame, template: str) -> DataFrame:
        columns = (
            f"{self._value(name, template)} AS `{name}`" for name in self.schema.names
        )
        return rows.selectExpr(*columns)

    def _value(self, name: str, template: str) -> str:
        """Return SQL for a column, applying ``template`` to null-like string partition values."""
        column = f"`{name}`"
        if name not in self.partition_by or self.schema[name].dataType != schemas.TEXT:
            return column
        is_null_like = (
            f"trim(LEADING '~' FROM {column}) IN {_NULL_PARTITION_VALUES_SQL}"
        )
        return f"if({is_null_like}, {template.format(column)}, {column})"


class DeltaTable(Table):
    """A Delta table, whose transaction log makes writes atomic. Requires the Delta connector."""

    format = "delta"

    def _load(self, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(self.path, self.format)

    def _overwrite(
        self, rows: DataFrame, partitions: Partitions | None, **aggregates: Column
    ) -> ObservedMetrics:
        options = write_options.STATIC_OVERWRITE
        if partitions is not None and self.partition_by:
            options = {"replaceWhere": partitions.condition()}
        return self._save(rows, "overwrite", options, **aggregates)

    _switch = _overwrite


@dataclass(frozen=True)
class BatchedTable:
    """A Parquet table partitioned by micro-batch, so retrying a batch creates no duplicates."""

    spark: SparkSession
    path: str
    schema: StructType

    def batch(self, batch_id: int) -> Table:
        """Return the partition for one micro-batch as a table."""
        return Table(self.spark, f"{self.path}/batch_id={batch_id}", self.schema)

    def read(self) -> DataFrame:
        """Read all batches written so far, including the ``batch_id`` column."""
        schema = schemas.schema(self.schema, batch_id=schemas.LONG)
        return Table(self.spark, self.path, schema).read_for_update()
