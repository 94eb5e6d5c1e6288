"""The bronze layer: topic ingestion, freshness checks and deduplication of replayed records."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from geostrata import schemas
from geostrata.operators.ranking import top_rows
from geostrata.session import materialize
from geostrata.sources.layout import (
    ROWS_PER_FILE,
    find_fragmented_partitions,
    size_based_layout,
)
from geostrata.sources.partitions import Partitions
from geostrata.sources.table import Table
from geostrata.sources.topic import decode

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = schemas.EVENT_HOUR.names
_DEDUP_COLUMNS = [*schemas.EVENT.names, *_PARTITION_COLUMNS]


def ingest(records: DataFrame, bronze: Table) -> int:
    """Decode topic records, append all of them to ``bronze`` and return the row count."""
    rows_written = bronze.append(decode(records))["rows"]
    log.info("appended %d rows to %s", rows_written, bronze.path)
    return rows_written


def latest_events(bronze: DataFrame, count: int = 20) -> DataFrame:
    """Return the most recent events with the table's total row count, as a freshness check.

    Rows are ordered by the parsed ``event_ts`` because ``timestamp`` strings have mixed offsets.
    """
    order_by = [
        desc_nulls_last(name)
        for name in ("event_ts", "event_id", "user_id", "timestamp")
    ]
    latest = top_rows(
        bronze.select("event_id", "user_id", "timestamp", "event_ts"), order_by, count
    )
    return latest.withColumn("bronze_rows", bronze.agg(F.count("*")).scalar())


def compact(
    bronze: DataFrame, target: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Deduplicate events into ``target`` and return the hourly row counts before and after.

    ``target`` is either a new table or the one that ``bronze`` was read from. In-place compaction
    rewrites only partitions with duplicates or too many files. If the rewrite is interrupted, the
    next job completes it.
    """
    target = replace(target, layout=size_based_layout(rows_per_file))
    counts_before = materialize(
        bronze.groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias("rows_before"))
    )
    if target.exists():
        partitions_with_duplicates = (
            bronze.groupBy(*_DEDUP_COLUMNS)
            .count()
            .where("count > 1")
            .select(*_PARTITION_COLUMNS)
        )
        partitions_to_rewrite = Partitions.of(
            partitions_with_duplicates.union(
                find_fragmented_partitions(bronze, _PARTITION_COLUMNS, rows_per_file)
            ),
            _PARTITION_COLUMNS,
        )
        target.rewrite(
            partitions_to_rewrite, lambda df: df.dropDuplicates(_DEDUP_COLUMNS)
        )
    else:
        target.replace(materialize(bronze.dropDuplicates(_DEDUP_COLUMNS)))
    counts_after = (
        target.read().groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias("rows_after"))
    )
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )
