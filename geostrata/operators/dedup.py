"""Deduplicate records and find the rows that are not yet in a table."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit

from geostrata.operators.ranking import sort_key, top_rows_per_key
from geostrata.operators.validation import CITY_VALIDATOR, EventValidator
from geostrata.session import get_shuffle_partitions

# Keep the earliest arrival; the other columns break ties, ascending with nulls last.
PRECEDENCE_COLUMNS = (
    "kafka_timestamp",
    "user_id",
    "timestamp",
    "latitude",
    "longitude",
    "device_type",
    "app_version",
    "event_ts",
)

# Up to this many tasks, pre-deduplicating all rows is slower than one task processing a third.
_MAX_TASKS_WITHOUT_PRE_DEDUP = 16


def precedence_key(non_null_cols: Collection[str] = ()) -> Column:
    """Return a sort key that is smallest for the duplicate that should be kept."""
    return sort_key(
        PRECEDENCE_COLUMNS, nulls_last=set(PRECEDENCE_COLUMNS) - set(non_null_cols)
    )


def deduplicate_events(df: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``, chosen independently of input order and duplicate count.

    Each task deduplicates locally before the shuffle, so a heavily repeated ID does not cause skew.
    """
    order = [asc_nulls_last(name) for name in PRECEDENCE_COLUMNS]
    events = df.select("event_id", *PRECEDENCE_COLUMNS)
    return top_rows_per_key(events, ["event_id"], order, 1).drop("place")


def clean_events(
    bronze: DataFrame, validator: EventValidator = CITY_VALIDATOR
) -> DataFrame:
    """Return the rows accepted by ``validator``, deduplicated by ``event_id``."""
    return deduplicate_events(validator.accepted(bronze))


def chunked_except_all(
    df: DataFrame, existing: DataFrame, chunk: int = 1_000_000
) -> DataFrame:
    """Return the multiset difference of ``df`` and ``existing``.

    Equivalent to ``exceptAll``, but no task has to replicate a row more than ``chunk`` times.
    """
    signed = df.withColumn("_copies", lit(1)).unionByName(
        existing.withColumn("_copies", lit(-1))
    )
    return (
        signed.groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .where("_copies > 0")
        .selectExpr("*", f"explode(sequence(1L, _copies, {chunk}L)) AS _first")
        .repartition(*df.columns, "_first")
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {chunk - 1}, _copies))) _copy",
        )
        .select(*df.columns)
    )


def pre_deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Partially deduplicate a stream by ``keys`` ahead of the full deduplication.

    Streaming deduplication has no map-side combine, so a hot key would send all its rows to one
    task. With enough shuffle partitions for that skew to matter, only one row per key is kept
    from each Arrow batch (typically thousands of rows).
    """
    should_pre_dedup = (
        get_shuffle_partitions(df.sparkSession) > _MAX_TASKS_WITHOUT_PRE_DEDUP
    )
    return deduplicate_within_batches(df, *keys) if should_pre_dedup else df


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per ``keys`` within each Arrow batch, without a shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)
