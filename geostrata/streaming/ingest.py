"""Ingest the topic into bronze incrementally, instead of re-reading it in full every hour."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from geostrata.sources.lake import Lake
from geostrata.sources.topic import decode
from geostrata.streaming.runner import for_each_batch_with_new_flag


def land_batch(batch_df: DataFrame, lake: Lake, is_new_batch: bool) -> None:
    """Append decoded records to bronze. Partition and offset identify those already ingested."""
    append = lake.bronze.append if is_new_batch else lake.bronze.append_missing
    append(batch_df)


def land_records(records: DataFrame, lake: Lake) -> DataStreamWriter:
    """Decode and append each topic record exactly once, including late and malformed records.

    Spark's file sink needs exclusive ownership of its directory. Using ``foreachBatch`` keeps
    bronze a single plain table that batch jobs can also append to, compact and rebuild silver from.
    """
    return for_each_batch_with_new_flag(
        decode(records),
        lambda batch_df, is_new_batch: land_batch(batch_df, lake, is_new_batch),
        lake.checkpoint("land_records"),
    )
