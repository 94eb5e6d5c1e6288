"""Accept events within an allowed lateness and record the dropped ones for batch backfill.

Spark's built-in watermark drops late rows silently and advances only between batches. This job
stores its own watermark in a table and advances it per minute of arrival time, so a stream in
arrival order drops the same rows regardless of micro-batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from geostrata.functions.temporal import calendar_date, seconds_between, time_bucket
from geostrata.operators.joins import Lookup
from geostrata.operators.validation import CITY_VALIDATOR, EventValidator
from geostrata.schemas import DATE, DOUBLE, EVENT, LONG, TIME, schema
from geostrata.session import run_concurrently, materialize_with_metrics
from geostrata.sources.lake import Lake
from geostrata.sources.table import BatchedTable
from geostrata.streaming.runner import for_each_batch
from geostrata.streaming.windows import LATENESS_HOURS


def on_time_table(lake: Lake) -> BatchedTable:
    """Return the table of valid on-time rows, including those without an event time."""
    return lake.batched("lateness/on_time", EVENT)


def late_events_table(lake: Lake) -> BatchedTable:
    """Return the table of full late rows, with the missed watermark and ``fecha`` to backfill."""
    table_schema = schema(EVENT, watermark=TIME, seconds_late=DOUBLE, fecha=DATE)
    return lake.batched("lateness/dropped", table_schema)


def split_late(
    events: DataFrame,
    lake: Lake,
    lateness_hours: int = LATENESS_HOURS,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Split valid rows into the on-time and late event tables.

    A row is late if it is more than ``lateness_hours`` behind the maximum event time of earlier
    arrival minutes. Events timestamped after their own arrival do not advance the watermark;
    otherwise one clock running days ahead would make all other events late.
    """
    allowed_lateness = expr(f"INTERVAL {lateness_hours} HOURS")
    is_late = expr("(event_ts < watermark) IS TRUE")

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, metrics = materialize_with_metrics(batch_df, first=F.min("minute"))
        watermarked_df = (
            _get_prior_max_event_times(batch_df, batch_id, metrics["first"], lake)
            .join(batch_df)
            .withColumn("watermark", col("newest") - allowed_lateness)
            .withColumn("seconds_late", seconds_between("event_ts", "watermark"))
            .withColumn("fecha", calendar_date("event_ts"))
        )
        run_concurrently(
            lake.spark,
            lambda: late_events_table(lake)
            .batch(batch_id)
            .replace(watermarked_df.where(is_late)),
            lambda: on_time_table(lake)
            .batch(batch_id)
            .replace(watermarked_df.where(~is_late)),
        )

    valid_df = validation.accepted(events).withColumn(
        "minute", time_bucket("kafka_timestamp", 60)
    )
    return for_each_batch(valid_df, split_batch, lake.checkpoint("split_late"))


def _get_prior_max_event_times(
    batch_df: DataFrame, batch_id: int, first_minute: int | None, lake: Lake
) -> Lookup:
    """Map each arrival ``minute`` to the maximum event time (``newest``) of earlier minutes.

    Each batch persists one row per minute as state for the next. The next batch needs only the
    maximum event time and any minute it overlaps, so earlier minutes are aggregated into one row.
    """
    state_table = lake.batched("lateness/clock", schema(minute=LONG, newest=TIME))
    previous_df = (
        state_table.batch(batch_id - 1)
        .read_for_update()
        .withColumn("minute", greatest("minute", lit(first_minute) - 1))
    )
    current_df = batch_df.selectExpr(
        "minute", "if(event_ts <= kafka_timestamp, event_ts, NULL) AS newest"
    )
    batch_state = state_table.batch(batch_id)
    batch_state.replace(
        current_df.union(previous_df)
        .groupBy("minute")
        .agg(F.max("newest").alias("newest"))
    )

    preceding_window = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max_df = batch_state.read().withColumn(
        "newest", F.max("newest").over(preceding_window)
    )
    return Lookup.build(prior_max_df, "minute")
