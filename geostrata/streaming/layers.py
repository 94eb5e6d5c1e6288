"""Incrementally update silver and gold from a stream. These jobs never drop rows for lateness."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from geostrata.functions.temporal import calendar_date
from geostrata.operators.dedup import clean_events
from geostrata.operators.locate import AreaIndex
from geostrata.operators.validation import CITY_VALIDATOR, EventValidator
from geostrata.plans.gold import refresh_barrio_days, refresh_gold
from geostrata.plans.silver import Enrichment, quarantine
from geostrata.plans.silver_updates import get_pending_dates, merge_events
from geostrata.schemas import DATE, EVENT, TEXT, schema
from geostrata.session import run_concurrently, materialize
from geostrata.sources.lake import Lake
from geostrata.sources.table import Table
from geostrata.sources.topic import decode
from geostrata.streaming.ingest import land_batch
from geostrata.streaming.runner import for_each_batch_with_new_flag, for_each_batch


def located_table(lake: Lake) -> Table:
    """Return the table of deduplicated streamed events with their date and neighbourhood."""
    table_schema = schema(EVENT, fecha=DATE, barrio=TEXT, comuna=TEXT)
    return lake.table("silver/located_events", table_schema, "fecha")


def refresh_barrio_metrics(
    events: DataFrame,
    lake: Lake,
    areas: AreaIndex,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Refresh ``metrics_by_barrio``, recomputing only the dates affected by each batch."""
    events_table = located_table(lake)
    pending_dates = get_pending_dates(events_table)

    def add_area_and_date(df: DataFrame) -> DataFrame:
        return areas.locate(df).withColumn("fecha", calendar_date("event_ts"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_events(
            events_table, clean_events(batch_df, validation), add_area_and_date
        )
        refresh_barrio_days(
            lake.gold("metrics_by_barrio"), events_table.read(), pending_dates.read()
        )
        pending_dates.clear()

    return for_each_batch(
        events, process_batch, lake.checkpoint("refresh_barrio_metrics")
    )


def refresh_all_layers(
    records: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    min_events: int = 1,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Process each batch of topic records through bronze and silver into all gold tables.

    The batch jobs use the same tables, so a lake can switch between batch and streaming. Records
    ingested by both appear once in silver, and compaction removes the duplicates from bronze.
    """

    def update_silver_and_gold(bronze_df: DataFrame) -> None:
        merge_events(lake.silver, clean_events(bronze_df, validation), enrich)
        refresh_gold(lake, min_events=min_events)

    def process_batch(batch_df: DataFrame, is_new_batch: bool) -> None:
        # No step reads another's output, and the batch commits only after all three succeed.
        bronze_df = materialize(batch_df)
        run_concurrently(
            lake.spark,
            lambda: land_batch(bronze_df, lake, is_new_batch),
            lambda: quarantine(bronze_df, lake, validation, is_new_batch),
            lambda: update_silver_and_gold(bronze_df),
        )

    return for_each_batch_with_new_flag(
        decode(records), process_batch, lake.checkpoint("refresh_all_layers")
    )
