"""Standalone streaming jobs for the silver steps: routing, deduplication and enrichment."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from geostrata import schemas
from geostrata.functions.temporal import to_instant
from geostrata.operators.dedup import pre_deduplicate_stream
from geostrata.operators.validation import CITY_VALIDATOR, ROUTES, EventValidator
from geostrata.plans.silver import Enrichment
from geostrata.session import run_concurrently, materialize
from geostrata.sources.lake import Lake
from geostrata.sources.table import BatchedTable, Table
from geostrata.streaming.runner import append_to, for_each_batch

log = logging.getLogger(__name__)


def routed_table(lake: Lake, route: str) -> BatchedTable:
    """Return the output table for one of the three validation routes."""
    return lake.batched(f"routed/{route}", schemas.EVENT)


def route_counts_table(lake: Lake) -> BatchedTable:
    """Return the table of row counts by route, with one row per micro-batch."""
    return lake.batched(
        "routed/counts", schemas.schema(**dict.fromkeys(ROUTES, schemas.LONG))
    )


def route_events(
    events: DataFrame, lake: Lake, validation: EventValidator = CITY_VALIDATOR
) -> DataStreamWriter:
    """Write every row to exactly one of the accepted table and the two quarantine tables."""
    route = col("route")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)

        def write_route(name: str) -> int:
            table = routed_table(lake, name).batch(batch_id)
            return table.replace(batch_df.where(route == name))["rows"]

        counts = run_concurrently(
            lake.spark, *(partial(write_route, name) for name in ROUTES)
        )
        counts_sql = ", ".join(
            f"{count}L AS {name}" for name, count in zip(ROUTES, counts)
        )
        route_counts_table(lake).batch(batch_id).replace(
            lake.spark.sql(f"SELECT {counts_sql}")
        )
        log.info("routed batch %d: %s", batch_id, dict(zip(ROUTES, counts)))

    routed_df = events.withColumn("route", validation.route())
    return for_each_batch(routed_df, write_batch, lake.checkpoint("route_events"))


def unique_table(lake: Lake) -> Table:
    """Return the table holding the first valid occurrence of each streamed event."""
    return lake.table("silver/unique_events", schemas.EVENT)


def drop_replays(
    events: DataFrame,
    lake: Lake,
    remember: timedelta,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Append valid events, deduplicated by ``event_id`` within the ``remember`` watermark delay.

    The delay bounds the state size. The watermark uses arrival time (``kafka_timestamp``), so
    incorrect or missing event times cannot make a row late.
    """
    deduplicated_df = (
        pre_deduplicate_stream(validation.accepted(events), "event_id")
        .withColumn("arrived", to_instant("kafka_timestamp"))
        .withWatermark("arrived", f"{remember.total_seconds():.3f} seconds")
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    return append_to(
        deduplicated_df, unique_table(lake), lake.checkpoint("drop_replays")
    )


def enriched_table(lake: Lake) -> Table:
    """Return the table of all valid streamed rows, enriched to the silver schema."""
    return lake.table("silver/enriched_stream", schemas.SILVER)


def enrich_events(
    events: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    validation: EventValidator = CITY_VALIDATOR,
) -> DataStreamWriter:
    """Append valid rows with calendar fields, user attributes and neighbourhood (stateless)."""
    enriched_df = enrich(validation.accepted(events))
    return append_to(
        enriched_df, enriched_table(lake), lake.checkpoint("enrich_events")
    )
