"""Delete the events of users who request erasure from every layer of the lake."""

import logging
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from geostrata.functions.temporal import calendar_date
from geostrata.operators.dedup import clean_events
from geostrata.operators.joins import Lookup
from geostrata.operators.validation import CITY_VALIDATOR, REJECT_ROUTES, EventValidator
from geostrata.plans.gold import refresh_gold
from geostrata.plans.metrics import event_and_user_counts, filter_located
from geostrata.plans.silver import Enrichment
from geostrata.plans.silver_updates import get_pending_dates
from geostrata.session import run_concurrently, materialize, preferring
from geostrata.sources import write_options
from geostrata.sources.lake import Lake
from geostrata.sources.layout import as_read
from geostrata.sources.partitions import Partitions
from geostrata.sources.table import Transform, Table

log = logging.getLogger(__name__)

_VARYING_COLUMNS = ("event_id", "user_id", "kafka_timestamp")


def erase_users(
    requests: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    min_events: int = 1,
    validator: EventValidator = CITY_VALIDATOR,
) -> None:
    """Delete all rows for each ``user_id`` in ``requests``, rewriting only affected partitions.

    The result matches a rebuild from the remaining bronze data: if another user's row was dropped
    as a duplicate of an erased ``event_id``, it is now promoted to silver. Each step derives its
    work from stored state, so the job can be interrupted at any point and rerun. Staged rows left
    by an interrupted job are treated as part of their partition.
    """
    users = Lookup.build(requests.select("user_id").dropna().distinct(), "user_id")
    select_user_rows = partial(users.join, how="left_semi", spread_by=_VARYING_COLUMNS)
    drop_user_rows = partial(users.join, how="left_anti", spread_by=_VARYING_COLUMNS)

    def rewrite_partitions(
        table: Table, partitions: Partitions, transform: Transform
    ) -> None:
        # A broadcast join does not shuffle, so the remaining rows need no repartitioning.
        layout = as_read if users.fits_broadcast else table.layout
        with preferring(lake.spark, write_options.SMALL_INPUT_SPLITS):
            replace(table, layout=layout).rewrite(partitions, transform)

    def erase_from(table: Table) -> None:
        stored_rows = table.read_for_update().union(table.read_leftovers())
        if partitions := Partitions.of(
            select_user_rows(stored_rows), table.partition_by
        ):
            rewrite_partitions(table, partitions, drop_user_rows)
        log.info("erased rows in %d partitions of %s", len(partitions), table.path)

    run_concurrently(
        lake.spark,
        *(partial(erase_from, table) for table in _raw_tables(lake).values()),
    )

    silver = lake.silver.read_for_update()
    erased = materialize(select_user_rows(silver).select("event_id", "fecha", "barrio"))
    staged = select_user_rows(lake.silver.read_leftovers()).select(*erased.columns)
    bronze = lake.bronze.read_for_update()
    erased_event_ids = Lookup.scan(erased.select("event_id"), "event_id").narrowed_to(
        bronze
    )
    duplicates = erased_event_ids.join(bronze, "left_semi", spread_by=_VARYING_COLUMNS)
    promoted = materialize(
        enrich(clean_events(duplicates, validator)).select(*lake.silver.schema.names)
    )

    affected = erased.unionByName(promoted.select(*erased.columns))
    pending = get_pending_dates(lake.silver)
    pending.add(Partitions.of(filter_located(affected), pending.columns))
    partitions = Partitions.of(affected.union(staged), lake.silver.partition_by)
    inserts = lake.silver.layout(promoted, lake.silver.partition_by)
    rewrite_partitions(
        lake.silver, partitions, lambda df: drop_user_rows(df).unionByName(inserts)
    )
    refresh_gold(lake, min_events=min_events)


def snapshot_counts(lake: Lake) -> DataFrame:
    """Count stored events and distinct users per ``table_name``, date and neighbourhood."""
    groups = {
        name: table.read().groupBy(calendar_date("event_ts").alias("fecha"))
        for name, table in _raw_tables(lake).items()
    } | {"silver": lake.silver.read().groupBy("fecha", "barrio", "comuna")}
    counts = {
        name: grouped.agg(*event_and_user_counts()) for name, grouped in groups.items()
    }
    counts["metrics_by_barrio"] = lake.gold("metrics_by_barrio").read()
    tagged_counts = (
        df.withColumn("table_name", lit(name)) for name, df in counts.items()
    )
    return materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_counts)
    )


def compare_count_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`snapshot_counts` results by group: event counts and remaining users."""
    combined = before.selectExpr("*", "false AS is_after").union(
        after.selectExpr("*", "true")
    )
    return combined.groupBy("table_name", "fecha", "barrio", "comuna").agg(
        expr("sum(if(is_after, 0, total_eventos)) AS events_before"),
        expr("sum(if(is_after, total_eventos, 0)) AS events_after"),
        expr("sum(if(is_after, usuarios_unicos, 0)) AS users_after"),
    )


def _raw_tables(lake: Lake) -> dict[str, Table]:
    return {"bronze": lake.bronze} | {
        route: lake.quarantine(route) for route in REJECT_ROUTES
    }
