"""Silver layer: validated, deduplicated events with calendar, user and neighbourhood columns."""

import logging
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit

from geostrata import schemas
from geostrata.functions.temporal import (
    calendar_columns,
    calendar_date,
    event_hour_columns,
)
from geostrata.operators.dedup import clean_events
from geostrata.operators.joins import REUSE_PARTITIONING_CONF, Lookup
from geostrata.operators.locate import AreaIndex
from geostrata.operators.validation import (
    CITY_VALIDATOR,
    REJECTED_GEO,
    REJECTED_SCHEMA,
    REJECT_ROUTES,
    ROUTES,
    EventValidator,
)
from geostrata.plans.users import load_register
from geostrata.session import (
    run_concurrently,
    materialize,
    attach_observation,
    preferring,
)
from geostrata.sources.geojson import read_features
from geostrata.sources.lake import Lake
from geostrata.sources.layout import as_read, with_file_key
from geostrata.sources.table import ObservedMetrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Enrichment:
    """User lookup and neighbourhood spatial index, built once and reused across batches."""

    users: Lookup
    areas: AreaIndex

    @classmethod
    def of(cls, users: DataFrame, barrios: DataFrame) -> Self:
        """Build from a register with one row per ``user_id`` and a table of polygon features."""
        lookups = run_concurrently(
            users.sparkSession,
            lambda: Lookup.scan(users, "user_id"),
            lambda: AreaIndex.build(barrios),
        )
        return cls(*lookups)

    @classmethod
    def from_files(cls, lake: Lake, users_csv: str, barrios_geojson: str) -> Self:
        """Build from a users CSV and a GeoJSON file, quarantining invalid CSV lines in ``lake``."""
        users = Lookup.build(load_register(users_csv, lake), "user_id")
        return cls(users, AreaIndex.build(read_features(lake.spark, barrios_geojson)))

    def __call__(self, events: DataFrame, by_place: bool = False) -> DataFrame:
        """Add silver's derived columns, leaving nulls where no user or neighbourhood matches.

        With ``by_place``, events are shuffled by date and neighbourhood, never by user.
        """
        users = self.users.select(*schemas.USER_ATTRIBUTES.names)
        if by_place:
            located = self.areas.locate(events).withColumn(
                "fecha", calendar_date("event_ts")
            )
            keyed = with_file_key(located, ("fecha", "barrio"), "event_id")
            enriched = users.join_in_groups(keyed, "_file").drop("_file")
        else:
            enriched = self.areas.locate(users.join(events))
        return enriched.drop("feature_no").withColumns(
            event_hour_columns() | calendar_columns()
        )


@dataclass(frozen=True)
class RouteCounts:
    """Counts of rows that passed and failed schema and geographic validation."""

    read: int
    valid: int
    invalid: int
    geo_valid: int
    geo_invalid: int


@dataclass(frozen=True)
class SilverReport(RouteCounts):
    """Validation, deduplication and enrichment row counts for a silver rebuild."""

    deduped: int
    duplicates: int
    no_user: int
    no_barrio: int


def quarantine(
    bronze: DataFrame,
    lake: Lake,
    validator: EventValidator = CITY_VALIDATOR,
    all_new: bool = False,
) -> RouteCounts:
    """Append rows rejected by ``validator`` to the two quarantine tables in a single scan.

    Rows already in quarantine are skipped, so rebuilds and retries are idempotent. Set ``all_new``
    to bypass this check when the caller guarantees that none of the rows has been quarantined.
    """
    route = col("route")
    routed, observation = attach_observation(
        bronze.withColumn("route", validator.route()),
        **{name: count_if(route == name) for name in ROUTES},
    )
    rejects = materialize(routed.where(route.isin(*REJECT_ROUTES)))

    def write_rejects(route_name: str) -> None:
        table = lake.quarantine(route_name)
        append = table.append if all_new else table.append_missing
        append(rejects.where(route == route_name).hint("rebalance"))

    run_concurrently(
        lake.spark, *(partial(write_rejects, name) for name in REJECT_ROUTES)
    )
    rows_per_route = observation.get
    total = sum(rows_per_route.values())
    invalid = rows_per_route[REJECTED_SCHEMA]
    geo_invalid = rows_per_route[REJECTED_GEO]
    counts = RouteCounts(
        total, total - invalid, invalid, total - invalid - geo_invalid, geo_invalid
    )
    log.info("validated bronze: %s", counts)
    return counts


def write_enriched_events(
    events: DataFrame, lake: Lake, enrich: Enrichment, **aggregates: Column
) -> ObservedMetrics:
    """Overwrite silver with the enriched ``events``.

    If the user register is too large to broadcast, the join and the write share a single shuffle.
    """
    if enrich.users.select(*schemas.USER_ATTRIBUTES.names).fits_broadcast:
        return lake.silver.replace(enrich(events), **aggregates)
    with preferring(events.sparkSession, REUSE_PARTITIONING_CONF):
        partitioned = enrich(events, by_place=True)
        return replace(lake.silver, layout=as_read).replace(partitioned, **aggregates)


def build_silver(
    bronze: DataFrame,
    lake: Lake,
    enrich: Enrichment,
    validator: EventValidator = CITY_VALIDATOR,
) -> SilverReport:
    """Quarantine invalid ``bronze`` rows and overwrite silver with the cleaned, enriched events.

    All report metrics are collected during the writes, so they need no extra scans.
    """
    route_counts = quarantine(bronze, lake, validator)
    metrics = write_enriched_events(
        clean_events(bronze, validator),
        lake,
        enrich,
        no_user=count_if(isnull("nombre")),
        no_barrio=count_if(isnull("barrio")),
    )
    deduped = metrics.pop("rows")
    report = SilverReport(
        **vars(route_counts),
        deduped=deduped,
        duplicates=route_counts.geo_valid - deduped,
        **metrics,
    )
    log.info("rebuilt silver: %s", report)
    return report


def filter_located_between(
    silver: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Return events that have a neighbourhood and fall within the inclusive date range.

    Both predicates are on partition columns, so partition pruning skips all other files.
    """
    in_range = col("fecha").between(
        lit(start_date).cast("date"), lit(end_date).cast("date")
    )
    return silver.where(in_range & isnotnull("barrio"))
