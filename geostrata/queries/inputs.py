"""Readers for the input tables in a data directory and the event views used by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from geostrata import schemas
from geostrata.functions.temporal import calendar_columns
from geostrata.operators.dedup import clean_events
from geostrata.operators.joins import Lookup
from geostrata.operators.locate import AreaIndex
from geostrata.plans.silver import Enrichment, write_enriched_events
from geostrata.session import run_concurrently
from geostrata.sources.lake import Lake
from geostrata.sources.table import Table
from geostrata.sources.topic import as_bronze

TABLES = {
    "bronze_events": schemas.EVENT,
    "topic_records": schemas.TOPIC_RECORD,
    "app_users": schemas.USER,
    "user_csv_lines": schemas.EXPORT_LINE,
    "barrios": schemas.FEATURE,
    "geojson_files": schemas.GEOJSON_FILE,
    "geofences": schemas.GEOFENCE,
    "campaign_rules": schemas.CAMPAIGN_RULE,
    "campaign_deliveries": schemas.CAMPAIGN_DELIVERY,
    "erasure_requests": schemas.ERASURE_REQUEST,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for ``TABLES``, each stored in ``data_dir`` as a ``<name>.parquet`` file or directory.

    Only the tables in use need to exist.
    """

    spark: SparkSession
    data_dir: str

    def stored(self, name: str) -> Table:
        """Return a :class:`Table` with the input's path and declared schema."""
        return Table(self.spark, f"{self.data_dir}/{name}.parquet", TABLES[name])

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(self.stored(name).path)

    @cached_property
    def areas(self) -> AreaIndex:
        """Spatial index of the current neighbourhood polygons."""
        return AreaIndex.build(self.table("barrios"))

    @cached_property
    def enrichment(self) -> Enrichment:
        """User and neighbourhood lookups for enriching silver events."""
        return Enrichment.of(self.table("app_users"), self.table("barrios"))

    def users(self, *attributes: str) -> Lookup:
        """Return a lookup of the given user attributes, keyed by ``user_id``."""
        return Lookup.scan(
            self.table("app_users").select("user_id", *attributes), "user_id"
        )

    def bronze(self) -> DataFrame:
        """Return the ingested rows with the bronze partition columns."""
        return as_bronze(self.table("bronze_events"))

    def events(self, *user_attributes: str) -> DataFrame:
        """Return valid, deduplicated events with calendar columns and the given user attributes."""
        events = clean_events(self.table("bronze_events"))
        if user_attributes:
            events = self.users(*user_attributes).join(events)
        return events.withColumns(calendar_columns())

    def events_on_map(self, *user_attributes: str) -> DataFrame:
        """Return :meth:`events` with each event's neighbourhood, or null if none matches."""
        areas, events = run_concurrently(
            self.spark, lambda: self.areas, lambda: self.events(*user_attributes)
        )
        return areas.locate(events)

    def lake_with_silver(self) -> Lake:
        """Create a scratch lake and populate its silver table."""
        lake = Lake.scratch(self.spark)
        write_enriched_events(
            clean_events(self.table("bronze_events")), lake, self.enrichment
        )
        return lake
