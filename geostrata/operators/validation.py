"""Validation checks that decide whether an event is accepted or quarantined."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from geostrata.functions.plane import CITY_BBOX, BoundingBox

# Fields that must be non-null in every event.
REQUIRED_FIELDS = ("event_id", "user_id", "timestamp", "latitude", "longitude")

ACCEPTED = "accepted"
REJECTED_SCHEMA = "rejected_schema"
REJECTED_GEO = "rejected_geo"
REJECT_ROUTES = (REJECTED_SCHEMA, REJECTED_GEO)
ROUTES = (ACCEPTED, *REJECT_ROUTES)


@dataclass(frozen=True)
class EventValidator:
    """Validates required fields, then the bounding box, assigning each row exactly one route."""

    required: tuple[str, ...] = REQUIRED_FIELDS
    box: BoundingBox = CITY_BBOX

    def is_complete(self) -> Column:
        """Check that all required fields are non-null; empty strings and NaN count as present."""
        return reduce(and_, (isnotnull(name) for name in self.required), lit(True))

    def is_inside(self) -> Column:
        """Check that the position is within the bounding box."""
        return self.box.contains(col("latitude"), col("longitude"))

    def route(self) -> Column:
        """Return the name of each row's destination table; never null."""
        return (
            when(~self.is_complete(), REJECTED_SCHEMA)
            .when(self.is_inside(), ACCEPTED)
            .otherwise(REJECTED_GEO)
        )

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass both checks, using filters that allow predicate pushdown."""
        return df.where(self.is_complete() & self.is_inside())


CITY_VALIDATOR = EventValidator()
