"""The lake layout: paths and partition columns of each layer's tables."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geostrata import schemas
from geostrata.session import new_work_dir
from geostrata.sources.table import BatchedTable, DeltaTable, Table

FORMATS = {table_type.format: table_type for table_type in (Table, DeltaTable)}

# The published gold tables, with their schemas and partition columns.
GOLD_TABLES = {
    "metrics_by_barrio": (schemas.METRICS_BY_BARRIO, "fecha"),
    "metrics_by_segment_hour": (schemas.METRICS_BY_SEGMENT_HOUR,),
    "metrics_by_age_weekday": (schemas.METRICS_BY_AGE_WEEKDAY,),
    "campaign_recommendations": (schemas.CAMPAIGN_RECOMMENDATIONS,),
}
ACTIVITY_TABLES = (
    "metrics_by_barrio",
    "metrics_by_segment_hour",
    "metrics_by_age_weekday",
)


@dataclass(frozen=True)
class Lake:
    """All tables under one ``root``, which may be any path that Spark can write to."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the session's shared directory."""
        return cls(spark, new_work_dir(spark, "lake"))

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return the table at ``name``, relative to the lake root."""
        return FORMATS[self.format](
            self.spark, f"{self.root}/{name}", schema, partition_by
        )

    def batched(self, name: str, schema: StructType) -> BatchedTable:
        """Return the table at ``name`` that a stream writes in micro-batches."""
        return BatchedTable(self.spark, f"{self.root}/{name}", schema)

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table at ``name`` with ``df`` and read it back."""
        table = self.table(name, schemas.schema(df.schema), *partition_by)
        table.replace(df)
        return table.read()

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/checkpoints/{job_name}"

    @property
    def bronze(self) -> Table:
        """Decoded messages as ingested, whether by batch or streaming jobs."""
        return self.table("bronze/events", schemas.BRONZE, *schemas.EVENT_HOUR.names)

    @property
    def silver(self) -> Table:
        """Valid, deduplicated events with calendar fields, user attributes and neighbourhood."""
        table = self.table("silver/events", schemas.SILVER, "fecha", "barrio")
        return replace(table, rebuildable=True)

    def quarantine(self, route: str) -> Table:
        """Return the table of bronze rows routed to ``rejected_schema`` or ``rejected_geo``."""
        return self.table(f"silver/{route}", schemas.BRONZE)

    @property
    def hourly_activity(self) -> Table:
        """Hourly counts of located events by date, which roll up into the all-time gold tables."""
        return self.table("gold/hourly_activity", schemas.HOURLY_ACTIVITY, "fecha")

    def gold(self, name: str) -> Table:
        """Return the gold table ``name``, which must be a key of ``GOLD_TABLES``."""
        return self.table(f"gold/{name}", *GOLD_TABLES[name])
