"""The user register: audiences, age bands, CSV exports, upserts and segment history."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from geostrata import schemas
from geostrata.operators.joins import Lookup
from geostrata.operators.ranking import max_row_per_key
from geostrata.session import materialize, materialize_with_metrics
from geostrata.sources.lake import Lake
from geostrata.sources.partitions import hash_bucket
from geostrata.sources.table import Table
from geostrata.sources.user_csv import parse_exports, read_register_lines

log = logging.getLogger(__name__)

# Inclusive upper age bounds of the two younger bands; anyone older is "Senior".
MAX_AGE_JOVEN = 30
MAX_AGE_ADULTO = 55

# Maps each ongoing campaign's audience to the (attribute, value) pair that qualifies a user.
CAMPAIGN_AUDIENCES = {
    "Premium": ("segmento", "Premium"),
    "Joven": ("rango_etario", "Joven"),
}

_ATTRIBUTE_COLUMNS = schemas.USER_ATTRIBUTES.names
_VERSION_COLUMNS = schemas.EXPORT_VERSION.names


def age_band(age: Column) -> Column:
    """Return the age band for ``age``, or null if the age is null."""
    return (
        when(age <= MAX_AGE_JOVEN, "Joven")
        .when(age <= MAX_AGE_ADULTO, "Adulto")
        .when(age.isNotNull(), "Senior")
    )


def audit_age_bands(users: DataFrame) -> DataFrame:
    """Compare each user's stored age band with the band derived from their age."""
    bands = users.select(
        "user_id",
        "edad",
        col("rango_etario").alias("stored_band"),
        age_band(col("edad")).alias("derived_band"),
    )
    return bands.withColumn("differs", expr("NOT stored_band <=> derived_band"))


def build_audience_lists(
    users: DataFrame, audiences: Mapping[str, tuple[str, str]] = CAMPAIGN_AUDIENCES
) -> DataFrame:
    """Return one row per audience and member, with the audience size.

    Sizes are aggregated separately because a window would shuffle a whole audience to one task.
    """
    conditions = {
        name: col(attribute) == value for name, (attribute, value) in audiences.items()
    }
    sizes = users.agg(
        *(count_if(condition) for condition in conditions.values())
    ).first()
    memberships = (
        struct(
            when(condition, name).alias("audience"), expr(f"{size}L AS audience_size")
        )
        for (name, condition), size in zip(conditions.items(), sizes)
    )
    return (
        users.select("user_id", inline(array(*memberships)))
        .where("audience IS NOT NULL")
        .select("audience", "user_id", "audience_size")
    )


def compute_register_coverage(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of targetable users (those with events) per province and segment."""
    event_counts = events.groupBy("user_id").count()
    return (
        users.join(event_counts, "user_id", "left")
        .groupBy("provincia", "segmento")
        .agg(
            count("*").alias("registered_users"),
            count("count").alias("active_users"),
            coalesce(F.sum("count"), lit(0)).alias("total_eventos"),
        )
        .withColumn("active_share", col("active_users") / col("registered_users"))
    )


def load_register(path: str, lake: Lake) -> DataFrame:
    """Load users from the register's CSV files, quarantining malformed lines as raw text.

    Logs the loaded and rejected line counts. Deduplicates on ``user_id``, keeping the last line,
    so that joining the register never duplicates events.
    """
    lines, counts = materialize_with_metrics(
        read_register_lines(lake.spark, path),
        loaded=count_if("accepted"),
        rejected=expr("count_if(NOT accepted)"),
    )
    quarantine = rejected_register_lines_table(lake)
    if counts["rejected"]:
        quarantine.append_missing(
            lines.where("NOT accepted").select("at.file_path", "csv_line")
        )
    level = logging.WARNING if counts["rejected"] else logging.INFO
    message = (
        "loaded %(loaded)d register lines and quarantined %(rejected)d in %(path)s"
    )
    log.log(level, message, counts | {"path": quarantine.path})
    return max_row_per_key(
        lines.where("accepted"), ["user_id"], ["at", *_ATTRIBUTE_COLUMNS]
    ).drop("at")


def rejected_register_lines_table(lake: Lake) -> Table:
    """Return the quarantine table for malformed register lines and their source file paths."""
    schema = schemas.schema(file_path=schemas.TEXT, csv_line=schemas.TEXT)
    return lake.table("users/rejected_register_lines", schema)


def load_exports(export_lines: DataFrame, lake: Lake) -> DataFrame:
    """Write valid CSV export lines as typed user records and quarantine the rest as raw text.

    Returns the union of both tables with an ``accepted`` flag.
    """
    lines = materialize(parse_exports(export_lines))
    table = lake.table(
        "users/exported", schemas.schema(schemas.EXPORT_VERSION, schemas.USER)
    )
    log.info("loaded %d users", table.replace(lines.where("accepted"))["rows"])
    rejected = _quarantine_lines(lines, lake).read().withColumn("accepted", lit(False))
    accepted = table.read().withColumn("accepted", lit(True))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _quarantine_lines(lines: DataFrame, lake: Lake) -> Table:
    """Append rejected lines that are not already in the quarantine table."""
    table = lake.table("users/rejected_lines", schemas.EXPORT_LINE)
    rejected = lines.where("NOT accepted")
    table.append(
        rejected.join(table.read_for_update(), ["export_id", "line_no"], "left_anti")
    )
    return table


def get_latest_users(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user. Unversioned register rows rank as the oldest."""
    return max_row_per_key(
        versions, ["user_id"], [*_VERSION_COLUMNS, *_ATTRIBUTE_COLUMNS]
    )


@dataclass(frozen=True)
class UserRegister:
    """The user register table, kept up to date by upserting exports.

    Each row records its source export line, so upserts are idempotent and can be applied in any
    order. ``buckets`` must not change for the lifetime of the table.
    """

    lake: Lake
    buckets: int = 16

    @property
    def table(self) -> Table:
        schema = schemas.schema(
            schemas.USER, schemas.EXPORT_VERSION, bucket=schemas.INT
        )
        return self.lake.table("users/register", schema, "bucket")

    def read(self) -> DataFrame:
        """Read the current user records."""
        return self.table.read().select(*schemas.USER.names)

    def create(self, users: DataFrame) -> None:
        """Initialize the table with ``users`` as unversioned rows that any export overrides."""
        null_version = {
            f.name: lit(None).cast(f.dataType) for f in schemas.EXPORT_VERSION
        }
        self.table.replace(self._bucketed(users.withColumns(null_version)))

    def upsert(self, export_lines: DataFrame) -> None:
        """Upsert the latest valid export line for each user and quarantine invalid lines."""
        lines = materialize(parse_exports(export_lines))
        _quarantine_lines(lines, self.lake)
        updates = self._bucketed(lines.where("accepted"))
        self.table.upsert(
            updates, lambda versions: self._bucketed(get_latest_users(versions))
        )

    def _bucketed(self, users: DataFrame) -> DataFrame:
        return users.withColumn("bucket", hash_bucket("user_id", self.buckets))


def compare_users(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each user's ``outcome``: inserted, updated or unchanged."""
    attributes = struct(*_ATTRIBUTE_COLUMNS)
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("user_id", attributes.alias("before")), "user_id", "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"))


def extract_segment_observations(export_lines: DataFrame) -> DataFrame:
    """Extract the user id, export version and segment from each valid export line."""
    return (
        parse_exports(export_lines)
        .where("accepted")
        .select("user_id", *_VERSION_COLUMNS, "segmento")
    )


def build_segment_history(users: DataFrame, observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user segments, each row valid until the next segment change.

    The register row is the first version and has a null ``valid_from``. Observations are first
    deduplicated by user and export time, so the number of exports bounds each window partition.
    """
    timeline = max_row_per_key(
        observations, ["user_id", "exported_at"], ["export_id", "line_no", "segmento"]
    ).unionByName(users.select("user_id", "segmento"), allowMissingColumns=True)
    user_window = Window.partitionBy("user_id").orderBy(asc_nulls_first("exported_at"))
    segment = struct("segmento")
    return (
        timeline.withColumn(
            "continues", lag(segment).over(user_window).eqNullSafe(segment)
        )
        .where("NOT continues")
        .select(
            "user_id",
            row_number().over(user_window).alias("version_no"),
            "segmento",
            col("exported_at").alias("valid_from"),
            lead("exported_at").over(user_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def update_segment_history(
    users: DataFrame, export_lines: DataFrame, lake: Lake
) -> DataFrame:
    """Append new observations to the log, then rebuild, publish and return the segment history.

    Retaining the full log ensures that late or duplicate exports produce the same history.
    """
    observations = extract_segment_observations(export_lines)
    log_table = lake.table(
        "users/segment_observations", schemas.schema(observations.schema)
    )
    log_table.append(
        observations.join(
            log_table.read_for_update(), ["export_id", "line_no"], "left_anti"
        )
    )
    return lake.publish(
        "users/segment_history", build_segment_history(users, log_table.read())
    )


def with_segment_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Set ``segmento`` to the user's segment as of ``event_ts`` using a point-in-time join."""
    validity_columns = ("valid_from", "valid_to")
    periods = Lookup.build(
        history.select("user_id", "segmento", *validity_columns), "user_id"
    )
    has_started = expr("valid_from IS NULL OR valid_from <= event_ts")
    not_expired = expr("valid_to IS NULL OR event_ts < valid_to")
    return periods.join(events.drop("segmento"), where=has_started & not_expired).drop(
        *validity_columns
    )
