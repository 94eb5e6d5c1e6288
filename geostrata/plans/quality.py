"""Data quality reports on where and why rows are dropped between bronze and gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from geostrata import schemas
from geostrata.functions.plane import CITY_BBOX, BoundingBox
from geostrata.functions.temporal import (
    calendar_date,
    extract_iso_zone,
    parse_iso_timestamp,
)
from geostrata.operators.dedup import precedence_key, deduplicate_events
from geostrata.operators.locate import AreaIndex
from geostrata.operators.nearest import find_nearest_border
from geostrata.operators.validation import (
    ACCEPTED,
    CITY_VALIDATOR,
    REJECTED_GEO,
    REJECTED_SCHEMA,
    REJECT_ROUTES,
    EventValidator,
)
from geostrata.plans.metrics import event_and_user_counts
from geostrata.plans.silver import Enrichment


def compute_stage_funnel(
    bronze: DataFrame, enrich: Enrichment, validator: EventValidator = CITY_VALIDATOR
) -> DataFrame:
    """Compute the row count ``n`` at each ``stage`` between bronze and silver in a single scan."""
    route, copies = col("route"), col("copies")
    is_accepted = route == ACCEPTED
    groups = (
        bronze.withColumn("route", validator.route())
        .groupBy(route, when(is_accepted, col("event_id")).alias("event_id"))
        .agg(
            count("*").alias("copies"),
            F.min(precedence_key(validator.required)).alias("kept"),
        )
        .select(
            route, "event_id", copies, "kept.user_id", "kept.latitude", "kept.longitude"
        )
    )
    stages = {
        "read": copies,
        "valid": when(route != REJECTED_SCHEMA, copies),
        "invalid": when(route == REJECTED_SCHEMA, copies),
        "geo_valid": when(is_accepted, copies),
        "geo_invalid": when(route == REJECTED_GEO, copies),
        "deduped": when(is_accepted, 1),
        "duplicates": when(is_accepted, copies - 1),
        "no_user": when(is_accepted & isnull("nombre"), 1),
        "no_barrio": when(is_accepted & isnull("barrio"), 1),
    }
    totals = (
        coalesce(F.sum(row_count), lit(0)).alias(stage)
        for stage, row_count in stages.items()
    )
    enriched = enrich.areas.locate(enrich.users.select("nombre").join(groups))
    return enriched.agg(*totals).unpivot([], list(stages), "stage", "n")


def count_rejects_by_sender(
    bronze: DataFrame, validator: EventValidator = CITY_VALIDATOR
) -> DataFrame:
    """Compute reject counts and rate per arrival date, device type and app version."""
    route = col("route")
    return (
        bronze.withColumn("route", validator.route())
        .groupBy(
            calendar_date("kafka_timestamp").alias("arrival_date"),
            "device_type",
            "app_version",
        )
        .agg(
            count("*").alias("n_rows"),
            *(count_if(route == name).alias(name) for name in REJECT_ROUTES),
            count_if((route == ACCEPTED) & isnull("event_ts")).alias("unreadable_time"),
        )
        .withColumn(
            "reject_rate", (col(REJECTED_SCHEMA) + col(REJECTED_GEO)) / col("n_rows")
        )
    )


def audit_event_timestamps(bronze: DataFrame) -> DataFrame:
    """Count rows and timestamp anomalies per app version and time zone.

    ``zone`` is the time zone as sent, ``none`` if the timestamp has no zone, ``unreadable`` if it
    cannot be parsed, or ``missing`` if it is null. ``mislanded`` counts rows whose ``event_ts``
    differs from the reparsed raw timestamp, and ``ahead`` counts rows timestamped after arrival.
    """
    parsed_ts = col("sent")
    zone = (
        when(isnull("timestamp"), "missing")
        .when(parsed_ts.isNull(), "unreadable")
        .when(extract_iso_zone("timestamp") == "", "none")
        .otherwise(extract_iso_zone("timestamp"))
    )
    return (
        bronze.withColumn("sent", parse_iso_timestamp("timestamp"))
        .groupBy("app_version", zone.alias("zone"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~parsed_ts.eqNullSafe(col("event_ts"))).alias("mislanded"),
            count_if(parsed_ts > col("kafka_timestamp")).alias("ahead"),
        )
    )


def audit_duplicate_events(
    bronze: DataFrame, validator: EventValidator = CITY_VALIDATOR
) -> DataFrame:
    """Count copies, distinct arrival times and distinct payloads per duplicated ``event_id``.

    A single arrival indicates re-reads, multiple arrivals indicate resends, and multiple versions
    indicate a conflict. To limit skew, the grouping sets distribute a hot key across its arrival
    times and payloads before aggregating by id.
    """
    arrival_ts = col("kafka_timestamp")
    partial_counts = (
        validator.accepted(bronze)
        .groupingSets(
            [["event_id", "kafka_timestamp"], schemas.MESSAGE.names],
            "kafka_timestamp",
            *schemas.MESSAGE.names,
        )
        .agg(count("*").alias("rows"), (grouping(arrival_ts) == 0).alias("is_arrival"))
    )
    is_arrival = col("is_arrival")
    return (
        partial_counts.groupBy("event_id")
        .agg(
            F.sum(when(is_arrival, col("rows"))).alias("copies"),
            count_if(is_arrival).alias("arrivals"),
            count_if(~is_arrival).alias("versions"),
            F.min(arrival_ts).alias("first_arrival"),
            F.max(arrival_ts).alias("last_arrival"),
        )
        .where("copies > 1")
    )


def find_unmatched_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize the activity of user ids that appear in ``events`` but not in ``users``."""
    user_activity = events.groupBy("user_id").agg(
        count("*").alias("total_eventos"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )
    return user_activity.join(users, "user_id", "left_anti")


def find_map_conflicts(events: DataFrame, areas: AreaIndex) -> DataFrame:
    """Count events and users that fall in a feature but go to an earlier, overlapping one."""
    shadowed_areas = "explode(filter(areas, (area, place) -> place > 0)) AS hidden"
    return (
        areas.claims(events)
        .selectExpr("user_id", "get(areas, 0) AS first", shadowed_areas)
        .groupBy(
            "first.feature_no",
            "first.barrio",
            col("hidden.feature_no").alias("hidden_feature_no"),
            col("hidden.barrio").alias("hidden_barrio"),
        )
        .agg(*event_and_user_counts())
    )


def find_nearest_barrio_for_unlocated(
    events: DataFrame, barrios: DataFrame, bbox: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Find the nearest named neighbourhood for events excluded from gold by a null ``barrio``."""
    unlocated = events.where("barrio IS NULL").select(
        "event_id", "latitude", "longitude"
    )
    nearest = find_nearest_border(unlocated, barrios.where("nombre IS NOT NULL"), bbox)
    return nearest.withColumnRenamed("nombre", "nearest_barrio")


def recover_positions(
    bronze: DataFrame, areas: AreaIndex, validator: EventValidator = CITY_VALIDATOR
) -> DataFrame:
    """Repair events missing from silver only because of swapped coordinates or dropped signs."""
    lat, lon = col("latitude"), col("longitude")
    repairs = {"swapped": (lon, lat), "sign": (-F.abs(lat), -F.abs(lon))}
    repaired_position = coalesce(
        *(
            when(
                validator.box.contains(y, x),
                struct(
                    lit(name).alias("repair"), y.alias("latitude"), x.alias("longitude")
                ),
            )
            for name, (y, x) in repairs.items()
        )
    )
    candidates = bronze.where(
        validator.is_complete() & ~validator.is_inside() & repaired_position.isNotNull()
    )
    accepted_ids = validator.accepted(bronze).select("event_id").distinct()
    recovered = (
        deduplicate_events(candidates)
        .join(accepted_ids, "event_id", "left_anti")
        .select("event_id", "user_id", "event_ts", inline(array(repaired_position)))
    )
    return areas.locate(recovered).drop("feature_no", "comuna")
