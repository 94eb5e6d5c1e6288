"""User mobility analytics: flows, visits, commutes, profiles and implausible jumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    hour,
    hypot,
    lit,
    stddev_pop,
    struct,
    when,
)

from geostrata.functions.plane import (
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    distance_m,
)
from geostrata.functions.temporal import (
    calendar_date,
    is_night,
    is_weekend,
    seconds_between,
)
from geostrata.operators.sequences import moves, stays, with_previous_event
from geostrata.plans.metrics import filter_located

MAX_MOVE_SECONDS = 2 * 3600
MAX_VISIT_GAP_SECONDS = 30 * 60
OFFICE_HOURS = (9, 17)


def steps(events: DataFrame, *columns: str) -> DataFrame:
    """Add the ``previous`` event, ``distance_m`` and time gap to each timestamped event."""
    position_columns = ("latitude", "longitude")
    previous_position = (col(f"previous.{name}") for name in position_columns)
    return with_previous_event(events, *position_columns, *columns).withColumn(
        "distance_m", distance_m(*previous_position, *map(col, position_columns))
    )


def is_jump(max_speed_ms: float = 55, min_distance_m: float = 1000) -> Column:
    """Check whether a step is too fast for city traffic and too long to be GPS jitter."""
    distance = col("distance_m")
    return (distance > min_distance_m) & (distance > max_speed_ms * col("gap_seconds"))


def find_impossible_jumps(
    events: DataFrame, max_speed_ms: float = 55, min_distance_m: float = 1000
) -> DataFrame:
    """Find events too far from the user's previous one, a sign of GPS error or a shared account."""
    return (
        steps(events)
        .where(is_jump(max_speed_ms, min_distance_m))
        .selectExpr(
            "event_id",
            "user_id",
            "previous.event_id AS previous_event_id",
            "distance_m",
            "gap_seconds",
            "try_divide(distance_m, gap_seconds) AS speed_ms",
        )
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Build a mobility profile for each user.

    It covers activity, night and weekend shares, path length, centroid and radius of gyration.
    """

    def stddev_metres(axis: str, metres_per_degree: float) -> Column:
        # Merging partial variances can leave a small floating-point error for a stationary user.
        has_moved = F.min(axis) < F.max(axis)
        return when(has_moved, stddev_pop(axis) * metres_per_degree).otherwise(0.0)

    return (
        steps(events)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            count_distinct(calendar_date("event_ts")).alias("active_days"),
            avg(is_night("event_ts").cast("int")).alias("night_share"),
            avg(is_weekend("event_ts").cast("int")).alias("weekend_share"),
            coalesce(F.sum("distance_m"), lit(0.0)).alias("path_m"),
            avg("latitude").alias("centre_lat"),
            avg("longitude").alias("centre_lon"),
            hypot(
                stddev_metres("latitude", METRES_PER_DEGREE_LAT),
                stddev_metres("longitude", METRES_PER_DEGREE_LON),
            ).alias("radius_m"),
        )
    )


def compute_barrio_flows(
    events: DataFrame, max_gap_seconds: float = MAX_MOVE_SECONDS
) -> DataFrame:
    """Compute moves, users and mean travel time between neighbourhoods, by departure hour."""
    return (
        moves(filter_located(events), "barrio", max_gap_seconds)
        .groupBy(
            col("previous.barrio").alias("origin_barrio"),
            col("barrio").alias("destination_barrio"),
            hour("previous.event_ts").alias("hora_del_dia"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("usuarios_unicos"),
            avg("gap_seconds").alias("mean_seconds"),
        )
    )


def barrio_visits(
    events: DataFrame, max_gap_seconds: float = MAX_VISIT_GAP_SECONDS
) -> DataFrame:
    """Return each user's numbered neighbourhood visits, with arrival, departure and dwell time."""
    return stays(filter_located(events), "barrio", max_gap_seconds).select(
        "user_id",
        col("stay_no").alias("visit_no"),
        "barrio",
        "arrived",
        "departed",
        seconds_between("arrived", "departed").alias("dwell_seconds"),
        "n_events",
    )


def build_commuting_matrix(events: DataFrame) -> DataFrame:
    """Count users per pair of home and work neighbourhoods."""
    pairs = infer_home_work_barrios(events).groupBy("home_barrio", "work_barrio")
    return pairs.agg(count("*").alias("n_users"))


def infer_home_work_barrios(events: DataFrame) -> DataFrame:
    """Infer each user's ``home_barrio`` from night events and ``work_barrio`` from office hours.

    Neighbourhoods are ranked by distinct dates, so one long stay does not outweigh regular visits.
    Ties are broken by event count descending, then by name ascending.
    """
    is_office_hours = ~is_weekend("event_ts") & hour("event_ts").between(*OFFICE_HOURS)
    role = when(is_night("event_ts"), "home").when(is_office_hours, "work")
    barrio_counts = (
        filter_located(events)
        .where(role.isNotNull())
        .groupBy("user_id", role.alias("role"), "barrio")
        .agg(count_distinct("fecha").alias("dates"), count("*").alias("events"))
    )
    sort_key = struct(-col("dates"), -col("events"), "barrio")
    top_barrios = (
        F.min(when(col("role") == name, sort_key))["barrio"].alias(f"{name}_barrio")
        for name in ("home", "work")
    )
    return barrio_counts.groupBy("user_id").agg(*top_barrios)
