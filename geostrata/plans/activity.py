"""City activity by location and time: dashboards, heatmaps, densities and daily anomalies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    lit,
    sequence,
    stddev_samp,
    try_divide,
)

from geostrata.functions.geometry import area_km2, extract_polygons, parse_geometry
from geostrata.functions.plane import cell_columns
from geostrata.functions.temporal import (
    calendar_columns,
    is_night,
    is_weekend,
    to_local,
)
from geostrata.operators.ranking import top_rows_per_key
from geostrata.plans.metrics import (
    aggregate_by_segment_hour,
    event_and_user_counts,
    filter_located,
    filter_with_event_time,
)
from geostrata.session import materialize

CITY_TIME_ZONE = "-03:00"
ZOOM_LEVELS = (100, 1000, 10000)


def dashboard_rollup(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users at each ``grain``: day, barrio, comuna and city."""
    levels = ("comuna", "barrio", "fecha")
    grain = get(lit(["day", "barrio", "comuna", "city"]), bit_count(grouping_id()))
    counts_per_user = filter_located(events).groupBy(*levels, "user_id").count()
    totals = counts_per_user.rollup(*levels).agg(
        grain.alias("grain"),
        F.sum("count").alias("total_eventos"),
        count_distinct("user_id").alias("usuarios_unicos"),
    )
    return totals.select("grain", *levels, "total_eventos", "usuarios_unicos")


def activity_by_local_hour(
    events: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Count events and distinct users per neighbourhood and local hour in ``time_zone``."""
    return (
        filter_located(filter_with_event_time(events))
        .withColumn("local_ts", to_local("event_ts", time_zone))
        .withColumns(calendar_columns("local_ts"))
        .groupBy("fecha", "hora_del_dia", "barrio", "dia_semana")
        .agg(*event_and_user_counts())
    )


def event_density(events: DataFrame, barrios: DataFrame) -> DataFrame:
    """Compute the area, event count and events per square kilometre for each ``feature_no``."""
    areas = (
        barrios.withColumn("geometry", parse_geometry("geometry"))
        .withColumn("members", extract_polygons("geometry"))
        .withColumn("area_km2", area_km2("members"))
        .selectExpr("feature_no", "nombre AS barrio", "area_km2")
    )
    counts = events.groupBy("feature_no").agg(F.count("*").alias("total_eventos"))
    return (
        areas.join(counts, "feature_no", "left")
        .fillna({"total_eventos": 0})
        .withColumn("events_per_km2", try_divide("total_eventos", "area_km2"))
    )


def heatmap(events: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS) -> DataFrame:
    """Count events, distinct users and night events per cell; zoom levels are cells per degree."""
    return (
        events.withColumn("at_night", is_night("event_ts"))
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(cell_columns(col("cells_per_degree")))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(*event_and_user_counts(), count_if("at_night").alias("night_events"))
    )


def peak_hours(events: DataFrame, count: int = 3) -> DataFrame:
    """Return the busiest hours per neighbourhood and segment, with each hour's share of events."""
    group_keys = ("barrio", "segmento")
    share = col("total_eventos") / F.sum("total_eventos").over(
        Window.partitionBy(*group_keys)
    )
    hourly_counts = aggregate_by_segment_hour(
        filter_with_event_time(events)
    ).withColumn("hour_share", share)
    peaks = top_rows_per_key(
        hourly_counts, group_keys, [desc("total_eventos"), "hora_del_dia"], count
    )
    return peaks.select(
        *group_keys, "place", "hora_del_dia", "total_eventos", "hour_share"
    )


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Count each segment's events by hour, separately for weekdays and weekends.

    ``weight`` is normalized to 1 at each profile's peak, for pacing sends and sizing ingestion.
    """
    group_keys = ("segmento", "weekend")
    peak_count = F.max("total_eventos").over(Window.partitionBy(*group_keys))
    return (
        filter_with_event_time(events)
        .withColumn("weekend", is_weekend("event_ts"))
        .groupBy(*group_keys, "hora_del_dia")
        .agg(F.count("*").alias("total_eventos"))
        .withColumn("weight", col("total_eventos") / peak_count)
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Return ``total_eventos`` per neighbourhood and active date, materialized for reuse."""
    grouped = filter_located(filter_with_event_time(events)).groupBy("barrio", "fecha")
    return materialize(grouped.agg(F.count("*").alias("total_eventos")))


def fill_missing_dates(
    counts: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Zero-fill each neighbourhood's daily counts from ``start_date`` to ``end_date`` inclusive."""
    dates = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    date_spine = counts.select("barrio").distinct().withColumn("fecha", explode(dates))
    return date_spine.join(counts, ["barrio", "fecha"], "left").fillna(
        {"total_eventos": 0}
    )


def daily_z_scores(
    events: DataFrame,
    start_date: date | None,
    end_date: date | None,
    baseline_days: int = 14,
) -> DataFrame:
    """Compute the z-score of each neighbourhood's daily event count against a trailing baseline.

    Days without events count as 0, so outages are detected as well as spikes. Days are scored only
    once a full baseline is available from ``start_date``.
    """
    baseline_window = (
        Window.partitionBy("barrio").orderBy("fecha").rowsBetween(-baseline_days, -1)
    )
    return (
        fill_missing_dates(daily_counts(events), start_date, end_date)
        .withColumns(
            {
                "baseline_mean": avg("total_eventos").over(baseline_window),
                "baseline_sd": stddev_samp("total_eventos").over(baseline_window),
                "days_before": F.count("*").over(baseline_window),
            }
        )
        .where(col("days_before") == baseline_days)
        .drop("days_before")
        .withColumn(
            "z_score", expr("try_divide(total_eventos - baseline_mean, baseline_sd)")
        )
    )
