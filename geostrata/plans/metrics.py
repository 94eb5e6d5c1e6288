"""Activity aggregations for the gold layer. Events without a neighbourhood are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_distinct, desc, grouping

from geostrata import schemas
from geostrata.operators.ranking import top_rows


def filter_located(events: DataFrame) -> DataFrame:
    """Return the events that have a neighbourhood."""
    return events.where("barrio IS NOT NULL")


def filter_with_event_time(events: DataFrame) -> DataFrame:
    """Return the events with a non-null ``event_ts``."""
    return events.where("event_ts IS NOT NULL")


def event_total(activity: DataFrame) -> Column:
    """Return the ``total_eventos`` aggregate for individual events or pre-aggregated counts."""
    total = (
        F.sum("total_eventos") if "total_eventos" in activity.columns else F.count("*")
    )
    return total.alias("total_eventos")


def event_and_user_counts() -> list[Column]:
    """Return aggregates for ``total_eventos`` and the exact distinct count ``usuarios_unicos``.

    Spark shuffles by group and user for the distinct count, so a large group does not cause skew.
    """
    distinct_users = count_distinct("user_id")
    return [
        F.count("*").alias("total_eventos"),
        distinct_users.alias("usuarios_unicos"),
    ]


def build_daily_summary(events: DataFrame) -> DataFrame:
    """Compute all the aggregates that gold needs in a single scan of silver.

    Rows with ``counts_users`` correspond to :func:`aggregate_by_barrio`, the rest to the hourly
    activity table. Both grouping sets also include events without a neighbourhood.
    """
    user_keys = ["fecha", "barrio", "comuna", "user_id"]
    hourly_keys = [
        name for name in schemas.HOURLY_ACTIVITY.names if name != "total_eventos"
    ]
    return (
        events.groupingSets([user_keys, hourly_keys], *hourly_keys, "comuna", "user_id")
        .agg(
            F.count("*").alias("events"),
            (grouping("user_id") == 0).alias("counts_users"),
        )
        .groupBy("counts_users", *hourly_keys, "comuna")
        .agg(
            F.sum("events").alias("total_eventos"),
            F.count("user_id").alias("usuarios_unicos"),
        )
    )


def aggregate_by_barrio(events: DataFrame) -> DataFrame:
    """Count events and distinct users per date, neighbourhood and comuna."""
    return (
        filter_located(events)
        .groupBy("fecha", "barrio", "comuna")
        .agg(*event_and_user_counts())
    )


def aggregate_by_segment_hour(activity: DataFrame) -> DataFrame:
    """Count events per customer segment, hour of day and neighbourhood, over all dates."""
    groups = filter_located(activity).groupBy("segmento", "hora_del_dia", "barrio")
    return groups.agg(event_total(activity))


def aggregate_by_age_weekday(activity: DataFrame) -> DataFrame:
    """Count events per age band, weekday and neighbourhood, over all dates."""
    groups = filter_located(activity).groupBy("rango_etario", "dia_semana", "barrio")
    return groups.agg(event_total(activity))


def get_busiest_days(metrics_by_barrio: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of :func:`aggregate_by_barrio` by number of events."""
    tie_breakers = [asc_nulls_last(name) for name in ("fecha", "barrio", "comuna")]
    return top_rows(metrics_by_barrio, [desc("total_eventos"), *tie_breakers], count)
