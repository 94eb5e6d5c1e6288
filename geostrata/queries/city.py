"""City-wide activity queries: dashboards, trends, venues and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostrata.functions.temporal import calendar_date
from geostrata.plans import activity, audiences, estimates, geofences, metrics
from geostrata.queries.inputs import Inputs
from geostrata.sources.lake import Lake


def top_barrio_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest (neighbourhood, date) pairs."""
    return metrics.get_busiest_days(
        metrics.aggregate_by_barrio(Inputs(spark, data_dir).events_on_map())
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return event and distinct user counts by city, comuna, neighbourhood and day."""
    rollup = activity.dashboard_rollup(Inputs(spark, data_dir).events_on_map())
    return Lake.scratch(spark).publish("gold/dashboard", rollup)


def metrics_local_time(
    spark: SparkSession, data_dir: str, zone: str = activity.CITY_TIME_ZONE
) -> DataFrame:
    """Return hourly activity per neighbourhood in the local time zone."""
    return activity.activity_by_local_hour(
        Inputs(spark, data_dir).events_on_map(), zone
    )


def segment_daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's hourly activity profile for weekdays and weekends."""
    return activity.hourly_activity_profile(Inputs(spark, data_dir).events("segmento"))


def barrio_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and events per square kilometre of each neighbourhood polygon."""
    inputs = Inputs(spark, data_dir)
    return activity.event_density(inputs.events_on_map(), inputs.table("barrios"))


def barrio_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day and first-time visitors per neighbourhood."""
    return audiences.rolling_active_users(Inputs(spark, data_dir).events_on_map())


def barrio_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily activity z-scores per neighbourhood against the preceding two weeks."""
    inputs = Inputs(spark, data_dir)
    arrival_date = calendar_date("kafka_timestamp")
    start_date, end_date = (
        inputs.bronze().agg(F.min(arrival_date), F.max(arrival_date)).first()
    )
    return activity.daily_z_scores(inputs.events_on_map(), start_date, end_date)


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct users and night events per grid cell at three zoom levels."""
    return activity.heatmap(Inputs(spark, data_dir).events())


def geofence_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's first matching geofence and the number of geofences that contain it."""
    inputs = Inputs(spark, data_dir)
    return geofences.locate(inputs.events(), inputs.table("geofences"))


def geofence_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, visitors, Premium visitors and returning visitors per venue."""
    inputs = Inputs(spark, data_dir)
    return geofences.compute_footfall(
        inputs.events("segmento"), inputs.table("geofences")
    )


def venue_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home neighbourhoods of each venue's visitors, for ad targeting."""
    inputs = Inputs(spark, data_dir)
    return geofences.compute_catchment(
        inputs.events_on_map(), inputs.table("geofences")
    )


def geofence_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of venue geofences that overlap or touch."""
    return geofences.find_overlapping_fences(Inputs(spark, data_dir).table("geofences"))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily neighbourhood sketches and estimate daily, weekly and total distinct users."""
    sketches = estimates.daily_user_sketches(Inputs(spark, data_dir).events_on_map())
    return estimates.estimate_unique_users(
        Lake.scratch(spark).publish("gold/user_sketches", sketches)
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of event arrival lag."""
    return estimates.arrival_lag_percentiles(Inputs(spark, data_dir).events())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among user ids and event ids in bronze."""
    return estimates.find_heavy_hitters(Inputs(spark, data_dir).bronze())
