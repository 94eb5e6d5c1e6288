"""Queries for campaign recommendations and audience analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostrata.functions.temporal import calendar_date
from geostrata.plans import (
    activity,
    audiences,
    campaigns,
    estimates,
    geofences,
    gold,
    uplift,
)
from geostrata.queries.inputs import Inputs
from geostrata.sources.lake import Lake

_TARGETING_COLUMNS = ("segmento", "rango_etario")


def campaign_recommendations(
    spark: SparkSession, data_dir: str, min_events: int = 1
) -> DataFrame:
    """Write and return the recommended campaigns per neighbourhood and time slot."""
    events = Inputs(spark, data_dir).events_on_map(*_TARGETING_COLUMNS)
    lake = Lake.scratch(spark)
    gold.publish_recommendations(lake, events, min_events=min_events)
    return lake.gold("campaign_recommendations").read()


def campaign_next_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation's next slot date after the day of the latest Kafka timestamp."""
    inputs = Inputs(spark, data_dir)
    run_date = inputs.bronze().agg(calendar_date(F.max("kafka_timestamp"))).scalar()
    recommendations = campaigns.build_recommendations(
        inputs.events_on_map(*_TARGETING_COLUMNS)
    )
    return campaigns.next_slot_dates(recommendations, run_date)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the recommendations each rule retains at several event count thresholds."""
    return campaigns.threshold_sweep(
        Inputs(spark, data_dir).events_on_map(*_TARGETING_COLUMNS)
    )


def campaign_backtest(
    spark: SparkSession, data_dir: str, first_day: str = "2025-12-29"
) -> DataFrame:
    """Count the recommendations made before a holdout week whose audience appeared during it."""
    events = Inputs(spark, data_dir).events_on_map(*_TARGETING_COLUMNS)
    return campaigns.backtest(events, date.fromisoformat(first_day))


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare venue visits of recipients and similar users in the week after each campaign."""
    inputs = Inputs(spark, data_dir)
    visits = geofences.count_daily_visits(inputs.events(), inputs.table("geofences"))
    deliveries = inputs.table("campaign_deliveries")
    return uplift.compute_campaign_uplift(visits, inputs.table("app_users"), deliveries)


def rule_table_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in the campaign rules table and return the recommendations."""
    inputs = Inputs(spark, data_dir)
    events = inputs.events_on_map(*_TARGETING_COLUMNS)
    return campaigns.evaluate_rule_table(events, inputs.table("campaign_rules"))


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the send list, partitioned by each rule's target segment."""
    recipients = campaigns.build_send_list(
        Inputs(spark, data_dir).events_on_map(*_TARGETING_COLUMNS)
    )
    return Lake.scratch(spark).publish(
        "gold/send_list", recipients, "segmento_objetivo"
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the users reached per neighbourhood, for each rule and for the rules combined."""
    return estimates.estimate_campaign_reach(
        Inputs(spark, data_dir).events_on_map(*_TARGETING_COLUMNS)
    )


def segment_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three peak hours for each segment and neighbourhood."""
    return activity.peak_hours(Inputs(spark, data_dir).events_on_map("segmento"))


def segment_barrio_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how over- or under-represented each segment is among a neighbourhood's visitors."""
    return audiences.segment_lift(Inputs(spark, data_dir).events_on_map("segmento"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort and segment who remain active in later weeks."""
    return audiences.weekly_retention(Inputs(spark, data_dir).events("segmento"))


def barrio_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor overlap per neighbourhood pair, to avoid paying twice for one audience."""
    return audiences.audience_overlap(Inputs(spark, data_dir).events_on_map())


def frequent_barrio_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of neighbourhoods visited by the same users, for bundled campaigns."""
    return audiences.frequent_itemsets(Inputs(spark, data_dir).events_on_map())
