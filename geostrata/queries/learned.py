"""Queries that train a model on the events and return its clusters, scores or predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geostrata.models import (
    centres,
    demand,
    habits,
    next_barrio,
    recommendations,
    segments,
    spoofing,
)
from geostrata.queries.inputs import Inputs
from geostrata.session import new_work_dir


def activity_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve activity centres with the number of events nearest to each."""
    return centres.find_activity_centres(Inputs(spark, data_dir).events())


def user_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five groups by their daily and weekly activity patterns."""
    return habits.cluster_users_by_habit(Inputs(spark, data_dir).events())


def segment_prediction(
    spark: SparkSession, data_dir: str, train_before: str = "2025-01-01"
) -> DataFrame:
    """Predict each active user's segment, training on users who signed up before a cutoff."""
    inputs = Inputs(spark, data_dir)
    model_path = new_work_dir(spark, "segment-model")
    users = inputs.table("app_users")
    return segments.predict_segments(
        inputs.events(), users, model_path, train_before
    ).predictions


def next_barrio_prediction(
    spark: SparkSession, data_dir: str, train_before: str = "2025-12-29"
) -> DataFrame:
    """Return the predicted and actual destination of each move on or after the training cutoff."""
    inputs = Inputs(spark, data_dir)
    barrios = inputs.table("barrios")
    result = next_barrio.predict_next_barrio(
        inputs.events_on_map(), barrios, train_before
    )
    return result.predictions.drop("crowd_choice")


def barrio_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2025-12-29"
) -> DataFrame:
    """Return a one-week demand forecast per neighbourhood, with actual and prior-week values."""
    events = Inputs(spark, data_dir).events_on_map()
    return demand.forecast_week(events, date.fromisoformat(first_day)).predictions


def barrio_recommendations(
    spark: SparkSession, data_dir: str, train_before: str = "2025-12-22"
) -> DataFrame:
    """Recommend the top three unvisited neighbourhoods for each user, ranked best first."""
    events = Inputs(spark, data_dir).events_on_map()
    return recommendations.recommend_barrios(events, train_before).predictions


def spoofed_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's anomaly score with its underlying movement and sending signals."""
    return spoofing.score_accounts(Inputs(spark, data_dir).events())
