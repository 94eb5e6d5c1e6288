"""Cluster users by when they are active, as an alternative to the fixed segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from geostrata.functions.temporal import is_night, is_weekend
from geostrata.plans.metrics import filter_with_event_time
from geostrata.session import materialize_with_metrics


def habit_shares() -> dict[str, Column]:
    """Return aggregates for the share of timestamped events in each period of the day and week."""
    hour = F.hour("event_ts")
    periods = {
        "night_share": is_night("event_ts"),
        "morning_share": hour.between(6, 11),
        "afternoon_share": hour.between(12, 17),
        "evening_share": hour.between(18, 21),
        "weekend_share": is_weekend("event_ts"),
    }
    return {name: avg(in_period.cast("int")) for name, in_period in periods.items()}


def cluster_users_by_habit(
    events: DataFrame, num_clusters: int = 5, min_events: int = 10, seed: int = 7
) -> DataFrame:
    """Return each user's activity shares and k-means ``cluster_no``.

    Users with fewer than ``min_events`` timestamped events are excluded as too noisy.
    """
    shares = habit_shares()
    users, metrics = materialize_with_metrics(
        filter_with_event_time(events)
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            *(share.alias(name) for name, share in shares.items())
        )
        .where(col("events") >= min_events),
        users=count("*"),
    )
    users = users.withColumn("features", array_to_vector(array(*shares)))
    if metrics["users"]:
        users = (
            KMeans(k=num_clusters, seed=seed, maxIter=30, tol=1e-3)
            .fit(users)
            .transform(users)
        )
    else:
        users = users.withColumn("prediction", lit(0))
    return users.select("user_id", *shares, (col("prediction") + 1).alias("cluster_no"))
