"""Predict a user's next neighbourhood, so that an offer can be sent before they arrive.

The model is a per-user Markov chain. For unseen states it falls back to the user's favourite
neighbourhoods, and for new users to the most common destination from the current neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array

from geostrata.models.evaluation import EvaluationResult, evaluate
from geostrata.operators.joins import Lookup
from geostrata.operators.sequences import moves
from geostrata.plans.metrics import filter_located
from geostrata.session import materialize

_MOST_FREQUENT_BARRIO_SQL = "min(struct(-count, next_barrio)).next_barrio"


def predict_next_barrio(
    events: DataFrame, barrios: DataFrame, train_before: str
) -> EvaluationResult:
    """Train on moves completed before ``train_before`` and predict those starting on or after it."""
    all_moves = materialize(
        moves(filter_located(events), "barrio").selectExpr(
            "previous.event_id",
            "user_id",
            "previous.barrio",
            "barrio AS next_barrio",
            "previous.event_ts AS left_at",
            "event_ts AS arrived_at",
        )
    )
    cutoff = lit(train_before).cast("timestamp_ntz")
    train_moves = all_moves.where(col("arrived_at") < cutoff)
    test_moves = all_moves.where(col("left_at") >= cutoff).drop("left_at", "arrived_at")

    by_origin = train_moves.groupBy("barrio", "next_barrio").count().groupBy("barrio")
    fallback_barrios = (
        barrios.select("nombre").dropna().distinct().orderBy("nombre").limit(2)
    )
    routes = materialize(_count_routes(train_moves))
    habits = routes.groupBy("user_id", "barrio").agg(
        expr(f"{_MOST_FREQUENT_BARRIO_SQL} AS habit")
    )
    candidates = test_moves.withColumn(
        "last_resort", fallback_barrios.agg(sort_array(collect_list("nombre"))).scalar()
    )
    for lookup in (
        Lookup.build(habits, "user_id", "barrio"),
        Lookup.build(_top_route_endpoints(routes), "user_id"),
        Lookup.build(
            by_origin.agg(expr(f"{_MOST_FREQUENT_BARRIO_SQL} AS crowd_choice")),
            "barrio",
        ),
    ):
        candidates = lookup.join(candidates)
    predicted = expr("""
        coalesce(
            habit,
            get(array_remove(favourites, barrio), 0),
            crowd_choice,
            get(array_remove(last_resort, barrio), 0)) AS predicted_barrio
    """)
    return evaluate(
        candidates.select(*test_moves.columns, predicted, "crowd_choice"),
        "next neighbourhood accuracy",
        model=expr("predicted_barrio <=> next_barrio"),
        baseline=expr("crowd_choice <=> next_barrio"),
    )


def _count_routes(train_moves: DataFrame) -> DataFrame:
    """Count moves per user and neighbourhood pair, counting each move in both directions."""
    symmetric_sql = (
        "stack(2, barrio, next_barrio, next_barrio, barrio) AS (barrio, next_barrio)"
    )
    return (
        train_moves.selectExpr("user_id", symmetric_sql)
        .groupBy("user_id", "barrio", "next_barrio")
        .count()
    )


def _top_route_endpoints(routes: DataFrame) -> DataFrame:
    """Return the top two endpoints of each user's most frequent routes.

    Two are needed because the user may already be in one of them.
    """
    ranked_sql = "sort_array(collect_list(struct(-count, next_barrio))).next_barrio"
    return (
        routes.groupBy("user_id", "next_barrio")
        .agg(F.max("count").alias("count"))
        .groupBy("user_id")
        .agg(expr(f"slice({ranked_sql}, 1, 2) AS favourites"))
    )
