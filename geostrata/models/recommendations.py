"""Recommend unvisited neighbourhoods using item-based collaborative filtering."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, when

from geostrata.models.evaluation import EvaluationResult, evaluate
from geostrata.operators.baskets import recommend_items, count_co_occurrences
from geostrata.plans.metrics import filter_located, filter_with_event_time
from geostrata.session import materialize_with_metrics

# Smoothing strength: at this many visitors, observed co-visits and the prior have equal weight.
_PRIOR_VISITORS = 20


def recommend_barrios(
    events: DataFrame, train_before: str, top_k: int = 3
) -> EvaluationResult:
    """Recommend the ``top_k`` unvisited neighbourhoods for each user seen before ``train_before``.

    Earlier events are the training set and the rest are the test set. A hit is a user who later
    visits a recommended neighbourhood. The baseline recommends the most visited neighbourhoods.
    """
    is_train = col("first_visit") < lit(train_before).cast("timestamp_ntz")
    users, metrics = materialize_with_metrics(
        filter_located(filter_with_event_time(events))
        .groupBy("user_id", "barrio")
        .agg(F.min("event_ts").alias("first_visit"))
        .groupBy("user_id")
        .agg(
            collect_list(when(is_train, col("barrio"))).alias("visited"),
            collect_list(when(~is_train, col("barrio"))).alias("discovered"),
        )
        .where("size(visited) > 0"),
        users=count("*"),
    )

    # Safe to collect: there is one row per neighbourhood pair, regardless of the number of users.
    pairs = count_co_occurrences(users, "visited").toArrow().to_pandas()
    pivoted = pairs.pivot(index="item_a", columns="item_b", values="shared").fillna(0)
    barrio_names = list(pivoted.index)
    co_occurrences = pivoted.to_numpy(dtype=float)
    visitor_counts = np.diag(co_occurrences)
    popularity = np.tile(visitor_counts, (len(barrio_names), 1))
    prior = _PRIOR_VISITORS * popularity / max(metrics["users"], 1)
    affinity = (co_occurrences + prior) / (visitor_counts[:, None] + _PRIOR_VISITORS)

    result = evaluate(
        users.select(
            "user_id",
            "discovered",
            recommend_items("visited", barrio_names, affinity, top_k).alias(
                "recommended"
            ),
            recommend_items("visited", barrio_names, popularity, top_k).alias(
                "popular"
            ),
        ),
        "recommendation hit rate",
        model=expr(
            "if(size(discovered) > 0, arrays_overlap(discovered, recommended), NULL)"
        ),
        baseline=expr(
            "if(size(discovered) > 0, arrays_overlap(discovered, popular), NULL)"
        ),
    )
    ranked = result.predictions.selectExpr(
        "user_id", "posexplode(recommended) AS (index, barrio)"
    )
    return replace(
        result, predictions=ranked.selectExpr("user_id", "index + 1 AS place", "barrio")
    )
