"""Neighbourhood audience analyses: reach, retention, segment mix and overlap.

Every analysis starts by deduplicating events to distinct visits. This bounds each user's row count
by the number of neighbourhoods or days, regardless of their event volume.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lit,
    when,
)

from geostrata.functions.temporal import arrived_within, week_start
from geostrata.operators.baskets import count_co_occurrences
from geostrata.plans.metrics import filter_located, filter_with_event_time
from geostrata.session import materialize_with_metrics


def build_user_baskets(events: DataFrame) -> DataFrame:
    """Collect the distinct neighbourhoods that each user has visited into a ``basket`` array."""
    visits = filter_located(events).select("user_id", "barrio").distinct()
    return visits.groupBy("user_id").agg(collect_list("barrio").alias("basket"))


def rolling_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Count exact daily, rolling and first-time visitors per neighbourhood and active date.

    A visit marks its user active for ``window_days`` dates, excluding those already covered by
    their previous visit. That depends only on the gap between the two, so visits are aggregated by
    gap before being exploded across dates, which avoids a fan-out of user-level rows.
    """
    previous_date = lag("fecha").over(
        Window.partitionBy("barrio", "user_id").orderBy("fecha")
    )
    visit_counts = (
        filter_located(filter_with_event_time(events))
        .select("barrio", "user_id", "fecha")
        .distinct()
        .withColumn("gap", datediff("fecha", previous_date))
        .groupBy("barrio", "fecha", expr(f"least(gap, {window_days}) AS uncovered"))
        .agg(count("*").alias("users"), expr("count_if(gap IS NULL) AS new_users"))
    )
    return (
        visit_counts.withColumn("ahead", explode(lit(list(range(window_days)))))
        .groupBy("barrio", date_add("fecha", "ahead").alias("fecha"))
        .agg(
            expr("sum(users) FILTER (WHERE ahead = 0) AS users_1d"),
            expr(
                f"sum(users) FILTER (WHERE ahead + uncovered >= {window_days}) AS users_{window_days}d"
            ),
            expr("sum(new_users) FILTER (WHERE ahead = 0) AS new_users"),
        )
        .where("new_users IS NOT NULL")
    )


def segment_lift(events: DataFrame) -> DataFrame:
    """Compute each segment's visitor share per neighbourhood and its lift over the city share."""

    def sum_visitors_by(*keys: str) -> Column:
        return F.sum("usuarios_unicos").over(Window.partitionBy(*keys))

    visitor_counts, city_metrics = materialize_with_metrics(
        filter_located(events)
        .groupBy("barrio", "segmento")
        .agg(count_distinct("user_id").alias("usuarios_unicos")),
        visitors=F.sum("usuarios_unicos"),
    )
    barrio_share = col("usuarios_unicos") / sum_visitors_by("barrio")
    city_share = sum_visitors_by("segmento") / lit(city_metrics["visitors"])
    return visitor_counts.withColumns(
        {"barrio_share": barrio_share, "lift": barrio_share / city_share}
    )


def weekly_retention(events: DataFrame, max_lag_hours: int = 168) -> DataFrame:
    """Compute weekly retention per segment, with users in cohorts by their first active week.

    Events timestamped after their arrival or long before it are ignored as clock skew.
    """
    cohort_keys = ("cohort_week", "segmento")
    return (
        events.where(arrived_within(max_lag_hours))
        .select("user_id", "segmento", week_start("event_ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            *cohort_keys, expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute the exact shared visitor count and Jaccard index for each pair of neighbourhoods."""
    audience_size = F.max(when(col("item_a") == col("item_b"), col("shared")))
    return (
        count_co_occurrences(build_user_baskets(events), "basket")
        .withColumns(
            {
                f"users_{side}": audience_size.over(Window.partitionBy(f"item_{side}"))
                for side in "ab"
            }
        )
        .where("item_a < item_b")
        .selectExpr(
            "item_a AS barrio_a",
            "item_b AS barrio_b",
            "users_a",
            "users_b",
            "shared AS shared_users",
            "shared / (users_a + users_b - shared) AS jaccard",
        )
    )


def frequent_itemsets(
    events: DataFrame, min_users: int = 5, support_denominator: int = 50
) -> DataFrame:
    """Find frequent sets of two or more neighbourhoods using FP-growth.

    A set needs at least ``min_users`` visitors and a support of ``1 / support_denominator``.
    """
    baskets, metrics = materialize_with_metrics(
        build_user_baskets(events).select("basket"), users=count("*")
    )
    num_users = max(metrics["users"], min_users)
    min_count = max(min_users, math.ceil(num_users / support_denominator))
    # FP-growth rounds its count threshold up; subtract 0.5 so float error cannot raise it by one.
    fp_growth = FPGrowth(itemsCol="basket", minSupport=(min_count - 0.5) / num_users)
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where("size(items) >= 2")
        .selectExpr(
            "sort_array(items) AS barrio_set",
            "size(items) AS set_size",
            "freq AS n_users",
            f"freq / {num_users} AS support",
        )
    )
