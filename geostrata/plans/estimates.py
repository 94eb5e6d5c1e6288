"""Approximate aggregations that use bounded-size sketches to avoid shuffling every key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from geostrata.functions.temporal import calendar_date, seconds_between, week_start
from geostrata.operators.frequent import frequency_lower_bounds
from geostrata.plans.campaigns import PREMIUM_AT_NIGHT, YOUNG_AT_WEEKENDS
from geostrata.plans.metrics import filter_located, filter_with_event_time

# Sketches have 2^14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14
LATE_AFTER_SECONDS = 86_400


def _user_hash() -> Column:
    """Hash ``user_id``, because sketches ignore the empty string, which is a valid id here."""
    return xxhash64("user_id")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a mergeable HLL user sketch (max 17 kB) per neighbourhood and date."""
    return (
        filter_located(filter_with_event_time(events))
        .groupBy("barrio", "fecha")
        .agg(
            count("*").alias("total_eventos"),
            hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("users"),
        )
    )


def estimate_unique_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per neighbourhood by day, week and overall."""
    period_starts = {
        "day": col("fecha"),
        "week": week_start("fecha"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("barrio", "grain", "period_start")
        .agg(
            F.sum("total_eventos").alias("total_eventos"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
    )


def estimate_campaign_reach(events: DataFrame) -> DataFrame:
    """Estimate reach per neighbourhood for each standing rule, their union and intersection."""
    premium = PREMIUM_AT_NIGHT.matches()
    young = YOUNG_AT_WEEKENDS.matches()
    sketches = (
        filter_located(events)
        .where(premium | young)
        .groupBy("barrio")
        .agg(
            count("*").alias("total_eventos"),
            theta_sketch_agg(when(premium, _user_hash()), SKETCH_BITS).alias("premium"),
            theta_sketch_agg(when(young, _user_hash()), SKETCH_BITS).alias("young"),
        )
    )
    reach_sketches = {
        "premium_reach": col("premium"),
        "joven_reach": col("young"),
        "either_reach": theta_union("premium", "young", SKETCH_BITS),
        "both_reach": theta_intersection("premium", "young"),
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(name)
        for name, sketch in reach_sketches.items()
    )
    return sketches.select("barrio", "total_eventos", *estimates)


def arrival_lag_percentiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute arrival lag percentiles in seconds per arrival date, for tuning watermarks."""
    lag = col("lag")
    percentiles = percentile_approx(lag, [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        filter_with_event_time(events)
        .withColumn("lag", seconds_between("event_ts", "kafka_timestamp"))
        .groupBy(calendar_date("kafka_timestamp").alias("arrival_date"))
        .agg(
            count("*").alias("n_events"),
            count_if(lag < 0).alias("early_events"),
            count_if(lag > LATE_AFTER_SECONDS).alias("late_events"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def find_heavy_hitters(
    bronze: DataFrame,
    fields: Sequence[str] = ("user_id", "event_id"),
    support: float = 0.0005,
) -> DataFrame:
    """Find the values of ``fields`` that occur in more than a ``support`` fraction of all rows.

    The first pass finds a superset of the heavy hitters. Each candidate exceeds half the support
    threshold, which bounds their number. The second pass counts only those candidates, exactly.
    """
    lower_bounds = frequency_lower_bounds(bronze.select(*fields), support / 2)
    total_rows = bronze.count()
    candidates = lower_bounds.where(col("at_least") > support / 2 * total_rows)
    return (
        bronze.unpivot([], list(fields), "field_name", "field_value")
        .join(broadcast(candidates), ["field_name", "field_value"], "left_semi")
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("rows_estimate"))
        .where(col("rows_estimate") > support * total_rows)
        .withColumn("bronze_rows", lit(total_rows).cast("long"))
    )
