"""Week-ahead forecasting of daily activity per neighbourhood.

Neighbourhood counts are noisy while city totals are stable, so the forecast is top-down: the city
total is forecast first, then allocated by each neighbourhood's historical workday or weekend share.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, lit, weekday, when

from geostrata.functions.temporal import is_weekend
from geostrata.models.evaluation import EvaluationResult, evaluate
from geostrata.plans.activity import daily_counts, fill_missing_dates
from geostrata.session import materialize

_WEEK = timedelta(days=7)

# Prior strength: at this many expected events, a neighbourhood's workday or weekend share is
# weighted equally with its overall share.
_PRIOR_EVENTS = 25


def forecast_week(
    events: DataFrame, start_date: date, half_life_weeks: float = 4
) -> EvaluationResult:
    """Forecast the week beginning on ``start_date``, training on all earlier dates.

    Weights decay exponentially with a half-life of ``half_life_weeks``, so outlying old dates have
    negligible effect. Each row also includes the actual count, if the input covers that week, and
    the count from a week earlier, which is the seasonal naive baseline.
    """
    daily = daily_counts(events)
    training = daily.where(col("fecha") < start_date)
    age_weeks = datediff(training.agg(F.max("fecha")).scalar(), "fecha") / _WEEK.days
    history = materialize(
        training.withColumn("weight", F.pow(0.5, age_weeks / half_life_weeks))
    )

    barrio_window = Window.partitionBy("barrio").orderBy("fecha")
    target_week = (
        fill_missing_dates(
            daily, start_date - _WEEK, start_date + _WEEK - timedelta(days=1)
        )
        .join(training, "barrio", "left_semi")
        .withColumn("last_week", lag("total_eventos", _WEEK.days).over(barrio_window))
        .where(col("fecha") >= start_date)
    )
    forecast = (
        target_week.withColumns(
            {"weekday": weekday("fecha"), "weekend": is_weekend("fecha")}
        )
        .join(_forecast_city_totals(history, start_date), "weekday", "left")
        .join(_smoothed_barrio_shares(history), "barrio", "left")
        .selectExpr(
            *target_week.columns,
            "coalesce(city_total * if(weekend, weekend_share, workday_share), 0D) AS forecast",
        )
    )
    return evaluate(
        forecast,
        "mean absolute forecast error",
        model=expr("abs(forecast - total_eventos)"),
        baseline=expr("abs(last_week - total_eventos)"),
    )


def _forecast_city_totals(history: DataFrame, start_date: date) -> DataFrame:
    """Return each weekday's typical city total, scaled to the latest week's level.

    The typical total is a weighted median, which is robust to outliers such as holidays.
    """
    totals = history.groupBy("fecha", weekday("fecha").alias("weekday"), "weight").agg(
        F.sum("total_eventos").alias("total")
    )
    weekday_window = Window.partitionBy("weekday")
    weight_sum = F.sum("weight")
    in_upper_half = 2 * weight_sum.over(
        weekday_window.orderBy("total")
    ) >= weight_sum.over(weekday_window)
    last_week_total = when(col("fecha") >= start_date - _WEEK, col("total"))
    weekday_stats = (
        totals.withColumn("upper", when(in_upper_half, col("total")))
        .groupBy("weekday")
        .agg(F.min("upper").alias("usual"), F.max(last_week_total).alias("latest"))
    )
    scale_factor = weekday_stats.selectExpr(
        "coalesce(median(latest / usual), 1D)"
    ).scalar()
    return weekday_stats.select(
        "weekday", (col("usual") * scale_factor).alias("city_total")
    )


def _smoothed_barrio_shares(history: DataFrame) -> DataFrame:
    """Return each neighbourhood's share of events by day type, shrunk towards its overall share."""
    day_types = {"workday": ~is_weekend("fecha"), "weekend": is_weekend("fecha")}
    weighted = col("total_eventos") * col("weight")
    counts = {
        day_type: F.sum(when(condition, weighted).otherwise(0))
        for day_type, condition in day_types.items()
    }
    city_totals = history.agg(
        *(count.alias(day_type) for day_type, count in counts.items())
    ).first()
    overall_share = F.sum(weighted) / lit(sum(total or 0 for total in city_totals))
    shares = (
        (
            overall_share
            * (count + _PRIOR_EVENTS)
            / (overall_share * lit(city_totals[day_type]) + _PRIOR_EVENTS)
        ).alias(f"{day_type}_share")
        for day_type, count in counts.items()
    )
    return history.groupBy("barrio").agg(*shares)
