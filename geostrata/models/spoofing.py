"""Anomaly scoring to detect shared, spoofed and automated accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    trim,
    try_divide,
    when,
)

from geostrata.functions.temporal import arrived_within, calendar_date
from geostrata.plans.mobility import is_jump, steps
from geostrata.session import materialize

# Minimum standard deviation per signal. Most users score exactly 0 on most signals, so without
# a floor a single noisy GPS fix would produce an infinite z-score.
SIGNALS = {
    "jump_rate": 0.02,
    "device_switch_rate": 0.04,
    "frozen_rate": 0.04,
    "wrong_clock_rate": 0.04,
    "regularity": 0.1,
    "daily_volume": 0.5,
}

# Pseudo-count of normal events per user, which shrinks rates from small samples towards 0.
_PRIOR_EVENTS = 20


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each user with timestamped events.

    Location jumps and device switches suggest a shared account. Exactly repeated coordinates or
    clock skew suggest spoofing. Regular intervals or high volume (the log of events per active
    day) suggest a bot.
    """

    def smoothed_rate(condition: Column) -> Column:
        return count_if(condition) / (count("*") + _PRIOR_EVENTS)

    prepared = events.withColumns(
        {
            "device": lower(trim("device_type")),
            "wrong_clock": ~arrived_within(hours=168),
        }
    )
    gap_variation = try_divide(stddev_pop("gap_seconds"), avg("gap_seconds"))
    signals = {
        "jump_rate": smoothed_rate(is_jump()),
        "device_switch_rate": smoothed_rate(col("device") != col("previous.device")),
        "frozen_rate": smoothed_rate(col("distance_m") == 0),
        "wrong_clock_rate": smoothed_rate(col("wrong_clock")),
        "regularity": greatest(1 - gap_variation, lit(0.0))
        * smoothed_rate(isnotnull("gap_seconds")),
        "daily_volume": log(count("*") / count_distinct(calendar_date("event_ts"))),
    }
    return (
        steps(prepared, "device", "wrong_clock")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            *(signals[name].alias(name) for name in SIGNALS)
        )
    )


def score_accounts(events: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each user's signals, ``score``, ``main_signal`` and ``suspicious`` flag.

    Each signal is converted to a robust z-score using the median and IQR, so outliers do not
    distort the scale. Negative z-scores are clipped to 0, and ``score`` is their Euclidean norm.
    """
    users = materialize(compute_account_signals(events))
    quartiles = users.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]) for name in SIGNALS)
    )

    z_scores = {}
    for (name, min_stddev), signal_quartiles in zip(SIGNALS.items(), quartiles.first()):
        q1, median, q3 = signal_quartiles or (0.0, 0.0, 0.0)
        robust_stddev = max((q3 - q1) / 1.349, min_stddev)
        z_scores[name] = greatest((col(name) - median) / robust_stddev, lit(0.0))

    top_signal = greatest(
        *(
            struct(z.alias("excess"), lit(name).alias("signal"))
            for name, z in z_scores.items()
        )
    )
    return (
        users.withColumn("score", sqrt(sum(z * z for z in z_scores.values())))
        .withColumn("main_signal", when(col("score") > 0, top_signal["signal"]))
        .withColumn("suspicious", col("score") >= threshold)
    )
