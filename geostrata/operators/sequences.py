"""Skew-resistant processing of each user's events in time order.

A shared account can produce a large share of all events, even at a single timestamp. Events are
therefore range-partitioned by user and time into similarly sized *slices*, and materialized to fix
that partitioning. Most users fit in one slice, while a high-volume user spans many. The last event
of each slice is copied to the next, so every event can be paired with its predecessor. Results do
not depend on the slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from geostrata.functions.temporal import seconds_between
from geostrata.operators.joins import Lookup
from geostrata.session import materialize, materialize_with_metrics

_ORDER_COLUMNS = ("event_ts", "event_id")


def with_previous_event(
    events: DataFrame, *columns: str, slices: int | None = None
) -> DataFrame:
    """Pair each timestamped event with the user's previous one, by ``event_ts``, then ``event_id``.

    The result has ``user_id``, ``event_ts``, ``event_id``, ``columns``, a ``previous`` struct of
    the same event fields, and ``gap_seconds``. The last two are null for a user's first event.
    ``slices`` defaults to the number of shuffle partitions.
    """
    return _pair_with_previous(events, columns, slices).drop(
        "slice_no", "is_sliced", "is_lent"
    )


def moves(
    events: DataFrame, location_col: str, max_gap_seconds: float | None = None
) -> DataFrame:
    """Filter :func:`with_previous_event` to location changes within ``max_gap_seconds``."""
    transitions = with_previous_event(events, location_col).where(
        col(location_col) != col(f"previous.{location_col}")
    )
    if max_gap_seconds is None:
        return transitions
    return transitions.where(col("gap_seconds") <= max_gap_seconds)


def stays(
    events: DataFrame,
    location_col: str,
    max_gap_seconds: float,
    slices: int | None = None,
) -> DataFrame:
    """Sessionize each user's timestamped events into stays.

    A stay ends when ``location_col`` changes or a gap exceeds ``max_gap_seconds``. The result has
    ``user_id``, ``stay_no`` (from 1), ``location_col``, ``arrived``, ``departed`` and ``n_events``.
    """
    same_location = col(location_col) == col(f"previous.{location_col}")
    new_stay_flag = when(
        same_location & (col("gap_seconds") <= max_gap_seconds), 0
    ).otherwise(1)
    running_window = _slice_window().rowsBetween(Window.unboundedPreceding, 0)
    # Number stays within each slice first; stay 0 continues a stay from the previous slice.
    partial_stays = materialize(
        _pair_with_previous(events, (location_col,), slices)
        .withColumn("stay_no", F.sum(new_stay_flag).over(running_window))
        .groupBy("user_id", "is_sliced", "slice_no", "stay_no", location_col)
        .agg(
            F.min("event_ts").alias("arrived"),
            F.max("event_ts").alias("departed"),
            count("*").alias("n_events"),
        )
    )
    merged_stays = _merge_stays_across_slices(
        partial_stays.where("is_sliced"), location_col
    )
    return merged_stays.unionByName(
        partial_stays.where("NOT is_sliced").select(*merged_stays.columns)
    )


def _merge_stays_across_slices(
    partial_stays: DataFrame, location_col: str
) -> DataFrame:
    """Renumber each user's stays across slices and merge those that span a slice boundary."""
    running_window = Window.partitionBy("user_id").orderBy("slice_no")
    stay_offsets = (
        partial_stays.groupBy("user_id", "slice_no")
        .agg(F.max("stay_no").alias("opened"))
        .withColumn("opened", F.sum("opened").over(running_window) - col("opened"))
    )
    return (
        Lookup.build(stay_offsets, "user_id", "slice_no")
        .join(partial_stays, spread_by=["stay_no"])
        .groupBy("user_id", expr("opened + stay_no AS stay_no"), location_col)
        .agg(
            F.min("arrived").alias("arrived"),
            F.max("departed").alias("departed"),
            F.sum("n_events").alias("n_events"),
        )
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("user_id", "slice_no").orderBy(*_ORDER_COLUMNS, "is_lent")


def _pair_with_previous(
    events: DataFrame, columns: Sequence[str], slices: int | None
) -> DataFrame:
    timestamped = events.where("event_ts IS NOT NULL").select(
        "user_id", *_ORDER_COLUMNS, *columns
    )
    partitioned = timestamped.repartitionByRange(
        *[slices] if slices else [], "user_id", *_ORDER_COLUMNS
    )
    sliced, metrics = materialize_with_metrics(
        partitioned.withColumn("slice_no", spark_partition_id()),
        slice_no=F.max("slice_no"),
    )
    unbounded_window = _slice_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.withColumn("is_lent", lit(False))
        .unionByName(lent_events(sliced).withColumn("is_lent", lit(True)))
        .repartitionById((metrics["slice_no"] or 0) + 1, "slice_no")
        .withColumn(
            "previous", lag(struct(*_ORDER_COLUMNS, *columns)).over(_slice_window())
        )
        .withColumn("is_sliced", F.max("is_lent").over(unbounded_window))
        .where("NOT is_lent")
        .withColumn("gap_seconds", seconds_between("previous.event_ts", "event_ts"))
    )


def lent_events(sliced: DataFrame) -> DataFrame:
    """Copy each slice's last event to the next slice, and to its own slice as a boundary marker."""
    fields = [name for name in sliced.columns if name != "slice_no"]
    next_slice = lead("slice_no").over(Window.orderBy("slice_no"))
    return (
        sliced.groupBy("slice_no")
        .agg(F.max(struct(*fields)).alias("last"))
        .withColumn("following", next_slice)
        .where("following IS NOT NULL")
        .select("last.*", explode(array("slice_no", "following")).alias("slice_no"))
    )
