"""Venue geofences: point-in-polygon matching, visitor metrics and overlap detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from geostrata.operators.joins import Lookup
from geostrata.operators.shapes import (
    POSITION_COLUMNS,
    find_containing_shapes,
    find_intersecting_shapes,
    shape_key,
)
from geostrata.plans.mobility import infer_home_work_barrios
from geostrata.session import materialize


def _distinct_shapes(fences: DataFrame) -> DataFrame:
    """Deduplicate by geometry, with the shape key, fence count and lowest fence id and its name."""
    return (
        fences.where("geometry IS NOT NULL")
        .groupBy("geometry")
        .agg(
            F.min("fence_id").alias("fence_id"),
            min_by("nombre", "fence_id").alias("fence_name"),
            count("*").alias("copies"),
        )
        .withColumn("shape", shape_key())
    )


def _join_events_to_shapes(
    events: DataFrame, fences: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per event and containing ``shape``, with ``columns`` and ``copies``."""
    points = materialize(events.select("event_id", *POSITION_COLUMNS, *columns))
    shapes = _distinct_shapes(fences).select("shape", "copies", "geometry")
    return Lookup.build(find_containing_shapes(points, shapes), *POSITION_COLUMNS).join(
        points, "inner"
    )


def _join_fences_by_shape(
    shape_metrics: DataFrame, fences: DataFrame, how: str
) -> DataFrame:
    """Join each fence to the metrics for its ``shape``."""
    keyed_fences = fences.withColumn("shape", shape_key()).drop("geometry")
    return (
        Lookup.build(shape_metrics, "shape")
        .join(keyed_fences, how, spread_by=["fence_id"])
        .drop("shape")
    )


def locate(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Count the fences that strictly contain each event and return the one with the lowest id."""
    points = materialize(events.select("event_id", *POSITION_COLUMNS))
    agg_exprs = (
        F.min("fence_id").alias("fence_id"),
        min_by("fence_name", "fence_id").alias("fence_name"),
        F.sum("copies").alias("copies"),
    )
    matches = find_containing_shapes(
        points, _distinct_shapes(fences).drop("shape"), *agg_exprs
    )
    fence_lookup = Lookup.build(
        matches.groupBy(*POSITION_COLUMNS).agg(*agg_exprs), *POSITION_COLUMNS
    )
    return fence_lookup.join(points).selectExpr(
        "event_id", "fence_id", "fence_name", "coalesce(copies, 0) AS n_fences"
    )


def count_daily_visits(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Count the distinct fences visited per ``user_id`` and ``fecha``, as ``visits``."""
    matches = _join_events_to_shapes(
        events.where("fecha IS NOT NULL"), fences, "user_id", "fecha"
    )
    visited_shapes = matches.select("user_id", "fecha", "shape", "copies").distinct()
    return visited_shapes.groupBy("user_id", "fecha").agg(
        F.sum("copies").alias("visits")
    )


def compute_catchment(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Count each fence's visitors by home neighbourhood, which is null when unknown."""
    required_columns = (
        "event_id",
        "user_id",
        "event_ts",
        "fecha",
        "barrio",
        *POSITION_COLUMNS,
    )
    events = materialize(events.select(*required_columns))
    visitors = (
        _join_events_to_shapes(events, fences, "user_id")
        .select("shape", "user_id")
        .distinct()
    )
    home_lookup = Lookup.build(
        infer_home_work_barrios(events).select("user_id", "home_barrio"), "user_id"
    )
    share = col("n_visitors") / F.sum("n_visitors").over(Window.partitionBy("shape"))
    shape_metrics = (
        home_lookup.join(visitors, spread_by=["shape"])
        .groupBy("shape", "home_barrio")
        .agg(count("*").alias("n_visitors"))
        .withColumn("visitor_share", share)
    )
    return _join_fences_by_shape(
        shape_metrics, fences.select("fence_id", "geometry"), "inner"
    )


def compute_footfall(
    events: DataFrame, fences: DataFrame, segment: str = "Premium"
) -> DataFrame:
    """Count events, visitors, ``segment`` visitors and multi-day visitors for every fence."""
    shape_metrics = (
        _join_events_to_shapes(events, fences, "user_id", "segmento", "fecha")
        .groupBy("shape", "user_id", (col("segmento") == segment).alias("in_segment"))
        .agg(
            count("*").alias("events"),
            (F.min("fecha") < F.max("fecha")).alias("returned"),
        )
        .groupBy("shape")
        .agg(
            F.sum("events").alias("total_eventos"),
            count("*").alias("usuarios_unicos"),
            count_if("in_segment").alias("premium_users"),
            count_if("returned").alias("returning_users"),
        )
    )
    return _join_fences_by_shape(
        shape_metrics, fences.select("fence_id", "nombre", "geometry"), "left"
    ).fillna(0)


def find_overlapping_fences(fences: DataFrame) -> DataFrame:
    """Find all pairs of intersecting fences, where one can shadow the other in a lookup."""
    shapes = _distinct_shapes(fences).select("shape", "geometry")
    keyed_fences = fences.select(shape_key().alias("shape"), "fence_id", "nombre")

    def expand_to_fences(pairs: DataFrame, side: str) -> DataFrame:
        """Join with fences as the probe side, so copies of one shape stay spread across tasks."""
        side_fences = keyed_fences.selectExpr(
            f"shape AS shape_{side}", f"struct(fence_id, nombre) AS {side}"
        )
        return Lookup.build(pairs, f"shape_{side}").join(
            side_fences, "inner", spread_by=[side]
        )

    return (
        expand_to_fences(expand_to_fences(find_intersecting_shapes(shapes), "a"), "b")
        .where("shape_a != shape_b OR a.fence_id < b.fence_id")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .selectExpr(
            "a.fence_id AS fence_a",
            "b.fence_id AS fence_b",
            "a.nombre AS name_a",
            "b.nombre AS name_b",
        )
    )
