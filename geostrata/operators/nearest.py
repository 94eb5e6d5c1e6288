"""Find the nearest polygon border to each point without a cross join of points and edges."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from geostrata.functions.geometry import edge_distance_m_sql
from geostrata.functions.plane import (
    CITY_BBOX,
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    BoundingBox,
)
from geostrata.operators.joins import Lookup
from geostrata.operators.polygon_index import explode_polygons
from geostrata.session import materialize

TOLERANCE_M = 0.001

# The bounding box is subdivided 4 by 4 at each of four levels, giving at most 65,536 cells.
_SUBDIVISION_FACTOR = 4
_GRID_LEVELS = 4
_CELLS_PER_SIDE = _SUBDIVISION_FACTOR**_GRID_LEVELS


def find_nearest_border(
    points: DataFrame, features: DataFrame, box: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Add the ``nombre`` of the feature with the closest ring, and the ``distance_m`` to it.

    ``points`` must have an ``event_id`` and lie within ``box``. Features within 1 mm of the minimum
    distance are tied, and ties are broken by lowest ``feature_no``. Distances under 1 mm are
    reported as 0. Both columns are null if there are no polygons.
    """
    indexed_points = materialize(
        points.withColumns(box.tile_columns(_CELLS_PER_SIDE, _CELLS_PER_SIDE))
    )
    edges = explode_polygons(features).select(
        "feature_no", "nombre", explode("edges").alias("e")
    )
    candidates = (
        _candidate_edges(
            edges, materialize(indexed_points.select("y", "x").distinct()), box
        )
        .groupBy("y", "x")
        .agg(collect_list(struct(*edges.columns)).alias("candidates"))
    )
    edge_distance_sql = edge_distance_m_sql("c.e", "longitude", "latitude")
    distances_sql = f"transform(candidates, c -> struct(c.feature_no, c.nombre, {edge_distance_sql} AS metres))"
    nearest_sql = f"filter(measured, c -> c.metres <= least_m + {TOLERANCE_M}D)"
    return (
        Lookup.build(candidates, "y", "x")
        .join(indexed_points)
        .withColumn("measured", expr(distances_sql))
        .withColumn("least_m", array_min("measured.metres"))
        .selectExpr(
            *points.columns,
            f"array_min({nearest_sql}).nombre AS nombre",
            f"if(least_m < {TOLERANCE_M}D, 0D, least_m) AS distance_m",
        )
    )


def _candidate_edges(edges: DataFrame, cells: DataFrame, box: BoundingBox) -> DataFrame:
    """Return the edges that could be nearest to a point in each of the finest-level ``cells``.

    Every point is within half a diagonal of its cell's centre. An edge whose distance from the
    centre exceeds the minimum by more than a diagonal can therefore be pruned for that cell and
    all of its subcells.
    """
    candidates = edges.withColumns({"y": lit(0), "x": lit(0)})
    for level in range(1, _GRID_LEVELS + 1):
        grid_size = _SUBDIVISION_FACTOR**level
        height = box.height / grid_size
        width = box.width / grid_size
        diagonal_m = math.hypot(
            height * METRES_PER_DEGREE_LAT, width * METRES_PER_DEGREE_LON
        )
        occupied_cells = cells.selectExpr(
            *(f"int({axis} DIV {_CELLS_PER_SIDE // grid_size}) {axis}" for axis in "yx")
        )
        centre_distance_sql = edge_distance_m_sql(
            "e",
            f"({box.min_lon!r}D + (x + 0.5D) * {width!r}D)",
            f"({box.min_lat!r}D + (y + 0.5D) * {height!r}D)",
        )
        candidates = (
            candidates.selectExpr(
                "*", f"explode(sequence(0, {_SUBDIVISION_FACTOR**2 - 1})) AS part"
            )
            .selectExpr(
                *edges.columns,
                f"y * {_SUBDIVISION_FACTOR} + int(part DIV {_SUBDIVISION_FACTOR}) AS y",
                f"x * {_SUBDIVISION_FACTOR} + part % {_SUBDIVISION_FACTOR} AS x",
            )
            .join(broadcast(occupied_cells), ["y", "x"], "left_semi")
            .withColumn("distance", expr(centre_distance_sql))
            .withColumn("least", F.min("distance").over(Window.partitionBy("y", "x")))
            .where(col("distance") <= col("least") + diagonal_m + 2 * TOLERANCE_M)
            .drop("distance", "least")
        )
    return candidates
