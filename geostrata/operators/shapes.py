"""Spatial joins against a large set of overlapping polygons.

Both joins use grid cells no larger than a typical shape as the join key, so only nearby candidates
are compared. Bounding boxes are checked before any edge tests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    sha2,
    struct,
    unhex,
    when,
)

from geostrata.functions import geometry
from geostrata.operators.joins import Lookup
from geostrata.operators.polygon_index import (
    Grid,
    piece_contains_sql,
    explode_polygons,
    split_polygons_by_cell,
)
from geostrata.session import materialize

POSITION_COLUMNS = ("latitude", "longitude")

_BBOX_COLUMNS = ("min_lon", "max_lon", "min_lat", "max_lat")


def shape_key() -> Column:
    """Hash the ``geometry`` text into a compact key, so duplicate shapes are tested only once."""
    return unhex(sha2("geometry", 256))


def find_containing_shapes(
    points: DataFrame, shapes: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Join the distinct ``POSITION_COLUMNS`` of ``points`` to every shape strictly containing them.

    The columns of ``shapes`` other than ``geometry`` must uniquely identify a shape. Callers that
    only aggregate those columns can pass ``agg_exprs``, each aliased to its column's name. All
    shapes that fully cover a cell are then pre-aggregated into a single row.
    """
    polygons = materialize(explode_polygons(shapes).drop("rings"))
    grid = Grid.fitted(polygons).subdivided(polygons)
    shape_columns = [name for name in shapes.columns if name != "geometry"]
    bbox_aggs = [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in _BBOX_COLUMNS
    ]
    # Test a shape's polygons together, so the large join output needs no deduplication.
    pieces = (
        split_polygons_by_cell(polygons, grid, *shape_columns, *_BBOX_COLUMNS)
        .groupBy("cell", *shape_columns)
        .agg(collect_list(struct("edges")).alias("members"), *bbox_aggs)
    )
    if agg_exprs:
        needs_edge_test = expr("forall(members, member -> member.edges IS NOT NULL)")
        group_key = when(needs_edge_test, struct(*shape_columns)).alias("apart")
        first_members = first("members").alias("members")
        pieces = (
            pieces.groupBy("cell", group_key)
            .agg(*agg_exprs, first_members, *bbox_aggs)
            .drop("apart")
        )

    contains_point = expr(
        "longitude > min_lon AND longitude < max_lon AND latitude > min_lat AND latitude < max_lat"
        f" AND exists(members, member -> {piece_contains_sql('member.edges')})"
    )
    positions = (
        points.select(*POSITION_COLUMNS).distinct().withColumn("cell", grid.cell_at())
    )
    pairs = Lookup.build(pieces, "cell").join(
        positions, "inner", contains_point, spread_by=POSITION_COLUMNS
    )
    return pairs.select(*POSITION_COLUMNS, *shape_columns)


def find_intersecting_shapes(shapes: DataFrame) -> DataFrame:
    """Return the intersecting pairs ``shape_a <= shape_b`` among (``shape``, ``geometry``) rows.

    A shape includes its boundary but not the interior of its holes. Self-pairs are included.
    """
    ring_starts = expr(
        "transform(filter(rings, ring -> size(ring) > 0), ring -> ring[0])"
    )
    polygons = materialize(
        explode_polygons(shapes).withColumn("starts", ring_starts).drop("rings")
    )
    grid = Grid.fitted(polygons)
    grid_rows = expr(f"explode(sequence({grid.row('min_lat')}, {grid.row('max_lat')}))")
    grid_columns = expr(
        f"explode(sequence({grid.column('min_lon')}, {grid.column('max_lon')}))"
    )
    polygon_cells = polygons.withColumn("grid_row", grid_rows).withColumn(
        "grid_column", grid_columns
    )

    def build_join_side(suffix: str) -> DataFrame:
        renamed = (col(name).alias(name + suffix) for name in polygons.columns)
        return polygon_cells.select(
            grid.cell("grid_row", "grid_column").alias("cell"), *renamed
        )

    west = "greatest(min_lon_a, min_lon_b)"
    south = "greatest(min_lat_a, min_lat_b)"
    boxes_intersect = expr(
        f"{west} <= least(max_lon_a, max_lon_b) AND {south} <= least(max_lat_a, max_lat_b)"
        " AND shape_a <= shape_b"
    )
    # Boxes may share many cells; test each pair only at the south-west corner of their overlap.
    is_reference_cell = col("cell") == grid.cell_at(west, south)
    # If no edges touch, polygons can only intersect when a whole ring of one is inside the other.
    polygons_intersect = (
        geometry.covers_any_point("edges_a", "starts_b")
        | geometry.covers_any_point("edges_b", "starts_a")
        | geometry.edges_intersect("edges_a", "edges_b")
    )
    pairs = Lookup.scan(build_join_side("_b"), "cell").join(
        build_join_side("_a"),
        "inner",
        where=boxes_intersect & is_reference_cell & polygons_intersect,
        spread_by=["shape_a"],
    )
    return pairs.select("shape_a", "shape_b").distinct()
