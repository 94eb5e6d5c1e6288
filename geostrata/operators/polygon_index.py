"""A grid index that turns point-in-polygon into an equi-join on a cell ID.

Each polygon is split into one *piece* per grid cell that it overlaps. Interior cells need no
containment test and store no edges. Boundary cells store the edges that pass through them, plus
one chord for each run of edges that an eastward ray from the cell could cross. This keeps the
number of edges per piece small, regardless of the polygon's vertex count.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, explode, expr, sqrt

from geostrata.functions import geometry
from geostrata.functions.plane import CITY_BBOX, BoundingBox

MAX_CELLS_PER_SIDE = 1 << 16
MAX_SUBDIVISION = 16


@dataclass(frozen=True)
class Grid:
    """A ``side`` by ``side`` grid over a bounding box, surrounded by unbounded overflow cells.

    The overflow cells give every position a cell, so the box affects performance but not results.
    """

    side: int
    box: BoundingBox = CITY_BBOX

    @classmethod
    def fitted(cls, polygons: DataFrame, box: BoundingBox = CITY_BBOX) -> Self:
        """Build a grid with cells the size of a typical polygon, which then spans about four cells.

        Using the root mean square extent preserves that average even when a few polygons are huge.
        """
        extent = expr(
            f"least(1D, greatest((max_lon - min_lon) / {box.width!r}D,"
            f" (max_lat - min_lat) / {box.height!r}D))"
        )
        rms_extent = polygons.agg(sqrt(avg(extent * extent))).first()[0] or 1.0
        return cls(int(min(1 / rms_extent, MAX_CELLS_PER_SIDE)), box)

    def subdivided(self, polygons: DataFrame) -> Self:
        """Return this grid refined according to how many polygons typically share a cell.

        Only polygons whose boundary crosses a cell are tested in it, and smaller cells have fewer.
        """
        cell_counts = polygons.groupBy(self.cell_at("min_lon", "min_lat")).count()
        density = (
            cell_counts.selectExpr("sum(count * count) / sum(count)").first()[0] or 1.0
        )
        factor = min(int(math.sqrt(density)), MAX_SUBDIVISION)
        return replace(self, side=min(self.side * factor, MAX_CELLS_PER_SIDE))

    def column(self, x: str) -> str:
        """Return SQL for the grid column of a longitude."""
        return self._step(x, self.box.min_lon, self.box.width)

    def row(self, y: str) -> str:
        """Return SQL for the grid row of a latitude."""
        return self._step(y, self.box.min_lat, self.box.height)

    def _step(self, value: str, start: float, length: float) -> str:
        scaled = f"({value} - ({start!r}D)) * {self.side / length!r}D + 1"
        return f"int(least(greatest({scaled}, 0), {self.side + 1}))"

    def middle_of_row(self, row: str) -> str:
        """Return SQL for the latitude at the centre of a grid row."""
        return f"({self.box.min_lat!r}D + ({row} - 0.5D) * {self.box.height / self.side!r}D)"

    def cell(self, row: str, column: str) -> Column:
        """Return the cell ID for a grid row and column."""
        return expr(f"{row} * {self.side + 2}L + {column}")

    def cell_at(self, x: str = "longitude", y: str = "latitude") -> Column:
        """Return the ID of the cell that contains a position."""
        return self.cell(self.row(y), self.column(x))


def explode_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per polygon, replacing ``geometry`` with ``rings``, ``edges`` and bounds."""
    return (
        shapes.withColumn("geometry", geometry.parse_geometry("geometry"))
        .withColumn("rings", explode(geometry.extract_polygons("geometry")))
        .where("size(get(rings, 0)) > 0")
        .withColumn("edges", geometry.extract_edges("rings"))
        .withColumns(geometry.bounding_box("edges"))
        .drop("geometry")
    )


def split_polygons_by_cell(polygons: DataFrame, grid: Grid, *columns: str) -> DataFrame:
    """Return ``columns``, ``cell`` and ``edges`` per cell where a polygon may contain a point."""
    indexed_edges_sql = f"""
        transform(edges, e -> struct(
            e AS edge,
            {grid.row("least(e.y1, e.y2)")} AS south,
            {grid.row("greatest(e.y1, e.y2)")} AS north,
            {grid.column("least(e.x1, e.x2)")} AS west,
            {grid.column("greatest(e.x1, e.x2)")} AS east)) AS placed
    """
    rows_sql = f"""
        inline(transform(sequence({grid.row("min_lat")}, {grid.row("max_lat")}), r -> struct(
            r AS grid_row,
            filter(placed, p -> p.south <= r AND r <= p.north) AS in_row)))
    """
    cells_sql = """
        inline(transform(sequence(array_min(in_row.west), array_max(in_row.east)), c -> struct(
            c AS grid_column,
            filter(in_row, p -> p.west <= c AND c <= p.east).edge AS near,
            filter(in_row, p -> c < p.west).edge AS beyond)))
    """
    mid_lat = grid.middle_of_row("grid_row")
    is_interior = (
        f"size(filter(beyond, e -> (e.y1 > {mid_lat}) != (e.y2 > {mid_lat}))) % 2 = 1"
    )
    is_boundary = "size(near) > 0"
    return (
        polygons.selectExpr("*", indexed_edges_sql)
        .selectExpr(*columns, rows_sql)
        .selectExpr(*columns, "grid_row", cells_sql)
        .where(f"{is_boundary} OR {is_interior}")
        .select(
            *columns,
            grid.cell("grid_row", "grid_column").alias("cell"),
            expr(
                f"if({is_boundary}, near || {geometry.collapse_edge_runs_sql('beyond')}, NULL) AS edges"
            ),
        )
    )


def piece_contains_sql(edges: str) -> str:
    """Return SQL that tests whether a piece strictly contains a row's position in the same cell."""
    return f"({edges} IS NULL OR {geometry.strictly_inside_sql(edges, 'longitude', 'latitude')})"
