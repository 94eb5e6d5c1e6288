"""Point-in-polygon lookup of the area that contains each point."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array

from geostrata.operators.joins import Lookup
from geostrata.operators.polygon_index import (
    Grid,
    piece_contains_sql,
    explode_polygons,
    split_polygons_by_cell,
)

CITY_GRID = Grid(side=96)

_CONTAINING_AREAS_SQL = f"filter(_areas, area -> {piece_contains_sql('area._edges')})"


@dataclass(frozen=True)
class AreaIndex:
    """Spatial index for first-match lookups in areas with little overlap, such as neighbourhoods.

    Each grid cell stores its few candidate areas in one row, so a lookup is a single left join
    with no aggregation and works in both batch and streaming. For heavily overlapping polygons,
    such as venue outlines, see :mod:`geostrata.operators.shapes`.
    """

    grid: Grid
    cells: Lookup

    @classmethod
    def build(cls, features: DataFrame, grid: Grid = CITY_GRID) -> Self:
        """Index rows of ``feature_no``, ``nombre``, ``comuna`` and GeoJSON ``geometry``."""
        pieces = split_polygons_by_cell(
            explode_polygons(features), grid, "feature_no", "nombre", "comuna"
        )
        area = expr("struct(feature_no, nombre AS barrio, comuna, edges AS _edges)")
        candidates = sort_array(collect_list(area))
        cells = pieces.groupBy(col("cell").alias("_cell")).agg(
            candidates.alias("_areas")
        )
        return cls(grid, Lookup.build(cells, "_cell"))

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``feature_no``, ``barrio`` and ``comuna`` of the first area that contains each point.

        Areas are ordered by ``feature_no``. Points on a border, in a hole or in no area get nulls.
        """
        # Most cells lie entirely inside their first area, so their points skip the containment test.
        first_area_sql = f"if(_areas[0]._edges IS NULL, _areas[0], get({_CONTAINING_AREAS_SQL}, 0)) AS _area"
        return (
            self._with_candidates(points)
            .selectExpr(*points.columns, first_area_sql)
            # The generator blocks predicate pushdown, so downstream filters do not repeat the test.
            .selectExpr(*points.columns, "inline_outer(array(_area))")
            .drop("_edges")
        )

    def claims(self, points: DataFrame) -> DataFrame:
        """Add the array of all ``areas`` that strictly contain each point, in feature order."""
        return self._with_candidates(points).selectExpr(
            *points.columns, f"{_CONTAINING_AREAS_SQL} AS areas"
        )

    def _with_candidates(self, points: DataFrame) -> DataFrame:
        return self.cells.join(points.withColumn("_cell", self.grid.cell_at()))
