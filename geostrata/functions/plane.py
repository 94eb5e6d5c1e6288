"""Planar approximation of the city: bounding box, distances in metres and grid cells."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, sqrt

# Length of one degree at the city's latitude.
METRES_PER_DEGREE_LAT = 111_200.0
METRES_PER_DEGREE_LON = 91_500.0


@dataclass(frozen=True)
class BoundingBox:
    """A latitude and longitude range with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def __post_init__(self) -> None:
        if not (self.min_lat < self.max_lat and self.min_lon < self.max_lon):
            raise ValueError(f"each lower limit must be below the upper one: {self}")

    @property
    def height(self) -> float:
        return self.max_lat - self.min_lat

    @property
    def width(self) -> float:
        return self.max_lon - self.min_lon

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Check whether the point is within bounds; false for NaN and never true for null."""
        return latitude.between(self.min_lat, self.max_lat) & longitude.between(
            self.min_lon, self.max_lon
        )

    def tile_columns(self, n_rows: int, n_columns: int) -> dict[str, Column]:
        """Return zero-based tile indices ``y`` and ``x`` for a row's position in a uniform grid."""

        def tile_index(axis: str, start: float, extent: float, n_tiles: int) -> Column:
            return expr(
                f"least(int(({axis} - ({start!r}D)) / {extent / n_tiles!r}D), {n_tiles - 1})"
            )

        return {
            "y": tile_index("latitude", self.min_lat, self.height, n_rows),
            "x": tile_index("longitude", self.min_lon, self.width, n_columns),
        }


# City bounds; events outside them are quarantined.
CITY_BBOX = BoundingBox(min_lat=-34.70, max_lat=-34.53, min_lon=-58.53, max_lon=-58.35)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the planar distance between two points in metres."""
    dy = (lat_b - lat_a) * METRES_PER_DEGREE_LAT
    dx = (lon_b - lon_a) * METRES_PER_DEGREE_LON
    return sqrt(dy * dy + dx * dx)


def cell_columns(cells_per_degree: int | Column) -> dict[str, Column]:
    """Return the grid cell indices ``cell_y`` and ``cell_x`` for a row's position."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
    }


def pack_cell(cell_y: str = "cell_y", cell_x: str = "cell_x") -> Column:
    """Pack cell indices into one ``bigint`` key that sorts by ``cell_y``, then ``cell_x``."""
    return expr(f"shiftleft(bigint({cell_y}), 32) + {cell_x} + 2147483648")


def unpack_cell(cell: str, prefix: str = "cell") -> list[Column]:
    """Unpack a cell key into the columns ``<prefix>_y`` and ``<prefix>_x``."""
    return [
        expr(f"shiftright({cell}, 32) AS {prefix}_y"),
        expr(f"({cell} & 4294967295) - 2147483648 AS {prefix}_x"),
    ]
