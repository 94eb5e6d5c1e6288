"""K-means clustering of events to find candidate sites for branches or street promotions.

Lloyd's algorithm is initialised from a uniform tiling of the city, so the result is reproducible
and never worse than that tiling; MLlib's k-means does not accept initial centroids. Centroids are
first refined on a fixed-size aggregate grid, so only a few passes over the raw events are needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from geostrata.functions.plane import (
    CITY_BBOX,
    METRES_PER_DEGREE_LAT,
    METRES_PER_DEGREE_LON,
    BoundingBox,
)
from geostrata.session import materialize

# Aggregate grid cells along each side of a tile, independent of the number of events.
_CELLS_PER_TILE = 32
_SUMMARY_ITERATIONS = 50

_METRES_PER_DEGREE = np.array([METRES_PER_DEGREE_LAT, METRES_PER_DEGREE_LON])

Position = tuple[float, float]


def find_activity_centres(
    events: DataFrame,
    n_rows: int = 3,
    n_cols: int = 4,
    tolerance_m: float = 50,
    bbox: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """Return ``n_rows * n_cols`` centres, each within ``tolerance_m`` of its cluster's mean.

    Fewer centres are returned only if there are not enough distinct positions.
    """
    points = materialize(events.select("latitude", "longitude"))
    centres, sizes = _initialise_centres(points, n_rows, n_cols, bbox), []
    if centres:
        centres, sizes = _run_kmeans(points, centres, n_rows * n_cols, tolerance_m)
    result = {
        "centre_no": pa.array(range(1, len(centres) + 1), pa.int32()),
        "latitude": pa.array([latitude for latitude, _ in centres], pa.float64()),
        "longitude": pa.array([longitude for _, longitude in centres], pa.float64()),
        "n_events": pa.array(sizes, pa.int64()),
        "all_events": pa.array([sum(sizes)] * len(sizes), pa.int64()),
    }
    return events.sparkSession.createDataFrame(pa.table(result))


def _summarise_clusters(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the centroid, size and extent of each group of points."""
    return points.groupBy(*keys).agg(
        expr("avg(latitude) AS latitude"),
        expr("avg(longitude) AS longitude"),
        expr("count(*) AS events"),
        expr("max(latitude) - min(latitude) AS height"),
        expr("max(longitude) - min(longitude) AS width"),
    )


def _initialise_centres(
    points: DataFrame, n_rows: int, n_cols: int, bbox: BoundingBox
) -> list[Position]:
    """Return the tile centroids, refined by weighted k-means on the aggregate grid."""
    cell_cols = bbox.tile_columns(n_rows * _CELLS_PER_TILE, n_cols * _CELLS_PER_TILE)
    cells = (
        _summarise_clusters(points.withColumns(cell_cols), *cell_cols)
        .toArrow()
        .to_pandas()
    )
    if cells.empty:
        return []
    positions = cells[["latitude", "longitude"]].to_numpy()
    event_counts = cells["events"].to_numpy()
    labels = (
        cells["y"] // _CELLS_PER_TILE * n_cols + cells["x"] // _CELLS_PER_TILE
    ).to_numpy()
    for _ in range(_SUMMARY_ITERATIONS):
        weights = (labels == np.unique(labels)[:, None]) * event_counts
        means = weights @ positions / weights.sum(axis=1, keepdims=True)
        labels = (
            (((positions[:, None] - means) * _METRES_PER_DEGREE) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
    return sorted(map(tuple, means.tolist()))


def _run_kmeans(
    points: DataFrame, centres: list[Position], n_clusters: int, tolerance_m: float
) -> tuple[list[Position], list[int]]:
    """Run Lloyd's algorithm to within ``tolerance_m`` and return the centres and cluster sizes."""
    while True:
        clusters = sorted(
            _summarise_clusters(points, _nearest_centre_index(centres)).collect()
        )
        new_centres = _update_centres(clusters, n_clusters)
        if len(centres) == len(clusters) == len(new_centres):
            if (
                np.linalg.norm(
                    np.subtract(centres, new_centres) * _METRES_PER_DEGREE, axis=1
                ).max()
                <= tolerance_m
            ):
                return centres, [cluster.events for cluster in clusters]
        centres = new_centres


def _nearest_centre_index(centres: list[Position]) -> Column:
    """Return the 1-based index of each row's nearest centre, breaking ties by lowest index."""
    sq_distances = ", ".join(
        f"pow((latitude - ({latitude!r}D)) * {METRES_PER_DEGREE_LAT}D, 2)"
        f" + pow((longitude - ({longitude!r}D)) * {METRES_PER_DEGREE_LON}D, 2)"
        for latitude, longitude in centres
    )
    return expr(
        f"array_position(array({sq_distances}), array_min(array({sq_distances}))) AS centre_no"
    )


def _update_centres(clusters: list[Row], n_clusters: int) -> list[Position]:
    """Return the centroids, splitting the widest clusters if there are fewer than ``n_clusters``."""
    splittable = [cluster for cluster in clusters if cluster.height or cluster.width]
    splittable.sort(key=lambda cluster: -max(cluster.height, cluster.width))
    to_split = splittable[: n_clusters - len(clusters)]
    centres = []
    for cluster in clusters:
        lat_span, lon_span = (
            (cluster.height, 0)
            if cluster.height > cluster.width
            else (0, cluster.width)
        )
        for shift in (-0.01, 0.01) if cluster in to_split else (0,):
            centres.append(
                (
                    cluster.latitude + shift * lat_span,
                    cluster.longitude + shift * lon_span,
                )
            )
    return centres
