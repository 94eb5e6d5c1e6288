"""Connected-component labelling of grid cells, for components of any diameter.

The grid is split into tiles that are labelled independently. Cells on tile boundaries are then
relabelled in tiles eight times as wide, until one tile covers the bounding box. The number of
passes is known in advance, and group size is bounded by the tile size regardless of the data.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, collect_list, expr, struct

from geostrata.functions.plane import CITY_BBOX, BoundingBox, pack_cell
from geostrata.operators.joins import Lookup
from geostrata.session import materialize

_TILE_GROWTH_FACTOR = 8
_CELL_COLUMNS = ("cell_y", "cell_x")


def label_connected_cells(
    cells: DataFrame,
    cells_per_degree: int,
    keys: Sequence[str] = (),
    tile: int = 64,
    box: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """Add ``root``, the smallest packed cell ID in each cell's 8-connected component.

    ``cells`` must have one row per ``keys``, ``cell_y`` and ``cell_x``, all within ``box``. Cells
    with different keys are never connected.
    """
    south, north, west, east = (
        math.floor(bound * cells_per_degree)
        for bound in (box.min_lat, box.max_lat, box.min_lon, box.max_lon)
    )
    y = f"(cell_y - ({south}))"
    x = f"(cell_x - ({west}))"

    labelled = _label_tiles(cells.withColumn("root", pack_cell()), keys, y, x, tile)
    while tile <= max(north - south, east - west):
        local_labels = materialize(labelled.withColumnRenamed("root", "part"))
        on_boundary = (
            f"{y} % {tile} IN (0, {tile - 1}) OR {x} % {tile} IN (0, {tile - 1})"
        )
        boundary_cells = local_labels.where(on_boundary).selectExpr(
            *keys, *_CELL_COLUMNS, "part", "part AS root"
        )
        tile *= _TILE_GROWTH_FACTOR
        merged = (
            _label_tiles(boundary_cells, keys, y, x, tile)
            .select(*keys, "part", "root")
            .distinct()
        )
        relabelled = Lookup.build(merged, *keys, "part").join(
            local_labels, spread_by=_CELL_COLUMNS
        )
        labelled = relabelled.withColumn("root", coalesce("root", "part")).drop("part")
    return labelled


def _label_tiles(
    cells: DataFrame, keys: Sequence[str], y: str, x: str, tile: int
) -> DataFrame:
    """Within each tile, merge cells that are adjacent or share a ``root`` under the smallest root."""
    # Pad by one row and column so that neighbour offsets do not wrap into the next row or tile.
    stride = tile + 1

    @arrow_udf("array<bigint>")
    def find_min_roots(slots: pa.Array, roots: pa.Array) -> pa.Array:
        sizes = slots.value_lengths().to_numpy()
        tile_ids = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
        positions = tile_ids * stride * stride + slots.flatten().to_numpy()
        merged = _merge_roots(positions, roots.flatten().to_numpy(), tile_ids, stride)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), merged
        )

    slot = expr(f"{y} % {tile} * {stride} + {x} % {tile} AS slot")
    other_cols = [name for name in cells.columns if name not in (*keys, "root")]
    return (
        cells.groupBy(*keys, expr(f"{y} DIV {tile}"), expr(f"{x} DIV {tile}"))
        .agg(collect_list(struct(slot, "root", *other_cols)).alias("cells"))
        .withColumn("root", find_min_roots("cells.slot", "cells.root"))
        .selectExpr(*keys, "inline(arrays_zip(cells, root))")
        .select(*keys, *(f"cells.{name}" for name in other_cols), "root")
    )


def _merge_roots(
    positions: np.ndarray, roots: np.ndarray, tile_ids: np.ndarray, stride: int
) -> np.ndarray:
    """Run vectorized union-find on a batch of tiles; nodes are each tile's roots, sorted ascending."""
    root_order = np.lexsort((roots, tile_ids))
    is_new = np.append(
        True, (np.diff(roots[root_order]) != 0) | (np.diff(tile_ids[root_order]) != 0)
    )
    nodes = np.empty(len(roots), dtype=np.int64)
    nodes[root_order] = np.cumsum(is_new) - 1

    position_order = np.argsort(positions)
    sorted_positions = positions[position_order]
    neighbours = sorted_positions[:, None] + np.array(
        [1, stride - 1, stride, stride + 1]
    )
    match_indices = np.minimum(
        np.searchsorted(sorted_positions, neighbours), len(sorted_positions) - 1
    )
    cell, direction = np.nonzero(sorted_positions[match_indices] == neighbours)
    left = nodes[position_order[cell]]
    right = nodes[position_order[match_indices[cell, direction]]]

    parent = np.arange(is_new.sum())
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return roots[root_order][is_new][parent[nodes]]
