"""Places inferred from user activity: hotspots, recurring places, hubs and mobility communities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    floor,
    lit,
    size,
    xxhash64,
)

from geostrata.functions.plane import (
    CITY_BBOX,
    BoundingBox,
    cell_columns,
    pack_cell,
    unpack_cell,
)
from geostrata.operators.communities import louvain
from geostrata.operators.components import label_connected_cells
from geostrata.operators.joins import Lookup
from geostrata.operators.pagerank import pagerank
from geostrata.operators.sequences import moves
from geostrata.plans.metrics import event_and_user_counts, filter_with_event_time
from geostrata.plans.mobility import MAX_MOVE_SECONDS
from geostrata.session import materialize, materialize_with_metrics


def hotspot_regions(
    events: DataFrame,
    cells_per_degree: int = 1000,
    factor: float = 2,
    bbox: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """Group cells with at least ``factor`` times the mean visitor count into connected regions."""
    cells, totals = materialize_with_metrics(
        events.withColumns(cell_columns(cells_per_degree))
        .groupBy("cell_y", "cell_x")
        .agg(*event_and_user_counts()),
        cells=count("*"),
        visitors=F.sum("usuarios_unicos"),
    )
    hotspot_cells = cells.where(
        col("usuarios_unicos") * totals["cells"] >= factor * (totals["visitors"] or 0)
    )
    labelled = materialize(
        label_connected_cells(hotspot_cells, cells_per_degree, box=bbox)
    )
    regions = labelled.groupBy("root").agg(
        count("*").alias("region_cells"), F.sum("total_eventos").alias("region_events")
    )
    enriched_cells = Lookup.build(regions, "root").join(
        labelled, spread_by=["cell_y", "cell_x"]
    )
    return enriched_cells.select(
        "cell_y",
        "cell_x",
        "usuarios_unicos",
        *unpack_cell("root", "region"),
        "region_cells",
        "region_events",
    )


def find_recurring_places(
    events: DataFrame,
    cells_per_degree: int = 1000,
    min_days: int = 2,
    bbox: BoundingBox = CITY_BBOX,
) -> DataFrame:
    """Find recurring places per user: adjacent cells each visited on ``min_days`` or more dates."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_events", "latitude", "longitude")
    ]
    recurring_cells = (
        filter_with_event_time(events)
        .withColumns(cell_columns(cells_per_degree) | {"n_events": lit(1)})
        .groupBy("user_id", "cell_y", "cell_x")
        .agg(collect_set("fecha").alias("dates"), *sum_exprs)
        .where(size("dates") >= min_days)
    )
    # Grouping by user already gives parallelism, so tiles can be large enough to skip a second pass.
    labelled = label_connected_cells(
        recurring_cells, cells_per_degree, ["user_id"], tile=256, box=bbox
    )
    once_per_cell = "FILTER (WHERE date_no = 0)"
    places = (
        labelled.selectExpr("*", "posexplode(dates) AS (date_no, fecha)")
        .groupBy("user_id", "root")
        .agg(
            expr(f"count(*) {once_per_cell} AS n_cells"),
            expr(f"sum(n_events) {once_per_cell} AS n_events"),
            expr("count(DISTINCT fecha) AS active_days"),
            expr(
                f"sum(latitude) {once_per_cell} / sum(n_events) {once_per_cell} AS latitude"
            ),
            expr(
                f"sum(longitude) {once_per_cell} / sum(n_events) {once_per_cell} AS longitude"
            ),
        )
    )
    return places.select("user_id", *unpack_cell("root"), *places.columns[2:])


def build_cell_move_graph(events: DataFrame, cells_per_degree: int) -> DataFrame:
    """Build an edge list of packed cells: ``src``, ``dst`` and the move count as ``weight``."""
    cells = events.withColumns(cell_columns(cells_per_degree)).withColumn(
        "cell", pack_cell()
    )
    return (
        moves(cells, "cell", MAX_MOVE_SECONDS)
        .groupBy(col("previous.cell").alias("src"), col("cell").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def compute_cell_pagerank(events: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Compute each cell's outgoing and incoming move counts and its PageRank in the move graph."""
    return pagerank(build_cell_move_graph(events, cells_per_degree)).select(
        *unpack_cell("node"),
        col("weight_out").alias("moves_out"),
        col("weight_in").alias("moves_in"),
        "score",
    )


def detect_mobility_communities(
    events: DataFrame, cells_per_degree: int = 200, block_size: int = 10
) -> DataFrame:
    """Return each cell's move count and ``community``, a group of cells users mostly move within.

    Most moves are short, so Louvain is seeded with uniform square blocks, ``block_size`` cells
    wide. This halves the number of iterations and keeps the communities compact.
    """

    def get_initial_community(cell_column: str) -> Column:
        return xxhash64(
            *(floor(axis / block_size) for axis in unpack_cell(cell_column))
        )

    communities = louvain(
        build_cell_move_graph(events, cells_per_degree), get_initial_community
    )
    return communities.select(
        *unpack_cell("node"), col("degree").alias("moves"), "community"
    )
