"""Tests for connected components, PageRank and community detection against reference computations."""

import random
from collections import Counter

import numpy as np
import pytest
from samples import make_dataframe, values
from support import run_reference_sql, get_physical_plan

from geostrata.functions.plane import unpack_cell
from geostrata.operators.communities import louvain
from geostrata.operators.components import label_connected_cells
from geostrata.operators.pagerank import pagerank
from geostrata.queries import movement

EDGE_SCHEMA = "src long, dst long, weight long"


def find_connected_components(cells: set) -> list[tuple]:
    roots = {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            key, y, x = cell = frontier.pop()
            if cell in cells and cell not in roots:
                roots[cell] = root[1:]
                frontier += [
                    (key, y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
                ]
    return sorted((*cell, *root) for cell, root in roots.items())


def compute_exact_pagerank(edges: list[tuple]) -> dict:
    node_index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        transitions[node_index[dst], node_index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def compute_modularity(edges: list[tuple], get_community) -> float:
    total_weight = sum(edge[2] for edge in edges)
    internal_weight = 0
    volumes = Counter()
    for src, dst, weight in edges:
        internal_weight += weight * (get_community(src) == get_community(dst))
        volumes[get_community(src)] += weight
        volumes[get_community(dst)] += weight
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def count_cell_transitions(data_dir: str, cells_per_degree: int) -> list[tuple]:
    """Return the transitions between distinct cells in a dataset as ``(src, dst, count)``."""
    coord_cols = ("previous_lat", "previous_lon", "latitude", "longitude")
    cell_exprs = ", ".join(
        f"floor({col} * {cells_per_degree})::BIGINT" for col in coord_cols
    )
    sql = f"SELECT {cell_exprs}, count(*) FROM steps WHERE gap_seconds <= 7200 GROUP BY ALL"
    rows = run_reference_sql(data_dir, sql)
    return [(row[:2], row[2:4], row[4]) for row in rows if row[:2] != row[2:4]]


@pytest.mark.parametrize("tile", [4, 256])
def test_connected_components_match_flood_fill(spark, tile):
    rng = random.Random(2)
    south, west = -34_700, -58_530
    turns = {(y, 180 if y % 4 == 1 else 0) for y in range(1, 171, 2)}
    snake = turns | {(y, x) for y in range(0, 171, 2) for x in range(181)}
    speckle = {
        (y, x) for y in range(70) for x in range(111, 181) if rng.random() < 0.38
    }
    shapes = {
        "snake": snake,
        "speckle": speckle,
        "corners": {(0, 180), (1, 0), (170, 180)},
    }
    cells = {
        (key, south + y, west + x) for key, shape in shapes.items() for y, x in shape
    }

    cells_df = make_dataframe(
        spark, list(cells), "key string, cell_y long, cell_x long"
    )
    labelled_df = label_connected_cells(cells_df, 1000, ["key"], tile)
    assert values(
        labelled_df.select(*cells_df.columns, *unpack_cell("root", "root"))
    ) == find_connected_components(cells)


def test_pagerank_matches_stationary_distribution(spark, either_join):
    rng = random.Random(4)
    pairs = {(rng.randrange(-20, 20), rng.randrange(-15, 30)) for _ in range(400)}
    edges = [(src, dst, rng.randint(1, 9)) for src, dst in pairs]
    ranks_df = pagerank(make_dataframe(spark, edges, EDGE_SCHEMA), tolerance=1e-7)
    scores = dict(values(ranks_df, "node", "score"))
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-6)


def test_pagerank_meets_tolerance_on_slowly_converging_cycle(spark):
    cycle_edges = [(node, (node + 1) % 40, 1) for node in range(40)]
    edges = cycle_edges + [(-src, 0, 1) for src in range(1, 200)]
    scores = dict(
        values(
            pagerank(make_dataframe(spark, edges, EDGE_SCHEMA), tolerance=1e-3),
            "node",
            "score",
        )
    )
    assert (
        sum(
            abs(scores[node] - expected)
            for node, expected in compute_exact_pagerank(edges).items()
        )
        < 2e-3
    )


def test_pagerank_iterations_do_not_shuffle_or_broadcast_edges(spark, monkeypatch):
    hub_edges = [(0, node, 1 + node % 3) for node in range(1, 1500)]
    edges = hub_edges + [(node, node // 2, 1) for node in range(1, 1500, 2)]
    edges_df = make_dataframe(spark, edges, EDGE_SCHEMA)
    plans = []
    original_checkpoint = type(edges_df).checkpoint

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(edges_df), "checkpoint", capture_plan)
    scores = dict(values(pagerank(edges_df, tolerance=1e-7), "node", "score"))
    assert scores == pytest.approx(compute_exact_pagerank(edges), rel=1e-6)
    assert "BroadcastExchange" not in plans[-1]
    assert "Arguments: hashpartitioning(dst" in plans[-1]
    assert "Arguments: hashpartitioning(src" not in plans[-1]


def test_louvain_recovers_planted_communities(spark, either_join):
    intra_edges = [(a, b, 5) for a in range(48) for b in range(a) if a // 8 == b // 8]
    inter_edges = [(node, (node + 8) % 48, 1) for node in range(0, 48, 8)]
    communities_df = louvain(
        make_dataframe(spark, intra_edges + inter_edges, EDGE_SCHEMA)
    )
    assert values(communities_df, "node", "community") == [
        (node, node // 8 * 8) for node in range(48)
    ]


def test_cell_flow_rank_matches_exact_pagerank(spark, folder):
    edges = count_cell_transitions(folder, 1000)
    ranked_cells = values(movement.cell_flow_rank(spark, folder))
    assert {row[:2]: row[4] for row in ranked_cells} == pytest.approx(
        compute_exact_pagerank(edges), rel=1e-9
    )
    for endpoint in (0, 1):
        weighted_degrees = Counter(
            edge[endpoint] for edge in edges for _ in range(edge[2])
        )
        assert all(
            row[2 + endpoint] == weighted_degrees[row[:2]] for row in ranked_cells
        )


def test_mobility_communities_have_higher_modularity_than_grid_baseline(spark, folder):
    edges = count_cell_transitions(folder, 200)
    cells = values(movement.mobility_communities(spark, folder))
    weighted_degrees = Counter(cell for *pair, count in edges for cell in pair * count)
    assert {row[:2]: row[2] for row in cells} == weighted_degrees
    grid_modularity = compute_modularity(
        edges, lambda cell: (cell[0] // 10, cell[1] // 10)
    )
    assert (
        compute_modularity(edges, {row[:2]: row[3] for row in cells}.get)
        > grid_modularity + 0.05
    )
