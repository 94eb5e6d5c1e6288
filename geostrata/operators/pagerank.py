"""Weighted PageRank by power iteration, with one join and one aggregation per iteration."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
)

from geostrata.session import (
    bind_to_session,
    create_loop_session,
    materialize,
    materialize_with_metrics,
)

# Number of iterations that run as a single job between checkpoints.
ITERATIONS_PER_PASS = 8

# Adjacency lists longer than this are split across multiple rows.
_LINKS_PER_ROW = 1024


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``node``, ``weight_out``, ``weight_in`` and PageRank ``score`` for a directed graph.

    ``edges`` must have one row per (``src``, ``dst``) pair with a positive ``weight``, which bounds
    each node's degree by the node count. Dangling nodes teleport uniformly. The scores sum to 1,
    and their L1 error is approximately bounded by ``tolerance``.
    """
    edges, edge_metrics = materialize_with_metrics(edges, edges=count("*"))
    caller_session = edges.sparkSession
    edges = bind_to_session(
        create_loop_session(caller_session, edge_metrics["edges"]), edges
    )
    endpoints_sql = (
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, weight_out, weight_in)"
    )
    nodes = materialize(
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
    )
    links = _build_adjacency_lists(edges, damping)

    # Teleportation is uniform, so the scores are proportional to the solution of
    # rank = 1 + damped inflow. Each pass's increment is at most ``decay`` times the previous one.
    decay = damping**ITERATIONS_PER_PASS
    ranks = nodes.selectExpr("node", "1D AS rank")
    total_rank = 0.0
    error_bound = math.inf
    while error_bound > tolerance * total_rank:
        ranks, rank_metrics = materialize_with_metrics(
            _run_iterations(ranks, links), total=expr("nvl(sum(rank), 0)")
        )
        total_rank, error_bound = rank_metrics["total"], (
            rank_metrics["total"] - total_rank
        ) * decay / (1 - decay)
    scores = ranks.select("node", (col("rank") / total_rank).alias("score"))
    return bind_to_session(caller_session, nodes.join(scores, "node"))


def _build_adjacency_lists(edges: DataFrame, damping: float) -> DataFrame:
    """Group edges by ``src`` into ``targets`` arrays of ``dst`` and its ``share`` of the rank.

    Each node gets a zero-weight self-loop so that nodes without incoming edges stay in the result.
    The lists are stored partitioned and sorted by ``src``, so each iteration shuffles only ranks.
    """
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    src_window = Window.partitionBy("src")
    share = try_divide(damping * col("weight"), F.sum("weight").over(src_window))
    num_buckets = ceil(count("*").over(src_window) / _LINKS_PER_ROW)
    return materialize(
        edges.select("src", "dst", "weight")
        .union(nodes.selectExpr("src", "src AS dst", "0L AS weight"))
        .select(
            "src",
            pmod(xxhash64("dst"), num_buckets).alias("row_no"),
            struct("dst", coalesce(share, lit(0.0)).alias("share")).alias("target"),
        )
        .groupBy("src", "row_no")
        .agg(collect_list("target").alias("targets"))
        .select("src", "targets")
        .sortWithinPartitions("src")
    )


def _run_iterations(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Apply one pass of iterations as a single SQL statement, so the plan is analysed only once.

    The merge hint prevents a broadcast of ``links``, which would collect the whole graph on the
    driver in every pass.
    """
    query = "{ranks}"
    for _ in range(ITERATIONS_PER_PASS):
        query = f"""(
            SELECT /*+ MERGE(links) */ dst AS node, 1 + sum(share * rank) AS rank
            FROM {{links}} AS links JOIN {query} ON src = node
            LATERAL VIEW OUTER inline(targets) AS dst, share
            GROUP BY dst
        )"""
    return ranks.sparkSession.sql(query, ranks=ranks, links=links)
