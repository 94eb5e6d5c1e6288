"""Community detection using Louvain modularity optimisation (Blondel et al., 2008).

Each iteration finds every node's best neighbouring community with one join and two aggregations,
then updates all nodes synchronously. Once modularity stops improving, each community is collapsed
into a single node so that the next level can merge whole communities. Edge weights are first
summed per node pair, which bounds a node's edge count by the number of nodes.
"""

import math
from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from geostrata.operators.joins import Lookup
from geostrata.session import (
    bind_to_session,
    create_loop_session,
    materialize_as_table,
    materialize_with_metrics,
    attach_observation,
)


def louvain(
    edges: DataFrame,
    initial_community: Callable[[str], Column] = col,
    tolerance: float = 0.004,
) -> DataFrame:
    """Return each ``node``, its weighted ``degree`` and its ``community`` (the smallest member ID).

    ``edges`` is treated as undirected and has ``src`` and ``dst`` (both ``bigint``) and a positive
    ``weight``. ``initial_community`` defines the starting assignment, and the result never has
    lower modularity. The search stops when a level improves modularity by at most ``tolerance``.
    """
    # Zero-weight self-loops ensure that each node's current community is among its candidates.
    symmetric_sql = (
        "stack(4, src, dst, weight, dst, src, weight, src, src, 0L, dst, dst, 0L)"
    )
    graph, observation = attach_observation(
        _sum_edge_weights(edges.selectExpr(f"{symmetric_sql} AS (src, dst, weight)")),
        edges=count("*"),
        weight=F.sum("weight"),
    )
    graph = materialize_as_table(graph)
    metrics = observation.get
    if not metrics["edges"]:
        return _initialise_nodes(graph, initial_community)

    graph = bind_to_session(
        create_loop_session(edges.sparkSession, metrics["edges"]), graph
    )
    nodes, modularity = _optimise_modularity(
        graph, _initialise_nodes(graph, initial_community), metrics["weight"], tolerance
    )
    assignments, gain = nodes, math.inf
    while gain > tolerance:
        graph = materialize_as_table(
            _sum_edge_weights(_relabel(graph, assignments, "src", "dst"))
        )
        assignments, new_modularity = _optimise_modularity(
            graph, _initialise_nodes(graph, col), metrics["weight"], tolerance
        )
        nodes = _relabel(nodes, assignments, "community")
        modularity, gain = new_modularity, new_modularity - modularity
    nodes = bind_to_session(edges.sparkSession, nodes)
    return nodes.withColumn(
        "community", F.min("node").over(Window.partitionBy("community"))
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _initialise_nodes(
    graph: DataFrame, initial_community: Callable[[str], Column]
) -> DataFrame:
    degrees = graph.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", initial_community("node"))


def _relabel(df: DataFrame, assignments: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their community labels."""
    labels = Lookup.scan(
        assignments.selectExpr("node AS old", "community AS new"), "old"
    )
    for column in columns:
        joined = labels.join(df.withColumn("old", col(column)), spread_by=())
        df = joined.withColumn(column, col("new")).drop("old", "new")
    return df


def _optimise_modularity(
    graph: DataFrame, nodes: DataFrame, total_weight: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best assignment found and its modularity.

    Iterations alternate between allowing moves to lower and to higher labels, which stops two
    nodes from swapping communities indefinitely. An iteration that lowers modularity is discarded.
    """
    best, modularity = _find_best_communities(graph, nodes, total_weight)
    directions = cycle(("least", "greatest"))
    stalled_iterations = 0
    while stalled_iterations < 2:
        moved = best.withColumn(
            "community", expr(f"{next(directions)}(community, preferred)")
        )
        candidate, new_modularity = _find_best_communities(graph, moved, total_weight)
        stalled_iterations = (
            0 if new_modularity > modularity + tolerance else stalled_iterations + 1
        )
        if new_modularity > modularity:
            best, modularity = candidate, new_modularity
    return best.select("node", "degree", "community"), modularity


def _find_best_communities(
    graph: DataFrame, nodes: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Return ``nodes`` with each node's ``preferred`` community, and the current modularity.

    A candidate community's gain is its edge weight to the node minus the weight expected in a
    random graph, which depends on its other members' ``share`` of the total weight.
    """
    share_sql = f"sum(degree) OVER (PARTITION BY community) / {total_weight} AS share"
    neighbours = Lookup.build(
        nodes.selectExpr("node AS dst", "community AS option", share_sql), "dst"
    )
    candidates = (
        neighbours.join(graph, spread_by=())
        .groupBy(expr("src AS node"), "option", "share")
        .agg(
            expr("sum(weight) AS weight"),
            expr("sum(if(src = dst, 0, weight)) AS links"),
            expr("bool_or(src = dst) AS is_own"),
        )
        .selectExpr("*", "sum(weight) OVER (PARTITION BY node) AS degree")
    )
    gain_sql = f"links - degree * (share - if(is_own, degree / {total_weight}, 0))"
    best_communities, metrics = materialize_with_metrics(
        candidates.groupBy("node", "degree").agg(
            expr("max(option) FILTER (WHERE is_own) AS community"),
            expr(f"max(struct({gain_sql}, is_own, option)).option AS preferred"),
            expr("sum(weight - degree * share) FILTER (WHERE is_own) AS surplus"),
        ),
        surplus=F.sum("surplus"),
    )
    return best_communities, metrics["surplus"] / total_weight
