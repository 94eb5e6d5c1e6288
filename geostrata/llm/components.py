"""Connected components of a graph of any size and diameter.

Alternates large-star and small-star steps until every component is a star centered on its minimum
node (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014). This converges in a logarithmic
number of iterations, never increases the edge count, and never collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geostrata.operators.joins import Lookup
from geostrata.session import materialize_as_table


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node ID in its component.

    ``edges`` has two columns of numeric node IDs and is treated as undirected.
    """
    valid_edges = edges.toDF("one", "other").where("one != other")
    star_edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        star_edges = materialize_as_table(star_edges.distinct())
        symmetric = star_edges.union(star_edges.select("root", "node"))
        stats = symmetric.groupBy("node").agg(
            expr("min(root) least"), expr("count(*) n")
        )
        # Only nodes with a smaller neighbour and degree above one have edges to rewire.
        hubs = Lookup.build(
            stats.where("least < node AND n > 1").select("node", "least"), "node"
        )
        if not hubs.size_bytes:
            return star_edges
        star_edges = _small_star(_large_star(star_edges, hubs))


def _large_star(edges: DataFrame, hubs: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.selectExpr("node AS greater", "root AS node")
    joined = hubs.join(reversed_edges, spread_by=("greater",))
    return joined.selectExpr("greater AS node", "coalesce(least, node) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = Lookup.build(
        edges.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    joined = min_neighbours.join(edges, spread_by=("root",))
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
