"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation with a map-side combine followed by a salted join, so no task collects a node's
adjacency list. The edge count never grows, and even a path graph converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.stages import store
from zonecast.operators.skew import join_salted


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given (``left``, ``right``) edges.

    Nodes can be of any orderable type. Root nodes do not get an output row.
    """
    directed_edges = input_edges.filter("left != right").select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = store(directed_edges.distinct())
    while True:
        node_stats = store(_compute_node_stats(edges))
        if node_stats.filter("n_smaller > 0 AND n_smaller + n_larger > 1").isEmpty():
            return edges
        edges = store(_small_star(_large_star(edges, node_stats), node_stats))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Count each node's smaller and larger neighbours, and find the ``smallest`` of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "node", "neighbour"
    )
    return symmetric_edges.groupBy("node").agg(
        F.expr("count_if(neighbour < node) AS n_smaller"),
        F.expr("count_if(neighbour > node) AS n_larger"),
        F.expr("least(node, min(neighbour)) AS smallest"),
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    roots = node_stats.filter("n_larger > 0").selectExpr(
        "node AS root", "smallest", "n_larger AS n_rows"
    )
    return join_salted(edges, roots, "root", spread_by="node").selectExpr(
        "node", "smallest AS root"
    )


def _small_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = edges.distinct()
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = join_salted(
        edges,
        min_roots,
        "node",
        "root",
        sizes=node_stats.selectExpr("node", "n_smaller AS n_rows"),
    )
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
