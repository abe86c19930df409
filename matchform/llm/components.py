"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.staging import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, its ``root``. Roots themselves are omitted.

    ``input_edges`` has two columns of the same orderable type. The number of iterations is logarithmic in the
    length of the longest path, and no step collects a node's adjacency list.
    """
    edges = stage(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS points), struct(root AS node, 0 AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(points) > 0 AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return stage(
        edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = edges.join(_find_min_neighbors(edges), F.expr("root = hub"), "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = edges.join(_find_min_neighbors(edges), F.expr("node = hub"))
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
