"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tallyhouse.llm.execution import checkpoint_and_clean_shuffle


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node that ``edges`` (``node``, ``peer``) connect to a smaller node.

    The root is the smallest node in the component. Nodes may be of any orderable type. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star, so even long chains converge quickly. Each step is
    a partial aggregation and a join whose skewed keys Spark splits, so no task collects all of a node's neighbours.
    """
    current_edges = checkpoint_and_clean_shuffle(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_and_clean_shuffle(
            _small_star(_large_star(current_edges))
        )
    return current_edges.withColumnRenamed("peer", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint, dropping self-loops and duplicates."""
    endpoints = greatest("node", "peer").alias("node"), least("node", "peer").alias(
        "peer"
    )
    return edges.filter("node != peer").select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node.

    The result is checkpointed because Spark splits skewed join keys only when both sides come directly from a shuffle.
    """
    return checkpoint_and_clean_shuffle(
        edges.groupBy("node").agg(F.min("peer").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_by_peer = _min_neighbours(edges).withColumnRenamed("node", "peer")
    return edges.join(min_by_peer, "peer", "left").select(
        "node", coalesce("smallest", "peer").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_by_node = _min_neighbours(edges)
    neighbour_edges = edges.join(min_by_node, "node").select("peer", "smallest")
    return _canonicalize_edges(min_by_node.union(neighbour_edges).toDF("node", "peer"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every component is a star, meaning that each node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, peer, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter("points_down = 1 AND degree > 1").count() == 0
