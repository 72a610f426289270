"""Connected components by alternating small-star and large-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in a
polylogarithmic number of iterations regardless of graph diameter, and never increases the number of edges.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from skillmarket.operators.relational import salted_join
from skillmarket.sources.scratch import drop_materialized, materialize


def build_edges_by_key(df: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node sharing its ``key``, instead of generating all pairs."""
    memberships = materialize(df.select("node", "key").distinct(), "memberships")
    shared_keys = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    return salted_join(memberships, shared_keys, "key", "node").select("node", "lowest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node of its ``component``.

    The minimum nodes themselves are omitted, so a node without a row is its own component ID.
    """
    src, dst = edges.columns
    links = _materialize_edges(edges.select(greatest(src, dst), least(src, dst)))
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(links):
        previous_links = links
        links = _materialize_edges(next(steps)(links))
        drop_materialized(previous_links)
    return links.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges from a higher ``child`` to a lower ``parent``, dropping self-loops."""
    links = edges.toDF("child", "parent").filter(col("child") != col("parent"))
    return materialize(links.distinct(), "links")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no parent is itself a child."""
    endpoints = links.unpivot([], ["child", "parent"], "role", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("role") == "child").alias("is_child"), count("*").alias("links")
    )
    return nodes.filter(col("is_child") & (col("links") > 1)).isEmpty()


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star operation: connect each node and its other parents to its minimum parent."""
    joined = salted_join(links, _get_min_parents(links), "child", "parent")
    return joined.selectExpr("IF(parent = lowest, child, parent)", "lowest")


def _large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star operation: connect each node's children to its minimum parent."""
    grandparents = _get_min_parents(links).withColumnRenamed("child", "parent")
    return salted_join(links, grandparents, "parent", "child", "left").select(
        "child", coalesce("lowest", "parent")
    )
