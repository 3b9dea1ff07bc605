"""Connected components of an undirected graph held as an edge table.

The algorithm alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each step is a grouping
and a join over the edge table.  The grouped side is checkpointed before the join, which
lets adaptive execution split the rows of a hub (a node with a large share of all edges);
nothing gathers a component into one task or the driver.  The edge table is checkpointed to
the shared checkpoint folder after every round to cut lineage, and the loop ends when
every component is a star around its smallest node (the fixed point of the two
steps); edges that already form such stars need no round at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import checkpoint_root


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (
        edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"))
        .where(F.col("lo").isNotNull() & (F.col("lo") != F.col("hi")))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # For every edge (u, v) with u < v, connect v to the smallest node of u's closed
    # neighbourhood; u's smaller neighbours are the lo ends of edges whose hi is u.
    # Duplicate edges may result; the small-star step that always follows is unaffected
    # by them and removes them, so no distinct (and no shuffle) is spent here.
    smaller = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m")).checkpoint()
    return e.join(smaller, e["lo"] == smaller["node"], "left").select(
        F.coalesce(F.col("m"), F.col("lo")).alias("lo"), F.col("hi")
    )


def _small_star(e: DataFrame) -> DataFrame:
    # For every node v, connect v and all its smaller neighbours to the smallest of them.
    smallest = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    joined = e.join(smallest, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    own = smallest.select(F.col("m").alias("lo"), F.col("hi"))
    return moved.unionByName(own).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    # The rounds have converged exactly when every component is a star around its
    # smallest node: each node is the larger end of at most one edge, and no node is
    # both the larger end of one edge and the smaller end of another.  One grouping
    # job decides it.
    roles = e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per_node = roles.groupBy("node").agg(F.sum("as_hi").alias("as_hi"), F.max("as_lo").alias("as_lo"))
    violations = per_node.where((F.col("as_hi") > 1) | ((F.col("as_hi") >= 1) & (F.col("as_lo") == 1)))
    return violations.limit(1).count() == 0


def connected_components(nodes: DataFrame, node: str, edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` lists the nodes (column ``node``; isolated nodes are their own
    component); ``edges`` holds undirected edges in ``src``/``dst`` (duplicates and
    self-loops are ignored).  Returns columns ``node`` and ``component``.
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges, src, dst).checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
    labels = current.select(F.col("hi").alias("_node"), F.col("lo").alias("component"))
    distinct_nodes = nodes.select(F.col(node).alias("_node")).where(F.col("_node").isNotNull()).distinct()
    return distinct_nodes.join(labels, "_node", "left").select(
        F.col("_node").alias("node"), F.coalesce(F.col("component"), F.col("_node")).alias("component")
    )
