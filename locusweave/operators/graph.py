"""Graph algorithms as iterated joins, with lineage cut by tables or checkpoints in the shared work folder.

Each iteration is a distributed join plus aggregation; the driver only sees a convergence count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusweave.session import stored, work_root


def ancestor_closure(edges: DataFrame) -> DataFrame:
    """Every (node, ancestor, distance) reachable over ``edges`` (columns child, parent).

    Path doubling: each round joins the pairs that the last round found or shortened with all pairs,
    on either side, and keeps the fewest edges per pair. After round k every pair within 2**k edges
    has its shortest distance, so an ontology of depth D needs about log2(D) + 1 rounds. The loop ends
    with a round that changes nothing. A node is never its own ancestor, and cycles end.
    """
    work_root(edges.sparkSession)
    closure = (
        edges.select(F.col("child").alias("node"), F.col("parent").alias("ancestor"))
        .where(F.col("node") != F.col("ancestor"))
        .distinct()
        .select("node", "ancestor", F.lit(1).alias("distance"), F.lit(True).alias("changed"))
        .checkpoint()
    )
    while not closure.where("changed").isEmpty():
        changed = closure.where("changed")
        longer = _joined_paths(changed, closure).unionByName(_joined_paths(closure.where("NOT changed"), changed))
        closure = (
            closure.withColumn("changed", F.lit(False))
            .unionByName(longer.withColumn("changed", F.lit(True)))
            .groupBy("node", "ancestor")
            .agg(F.min(F.struct("distance", "changed")).alias("best"))  # of equal distances, the old one
            .select("node", "ancestor", "best.distance", "best.changed")
            .checkpoint()
        )
    return closure.drop("changed")


def _joined_paths(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Paths of ``lower`` carried on by those of ``upper`` that begin where they end."""
    a, b = lower.alias("a"), upper.alias("b")
    return a.join(b, F.col("a.ancestor") == F.col("b.node")).where(F.col("a.node") != F.col("b.ancestor")).select(
        "a.node", "b.ancestor", (F.col("a.distance") + F.col("b.distance")).alias("distance")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` has columns src, dst (undirected; self-loops keep isolated nodes; links with a null end
    are ignored). Returns node, label.

    Alternating star contraction: each round hangs the larger neighbours of every node on its
    smallest neighbour, then does the same for the smaller ones. Components shrink to stars in about
    log(size) rounds, so a long chain needs few of them, and the number of links never grows.
    """
    ends = stored(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()), "links")
    links = (
        ends.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    seen = None
    while True:
        links = stored(_hang_smaller(_hang_larger(links)), "stars")
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).head())
        if state == seen:
            break
        seen = state
    nodes = ends.select(F.col("src").alias("node")).union(ends.select("dst")).distinct()
    return nodes.join(links, nodes["node"] == links["high"], "left").select(
        "node", F.coalesce("low", "node").alias("label")
    )


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least")
    )
    return (
        links.join(smallest, links["low"] == smallest["node"])
        .select("high", F.col("least").alias("low"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").where(F.col("low") != F.col("least"))
    return smallest.toDF("high", "low").union(others.select("low", "least")).distinct()
