"""Connected parts of the link network.

Components are found with the alternating large-star / small-star scheme of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each round is two combinable ``min`` aggregates and two joins over an edge
list, and the number of rounds grows with the logarithm of the node count, not
with the network's diameter as plain label propagation would (a long road is
a very long chain).  Nothing is collected per node: a hub node's minimum is one
aggregate row, whatever its degree.  Each round's edges are checkpointed to
the session's shared checkpoint folder, so the lineage never grows and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.session import checkpoint_root


def _normalized(df: DataFrame, x: str, y: str) -> DataFrame:
    return (
        df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every node to the smallest node of its neighbourhood, from the
    side of each smaller end."""
    both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).checkpoint()
    moved = pairs.join(mins, pairs.a == mins.u).select(F.col("b").alias("x"), F.col("m").alias("y"))
    return _normalized(moved, "x", "y")


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    mins = pairs.groupBy("b").agg(F.min("a").alias("m")).checkpoint()
    moved = pairs.join(mins, "b").select(F.col("a").alias("x"), F.col("m").alias("y")).unionByName(
        mins.select(F.col("b").alias("x"), F.col("m").alias("y"))
    )
    return _normalized(moved, "x", "y")


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of an undirected edge list with its component.

    ``edges`` has ``src, dst``; rows with a NULL end are ignored.  Returns
    ``node_id, component`` where ``component`` is the smallest node id
    reachable from the node.  A node whose only edges are loops is its own
    component.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    clean = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    vertices = (
        clean.select(F.col("src").alias("node_id"))
        .unionByName(clean.select(F.col("dst").alias("node_id")))
        .distinct()
    )
    pairs = _normalized(clean, "src", "dst").checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(pairs)).checkpoint()
        same = nxt.count() == pairs.count() and nxt.join(pairs, ["a", "b"], "left_anti").isEmpty()
        pairs = nxt
        if same:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # Settled edges form stars: each non-root node has one edge to its root.
    roots = pairs.select(F.col("b").alias("node_id"), F.col("a").alias("component"))
    return vertices.join(roots, "node_id", "left").select(
        "node_id", F.coalesce(F.col("component"), F.col("node_id")).alias("component")
    )
