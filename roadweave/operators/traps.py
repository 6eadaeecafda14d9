"""Places that one-way roads let vehicles enter but not leave, or leave but not enter.

Passing on from node to node what can be reached takes as many rounds as the longest way has roads.
Here nodes are taken out of the network instead.  A node that goes leaves a direct arc from each node
before it to each node after it, so what the others reach stays the same.  In one round go nodes
with few neighbours of which no two are next to each other, so rounds grow with the logarithm of
the network.  Then the nodes come back in reverse order, and each is judged by its neighbours at the time it went:

* Nodes reach each other if they are in the same *circle*.  A node is in the circle that has both a node
  before it and a node after it.  There is one at most, else it is a circle of its own.
* The core, the largest circle of an area, stays to the end as a single node.  It leads to a node if it
  leads to one before it, and can be reached from a node if it can from one after it.

Once few nodes go in a round, nodes with twice as many neighbours may go.  Street networks are nearly flat, so
the arcs that are added stay few.  Every round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.operators.graph import connected_components
from roadweave.session import checkpoint_root
from roadweave.sources.stage import replace_table

# Most neighbours of a node that goes in the first round.
FEW = 4
# The limit rises once a round takes out less than this share of the nodes.
ENOUGH = 0.1


def _taken_out(arcs: DataFrame, stay: DataFrame | None, root: str) -> int:
    """Take nodes out until no arcs ``a, b`` are left; returns the number of rounds.

    Round ``n`` stores ``a, b, after`` at ``root/out-n``: each node ``a`` that went and its neighbours ``b``,
    with ``after`` where the arc leads to ``b``.  Nodes in ``stay`` (``a``) never go.
    """
    arcs = replace_table(arcs.filter("a != b").distinct(), f"{root}/arcs-0")
    few, turn, left = FEW, 0, None
    while not arcs.isEmpty():
        turn += 1
        sides = arcs.select("a", "b", F.lit(True).alias("after")).unionByName(arcs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(False).alias("after")))
        near = replace_table(sides.groupBy("a", "b").agg(F.bool_or("after").alias("after"), F.bool_or(~F.col("after")).alias("before")), f"{root}/near-{turn}")
        able = near.groupBy("a").agg(F.count("b").alias("n")).filter(F.col("n") <= few).select("a", F.xxhash64("a", F.lit(turn)).alias("draw"))
        if stay is not None:
            able = able.join(stay, "a", "left_anti")
        rivals = near.join(able, "a").groupBy(F.col("b").alias("a")).agg(F.min("draw").alias("other"))
        picked = able.join(rivals, "a", "left").filter("other is null or draw < other").select("a")
        out = replace_table(near.join(picked, "a").select("a", "b", F.explode(F.array_compact(F.array(F.when(F.col("after"), True), F.when(F.col("before"), False)))).alias("after")), f"{root}/out-{turn}")
        through = out.filter("not after").select("a", F.col("b").alias("_from")).join(out.filter("after").select("a", F.col("b").alias("_to")), "a")
        gone = out.select("a").distinct()
        rest = arcs.join(gone, "a", "left_anti").join(gone.select(F.col("a").alias("b")), "b", "left_anti").select("a", "b")
        arcs = replace_table(rest.unionByName(through.select(F.col("_from").alias("a"), F.col("_to").alias("b"))).filter("a != b").distinct(), f"{root}/arcs-{turn}")
        before, left = left, near.select("a").distinct().count()
        if before is not None and before - left < ENOUGH * before:
            few *= 2
    return turn


def _circles(nodes: DataFrame, arcs: DataFrame, root: str) -> DataFrame:
    """``node_id, circle``: nodes that reach each other along ``arcs`` have the same circle, a node in it."""
    spark, turn = nodes.sparkSession, _taken_out(arcs, None, root)
    # `circle` is only stored for nodes that went; the others are circles of their own
    nodes.limit(0).select("node_id", F.col("node_id").alias("circle")).write.parquet(f"{root}/known/turn={turn + 1}")
    while turn:
        known = spark.read.parquet(f"{root}/known").select(F.col("node_id").alias("b"), "circle")
        sides = spark.read.parquet(f"{root}/out-{turn}").join(known, "b", "left").select("a", "after", F.coalesce("circle", "b").alias("circle"))
        shared = sides.groupBy("a", "circle").agg((F.bool_or("after") & F.bool_or(~F.col("after"))).alias("both"))
        found = shared.groupBy(F.col("a").alias("node_id")).agg(F.max(F.when(F.col("both"), F.col("circle"))).alias("circle"))
        found.select("node_id", F.coalesce("circle", "node_id").alias("circle")).write.parquet(f"{root}/known/turn={turn}")
        turn -= 1
    known = spark.read.parquet(f"{root}/known").select("node_id", "circle")
    return nodes.join(known, "node_id", "left").select("node_id", F.coalesce("circle", "node_id").alias("circle"))


def _reached(cores: DataFrame, arcs: DataFrame, root: str) -> DataFrame:
    """``circle, enters, leaves``: whether a core leads to the circle, and the circle to a core."""
    spark = cores.sparkSession
    turn = _taken_out(arcs, cores.select(F.col("circle").alias("a")), root)
    cores.select("circle", F.lit(True).alias("enters"), F.lit(True).alias("leaves")).write.parquet(f"{root}/known/turn={turn + 1}")
    while turn:
        known = spark.read.parquet(f"{root}/known").select(F.col("circle").alias("b"), "enters", "leaves")
        sides = spark.read.parquet(f"{root}/out-{turn}").join(known, "b", "left")
        any_of = lambda side, flag: F.coalesce(F.bool_or(side & F.col(flag)), F.lit(False)).alias(flag)
        sides.groupBy(F.col("a").alias("circle")).agg(any_of(~F.col("after"), "enters"), any_of(F.col("after"), "leaves")).write.parquet(f"{root}/known/turn={turn}")
        turn -= 1
    return spark.read.parquet(f"{root}/known").select("circle", "enters", "leaves")


def oneway_traps(roads: DataFrame) -> DataFrame:
    """``node_id, core, problem`` of each node outside the core of its area.

    ``roads`` have ``a, b, oneway``: they lead from ``a`` to ``b``, and back unless ``oneway`` is true.  An area is
    what hangs together when directions are ignored.  Its core is the largest set of nodes that all reach each
    other, of equally large ones that with the lowest node, which names it.  ``problem`` is ``no_way_out`` if
    only the core leads to the node, ``no_way_in`` if only the node leads to the core, else ``neither``.
    """
    root = f"{checkpoint_root(roads.sparkSession).rstrip('/')}/traps-{uuid.uuid4().hex}"
    back = roads.filter("not oneway").select(F.col("b").alias("a"), F.col("a").alias("b"))
    arcs = replace_table(roads.select("a", "b").unionByName(back).distinct(), f"{root}/arcs")
    areas = replace_table(connected_components(arcs.select(F.col("a").alias("src"), F.col("b").alias("dst"))), f"{root}/areas")
    # what two-way roads connect is in one circle anyway
    joined = connected_components(roads.filter("not oneway").select(F.col("a").alias("src"), F.col("b").alias("dst")))
    parts = replace_table(areas.select("node_id").join(joined, "node_id", "left").select("node_id", F.coalesce("component", "node_id").alias("part")), f"{root}/parts")
    part = lambda end: parts.select(F.col("node_id").alias(end), F.col("part").alias(f"_{end}"))
    oneway = roads.filter("oneway").join(part("a"), "a").join(part("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    found = _circles(parts.select(F.col("part").alias("node_id")).distinct(), oneway, f"{root}/circles").withColumnRenamed("node_id", "part")
    circles = replace_table(parts.join(found, "part").select("node_id", "circle"), f"{root}/circle-of")

    sizes = circles.join(areas, "node_id").groupBy("component", "circle").agg(F.count("node_id").alias("n"), F.min("node_id").alias("core"))
    largest = sizes.groupBy("component").agg(F.min(F.struct((-F.col("n")).alias("n"), "core", "circle")).alias("_c"))
    cores = replace_table(largest.select("component", "_c.core", "_c.circle"), f"{root}/cores")

    name = lambda end: circles.select(F.col("node_id").alias(end), F.col("circle").alias(f"_{end}"))
    between = arcs.join(name("a"), "a").join(name("b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    reached = _reached(cores, between, f"{root}/reached")
    outside = circles.join(cores.select("circle"), "circle", "left_anti").join(reached, "circle", "left")
    problem = F.when(F.col("enters"), "no_way_out").when(F.col("leaves"), "no_way_in").otherwise("neither")
    return outside.join(areas, "node_id").join(cores.select("component", "core"), "component").select("node_id", "core", problem.alias("problem"))
