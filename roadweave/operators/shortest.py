"""Shortest ways from every node of a network to the nearest of many places.

Most nodes have a place a few links away.  So distances are first passed on from node to node, each time only
by nodes whose distance fell in the round before.  All of that together costs about as much as one pass over the links.

Where places are far apart that would take as many rounds as the longest way has links.
After a few dozen rounds nodes are taken out of the network instead.  A node that goes leaves direct links between
its neighbours, as long as the ways through it, so distances between the others stay the same.
In one round go nodes with few neighbours of which no two are next to each other: about a third
of a chain of any length.  So rounds grow with the logarithm of the network.  Then the nodes
come back in reverse order, each nearest by way of one of its former neighbours.

Nodes with few neighbours go first.  Once too few of them are left, nodes with twice as many may
go.  What remains above the last limit is a small dense core, in which distances are passed on
until none falls.  Every round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.session import checkpoint_root
from roadweave.sources.stage import replace_table

# Rounds in which distances are passed on before nodes are taken out.
PASSES = 30
# Most neighbours of a node that goes: at first, and at last.
FEW, MANY = 4, 32
# The limit rises once a round takes out less than this share of the nodes.
ENOUGH = 0.1


def _shortest(steps: DataFrame) -> DataFrame:
    """The shortest of the links between two nodes, or from a node to a place."""
    return steps.groupBy("a", "b").agg(F.min(F.struct("m", "place")).alias("_s")).select("a", "b", "_s.m", "_s.place")


def _picked(steps: DataFrame, few: int, turn: int) -> DataFrame:
    """Nodes with few neighbours, none next to another: a hash decides between neighbours."""
    draw = F.xxhash64("a", F.lit(turn))
    able = steps.groupBy("a").agg(F.count("b").alias("n")).filter(F.col("n") <= few).select("a", draw.alias("draw"))
    rivals = steps.filter(F.col("b").isNotNull()).join(able, "a").groupBy(F.col("b").alias("a")).agg(F.min("draw").alias("other"))
    return able.join(rivals, "a", "left").filter(F.col("other").isNull() | (F.col("draw") < F.col("other"))).select("a")


def _best(rows: DataFrame) -> DataFrame:
    """The nearest place of each node."""
    return rows.groupBy("a").agg(F.min(F.struct("m", "place")).alias("_s")).select("a", "_s.m", "_s.place")


def _passed_on(steps: DataFrame, known: DataFrame, root: str, rounds: int | None = None) -> tuple[DataFrame, bool]:
    """``a, m, place`` of each node after distances were passed on, and whether none can fall any more.

    ``steps`` lead from ``a`` to ``b`` and are listed in both directions, ``known`` are the first distances.  Steps
    stay dealt by node, so that a round only moves the distances that fell.
    """
    spark, turn, done = steps.sparkSession, 0, False
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = steps.select("a", "b", "m").repartition(parts, "b").persist(StorageLevel.MEMORY_AND_DISK)
    _best(known).write.parquet(f"{root}/turn=0")
    try:
        while not done and turn != rounds:
            turn += 1
            so_far = spark.read.parquet(root)
            fell = so_far.filter(F.col("turn") == turn - 1).select(F.col("a").alias("b"), F.col("m").alias("_m"), "place")
            passed = _best(held.join(fell, "b").select("a", (F.col("m") + F.col("_m")).alias("m"), "place"))
            before = so_far.groupBy("a").agg(F.min("m").alias("_m"))
            passed.join(before, "a", "left").filter("_m is null or m < _m").select("a", "m", "place").write.parquet(f"{root}/turn={turn}")
            done = spark.read.parquet(f"{root}/turn={turn}").isEmpty()
    finally:
        held.unpersist()
    return _best(spark.read.parquet(root)), done


def nearest_places(links: DataFrame, places: DataFrame) -> DataFrame:
    """``node_id, distance_m, place`` for every node from which a place can be reached.

    ``links`` has ``a, b, m``: two nodes and the metres between them, passable both ways.
    ``places`` has ``node_id, m, place``: how far a place is from a node next to it.
    """
    spark = links.sparkSession
    root = f"{checkpoint_root(spark).rstrip('/')}/shortest-{uuid.uuid4().hex}"
    both = links.select("a", "b", "m").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "m")).filter("a != b")
    both = replace_table(both, f"{root}/links")
    known, done = _passed_on(both, places.select(F.col("node_id").alias("a"), "m", "place"), f"{root}/near", PASSES)
    if done:
        return known.select(F.col("a").alias("node_id"), F.col("m").alias("distance_m"), "place")

    none = F.lit(None).cast("long")
    # a place is a link without a second node
    steps = both.withColumn("place", none).unionByName(known.select("a", none.alias("b"), "m", "place"))
    steps = replace_table(_shortest(steps), f"{root}/steps-0")
    few, turn, left = FEW, 0, steps.select("a").distinct().count()
    while left and few <= MANY:
        turn += 1
        picked = _picked(steps, few, turn)
        # at most `few` neighbours and one place a node
        out = steps.join(picked, "a", "left_semi").groupBy("a").agg(F.collect_list(F.struct("b", "m", "place")).alias("next"))
        out = replace_table(out, f"{root}/out-{turn}")
        one = out.select("next", F.explode("next").alias("x")).filter("x.b is not null")
        through = one.select("x", F.explode("next").alias("y")).filter("y.b is null or y.b != x.b")
        through = through.select(F.col("x.b").alias("a"), F.col("y.b").alias("b"), (F.col("x.m") + F.col("y.m")).alias("m"), F.col("y.place").alias("place"))
        gone = out.select("a")
        rest = steps.join(gone, "a", "left_anti").join(gone.select(F.col("a").alias("b")), "b", "left_anti")
        steps = replace_table(_shortest(rest.unionByName(through)), f"{root}/steps-{turn}")
        before, left = left, steps.select("a").distinct().count()
        if before - left < ENOUGH * before:
            few *= 2

    known, _ = _passed_on(steps.filter("b is not null"), steps.filter("b is null").select("a", "m", "place"), f"{root}/core")
    known.write.parquet(f"{root}/known/turn={turn + 1}")
    while turn:
        known = spark.read.parquet(f"{root}/known").select(F.col("a").alias("_b"), F.col("m").alias("_m"), F.col("place").alias("_place"))
        ways = spark.read.parquet(f"{root}/out-{turn}").select("a", F.explode("next").alias("x")).select("a", "x.*")
        far = ways.filter("b is not null").join(known, F.col("b") == F.col("_b")).select("a", (F.col("m") + F.col("_m")).alias("m"), F.col("_place").alias("place"))
        _best(ways.filter("b is null").select("a", "m", "place").unionByName(far)).write.parquet(f"{root}/known/turn={turn}")
        turn -= 1
    return spark.read.parquet(f"{root}/known").select(F.col("a").alias("node_id"), F.col("m").alias("distance_m"), "place")
