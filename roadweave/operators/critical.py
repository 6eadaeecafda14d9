"""Links whose loss would cut a network in two, and how much each cuts off.

A walk through the network finds them on one machine, but has as many steps as there are links.
Here every step is a join or an aggregate over all links, and steps grow with the logarithm:

1. A spanning forest.  Each part of the network takes in its lowest link to another part, until
   no links between parts are left.  Only links of the forest can be critical.
2. Each tree is walked round, along every link once in each direction.  The next pass is known at
   each node, so what comes after a pass is summed by looking ahead twice as far each time.
3. The passes between the two of a link lie on one side of it.  Their sums tell how many nodes are there,
   and whether a link outside the forest leads across.  Such a link has the same random 128 bits at both ends.
   In an exclusive or they vanish if both ends are on one side, so all bits are zero where
   nothing leads across.  Otherwise they are zero with a probability of 2**-128.

Every round is stored, so a lost executor costs one round at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadweave.session import checkpoint_root
from roadweave.sources.stage import replace_table


def _heads(joined: DataFrame, root: str) -> DataFrame:
    """``part, head``: the part at which the row of joined parts ``part, to`` ends.

    A part with itself as ``to`` is the head.  Parts whose head is known aren't looked up again.
    """
    rows, turn, left = replace_table(joined.withColumn("done", F.col("part") == F.col("to")), f"{root}/0"), 0, True
    while left:
        turn += 1
        known = rows.select(F.col("part").alias("to"), F.col("to").alias("_to"), F.col("done").alias("_done"))
        further = rows.filter("not done").join(known, "to").select("part", F.col("_to").alias("to"), F.col("_done").alias("done"))
        rows = replace_table(rows.filter("done").unionByName(further), f"{root}/{turn}")
        left = not rows.filter("not done").isEmpty()
    return rows.select("part", F.col("to").alias("head"))


def spanning_forest(links: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """``link_id`` of the links in the forest, and ``node_id, part`` of every node.

    ``links`` have ``link_id, a, b`` with two different nodes.  ``part`` is a node of the same tree.
    Tables are written below ``root``.
    """
    spark = links.sparkSession
    between, turn = replace_table(links.select("link_id", "a", "b"), f"{root}/between-0"), 0
    parts = replace_table(between.select(F.explode(F.array("a", "b")).alias("node_id")).distinct().withColumn("part", F.col("node_id")), f"{root}/parts-0")
    taken = f"{root}/taken"
    between.select("link_id").limit(0).write.parquet(f"{taken}/turn=0")
    while not between.isEmpty():
        turn += 1
        sides = between.select("link_id", F.explode(F.array(F.struct(F.col("a").alias("part"), F.col("b").alias("to")), F.struct(F.col("b").alias("part"), F.col("a").alias("to")))).alias("_s"))
        lowest = replace_table(sides.select("link_id", "_s.*").groupBy("part").agg(F.min(F.struct("link_id", "to")).alias("_l")).select("part", "_l.*"), f"{root}/lowest-{turn}")
        lowest.select("link_id").distinct().write.parquet(f"{taken}/turn={turn}")
        # Of two parts that took the same link, the lower one stays.  Longer rings can't arise, as links have an order.
        same = lowest.groupBy("link_id").agg(F.min("part").alias("stays"), F.count("part").alias("n")).filter("n = 2").select(F.col("stays").alias("part"), F.lit(True).alias("stays"))
        joined = lowest.join(same, "part", "left").select("part", F.when(F.col("stays"), F.col("part")).otherwise(F.col("to")).alias("to"))
        heads = _heads(joined, f"{root}/heads-{turn}")
        parts = replace_table(parts.join(heads, "part", "left").select("node_id", F.coalesce("head", "part").alias("part")), f"{root}/parts-{turn}")
        for end in ("a", "b"):
            between = between.join(heads.select(F.col("part").alias(end), "head"), end).drop(end).withColumnRenamed("head", end)
        # of several links between two parts, only the lowest can be taken later
        pairs = between.filter("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("link_id").alias("link_id"))
        between = replace_table(pairs, f"{root}/between-{turn}")
    return spark.read.parquet(taken).select("link_id"), parts


def _round_trips(tree: DataFrame, parts: DataFrame) -> DataFrame:
    """``id, start, next, first``: each pass of a forest link, the pass after it, and whether it is its node's first.

    Passes are ``2 * link_id`` from ``a`` and one more from ``b``.  The trip of each tree starts at the node that names its part.
    """
    number = F.col("link_id") * 2
    passes = tree.select(F.explode(F.array(F.struct(F.col("a").alias("start"), number.alias("id")), F.struct(F.col("b").alias("start"), (number + 1).alias("id")))).alias("_p")).select("_p.*")
    around = Window.partitionBy("start").orderBy("id")
    turns = passes.select("start", "id", F.lead("id").over(around).alias("later"), F.min("id").over(Window.partitionBy("start")).alias("lowest"))
    turns = turns.join(parts.select(F.col("node_id").alias("start"), (F.col("node_id") == F.col("part")).alias("begins")), "start")
    # who arrives by a link leaves by the node's next one; at the end of the trip by none
    after = F.when(F.col("later").isNotNull(), F.col("later")).when(~F.col("begins"), F.col("lowest"))
    arrivals = turns.select(F.col("id").bitwiseXOR(F.lit(1).cast("long")).alias("id"), after.alias("next"))
    return turns.select("id", "start", (F.col("id") == F.col("lowest")).alias("first")).join(arrivals, "id")


def _sums_after(trips: DataFrame, root: str) -> DataFrame:
    """``id, n, x, y``: the sum of ``n`` and the exclusive or of ``x`` and ``y`` over all later passes of the trip."""
    own = trips.select(F.col("id").alias("next"), "n", "x", "y")
    none = F.lit(0).cast("long")
    rows = trips.select("id", "next").join(own, "next", "left").select("id", F.col("next").alias("to"), *[F.coalesce(c, none).alias(c) for c in "nxy"])
    rows, turn = replace_table(rows, f"{root}/0"), 0
    while not rows.filter("to is not null").isEmpty():
        turn += 1
        known = rows.select(F.col("id").alias("to"), F.col("to").alias("_to"), *[F.col(c).alias(f"_{c}") for c in "nxy"])
        n = F.col("n") + F.coalesce("_n", none)
        bits = [F.col(c).bitwiseXOR(F.coalesce(f"_{c}", none)).alias(c) for c in "xy"]
        rows = replace_table(rows.join(known, "to", "left").select("id", F.col("_to").alias("to"), n.alias("n"), *bits), f"{root}/{turn}")
    return rows.drop("to")


def critical_links(links: DataFrame) -> DataFrame:
    """``link_id, nodes_cut_off`` of each link without which its two end nodes are no longer connected.

    ``links`` have ``link_id, ref_node_id, non_ref_node_id`` and can be passed both ways.  Loops, and links
    side by side between the same nodes, are never critical.  ``nodes_cut_off`` counts the nodes on the smaller
    side; parts of the network that are separate anyway don't count.
    """
    root = f"{checkpoint_root(links.sparkSession).rstrip('/')}/critical-{uuid.uuid4().hex}"
    links = replace_table(links.select("link_id", F.col("ref_node_id").alias("a"), F.col("non_ref_node_id").alias("b")).filter("a != b"), f"{root}/links")
    forest, parts = spanning_forest(links, f"{root}/forest")

    across = links.join(forest, "link_id", "left_anti").select(F.explode(F.array("a", "b")).alias("start"), F.xxhash64("link_id").alias("x"), F.xxhash64(F.lit(1), "link_id").alias("y"))
    marks = across.groupBy("start").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    trips = _round_trips(links.join(forest, "link_id", "left_semi"), parts).join(marks, "start", "left")
    # each node counts once, at its first pass
    once = lambda c: F.when(F.col("first"), c).otherwise(F.lit(0)).cast("long")
    trips = replace_table(trips.select("id", "next", once(F.lit(1)).alias("n"), *[once(F.coalesce(c, F.lit(0))).alias(c) for c in "xy"]), f"{root}/trips")

    sums = _sums_after(trips, f"{root}/sums")
    # both passes of a link: what lies between them is the difference
    sides = sums.groupBy(F.shiftright("id", 1).alias("link_id")).agg((F.max("n") - F.min("n")).alias("side"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    cuts = sides.filter("x = 0 and y = 0").join(links, "link_id").select("link_id", F.col("a").alias("node_id"), "side")
    sizes = replace_table(parts.groupBy("part").agg(F.count("node_id").alias("size")), f"{root}/sizes")
    return cuts.join(parts, "node_id").join(sizes, "part").select("link_id", F.least("side", F.col("size") - F.col("side")).alias("nodes_cut_off"))
