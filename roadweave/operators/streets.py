"""Whole streets: links joined through every node where exactly two link ends meet.

A street can have any number of links, so passing its name on from link to link would take as
many rounds.  Instead each link knows the link some way ahead, and in every round looks up what
that one knows: the distance doubles, and a street of 100,000 links takes 17 rounds (pointer doubling).

Each link is passed in both directions.  A pass, ``2 * link_id`` from its first node or one more
from its last node, has one successor at most and one predecessor at most, so no join has a hot key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadweave.session import checkpoint_root
from roadweave.sources.stage import replace_table


def _back(a_pass: Column) -> Column:
    """The same link passed the other way."""
    return a_pass.bitwiseXOR(F.lit(1).cast("long"))


def _passes(links: DataFrame) -> DataFrame:
    """``start, id, next``: each pass of a link from node ``start``, and the pass that follows it.

    ``next`` is NULL where the street ends.
    """
    number = F.col("link_id") * 2
    passes = links.select(F.explode(F.array(
        F.struct(F.col("ref_node_id").alias("start"), number.alias("id")),
        F.struct(F.col("non_ref_node_id").alias("start"), (number + 1).alias("id")),
    )).alias("_p")).select("_p.*")
    joints = passes.groupBy("start").agg(F.count("id").alias("n"), F.min("id").alias("a"), F.max("id").alias("b")).filter("n = 2")
    follows = joints.select(F.explode(F.array(
        F.struct(_back(F.col("a")).alias("id"), F.col("b").alias("next")),
        F.struct(_back(F.col("b")).alias("id"), F.col("a").alias("next")),
    )).alias("_f")).select("_f.*")
    return passes.join(follows, "id", "left").select("start", "id", "next")


def _ranked(passes: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """``id, last, steps`` of each pass on an open street, and ``id`` of those that go round for ever.

    ``last`` is the pass that ends the street in this direction, ``steps`` how far ahead it is.
    """
    ahead = passes.select("id", F.col("next").alias("to"), F.when(F.col("next").isNull(), F.col("id")).alias("last"), F.col("next").isNotNull().cast("long").alias("steps"))
    ahead.write.parquet(f"{root}/turn=0")
    spark, turn, left = passes.sparkSession, 0, None
    while True:
        # Each turn stores the passes that had not seen their street's end before it.  Finished ones stay where they
        # are: they have no pass to look up, and rows without a key would all meet in one task.
        so_far = spark.read.parquet(root)
        going = so_far.filter((F.col("turn") == turn) & F.col("to").isNotNull())
        before, left = left, going.count()
        if left == 0 or left == before:
            break
        now = so_far.filter((F.col("turn") == turn) | F.col("to").isNull())
        known = now.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("last").alias("_last"), F.col("steps").alias("_steps"))
        further = going.join(known, "to").select("id", F.col("_to").alias("to"), F.col("_last").alias("last"), (F.col("steps") + F.col("_steps")).alias("steps"))
        turn += 1
        further.write.parquet(f"{root}/turn={turn}")
    return so_far.filter("to is null").select("id", "last", "steps"), going.select("id")


def _opened(closed: DataFrame, root: str) -> DataFrame:
    """Passes of closed streets, cut open at each street's lowest node, where both directions then start."""
    rows = replace_table(closed.select("id", "start", "next", F.col("next").alias("to"), F.col("start").alias("low")), f"{root}/low-0")
    turn, changed = 0, True
    while changed:
        turn += 1
        known = rows.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("low").alias("_low"))
        lower = rows.join(known, "to").select("id", "start", "next", F.col("_to").alias("to"), F.least("low", "_low").alias("low"), (F.col("_low") < F.col("low")).alias("fell"))
        rows = replace_table(lower, f"{root}/low-{turn}")
        changed = not rows.filter("fell").isEmpty()
    heads = rows.filter("start = low").select(F.col("id").alias("next"), F.lit(True).alias("_head"))
    return rows.select("id", "start", "next").join(heads, "next", "left").select("start", "id", F.when(F.col("_head").isNull(), F.col("next")).alias("next"))


def whole_streets(links: DataFrame) -> DataFrame:
    """``nodes, links, length_m, geometry`` of each street; every link of some length is in exactly one.

    ``links`` have ``link_id, ref_node_id, non_ref_node_id, length_cm, geometry``.  A street runs in the
    direction in which its nodes, then its geometry, are smaller.  A closed street without a
    junction starts and ends at its lowest node.
    """
    root = f"{checkpoint_root(links.sparkSession).rstrip('/')}/streets-{uuid.uuid4().hex}"
    links = links.filter("length_cm > 0")
    passes = replace_table(_passes(links), f"{root}/passes")
    ranked, endless = _ranked(passes, f"{root}/open")
    if not endless.isEmpty():
        rounds = _opened(passes.join(endless, "id", "left_semi"), f"{root}/closed")
        ranked = ranked.unionByName(_ranked(rounds, f"{root}/rounds")[0])

    # both directions were followed; keep the one that ends with the lower pass
    firsts = ranked.groupBy("last").agg(F.max(F.struct("steps", "id")).alias("_f")).filter(F.col("last") < _back(F.col("_f.id")))
    chosen = ranked.join(firsts.select("last"), "last").withColumn("link_id", F.shiftright("id", 1))
    forward = F.col("id") % 2 == 0
    turned = lambda a, b: F.when(forward, F.col(a)).otherwise(F.col(b))
    line = F.when(forward, F.col("geometry")).otherwise(F.reverse("geometry"))
    parts = chosen.join(links, "link_id").select(
        "last", "length_cm",
        F.struct((-F.col("steps")).alias("at"), turned("ref_node_id", "non_ref_node_id").alias("a"), turned("non_ref_node_id", "ref_node_id").alias("b"), line.alias("line")).alias("part"),
    )
    streets = parts.groupBy("last").agg(F.sort_array(F.collect_list("part")).alias("p"), (F.sum("length_cm") / 100).alias("length_m"))
    first = F.col("p")[0]
    nodes = F.concat(F.array(first.a), F.transform("p", lambda p: p.b))
    points = F.concat(F.array(first.line[0]), F.flatten(F.transform("p", lambda p: F.slice(p.line, 2, F.greatest(F.size(p.line) - 1, F.lit(0))))))
    drawn = streets.select("length_m", nodes.alias("nodes"), points.alias("geometry"))
    way = F.least(F.struct("nodes", "geometry"), F.struct(F.reverse("nodes").alias("nodes"), F.reverse("geometry").alias("geometry")))
    return drawn.select(way.alias("_w"), "length_m").select("_w.nodes", (F.size("_w.nodes") - 1).cast("long").alias("links"), "length_m", "_w.geometry")
