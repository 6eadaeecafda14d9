"""Repair of raw ways: broken node lists, and tags written in many ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags that are compared exactly later on, and so must be written alike.
CODED = ("highway", "bicycle", "foot", "motor_vehicle", "oneway")
# Everything Unicode calls white space.
BLANK = r"\p{IsWhite_Space}"
# Other ways to write that a road is one-way along its nodes, and against them.
ALONG, AGAINST = ("true", "1"), "-1"


def _trimmed(tag: str) -> Column:
    text = F.regexp_replace(tag, f"^{BLANK}+|{BLANK}+$", "")
    return F.when(text != "", text)


def _without_repeats(nodes: Column) -> Column:
    """``nodes`` without entries equal to the one before."""
    return F.filter(nodes, lambda n, i: (i == 0) | (n != F.get(nodes, i - 1)))


def repair_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """``ways`` with clean node lists and tags, in the same columns; further columns stay as they are.

    Node entries that are NULL or not in ``nodes`` go, then entries equal to the one before.  Ways with
    fewer than two entries left are dropped.  Coded tags are trimmed and written small; one-way roads
    all say ``yes`` and run along their nodes.  Names keep their letters, with single blanks.  Text
    left empty becomes NULL.  Repairing twice changes nothing.

    Only node ids and their places travel to the nodes and back, not the tags.
    """
    at = F.posexplode("nodes").alias("pos", "node_id")
    known = ways.select("way_id", at).join(nodes.select("node_id").distinct(), "node_id")
    lists = known.groupBy("way_id").agg(F.sort_array(F.collect_list(F.struct("pos", "node_id"))).alias("_at"))
    lists = lists.select("way_id", F.col("_at.node_id").alias("_known"))
    lists = lists.select("way_id", _without_repeats(F.col("_known")).alias("_nodes")).filter(F.size("_nodes") >= 2)

    tags = {c: F.lower(_trimmed(c)) for c in CODED}
    tags["name"] = F.regexp_replace(_trimmed("name"), f"{BLANK}+", " ")
    clean = ways.withColumns(tags).join(lists, "way_id")
    turned = F.coalesce(F.col("oneway") == AGAINST, F.lit(False))
    oneway = F.when(F.col("oneway").isin(*ALONG, AGAINST), "yes").otherwise(F.col("oneway"))
    line = F.when(turned, F.reverse("_nodes")).otherwise(F.col("_nodes"))
    return clean.withColumns({"nodes": line, "oneway": oneway}).select(*ways.columns)
