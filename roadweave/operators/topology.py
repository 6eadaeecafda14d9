"""Way topology: node occurrences, way ends, junctions and network vertices.

Junctions are found by shared node id only.  A way's *ends* are its first and
last positions (1-based); every other position is *interior*.  Two rules decide
where a way is cut:

* ``compat`` -- a (way, node) pair is split when the node is an end of that way
  and interior in any way (the way itself included), or interior in that way
  and interior in a different way.  The first rule reports the way that *ends*
  at a T-junction, not the through road.
* ``corrected`` -- a pair is split when the node is interior in that way and is
  an end of any way, interior in a different way, or visited more than once at
  interior positions of the same way.

Both rules need, per node, only a handful of aggregates over all of its
occurrences (see :func:`node_roles`).  That aggregate is combinable, so a node
shared by a huge number of ways costs one partial row per task instead of a
self-join whose size grows with the square of the node's degree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadweave import COMPAT, CORRECTED


def explode_way_nodes(ways: DataFrame) -> DataFrame:
    """One row per entry of each way's node list, with its 1-based ``pos``.

    NULL or empty lists give no row; nodes need not exist.
    """
    return ways.select(
        "way_id", F.posexplode("nodes").alias("idx", "node_id")
    ).select("way_id", "node_id", (F.col("idx") + 1).cast("int").alias("pos"))


def occurrences(ways: DataFrame) -> DataFrame:
    """Node occurrences with the way's length ``n`` and an ``is_end`` flag."""
    return (
        ways.select("way_id", F.size("nodes").alias("n"), F.posexplode("nodes").alias("idx", "node_id"))
        .withColumn("pos", (F.col("idx") + 1).cast("int"))
        .withColumn("is_end", (F.col("pos") == 1) | (F.col("pos") == F.col("n")))
        .drop("idx")
    )


def way_index_bounds(ways: DataFrame) -> DataFrame:
    """First and last 1-based position of every non-empty node list.

    Positions run 1..size, so the bounds come straight from the array size; no
    grouping of exploded rows is needed.
    """
    return ways.filter(F.size("nodes") > 0).select(
        "way_id", F.lit(1).alias("index_min"), F.size("nodes").cast("int").alias("index_max")
    )


def way_endpoints(ways: DataFrame) -> DataFrame:
    """First and last node of every non-empty way (a one-node way gives it twice)."""
    return ways.filter(F.size("nodes") > 0).select(
        "way_id",
        F.col("nodes")[0].alias("first_node_id"),
        F.element_at("nodes", -1).alias("last_node_id"),
    )


def interior_nodes(ways: DataFrame) -> DataFrame:
    """Occurrences at positions other than the first and last, duplicates kept."""
    return occurrences(ways).filter(~F.col("is_end")).select("way_id", "node_id")


def terminal_nodes(ways: DataFrame) -> DataFrame:
    """Distinct (way, node) pairs for each way's first and last node.

    A ring or a one-node way gives one row; the pair is distinct within one way
    row, so no shuffle is needed.
    """
    ends = ways.filter(F.size("nodes") > 0).select(
        "way_id",
        F.explode(F.array_distinct(F.array(F.col("nodes")[0], F.element_at("nodes", -1)))).alias("node_id"),
    )
    return ends.filter(F.col("node_id").isNotNull())


def node_roles(occ: DataFrame) -> DataFrame:
    """Per node id: how it is used across all ways.

    ``any_int`` / ``any_end``: interior, or an end, of some way.
    ``crossing``: interior in two different ways.
    ``repeated``: interior at two positions or more, over all ways.

    Spark estimates the size of exploded node lists as if each had one entry, and
    would broadcast these rows, one per node of the extract, so a merge join is asked for.
    """
    return occ.groupBy("node_id").agg(*[role.alias(name) for name, role in _roles(lambda total: total).items()]).hint("merge")


def with_roles(occ: DataFrame) -> DataFrame:
    """Occurrences with the columns of :func:`node_roles`, if ``occ`` are all there are; shuffles them once."""
    node = Window.partitionBy("node_id")
    # dealt out first, as Spark would else shuffle the inputs of the aggregates too
    return occ.repartition("node_id").withColumns(_roles(lambda total: total.over(node)))


def _roles(of_node: Callable[[Column], Column]) -> dict[str, Column]:
    """The role columns; ``of_node`` takes an aggregate over all occurrences of a node."""
    is_int = ~F.col("is_end")
    inside = F.when(is_int, F.col("way_id"))
    return {
        "any_int": of_node(F.max(is_int.cast("int"))).cast("boolean"),
        "any_end": of_node(F.max(F.col("is_end").cast("int"))).cast("boolean"),
        "crossing": of_node(F.min(inside)) != of_node(F.max(inside)),
        "repeated": of_node(F.count(F.when(is_int, F.lit(1)))) >= 2,
    }


def occurrence_split(mode: str) -> Column:
    """Whether one occurrence makes its (way, node) pair split, given its roles."""
    is_end = F.col("is_end")
    crossing = F.coalesce(F.col("crossing"), F.lit(False))
    if mode == COMPAT:
        return F.when(is_end, F.coalesce(F.col("any_int"), F.lit(False))).otherwise(crossing)
    if mode == CORRECTED:
        repeated = F.coalesce(F.col("repeated"), F.lit(False))
        touched = F.coalesce(F.col("any_end"), F.lit(False))
        return (~is_end) & (touched | crossing | repeated)
    raise ValueError(f"unknown mode {mode!r}")


def t_junctions(ways: DataFrame) -> DataFrame:
    """Ways that end on a node lying inside some way; reports the way that ends there."""
    inside = node_roles(occurrences(ways)).filter(F.col("any_int")).select("node_id")
    return terminal_nodes(ways).join(inside, "node_id", "left_semi").select("way_id", "node_id")


def crossings(ways: DataFrame) -> DataFrame:
    """(way, node) pairs where the node is interior in this way and in another way."""
    occ = occurrences(ways)
    shared = (
        node_roles(occ)
        .filter("crossing")
        .select("node_id")
    )
    return (
        occ.filter(~F.col("is_end"))
        .select("way_id", "node_id")
        .join(shared, "node_id", "left_semi")
        .distinct()
        .select("way_id", "node_id")
    )


def split_nodes(ways: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Every (way, node) pair at which ways are cut, flagged ``split = true``."""
    occ = occurrences(ways)
    flagged = occ.join(node_roles(occ), "node_id", "left").filter(occurrence_split(mode))
    return flagged.select("way_id", "node_id").distinct().withColumn("split", F.lit(True))


def repeated_nodes(ways: DataFrame) -> DataFrame:
    """Nodes a way visits more than once (ring closures included), with visit count."""
    return (
        explode_way_nodes(ways)
        .groupBy("way_id", "node_id")
        .agg(F.count(F.lit(1)).cast("int").alias("visits"))
        .filter(F.col("visits") >= 2)
    )


def attach_node_geometry(occ: DataFrame, nodes: DataFrame) -> DataFrame:
    """Give node occurrences their position; occurrences of unknown nodes drop out."""
    return occ.join(nodes, "node_id", "inner")


def way_polylines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each way as one line through its known nodes in drawing order.

    A way's points are collected into one row; that row is never larger than
    the way's own node list, which is already whole in one input row.
    """
    located = attach_node_geometry(explode_way_nodes(ways), nodes)
    return located.groupBy("way_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "geom"))), lambda x: x.geom
        ).alias("geometry")
    )


def dangling_node_refs(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Node references that point at no node of the extract, one per position."""
    occ = occurrences(ways)
    return occ.join(nodes.select("node_id"), "node_id", "left_anti").select(
        "way_id", "pos", "node_id", F.col("is_end").alias("at_end")
    )


def validate_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ways whose node list keeps them, fully or partly, out of the network.

    Issues: ``null_nodes``, ``empty_nodes``, ``single_node``,
    ``missing_end_node`` and ``missing_interior_node``.  ``positions`` counts the
    list's entries and ``missing`` the positions whose node is unknown.
    """
    counts = (
        dangling_node_refs(ways, nodes)
        .groupBy("way_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("missing"),
            F.max(F.col("at_end").cast("int")).alias("end_missing"),
            F.max((~F.col("at_end")).cast("int")).alias("interior_missing"),
        )
    )
    per_way = ways.select(
        "way_id", F.coalesce(F.size("nodes"), F.lit(0)).cast("int").alias("positions"),
        F.col("nodes").isNull().alias("is_null"),
    ).withColumn("positions", F.when(F.col("is_null"), F.lit(0)).otherwise(F.col("positions")))
    joined = per_way.join(counts, "way_id", "left").withColumn(
        "missing", F.coalesce(F.col("missing"), F.lit(0))
    )
    issues = F.filter(
        F.array(
            F.when(F.col("is_null"), F.lit("null_nodes")),
            F.when(~F.col("is_null") & (F.col("positions") == 0), F.lit("empty_nodes")),
            F.when(F.col("positions") == 1, F.lit("single_node")),
            F.when(F.col("end_missing") == 1, F.lit("missing_end_node")),
            F.when(F.col("interior_missing") == 1, F.lit("missing_interior_node")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("way_id", F.explode(issues).alias("issue"), "positions", "missing")
