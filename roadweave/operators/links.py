"""Cutting ways into links.

Link building runs over flat node-occurrence rows.  They are brought together by
node id, where they get their roles (how a node is used across all ways) and
positions, and then repartitioned once by way id; every later step -- the per-(way, node) split flag, the cut points, the
``lead`` that pairs consecutive cuts, the grouping of shape points into links,
the removal of duplicate links, and the place of a link among those of its way --
needs rows of one way only, so it runs on that partitioning without another shuffle.

Two rules decide where a way is cut (see :mod:`roadweave.operators.topology`):
``compat`` reproduces the original script, ``corrected`` what it meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadweave import COMPAT, CORRECTED, MODES, schemas
from roadweave.functions import geo
from roadweave.operators import topology

# Fixed number of id buckets for dense link numbering: the bucket of a link
# depends only on its way id, never on how the data happens to be partitioned.
ID_BUCKETS = 1 << 14

LINK_FIELDS = ("length_cm", "way_id", "ref_node_id", "non_ref_node_id", "geometry")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")


def located_occurrences(ways: DataFrame, nodes: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Node occurrences with node roles and position.

    ``users`` are all ways that use the nodes, if ``ways`` are only some of them.

    Columns: ``way_id, node_id, pos, n, is_end, known, geom`` and the role
    columns of :func:`topology.node_roles`.  ``geom`` is NULL (``known`` false)
    for nodes missing from ``nodes``.
    """
    occ = topology.occurrences(ways)
    if users is None:
        used = topology.with_roles(occ)
    else:
        used = occ.join(topology.node_roles(topology.occurrences(users)), "node_id", "left")
    return used.join(nodes, "node_id", "left").withColumn("known", F.col("geom").isNotNull())


def flag_occurrences(located: DataFrame, mode: str) -> DataFrame:
    """Add ``flagged`` (the occurrence's (way, node) pair is split at a known
    node) and ``cut`` (the position is a cut point) to located occurrences.

    The rows are repartitioned by way id, without the roles, which nothing later needs.
    """
    _check_mode(mode)
    split = topology.occurrence_split(mode) & F.col("known")
    slim = located.select("way_id", "node_id", "pos", "n", "is_end", "known", "geom", split.alias("_split")).repartition("way_id")
    pair = Window.partitionBy("way_id", "node_id")
    flagged = slim.withColumn("flagged", F.max(F.col("_split").cast("int")).over(pair) == 1).drop("_split")
    return flagged.withColumn("cut", F.col("known") & (F.col("is_end") | F.col("flagged")))


def cut_points(flagged: DataFrame) -> DataFrame:
    """Positions at which each way is cut: ``way_id, pos, node_id, geom``."""
    return flagged.filter("cut").select("way_id", "pos", "node_id", "geom")


def consecutive_cut_pairs(cuts: DataFrame) -> DataFrame:
    """Each cut point paired with the next one along its way (``lead``)."""
    w = Window.partitionBy("way_id").orderBy("pos")
    nxt = cuts.select(
        "way_id",
        F.col("pos").alias("ref_pos"),
        F.lead("pos").over(w).alias("non_ref_pos"),
        F.col("node_id").alias("ref_node_id"),
        F.lead("node_id").over(w).alias("non_ref_node_id"),
        F.col("geom").alias("ref_geom"),
        F.lead("geom").over(w).alias("non_ref_geom"),
    )
    return nxt.filter(F.col("non_ref_pos").isNotNull())


def degree_length_cm(line: Column) -> Column:
    """The script's link length: 100 x planar length in degrees."""
    return F.lit(100.0) * geo.planar_length(line)


def ground_length_cm(line: Column) -> Column:
    """True link length in centimetres on the WGS 84 ellipsoid."""
    return F.lit(100.0) * geo.ground_length(line)


def segment_links(pairs: DataFrame) -> DataFrame:
    """One straight two-point link per cut pair; the shape points between are dropped.

    The length goes through the same expression as whole-way links, so a
    two-point line gets a bit-identical length either way.
    """
    line = F.array("ref_geom", "non_ref_geom")
    return pairs.select(
        degree_length_cm(line).alias("length_cm"),
        "way_id",
        "ref_node_id",
        "non_ref_node_id",
        line.alias("geometry"),
        "ref_pos",
        "non_ref_pos",
    )


def _ordered_line(points: Column) -> Column:
    """Geometry from a collected ``struct(pos, geom)`` list, in position order."""
    return F.sort_array(points)["geom"]


def way_shapes(flagged_or_located: DataFrame) -> DataFrame:
    """Each way as one line through its known nodes, with the way's flags.

    Returns ``way_id, geometry, first_node_id, last_node_id, ends_known,
    any_flagged, n``; ways with no known node are dropped.
    """
    df = flagged_or_located
    has_flag = "flagged" in df.columns
    grouped = df.groupBy("way_id").agg(
        F.collect_list(F.when(F.col("known"), F.struct("pos", "geom"))).alias("_pts"),
        F.max(F.when(F.col("pos") == 1, F.col("node_id"))).alias("first_node_id"),
        F.max(F.when(F.col("pos") == F.col("n"), F.col("node_id"))).alias("last_node_id"),
        F.min(F.when(F.col("is_end"), F.col("known").cast("int"))).alias("_ends_known"),
        (F.max(F.col("flagged").cast("int")) if has_flag else F.lit(0)).alias("_any_flag"),
        F.max("n").alias("n"),
    )
    return grouped.filter(F.size("_pts") > 0).select(
        "way_id",
        _ordered_line(F.col("_pts")).alias("geometry"),
        "first_node_id",
        "last_node_id",
        (F.col("_ends_known") == 1).alias("ends_known"),
        (F.col("_any_flag") == 1).alias("any_flagged"),
        "n",
    )


def whole_way_links(flagged: DataFrame) -> DataFrame:
    """One full-shape link per way with no flagged node (the script's second kind).

    Needs at least two known points and both end nodes known; ``ref_node_id``
    and ``non_ref_node_id`` are the first and last entries of the node list.
    """
    lines = way_shapes(flagged).filter(
        ~F.col("any_flagged") & F.col("ends_known") & (F.size("geometry") >= 2)
    )
    return lines.select(
        degree_length_cm(F.col("geometry")).alias("length_cm"),
        "way_id",
        F.col("first_node_id").alias("ref_node_id"),
        F.col("last_node_id").alias("non_ref_node_id"),
        "geometry",
        F.lit(1).alias("ref_pos"),
        F.col("n").cast("int").alias("non_ref_pos"),
    )


def merge_links(segment: DataFrame, whole: DataFrame) -> DataFrame:
    """Union of both link kinds with exact duplicates (all five fields) removed.

    Grouping includes ``way_id``, so it runs on the by-way partitioning; the
    earliest positions of a duplicated link are kept for stable numbering.
    """
    both = segment.unionByName(whole)
    return both.groupBy(*LINK_FIELDS).agg(
        F.min(F.struct("ref_pos", "non_ref_pos")).alias("_p")
    ).select(*LINK_FIELDS, "_p.ref_pos", "_p.non_ref_pos")


def corrected_links(flagged: DataFrame) -> DataFrame:
    """One link per consecutive cut pair holding every known vertex between.

    A known occurrence belongs to the link that starts at the last cut at or
    before it; a cut point also closes the link before it.  Links are grouped
    by (way, link index), which the by-way partitioning already clusters.
    """
    known = flagged.filter("known")
    running = Window.partitionBy("way_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("way_id")
    counted = known.select(
        "way_id",
        "pos",
        "node_id",
        "geom",
        "cut",
        F.sum(F.col("cut").cast("int")).over(running).alias("_c"),
        F.sum(F.col("cut").cast("int")).over(whole).alias("_m"),
    )
    idx = F.array(F.col("_c"), F.when(F.col("cut"), F.col("_c") - 1))
    member = counted.select(
        "way_id", "pos", "node_id", "geom", "_m", F.explode(idx).alias("_link")
    ).filter((F.col("_link") >= 1) & (F.col("_link") < F.col("_m")))
    grouped = member.groupBy("way_id", "_link").agg(
        F.sort_array(F.collect_list(F.struct("pos", "node_id", "geom"))).alias("_pts")
    )
    pts = F.col("_pts")
    line = pts["geom"]
    return grouped.filter(F.size(pts) >= 2).select(
        ground_length_cm(line).alias("length_cm"),
        "way_id",
        pts[0].node_id.alias("ref_node_id"),
        F.element_at(pts, -1).node_id.alias("non_ref_node_id"),
        line.alias("geometry"),
        pts[0].pos.alias("ref_pos"),
        F.element_at(pts, -1).pos.alias("non_ref_pos"),
    )


def attach_way_tags(links: DataFrame, ways: DataFrame) -> DataFrame:
    """Each link inherits its way's five tags, unchanged."""
    return links.join(ways.select("way_id", *schemas.TAGS), "way_id", "inner")


def enforce_link_integrity(links: DataFrame, network_nodes_df: DataFrame) -> DataFrame:
    """Keep links whose both end nodes are network vertices (two semi-joins).

    Links built by this module already satisfy this (cut points are
    known ends or flagged pairs, and whole-way links require known ends), so
    the pipeline does not pay for these joins; this operator is for links from
    elsewhere.
    """
    vertices = network_nodes_df.select("node_id")
    return links.join(
        vertices.withColumnRenamed("node_id", "ref_node_id"), "ref_node_id", "left_semi"
    ).join(vertices.withColumnRenamed("node_id", "non_ref_node_id"), "non_ref_node_id", "left_semi")


def assign_link_ids(links: DataFrame, buckets: int = ID_BUCKETS, keep_positions: bool = False) -> DataFrame:
    """Number links densely 1..N, identically on every run and partitioning.

    Ways are spread over ``buckets`` hash buckets of their id.  A link's number is its
    place among the links of its way (by positions, then geometry), after those of lower
    ways in the bucket and of the buckets before.  So links stay with their way, and only
    one row per way is shuffled.  The offset table has at most ``buckets`` rows, a bound
    fixed in advance, so broadcasting it is safe.  Needs ``ref_pos`` and
    ``non_ref_pos``, which it drops unless ``keep_positions``.
    """
    order = Window.partitionBy("way_id").orderBy(
        "ref_pos", "non_ref_pos", F.size("geometry"), "ref_node_id", "non_ref_node_id", "length_cm", "geometry",
    )
    before = Window.partitionBy("_bucket").orderBy("way_id").rowsBetween(Window.unboundedPreceding, 0)
    counts = links.groupBy("way_id").agg(F.count(F.lit(1)).alias("_n"))
    ways = counts.withColumn("_bucket", F.pmod(F.xxhash64("way_id"), F.lit(buckets))).withColumn("_upto", F.sum("_n").over(before))
    offsets = ways.groupBy("_bucket").agg(F.max("_upto").alias("_all")).select(
        "_bucket",
        F.coalesce(
            F.sum("_all").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    starts = ways.join(F.broadcast(offsets), "_bucket").select("way_id", (F.col("_offset") + F.col("_upto") - F.col("_n")).alias("_start"))
    # one row per way is too many to broadcast, however few Spark expects
    out = (
        links.withColumn("_rn", F.row_number().over(order))
        .join(starts.hint("merge"), "way_id")
        .withColumn("link_id", (F.col("_start") + F.col("_rn")).cast("long"))
        .drop("_rn", "_start")
    )
    return out if keep_positions else out.drop("ref_pos", "non_ref_pos")


def unnumbered_links(flagged: DataFrame, mode: str) -> DataFrame:
    """Final links of ``mode`` before tags and ids, with ``ref_pos``/``non_ref_pos``."""
    _check_mode(mode)
    if mode == COMPAT:
        pairs = consecutive_cut_pairs(cut_points(flagged))
        return merge_links(segment_links(pairs), whole_way_links(flagged))
    return corrected_links(flagged)


def end_nodes(flagged: DataFrame) -> DataFrame:
    """The end_nodes table: known flagged pairs (``split`` true) and known way
    ends (``split`` false), distinct; a pair that is both gives two rows."""
    rows = flagged.filter(F.col("known") & (F.col("flagged") | F.col("is_end"))).select(
        "way_id",
        "node_id",
        F.explode(
            F.array_distinct(
                F.array(F.when(F.col("flagged"), F.lit(True)), F.when(F.col("is_end"), F.lit(False)))
            )
        ).alias("split"),
        "geom",
    )
    return rows.filter(F.col("split").isNotNull()).dropDuplicates(["way_id", "node_id", "split"])
