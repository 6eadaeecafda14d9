"""Jobs over the street-map extract: scans, way topology and link building.

Every job takes a session and the folder holding the input tables
(``osm_way``, ``osm_node``, ``bus_stop``, ``layer_file`` as Parquet) and
returns a lazy DataFrame.  Jobs that store a stage table write it under
:func:`roadweave.session.run_root`, in a new folder for each run, so no run
replaces tables that an earlier result still reads.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadweave import COMPAT, CORRECTED, schemas
from roadweave.operators import critical, graph
from roadweave.operators import links as L
from roadweave.operators import streets, topology
from roadweave.plans import conflate as C
from roadweave.session import run_root
from roadweave.sources.stage import replace_table
from roadweave.sources.tables import Inputs


def _inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)


def _stages(spark: SparkSession, base_dir: str, mode: str) -> str:
    return run_root(spark, base_dir, mode)


def _flagged(spark: SparkSession, base_dir: str, mode: str = COMPAT) -> DataFrame:
    src = _inputs(spark, base_dir)
    return L.flag_occurrences(L.located_occurrences(src.ways(), src.nodes()), mode)


# --- scans -------------------------------------------------------------------


def scan_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways with node lists and the five conflation tags, under a declared schema."""
    return _inputs(spark, base_dir).ways()


def scan_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node positions, one row per node id."""
    return _inputs(spark, base_dir).nodes()


def scan_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus-stop detections as points with ``sign_id``, one row per detection id."""
    return _inputs(spark, base_dir).stops()


def replace_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the network vertices as a stage table twice and read it back.

    Writing the same frame again replaces the table with the same rows, which
    is what lets every stage of the conflation be re-run safely.
    """
    built = C.build_links(scan_ways(spark, base_dir), scan_nodes(spark, base_dir), COMPAT)
    path = f"{_stages(spark, base_dir, COMPAT)}/replace_table/new_nodes"
    replace_table(built["new_nodes"], path)
    return replace_table(built["new_nodes"], path)


# --- node lists and way ends -------------------------------------------------


def explode_way_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per node occurrence with its 1-based position."""
    return topology.explode_way_nodes(scan_ways(spark, base_dir))


def interior_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences at positions other than a way's first and last."""
    return topology.interior_nodes(scan_ways(spark, base_dir))


def way_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last node of every non-empty way."""
    return topology.way_endpoints(scan_ways(spark, base_dir))


def way_index_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last 1-based position of every non-empty node list."""
    return topology.way_index_bounds(scan_ways(spark, base_dir))


def terminal_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct end nodes of every way."""
    return topology.terminal_nodes(scan_ways(spark, base_dir))


def repeated_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes a way visits more than once, with the number of visits."""
    return topology.repeated_nodes(scan_ways(spark, base_dir))


def attach_node_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node occurrences with positions; occurrences of unknown nodes drop out."""
    src = _inputs(spark, base_dir)
    located = topology.attach_node_geometry(topology.explode_way_nodes(src.ways()), src.nodes())
    return located.select("way_id", "pos", "node_id", "geom")


def way_polylines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each way as one line through its known nodes in drawing order."""
    src = _inputs(spark, base_dir)
    return topology.way_polylines(src.ways(), src.nodes())


def dangling_node_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node references that point at no node of the extract."""
    src = _inputs(spark, base_dir)
    return topology.dangling_node_refs(src.ways(), src.nodes())


def validate_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways kept fully or partly out of the network, with the reason.

    The issue list is stored as a quarantine table beside the stage tables.
    """
    src = _inputs(spark, base_dir)
    issues = topology.validate_ways(src.ways(), src.nodes())
    return replace_table(issues, f"{_stages(spark, base_dir, COMPAT)}/quarantine/way_issues")


# --- junctions ---------------------------------------------------------------


def t_junctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways ending on a node interior to some way (the way that ends is reported)."""
    return topology.t_junctions(scan_ways(spark, base_dir))


def crossings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(way, node) pairs where the node is interior to this and another way."""
    return topology.crossings(scan_ways(spark, base_dir))


def split_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (way, node) pair the original script cuts at, flagged ``split``."""
    return topology.split_nodes(scan_ways(spark, base_dir), COMPAT)


def _end_nodes(spark: SparkSession, base_dir: str, mode: str = COMPAT) -> DataFrame:
    return L.end_nodes(_flagged(spark, base_dir, mode))


def end_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored end_nodes table: split pairs and way ends with positions."""
    return replace_table(_end_nodes(spark, base_dir), f"{_stages(spark, base_dir, COMPAT)}/end_nodes")


def network_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored new_nodes table: distinct vertices of the link network."""
    nodes = C.network_nodes(_end_nodes(spark, base_dir))
    return replace_table(nodes, f"{_stages(spark, base_dir, COMPAT)}/new_nodes")


def split_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways flagged for cutting, each with its flagged (known) nodes."""
    return _end_nodes(spark, base_dir).filter("split").select("way_id", "node_id")


def unsplit_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways with no flagged known node, node lists unchanged."""
    flagged_ways = split_ways(spark, base_dir).select("way_id")
    return scan_ways(spark, base_dir).join(flagged_ways, "way_id", "left_anti").select("way_id", "nodes")


# --- cutting -----------------------------------------------------------------


def cut_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions at which each way is cut, with node and position."""
    return L.cut_points(_flagged(spark, base_dir))


def consecutive_cut_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cut point with the next one along its way."""
    return L.consecutive_cut_pairs(L.cut_points(_flagged(spark, base_dir)))


def segment_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One straight two-point link per consecutive cut pair."""
    pairs = L.consecutive_cut_pairs(L.cut_points(_flagged(spark, base_dir)))
    return L.segment_links(pairs).select(*L.LINK_FIELDS)


def whole_way_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full-shape link per way with no flagged node.

    Needs two known points; the end nodes need not be known here (that rule is
    applied when links are checked against the network).
    """
    lines = L.way_shapes(_flagged(spark, base_dir)).filter(
        ~F.col("any_flagged") & (F.size("geometry") >= 2)
    )
    return lines.select(
        L.degree_length_cm(F.col("geometry")).alias("length_cm"),
        "way_id",
        F.col("first_node_id").alias("ref_node_id"),
        F.col("last_node_id").alias("non_ref_node_id"),
        "geometry",
    )


def _merged_links(flagged: DataFrame) -> DataFrame:
    pairs = L.consecutive_cut_pairs(L.cut_points(flagged))
    whole = L.way_shapes(flagged).filter(~F.col("any_flagged") & (F.size("geometry") >= 2)).select(
        L.degree_length_cm(F.col("geometry")).alias("length_cm"),
        "way_id",
        F.col("first_node_id").alias("ref_node_id"),
        F.col("last_node_id").alias("non_ref_node_id"),
        "geometry",
        F.lit(1).alias("ref_pos"),
        F.col("n").cast("int").alias("non_ref_pos"),
    )
    return L.merge_links(L.segment_links(pairs), whole)


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    return _merged_links(_flagged(spark, base_dir))


def _sound_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged links whose both end nodes are network vertices, with their positions.

    Links and way ends are stored first, so that node occurrences are located once for both.
    """
    root = _stages(spark, base_dir, COMPAT)
    flagged = _flagged(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = replace_table(_merged_links(flagged), f"{root}/merged_links")
        vertices = C.network_nodes(replace_table(L.end_nodes(flagged), f"{root}/end_nodes"))
    finally:
        flagged.unpersist()
    return L.enforce_link_integrity(L.attach_way_tags(merged, scan_ways(spark, base_dir)), vertices)


def merge_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment and whole-way links with exact duplicates removed."""
    return _merged(spark, base_dir).select(*L.LINK_FIELDS)


def attach_way_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged links with the five tags of their way."""
    tagged = L.attach_way_tags(_merged(spark, base_dir), scan_ways(spark, base_dir))
    return tagged.select(*L.LINK_FIELDS, *schemas.TAGS)


def enforce_link_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged links whose both end nodes are network vertices."""
    return _sound_links(spark, base_dir).select(*L.LINK_FIELDS, *schemas.TAGS)


def assign_link_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final links numbered densely from 1, the same on every run."""
    kept = replace_table(_sound_links(spark, base_dir), f"{_stages(spark, base_dir, COMPAT)}/links_unnumbered")
    return L.assign_link_ids(kept).select(*schemas.LINK_COLUMNS)


def _build(spark: SparkSession, base_dir: str, mode: str) -> dict[str, DataFrame]:
    src = _inputs(spark, base_dir)
    return C.build_links(src.ways(), src.nodes(), mode, _stages(spark, base_dir, mode))


def build_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every way into links as the original script does; store the three
    network tables and return the links."""
    return _build(spark, base_dir, COMPAT)["links"]


def build_links_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every way into links as intended: through roads cut at T-junctions,
    shapes kept, true lengths; store the three tables and return the links."""
    return _build(spark, base_dir, CORRECTED)["links"]


def link_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every link with its degree-based length and its true ground length."""
    links = _build(spark, base_dir, COMPAT)["links"]
    return links.select(
        "link_id",
        L.degree_length_cm(F.col("geometry")).alias("length_cm"),
        L.ground_length_cm(F.col("geometry")).alias("ground_cm"),
    )


# --- reviews of the network --------------------------------------------------


def network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each link end node with the connected part of the network it is in.

    ``component`` is the smallest node id reachable through links (direction
    ignored) and ``size`` the number of nodes in that part.
    """
    links = _build(spark, base_dir, COMPAT)["links"]
    labels = graph.connected_components(links.select(F.col("ref_node_id").alias("src"), F.col("non_ref_node_id").alias("dst"))).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()  # apart, so that a join can split the main part
    return labels.join(sizes, "component").select("node_id", "component", "size")


def mode_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per way, how the script's links differ from the corrected links.

    Both link sets are stacked and counted per (way, ends, geometry), so the
    multiset comparison is two aggregations and no join.
    """
    keys = ["way_id", "ref_node_id", "non_ref_node_id", "geometry"]
    compat = _build(spark, base_dir, COMPAT)["links"].select(*keys, F.lit(1).alias("c"), F.lit(0).alias("k"))
    corrected = _build(spark, base_dir, CORRECTED)["links"].select(*keys, F.lit(0).alias("c"), F.lit(1).alias("k"))
    per_key = compat.unionByName(corrected).groupBy(*keys).agg(F.sum("c").alias("c"), F.sum("k").alias("k"))
    per_way = per_key.groupBy("way_id").agg(
        F.sum("c").cast("long").alias("compat_links"),
        F.sum("k").cast("long").alias("corrected_links"),
        F.sum(F.greatest(F.col("c") - F.col("k"), F.lit(0))).cast("long").alias("only_compat"),
        F.sum(F.greatest(F.col("k") - F.col("c"), F.lit(0))).cast("long").alias("only_corrected"),
    )
    return per_way.filter((F.col("only_compat") > 0) | (F.col("only_corrected") > 0))


def changeset_link_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload changeset: ways and nodes it touched, and links a rebuild redoes.

    A link is touched by its way's changeset and by the changeset of every node
    at a position from its first to its last position in the way.  Link
    positions are expanded to (way, pos) rows and joined to the occurrences,
    then to node changesets; (link, changeset) pairs are made distinct before
    the per-changeset count, so even the dominant bulk changeset is counted
    with combinable aggregates.
    """
    src = _inputs(spark, base_dir)
    raw_ways, raw_nodes = src.raw_ways(), src.raw_nodes()
    ways, nodes = src.ways(), src.nodes()
    flagged = L.flag_occurrences(L.located_occurrences(ways, nodes), COMPAT)
    links = L.assign_link_ids(
        L.attach_way_tags(L.unnumbered_links(flagged, COMPAT), ways), keep_positions=True
    ).select("link_id", "way_id", "ref_pos", "non_ref_pos")
    way_cs = raw_ways.select("way_id", "changeset_id")
    node_cs = raw_nodes.select("node_id", "changeset_id").distinct()
    by_way = links.join(way_cs, "way_id").select("link_id", "changeset_id")
    spans = links.select("link_id", "way_id", F.explode(F.sequence("ref_pos", "non_ref_pos")).alias("pos"))
    occ = topology.explode_way_nodes(ways)
    by_node = (
        spans.join(occ, ["way_id", "pos"])
        .join(node_cs, "node_id")
        .select("link_id", "changeset_id")
    )
    link_counts = (
        by_way.unionByName(by_node)
        .distinct()
        .groupBy("changeset_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    way_counts = raw_ways.groupBy("changeset_id").agg(F.countDistinct("way_id").alias("ways"))
    node_counts = raw_nodes.groupBy("changeset_id").agg(F.countDistinct("node_id").alias("nodes"))
    out = way_counts.join(node_counts, "changeset_id", "full").join(link_counts, "changeset_id", "left")
    return out.select(
        "changeset_id",
        F.coalesce("ways", F.lit(0)).cast("long").alias("ways"),
        F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: relative rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_link_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of true link length per road class.

    ``percentile_approx`` is a mergeable sketch, so each task summarises its
    own rows and only the sketches are shuffled.
    """
    links = _build(spark, base_dir, COMPAT)["links"]
    lengths = links.select("highway", (L.ground_length_cm(F.col("geometry")) / F.lit(100.0)).alias("length_m"))
    per_class = lengths.groupBy("highway").agg(
        F.count(F.lit(1)).alias("links"),
        F.percentile_approx("length_m", list(QUANTILES), QUANTILE_ACCURACY).alias("_v"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return per_class.select(
        "highway", "links", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("length_m"))).alias("_z")
    ).select("highway", F.col("_z.q").alias("q"), "links", F.col("_z.length_m").alias("length_m"))


def whole_streets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streets from junction to junction, however often their way or tags change."""
    return streets.whole_streets(_build(spark, base_dir, CORRECTED)["links"])


def critical_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links whose loss would cut places off, with the number of nodes on the smaller side."""
    links = _build(spark, base_dir, CORRECTED)["links"]
    return critical.critical_links(links).join(links, "link_id").select("way_id", "ref_node_id", "non_ref_node_id", "geometry", "nodes_cut_off")
