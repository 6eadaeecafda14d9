"""Matching bus stops to road links.

Roads are the links of the classes a bus stop can sit on.  Links inside a
divided-road junction -- short, with both ends at nodes of degree three or more
that also touch a one-way road -- are excluded.  Each stop is then paired with
its nearest remaining link within the search radius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadweave import COMPAT, CORRECTED
from roadweave.functions import geo
from roadweave.operators import spatial

# Road classes a bus stop can be matched to; compared exactly (case and blanks count).
ROAD_CLASSES = ("primary", "secondary", "tertiary", "residential", "service")
# The only tag value that marks a one-way road.
ONEWAY_YES = "yes"
# Junction-internal links: shorter than this many length_cm units ...
JUNCTION_MAX_LENGTH_CM = 3000
# ... with both end nodes carrying at least this many road link ends.
JUNCTION_MIN_DEGREE = 3
# Search radius around each stop, metres.
RADIUS_M = 30.0

ROAD_COLUMNS = ("link_id", "length_cm", "way_id", "ref_node_id", "non_ref_node_id", "geometry", "highway", "oneway")


def filter_roads(links: DataFrame, classes=ROAD_CLASSES) -> DataFrame:
    """Links whose ``highway`` is exactly one of ``classes`` (NULL never is)."""
    return links.filter(F.col("highway").isin(list(classes))).select(*ROAD_COLUMNS)


def link_ends(roads: DataFrame) -> DataFrame:
    """Both end nodes of every road, one row per end; a loop gives its node twice."""
    return roads.select(F.explode(F.array("ref_node_id", "non_ref_node_id")).alias("node_id"))


def node_degree(roads: DataFrame) -> DataFrame:
    """Road link ends per node (a loop counts twice)."""
    return link_ends(roads).groupBy("node_id").agg(F.count(F.lit(1)).alias("count"))


def oneway_nodes(roads: DataFrame, network_nodes_df: DataFrame | None = None) -> DataFrame:
    """Distinct nodes at either end of a road whose ``oneway`` is exactly 'yes'.

    With ``network_nodes_df`` the nodes are also required to be network
    vertices; ends of links built by this package always are.
    """
    ends = link_ends(roads.filter(F.col("oneway") == ONEWAY_YES)).distinct()
    if network_nodes_df is not None:
        ends = ends.join(network_nodes_df.select("node_id"), "node_id", "left_semi")
    return ends


def junction_node_profile(roads: DataFrame) -> DataFrame:
    """Per road node: its degree and whether a one-way road ends there.

    One combinable aggregate yields both, so a hub node costs one partial row
    per task.
    """
    ends = roads.select(
        F.explode(F.array("ref_node_id", "non_ref_node_id")).alias("node_id"),
        (F.col("oneway") == ONEWAY_YES).alias("ow"),
    )
    return ends.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("degree"),
        F.max(F.coalesce(F.col("ow"), F.lit(False)).cast("int")).cast("boolean").alias("oneway"),
    )


def junction_internal_link_ids(
    roads: DataFrame,
    max_length_cm: float = JUNCTION_MAX_LENGTH_CM,
    min_degree: int = JUNCTION_MIN_DEGREE,
) -> DataFrame:
    """``link_id`` of every junction-internal road."""
    hubs = (
        junction_node_profile(roads)
        .filter((F.col("degree") >= min_degree) & F.col("oneway"))
        .select("node_id")
    )
    short_ends = roads.filter(F.col("length_cm") < F.lit(float(max_length_cm))).select(
        "link_id", F.explode(F.array("ref_node_id", "non_ref_node_id")).alias("node_id")
    )
    return (
        short_ends.join(hubs, "node_id", "left_semi")
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("_ends"))
        .filter(F.col("_ends") == 2)
        .select("link_id")
    )


def junction_internal_links(roads: DataFrame, max_length_cm: float = JUNCTION_MAX_LENGTH_CM, min_degree: int = JUNCTION_MIN_DEGREE) -> DataFrame:
    """Short road links inside divided-road junctions."""
    return roads.join(junction_internal_link_ids(roads, max_length_cm, min_degree), "link_id", "left_semi")


def matchable_links(roads: DataFrame, max_length_cm: float = JUNCTION_MAX_LENGTH_CM, min_degree: int = JUNCTION_MIN_DEGREE) -> DataFrame:
    """Roads minus junction-internal links."""
    return roads.join(junction_internal_link_ids(roads, max_length_cm, min_degree), "link_id", "left_anti")


def stop_search_areas(stops: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Each stop's lon/lat box holding every point within ``radius_m``."""
    box = geo.search_box(F.col("geom"), radius_m)
    return stops.select("sign_id", *[box[k].alias(k) for k in ("min_lon", "max_lon", "min_lat", "max_lat")])


def links_within_radius(
    stops: DataFrame, links: DataFrame, radius_m: float = RADIUS_M, cell_deg: float = spatial.DEFAULT_CELL_DEG
) -> DataFrame:
    """Every (stop, link) pair within ``radius_m``, with link geometry and distance."""
    pairs = spatial.points_near_lines(stops, links, radius_m, cell_deg)
    return pairs.join(links.select("link_id", "geometry"), "link_id").select(
        "sign_id", "link_id", "geometry", "distance_m"
    )


def dist_units(mode: str):
    """Stored distance: whole metres in compat, whole centimetres in corrected."""
    if mode == COMPAT:
        return lambda d: geo.round_half_even(d)
    return lambda d: geo.round_half_even(d * F.lit(100.0))


def stop_link_distances(candidates: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Candidates with their stored distance ``dist_cm`` (metres in compat)."""
    to_units = dist_units(mode)
    return candidates.select("link_id", "geometry", "sign_id", to_units(F.col("distance_m")).alias("dist_cm"))


def min_distance_per_stop(distances: DataFrame) -> DataFrame:
    """Smallest stored distance of each stop with a candidate."""
    return distances.groupBy("sign_id").agg(F.min("dist_cm").alias("min_dist"))


def match_candidates(stops: DataFrame, links: DataFrame, mode: str, radius_m: float = RADIUS_M, cell_deg: float = spatial.DEFAULT_CELL_DEG) -> DataFrame:
    """Candidate pairs with stored distance, before the geometry join.

    Returns ``sign_id, link_id, distance_m, dist_cm``.
    """
    pairs = spatial.points_near_lines(stops, links, radius_m, cell_deg)
    return pairs.withColumn("dist_cm", dist_units(mode)(F.col("distance_m")))


def choose_nearest(candidates: DataFrame, mode: str) -> DataFrame:
    """Nearest candidate(s) per stop from ``sign_id, link_id, dist_cm`` rows."""
    if mode == COMPAT:
        w = Window.partitionBy("sign_id")
        return (
            candidates.withColumn("_m", F.min("dist_cm").over(w))
            .filter(F.col("dist_cm") == F.col("_m"))
            .select("sign_id", "link_id", "dist_cm")
        )
    return candidates.groupBy("sign_id").agg(F.min(F.struct("dist_cm", "link_id")).alias("_b")).select(
        "sign_id", "_b.link_id", "_b.dist_cm"
    )


def stop_connections(matches: DataFrame, stops: DataFrame, mode: str = COMPAT) -> DataFrame:
    """The connection table: a two-point line from each matched stop to its link.

    ``compat`` picks the foot nearest in plain degrees; ``corrected`` the foot
    nearest on the ground.  Either way the first such point along the line wins
    a tie.  ``length_cm`` is the match's stored distance.  ``matches`` carry the
    geometry of their links.
    """
    feet = spatial.nearest_points(matches, stops, scaled=(mode == CORRECTED))
    return matches.select("link_id", "sign_id", "dist_cm").join(feet, ["sign_id", "link_id"]).select(
        "link_id",
        "sign_id",
        F.col("dist_cm").alias("length_cm"),
        F.array(geo.point(F.col("px"), F.col("py")), geo.point(F.col("fx"), F.col("fy"))).alias("geometry"),
    )


def unmatched_stops(stops: DataFrame, connection: DataFrame) -> DataFrame:
    """Stops with no connection, as ``id``."""
    return stops.select("sign_id").join(connection.select("sign_id"), "sign_id", "left_anti").select(
        F.col("sign_id").alias("id")
    )


def validate_stops(raw_stops: DataFrame) -> DataFrame:
    """Bus-stop detections whose rows are suspect, one row per (stop, issue).

    Issues: ``seen_backwards`` (last seen before first seen), ``repeated_rows``
    (the id appears in more than one row), ``no_images`` (seen in fewer than
    one image) and ``raw_sign_class`` (the class text differs from its trimmed
    lower-case form).  ``rows`` counts the id's rows.  One combinable
    aggregate by stop id, so repeated rows cost one partial row per task.
    """
    per_stop = raw_stops.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("last_seen_at") < F.col("first_seen_at")).cast("int")).alias("_backwards"),
        F.min("image_count").alias("_min_images"),
        F.max((F.col("object_value") != F.lower(F.trim("object_value"))).cast("int")).alias("_unclean"),
    )
    issues = F.filter(
        F.array(
            F.when(F.col("_backwards") == 1, F.lit("seen_backwards")),
            F.when(F.col("rows") > 1, F.lit("repeated_rows")),
            F.when(F.col("_min_images") < 1, F.lit("no_images")),
            F.when(F.col("_unclean") == 1, F.lit("raw_sign_class")),
        ),
        lambda x: x.isNotNull(),
    )
    return per_stop.select("stop_id", F.explode(issues).alias("issue"), "rows")
