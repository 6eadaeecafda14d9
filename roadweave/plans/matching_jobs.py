"""Jobs that match bus-stop signs to road links and review the matches.

Each job takes a session and the input folder and returns a lazy DataFrame.
The pipeline jobs (``match_stops``, ``conflate`` and their corrected forms)
store every stage table in a new folder under :func:`roadweave.session.run_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave import COMPAT, CORRECTED, schemas
from roadweave.functions import geo
from roadweave.operators import matching as M
from roadweave.operators import nearest_road, spatial
from roadweave.plans import conflate as C
from roadweave.session import run_root
from roadweave.sources.stage import replace_table
from roadweave.sources.tables import Inputs

# Wider search used to explain why a stop found no road, metres.
WIDE_RADIUS_M = 500.0
# Two detections closer than this are taken as one sign seen twice, metres.
TWIN_MAX_M = 1.0
# Grid cell for the twin search: about 7 m x 11 m.
TWIN_CELL_DEG = 0.0001


def _links(spark: SparkSession, base_dir: str, mode: str = COMPAT) -> DataFrame:
    """The links of ``mode``, built and stored, then read back.

    Matching reads the links several times (roads, node degrees, the cell
    join, geometry); reading the stored table keeps each plan short and
    avoids rebuilding the network for every use.
    """
    return stored_network(spark, base_dir, mode)["links"]


def stored_network(spark: SparkSession, base_dir: str, mode: str = COMPAT) -> dict[str, DataFrame]:
    """Build the network of ``mode`` and store end_nodes, new_nodes and links."""
    src = Inputs(spark, base_dir)
    return C.build_links(src.ways(), src.nodes(), mode, run_root(spark, base_dir, mode))


def _stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).stops()


def _roads(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.filter_roads(_links(spark, base_dir))


def _matchable(spark: SparkSession, base_dir: str, mode: str = COMPAT) -> DataFrame:
    return C.eligible_roads(_links(spark, base_dir, mode), mode)


def filter_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of the five road classes a bus stop can sit on (exact text)."""
    return _roads(spark, base_dir)


def link_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both end nodes of every road link, one row per end."""
    return M.link_ends(_roads(spark, base_dir))


def node_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road link ends per node."""
    return M.node_degree(_roads(spark, base_dir))


def oneway_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network nodes at either end of a road whose oneway tag is exactly 'yes'.

    Link ends are network vertices by construction, so no join against the
    vertex table is needed.
    """
    return M.oneway_nodes(_roads(spark, base_dir))


def junction_internal_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short road links inside divided-road junctions."""
    return M.junction_internal_links(_roads(spark, base_dir))


def matchable_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road links a stop may be matched to."""
    return _matchable(spark, base_dir)


def stop_search_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stop's lon/lat box holding every point within 30 m."""
    return M.stop_search_areas(_stops(spark, base_dir))


def links_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop and matchable road pair within 30 m, with the distance."""
    return M.links_within_radius(_stops(spark, base_dir), _matchable(spark, base_dir))


def stop_link_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate pairs with their distance rounded to whole metres."""
    return M.stop_link_distances(links_within_radius(spark, base_dir), COMPAT)


def min_distance_per_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest rounded distance of each stop with a candidate."""
    cands = M.match_candidates(_stops(spark, base_dir), _matchable(spark, base_dir), COMPAT)
    return M.min_distance_per_stop(cands)


def nearest_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stop, every candidate at the smallest rounded distance (ties kept)."""
    links = _links(spark, base_dir)
    return C.match_stops(links, _stops(spark, base_dir), COMPAT)


def _match(spark: SparkSession, base_dir: str, mode: str, links: DataFrame | None = None) -> DataFrame:
    stage = run_root(spark, base_dir, mode)
    if links is None:
        links = _links(spark, base_dir, mode)
    matches = C.match_stops(links, _stops(spark, base_dir), mode)
    return replace_table(matches, f"{stage}/bus_stop_link")


def match_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bus_stop_link table, as the original script computes it."""
    return _match(spark, base_dir, COMPAT)


def match_stops_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nearest eligible road per stop, distances in true centimetres."""
    return _match(spark, base_dir, CORRECTED)


def conflate_tables(
    spark: SparkSession, base_dir: str, mode: str = COMPAT, expected: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Run the whole conflation over the input tables in ``base_dir``.

    Returns every stored table by name: ``end_nodes``, ``new_nodes``, ``links``,
    ``bus_stop_link``, ``connection`` and ``checks``, the sanity counts against the
    ``expected`` values, if any.
    """
    src = Inputs(spark, base_dir)
    return C.conflate(src.ways(), src.nodes(), src.stops(), mode, run_root(spark, base_dir, mode), expected)


def stop_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored connection table: each match's connector from stop to link."""
    return conflate_tables(spark, base_dir, COMPAT)["connection"]


def conflate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole conflation as the original script runs it; returns connection."""
    return conflate_tables(spark, base_dir, COMPAT)["connection"]


def conflate_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole conflation in corrected form; returns connection."""
    return conflate_tables(spark, base_dir, CORRECTED)["connection"]


def network_checks(spark: SparkSession, base_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """The three sanity counts of the conflation, against caller-given values."""
    return conflate_tables(spark, base_dir, COMPAT, expected)["checks"]


def unmatched_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops that got no connection."""
    out = conflate_tables(spark, base_dir, COMPAT)
    return M.unmatched_stops(_stops(spark, base_dir), out["connection"])


def validate_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections with suspect rows, with the reason, stored as a quarantine table."""
    issues = M.validate_stops(Inputs(spark, base_dir).raw_stops())
    return replace_table(issues, f"{run_root(spark, base_dir, COMPAT)}/quarantine/stop_issues")


# --- reviews -----------------------------------------------------------------


def stops_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops matched to each road link, with their distance range."""
    links = _links(spark, base_dir)
    matches = _match(spark, base_dir, COMPAT, links)
    per_link = matches.groupBy("link_id").agg(
        F.countDistinct("sign_id").alias("stops"),
        F.min("dist_cm").alias("min_dist"),
        F.max("dist_cm").alias("max_dist"),
    )
    return per_link.join(links.select("link_id", "way_id", "geometry"), "link_id").select(
        "link_id", "way_id", "geometry", "stops", "min_dist", "max_dist"
    )


def match_summary_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, matched stops and mean distance per road class."""
    links = _links(spark, base_dir)
    matches = _match(spark, base_dir, COMPAT, links)
    return (
        matches.select("link_id", "sign_id", "dist_cm")
        .join(links.select("link_id", "highway"), "link_id")
        .groupBy("highway")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.countDistinct("sign_id").alias("stops"),
            F.avg("dist_cm").alias("mean_dist"),
        )
    )


def unmatched_stop_nearest_road(spark: SparkSession, base_dir: str, wide_m: float = WIDE_RADIUS_M) -> DataFrame:
    """For each unmatched stop, the nearest matchable road within ``wide_m``.

    Only roads about as near as the nearest are measured, however wide the search.
    The lowest way id wins an exact tie.
    """
    src = Inputs(spark, base_dir)
    stops = src.stops()
    links = _links(spark, base_dir)
    roads = C.eligible_roads(links, COMPAT)
    matches = _match(spark, base_dir, COMPAT, links)
    missed = stops.join(matches.select("sign_id"), "sign_id", "left_anti")
    near = nearest_road.near_lines(missed, roads).filter(F.col("distance_m") <= F.lit(float(wide_m)))
    best = (
        near.join(roads.select("link_id", "way_id"), "link_id")
        .groupBy("sign_id")
        .agg(F.min(F.struct("distance_m", "way_id")).alias("_b"))
    )
    return missed.select("sign_id").join(best, "sign_id", "left").select(
        "sign_id", F.col("_b.distance_m").alias("nearest_m"), F.col("_b.way_id").alias("way_id")
    )


def twin_stops(spark: SparkSession, base_dir: str, max_m: float = TWIN_MAX_M) -> DataFrame:
    """Pairs of distinct detections within ``max_m`` of each other (a < b).

    Each stop sits in exactly one grid cell and probes the cells of its search
    box, so every close pair meets in exactly one cell; pairs are never formed
    beyond the cells a stop's box covers.
    """
    stops = _stops(spark, base_dir)
    own = stops.select(
        F.col("sign_id").alias("b"),
        F.col("geom.lon").alias("bx"),
        F.col("geom.lat").alias("by"),
        F.floor(F.col("geom.lon") / F.lit(TWIN_CELL_DEG)).cast("long").alias("cx"),
        F.floor(F.col("geom.lat") / F.lit(TWIN_CELL_DEG)).cast("long").alias("cy"),
    )
    probes = spatial.point_cells(
        stops.select(F.col("sign_id").alias("a"), F.col("geom.lon").alias("ax"), F.col("geom.lat").alias("ay"), "geom"),
        max_m,
        TWIN_CELL_DEG,
    ).drop("geom")
    pairs = probes.join(own, ["cx", "cy"]).filter(F.col("a") < F.col("b"))
    measured = pairs.select(
        "a", "b", geo.ground_distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")).alias("distance_m")
    )
    return measured.filter(F.col("distance_m") <= F.lit(float(max_m)))


def sorted_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link segments by way and position, then candidates by stop and distance.

    One listing with ``kind`` ('segment' or 'candidate'), ``group_id`` (way or
    stop), ``order_value`` (cut position or distance in metres) and
    ``item_id`` (start node or link).  The sort is a distributed range sort
    applied only at output.
    """
    src = Inputs(spark, base_dir)
    from roadweave.operators import links as L

    flagged = L.flag_occurrences(L.located_occurrences(src.ways(), src.nodes()), COMPAT)
    segments = L.consecutive_cut_pairs(L.cut_points(flagged)).select(
        F.lit("segment").alias("kind"),
        F.col("way_id").alias("group_id"),
        F.col("ref_pos").cast("double").alias("order_value"),
        F.col("ref_node_id").alias("item_id"),
    )
    cands = links_within_radius(spark, base_dir).select(
        F.lit("candidate").alias("kind"),
        F.col("sign_id").alias("group_id"),
        F.col("distance_m").alias("order_value"),
        F.col("link_id").alias("item_id"),
    )
    return segments.unionByName(cands).orderBy("kind", "group_id", "order_value", "item_id")
