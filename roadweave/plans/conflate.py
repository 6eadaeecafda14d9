"""The conflation pipeline: normalize the network, match stops, connect them.

``build_links`` cuts ways into links and stores ``end_nodes``, ``new_nodes``
and ``links``; ``match_stops`` stores ``bus_stop_link``; ``conflate`` runs both
and adds ``connection`` and the three sanity counts.  Stage tables are written
under one folder and read back, so every stage starts from stored files (a
lost executor costs at most the running stage) and a rerun replaces them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave import COMPAT, MODES, schemas
from roadweave.operators import links as L
from roadweave.operators import matching as M
from roadweave.operators import spatial
from roadweave.sources.stage import replace_table


@dataclass
class Network:
    """Lazy frames of one network build."""

    flagged: DataFrame
    end_nodes: DataFrame
    new_nodes: DataFrame
    links: DataFrame


def network_nodes(end_nodes_df: DataFrame) -> DataFrame:
    """The new_nodes table: distinct vertices of the link network."""
    return end_nodes_df.groupBy("node_id").agg(F.min("geom").alias("geom"))


def network(ways: DataFrame, nodes: DataFrame, mode: str = COMPAT, persist: bool = False) -> Network:
    """Every network frame of ``mode`` from one pass over located occurrences."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    flagged = L.flag_occurrences(L.located_occurrences(ways, nodes), mode)
    if persist:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    ends = L.end_nodes(flagged)
    links = L.assign_link_ids(L.attach_way_tags(L.unnumbered_links(flagged, mode), ways))
    return Network(flagged, ends, network_nodes(ends), links.select(*schemas.LINK_COLUMNS))


def build_links(ways: DataFrame, nodes: DataFrame, mode: str = COMPAT, stage_dir: str | None = None) -> dict[str, DataFrame]:
    """Cut every way into links; store end_nodes, new_nodes and links.

    Without ``stage_dir`` nothing is written and the frames stay lazy.
    """
    net = network(ways, nodes, mode, persist=stage_dir is not None)
    if stage_dir is None:
        return {"end_nodes": net.end_nodes, "new_nodes": net.new_nodes, "links": net.links}
    try:
        end_nodes = replace_table(net.end_nodes, f"{stage_dir}/end_nodes")
        # Numbering needs the links twice (rows and counts per way).  Cached, they
        # are cut once and stay where their way is, which stored files would not tell.
        unnumbered = L.attach_way_tags(L.unnumbered_links(net.flagged, mode), ways).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            links = replace_table(L.assign_link_ids(unnumbered).select(*schemas.LINK_COLUMNS), f"{stage_dir}/links")
        finally:
            unnumbered.unpersist()
    finally:
        net.flagged.unpersist()
    new_nodes = replace_table(network_nodes(end_nodes), f"{stage_dir}/new_nodes")
    return {"end_nodes": end_nodes, "new_nodes": new_nodes, "links": links}


def eligible_roads(links: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Road links a stop may match: road classes minus junction-internal links.

    The junction length limit applies to ``length_cm`` as stored: degrees x 100
    in ``compat`` (so nearly every road passes it), true centimetres in
    ``corrected``.
    """
    return M.matchable_links(M.filter_roads(links))


def match_stops(
    links: DataFrame,
    stops: DataFrame,
    mode: str = COMPAT,
    radius_m: float = M.RADIUS_M,
    cell_deg: float = spatial.DEFAULT_CELL_DEG,
) -> DataFrame:
    """The bus_stop_link table: each stop's nearest eligible link(s) within the radius."""
    roads = eligible_roads(links, mode)
    chosen = M.choose_nearest(M.match_candidates(stops, roads, mode, radius_m, cell_deg), mode)
    return chosen.join(links.select("link_id", "geometry"), "link_id").select(*schemas.MATCH_COLUMNS)


def network_checks(
    stops: DataFrame,
    connection: DataFrame,
    links: DataFrame,
    new_nodes: DataFrame,
    expected: dict[str, int] | None = None,
) -> DataFrame:
    """The three sanity counts, with caller-given expected values.

    Returns ``check, actual, expected, passed``; ``expected`` and ``passed``
    are NULL where no expected value was given.
    """
    expected = expected or {}
    parts = [
        ("unmatched_stops", M.unmatched_stops(stops, connection).agg(F.count(F.lit(1)).alias("actual"))),
        ("links", links.agg(F.count(F.lit(1)).alias("actual"))),
        ("new_nodes", new_nodes.agg(F.countDistinct("node_id").alias("actual"))),
    ]
    out = None
    for name, frame in parts:
        row = frame.select(
            F.lit(name).alias("check"),
            F.col("actual").cast("long").alias("actual"),
            F.lit(expected.get(name)).cast("long").alias("expected"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("actual") == F.col("expected"))


def conflate(
    ways: DataFrame,
    nodes: DataFrame,
    stops: DataFrame,
    mode: str = COMPAT,
    stage_dir: str | None = None,
    expected: dict[str, int] | None = None,
    radius_m: float = M.RADIUS_M,
    cell_deg: float = spatial.DEFAULT_CELL_DEG,
) -> dict[str, DataFrame]:
    """Run the whole conflation and return every stage table plus ``checks``.

    With ``stage_dir`` each stage is written there (end_nodes, new_nodes,
    links, bus_stop_link, connection, checks) and read back by the next.
    """
    built = build_links(ways, nodes, mode, stage_dir)
    links = built["links"]
    matches = match_stops(links, stops, mode, radius_m, cell_deg)
    if stage_dir is not None:
        matches = replace_table(matches, f"{stage_dir}/bus_stop_link")
    connection = M.stop_connections(matches, stops, mode).select(*schemas.CONNECTION_COLUMNS)
    if stage_dir is not None:
        connection = replace_table(connection, f"{stage_dir}/connection")
    checks = network_checks(stops, connection, links, built["new_nodes"], expected)
    if stage_dir is not None:
        checks = replace_table(checks, f"{stage_dir}/checks")
    return {**built, "bus_stop_link": matches, "connection": connection, "checks": checks}
