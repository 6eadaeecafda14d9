"""Groups of points that lie close together, chains included, on any number of machines.

This is density clustering (DBSCAN) on a grid whose cells are so small that all points of a cell are
near each other.  A cell with enough points thus needs no distances at all, and the groups are the
connected parts of a graph of cells, not of points.  A spot seen a million times is one node there.
Points are compared one by one only around thinly filled cells, and between two cells whose
outlines are near although their first points are not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadweave.functions import geo
from roadweave.operators import graph, spatial
from roadweave.session import checkpoint_root
from roadweave.sources.stage import replace_table

# No degree is longer than this, metres.
DEGREE_M = 111_700.0
# Cells have numbers of 64 bits, which sets a lower limit to their size.
LEAST_RADIUS_M = 0.05


def _metres(a: str, b: str):
    return geo.ground_distance(F.col(f"{a}.lon"), F.col(f"{a}.lat"), F.col(f"{b}.lon"), F.col(f"{b}.lat"))


def _gap(low: str, high: str, other_low: str, other_high: str):
    """Degrees between two spans, 0 if they meet."""
    return F.greatest(F.lit(0.0), F.col(other_low) - F.col(high), F.col(low) - F.col(other_high))


def dense_groups(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """``id, group`` of each point that belongs to a group.

    ``points`` have ``id, geom``, one row each.  A point is firm if at least ``min_points`` points, itself
    included, lie within ``radius_m``.  Firm points within ``radius_m`` of each other share a group, also through
    others.  Further points join the group of the nearest firm point within ``radius_m``; the rest have none.
    """
    if radius_m < LEAST_RADIUS_M:
        raise ValueError(f"radius_m must be at least {LEAST_RADIUS_M}")
    root = f"{checkpoint_root(points.sparkSession).rstrip('/')}/groups-{uuid.uuid4().hex}"
    side = radius_m / (2**0.5 * DEGREE_M)
    cell = lambda c: F.floor(F.col(c) / F.lit(side)).cast("long")
    placed = points.select("id", "geom", cell("geom.lon").alias("cx"), cell("geom.lat").alias("cy"))
    full = placed.groupBy("cx", "cy").agg((F.count("id") >= min_points).alias("full"))
    placed = replace_table(placed.join(full, ["cx", "cy"]), f"{root}/placed")
    near = _metres("geom", "_geom") <= F.lit(float(radius_m))

    # a thinly filled cell has fewer than min_points points, so these joins grow with the points only
    thin = spatial.point_cells(placed.filter("not full").select("id", "geom"), radius_m, side)
    others = placed.select("cx", "cy", F.col("geom").alias("_geom"))
    firm_thin = thin.join(others, ["cx", "cy"]).filter(near).groupBy("id").agg(F.count("_geom").alias("n")).filter(F.col("n") >= min_points)
    number = F.col("cx") * F.lit(2**32) + F.col("cy")
    firm = placed.filter("full").unionByName(placed.filter("not full").join(firm_thin.select("id"), "id", "left_semi"))
    firm = replace_table(firm.select("id", "geom", "cx", "cy", number.alias("cell")), f"{root}/firm")

    outline = [f(F.col(f"geom.{c}")).alias(f"{n}_{c}") for c in ("lon", "lat") for n, f in (("low", F.min), ("high", F.max))]
    cells = firm.groupBy("cell").agg(F.min("geom").alias("geom"), *outline)
    # any point will do to find the cells around a cell, if the search reaches across it
    around = spatial.point_cells(cells, 2 * radius_m, side)
    beside = cells.select(*[F.col(c).alias(f"_{c}") for c in cells.columns])
    at = firm.select("cx", "cy", F.col("cell").alias("_cell")).distinct()
    kx, ky = geo.metres_per_degree(F.col("geom.lat"))
    east, north = (_gap(f"low_{c}", f"high_{c}", f"_low_{c}", f"_high_{c}") for c in ("lon", "lat"))
    # a thousandth is more than the metric changes between neighbours
    in_reach = F.sqrt(F.pow(east * kx, F.lit(2)) + F.pow(north * ky, F.lit(2))) <= F.lit(radius_m * 1.001)
    pairs = around.join(at, ["cx", "cy"]).filter("cell < _cell").join(beside, "_cell").filter(in_reach)
    pairs = replace_table(pairs.select("cell", "_cell", near.alias("joined")), f"{root}/pairs")
    open_pairs = pairs.filter("not joined").select("cell", "_cell")
    ends = firm.select(F.col("cell").alias("_cell"), F.col("geom").alias("_geom"))
    met = open_pairs.join(firm.select("cell", "geom"), "cell").join(ends, "_cell").filter(near).select("cell", "_cell").distinct()
    itself = firm.select("cell", F.col("cell").alias("_cell")).distinct()
    edges = pairs.filter("joined").select("cell", "_cell").unionByName(met).unionByName(itself)
    groups = graph.connected_components(edges.select(F.col("cell").alias("src"), F.col("_cell").alias("dst")))
    groups = groups.select(F.col("node_id").alias("cell"), F.col("component").alias("group"))

    known = firm.select("cx", "cy", "cell", F.col("geom").alias("_geom"))
    loose = thin.join(firm.select("id"), "id", "left_anti").join(known, ["cx", "cy"]).filter(near)
    joined = loose.groupBy("id").agg(F.min(F.struct(_metres("geom", "_geom").alias("m"), "cell")).alias("_n")).select("id", "_n.cell")
    return firm.select("id", "cell").unionByName(joined).join(groups, "cell").select("id", "group")
