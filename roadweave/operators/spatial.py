"""Spatial join of points to lines on a longitude/latitude grid.

Spark plans a distance predicate as a nested-loop join, so the join is turned
into an equi-join on grid cells:

1. every line is cut into segment rows, and each segment is given the cells its
   bounding box covers -- long segments are covered piece by piece, so the
   number of cells grows with length, not with its square;
2. every point is given the cells covered by its search box (the lon/lat box
   holding every point within the radius);
3. the two sides are equi-joined on the cell and the exact ground distance of
   each candidate is tested;
4. a pair found through several cells or segments keeps its smallest distance.

Every step is a flat ``explode`` of a ``sequence`` over plain double columns, so
the distance arithmetic stays inside whole-stage code generation.  Only ids
and segment end points travel through the join; full line geometry stays out.

The cell size is a parameter.  Dense cells are the skew risk; adaptive
execution splits oversized join partitions, and a smaller cell bounds the work
per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadweave.functions import geo

DEFAULT_CELL_DEG = 0.001
# Widening of a point's search box, in degrees, so that a segment lying right
# on the box edge still shares a cell with it; the exact distance test decides.
_BOX_MARGIN_DEG = 1e-7


def line_segments(lines: DataFrame, *ids: str, geometry: str = "geometry") -> DataFrame:
    """One row per segment: ``ids``, then ``seg, ax, ay, bx, by`` (plain doubles).

    A one-point line gives one degenerate segment so that it can still match.
    """
    g = F.col(geometry)
    n = F.size(g)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).when(n == 1, F.array(F.lit(0)))
    exploded = lines.select(*ids, g.alias("_g"), F.explode(idx).alias("seg"))
    a = F.col("_g")[F.col("seg")]
    b = F.coalesce(F.get(F.col("_g"), F.col("seg") + 1), a)
    return exploded.select(
        *ids,
        "seg",
        a.lon.alias("ax"),
        a.lat.alias("ay"),
        b.lon.alias("bx"),
        b.lat.alias("by"),
    )


def _cell(x: Column, cell_deg: float) -> Column:
    return F.floor(x / F.lit(cell_deg)).cast("long")


def segment_cells(segments: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Give each segment every cell that a piece of it touches: adds ``cx, cy``.

    A segment is cut into pieces no longer than one cell in either direction,
    and each piece contributes the cells of its bounding box.  Cells shared by
    neighbouring pieces may repeat; the final per-pair minimum absorbs that.
    """
    dx = F.col("bx") - F.col("ax")
    dy = F.col("by") - F.col("ay")
    pieces = F.greatest(
        F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / F.lit(cell_deg)).cast("int")
    )
    with_pieces = segments.withColumn("_k", F.explode(F.sequence(F.lit(0), pieces - 1))).withColumn(
        "_np", pieces
    )
    k = F.col("_k")
    np_ = F.col("_np")
    t0 = k / np_
    t1 = (k + 1) / np_
    x0 = F.col("ax") + t0 * dx
    x1 = F.when(k + 1 == np_, F.col("bx")).otherwise(F.col("ax") + t1 * dx)
    y0 = F.col("ay") + t0 * dy
    y1 = F.when(k + 1 == np_, F.col("by")).otherwise(F.col("ay") + t1 * dy)
    boxed = with_pieces.select(
        *segments.columns,
        _cell(F.least(x0, x1), cell_deg).alias("_x0"),
        _cell(F.greatest(x0, x1), cell_deg).alias("_x1"),
        _cell(F.least(y0, y1), cell_deg).alias("_y0"),
        _cell(F.greatest(y0, y1), cell_deg).alias("_y1"),
    )
    return (
        boxed.withColumn("cx", F.explode(F.sequence("_x0", "_x1")))
        .withColumn("cy", F.explode(F.sequence("_y0", "_y1")))
        .drop("_x0", "_x1", "_y0", "_y1")
    )


def point_cells(points: DataFrame, radius_m: float, cell_deg: float = DEFAULT_CELL_DEG, geom: str = "geom") -> DataFrame:
    """Give each point every cell its search box covers: adds ``cx, cy``."""
    box = geo.search_box(F.col(geom), radius_m)
    m = F.lit(_BOX_MARGIN_DEG)
    boxed = points.select(
        "*",
        _cell(box["min_lon"] - m, cell_deg).alias("_x0"),
        _cell(box["max_lon"] + m, cell_deg).alias("_x1"),
        _cell(box["min_lat"] - m, cell_deg).alias("_y0"),
        _cell(box["max_lat"] + m, cell_deg).alias("_y1"),
    )
    return (
        boxed.withColumn("cx", F.explode(F.sequence("_x0", "_x1")))
        .withColumn("cy", F.explode(F.sequence("_y0", "_y1")))
        .drop("_x0", "_x1", "_y0", "_y1")
    )


def points_near_lines(
    points: DataFrame,
    lines: DataFrame,
    radius_m: float,
    cell_deg: float = DEFAULT_CELL_DEG,
    point_id: str = "sign_id",
    line_id: str = "link_id",
) -> DataFrame:
    """Every (point, line) pair within ``radius_m`` metres: ``point_id, line_id, distance_m``.

    ``points`` needs ``point_id, geom``; ``lines`` needs ``line_id, geometry``.
    The distance is to the nearest point of the whole line, judged unrounded.
    """
    return points_near_cells(points, line_cells(lines, cell_deg, line_id), radius_m, cell_deg, point_id, line_id)


def line_cells(lines: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, line_id: str = "link_id") -> DataFrame:
    """The grid side of the join: ``line_id, seg, ax, ay, bx, by, cx, cy``.

    Lines that are searched many times (a stream of points against a fixed
    network) can store this once and pass it to :func:`points_near_cells`.
    """
    return segment_cells(line_segments(lines.select(line_id, "geometry"), line_id), cell_deg)


def points_near_cells(
    points: DataFrame,
    cells: DataFrame,
    radius_m: float,
    cell_deg: float = DEFAULT_CELL_DEG,
    point_id: str = "sign_id",
    line_id: str = "link_id",
) -> DataFrame:
    """:func:`points_near_lines` against segment cells from :func:`line_cells`
    (built with the same ``cell_deg``)."""
    p = point_cells(
        points.select(point_id, F.col("geom.lon").alias("px"), F.col("geom.lat").alias("py"),
                      F.col("geom")),
        radius_m,
        cell_deg,
    ).drop("geom")
    cand = p.join(cells, ["cx", "cy"], "inner")
    measured = geo.with_segment_projection(cand, "px", "py", "ax", "ay", "bx", "by", scaled=True)
    within = measured.filter(F.col("_d") <= F.lit(float(radius_m)))
    return within.groupBy(point_id, line_id).agg(F.min("_d").alias("distance_m"))


def nearest_points(
    pairs: DataFrame,
    points: DataFrame,
    scaled: bool,
    point_id: str = "sign_id",
    line_id: str = "link_id",
) -> DataFrame:
    """For each (point, line) pair, the point of the line nearest the point.

    ``pairs`` carry the line as ``geometry``.

    Returns ``point_id, line_id, px, py, fx, fy, d``: ``d`` in metres when
    ``scaled``, else in plain degrees (the foot is then the nearest point in
    unscaled longitude/latitude).  On a tie the first such point along the line
    wins.  Work is one row per segment of each paired line, then one combinable
    ``min`` per pair.
    """
    located = pairs.select(point_id, line_id, "geometry").join(
        points.select(point_id, F.col("geom.lon").alias("px"), F.col("geom.lat").alias("py")), point_id
    )
    segs = line_segments(located, point_id, line_id, "px", "py")
    measured = geo.with_segment_projection(segs, "px", "py", "ax", "ay", "bx", "by", scaled=scaled)
    best = measured.groupBy(point_id, line_id).agg(
        F.min(F.struct("_d", "seg", "_fx", "_fy", "px", "py")).alias("_b")
    )
    return best.select(
        point_id,
        line_id,
        F.col("_b.px").alias("px"),
        F.col("_b.py").alias("py"),
        F.col("_b._fx").alias("fx"),
        F.col("_b._fy").alias("fy"),
        F.col("_b._d").alias("d"),
    )
