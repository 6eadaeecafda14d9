"""The nearest line of every point, however far away.

A search radius that finds the farthest line would drown a city centre in candidates.  So lines are
cut into short pieces, each kept in one small grid cell, and cells are gathered into larger ones,
level by level.  Each cell knows one point of a line in it, which bounds how far its other pieces can be.

1. Points look for lines in the nine cells around them.  Those that find none look again one
   level up, in cells :data:`STEP` times as wide.  On the ground most points stop at the first level.
2. From the level where a point found something, cells that can hold a nearer line are opened,
   down to the pieces.  A dense area far away is thus entered at its near edge only.

Rows per point depend on the shape of the network around it, not on the number of lines.  A level's
table has one row per occupied cell, so points that share a cell can be dealt out over tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadweave.functions import geo
from roadweave.operators import spatial
from roadweave.session import checkpoint_root
from roadweave.sources.stage import replace_table

# Side of the smallest cells in degrees, about 55 m from south to north.
CELL_DEG = 0.0005
# How many times wider the cells of the next level are; nine cells of the last level cover the globe.
STEP = 4
LEVELS = 11
# Lines at most this much farther than the nearest count as equally near, metres.
SAME_M = 0.01
# The sphere used for bounds differs from the ellipsoid by less than this share.
SLACK = 0.01
# No degree is longer than this, metres.
DEGREE_M = 111_700.0
# Half the length of a piece at most, metres.
HALF_PIECE_M = 2**0.5 * DEGREE_M * CELL_DEG / 2


def _side(level: int) -> float:
    return CELL_DEG * STEP**level


def _reach(level: int) -> float:
    """How far any point of a cell's pieces can be from the cell's known point: its diagonal and half a piece."""
    return 2**0.5 * DEGREE_M * _side(level) + HALF_PIECE_M


def _cell(x: Column, level: int) -> Column:
    return F.floor(x / F.lit(_side(level))).cast("long")


def line_pieces(lines: DataFrame, line_id: str = "link_id") -> DataFrame:
    """``line_id, ax, ay, bx, by, cx, cy``: pieces no longer than a cell, each in the cell of its middle."""
    segments = spatial.line_segments(lines.select(line_id, "geometry"), line_id)
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    parts = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / F.lit(CELL_DEG)).cast("int"))
    cut = segments.withColumn("_n", parts).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    place = lambda start, end, i: F.when(i == F.col("_n"), F.col(end)).otherwise(F.col(start) + i / F.col("_n") * (F.col(end) - F.col(start)))
    i = F.col("_i")
    pieces = cut.select(line_id, place("ax", "bx", i).alias("ax"), place("ay", "by", i).alias("ay"), place("ax", "bx", i + 1).alias("bx"), place("ay", "by", i + 1).alias("by"))
    return pieces.withColumns({"cx": _cell((F.col("ax") + F.col("bx")) / 2, 0), "cy": _cell((F.col("ay") + F.col("by")) / 2, 0)})


def _cells(finer: DataFrame, level: int) -> DataFrame:
    """Occupied cells ``cx, cy, at`` with one known point each, from pieces (level 0) or the level below."""
    if level == 0:
        known, up = F.struct(((F.col("ax") + F.col("bx")) / 2).alias("x"), ((F.col("ay") + F.col("by")) / 2).alias("y")), 1
    else:
        known, up = F.col("at"), STEP
    wider = lambda c: F.floor(F.col(c) / F.lit(up)).cast("long").alias(c)
    return finer.select(wider("cx"), wider("cy"), known.alias("at")).groupBy("cx", "cy").agg(F.min("at").alias("at"))


def _around(points: DataFrame, level: int) -> DataFrame:
    """Points with each of the nine cells around them."""
    near = lambda c: F.sequence(_cell(F.col(c), level) - 1, _cell(F.col(c), level) + 1)
    return points.withColumn("cx", F.explode(near("px"))).withColumn("cy", F.explode(near("py")))


def _within(points: DataFrame, level: int) -> DataFrame:
    """Points with each cell of ``level`` that can hold the middle of a piece at most ``most`` metres away."""
    # the smallest radius of curvature gives the widest angle
    angle = (F.col("most") + F.lit(HALF_PIECE_M + SAME_M)) / F.lit(geo.WGS84_A * (1 - geo.WGS84_E2))
    high = F.degrees(angle)
    over_pole = F.abs(F.col("py")) + high >= 89.9
    wide = F.when(over_pole, F.lit(360.0)).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.sin(angle) / F.cos(F.radians("py"))))))
    span = lambda c, by: F.sequence(_cell(F.col(c) - by, level), _cell(F.col(c) + by, level))
    boxed = points.select("*", span("px", wide).alias("_xs"), span("py", high).alias("_ys"))
    return boxed.withColumn("cx", F.explode("_xs")).withColumn("cy", F.explode("_ys")).drop("_xs", "_ys")


def _to_known() -> Column:
    return geo.sphere_distance(F.col("px"), F.col("py"), F.col("at.x"), F.col("at.y"))


def _promising(found: DataFrame, level: int) -> DataFrame:
    """Drop the cells of ``id, px, py, most, cx, cy, at`` that are too far to hold the nearest line."""
    most = F.least(F.col("most"), F.min(F.col("_d") * (1 + SLACK)).over(Window.partitionBy("id")))
    bounded = found.withColumn("_d", _to_known()).withColumn("most", most)
    return bounded.filter(F.col("_d") * (1 - SLACK) - _reach(level) <= F.col("most") + SAME_M).select("id", "px", "py", "most", "cx", "cy")


def near_lines(points: DataFrame, lines: DataFrame, point_id: str = "sign_id", line_id: str = "link_id") -> DataFrame:
    """``point_id, line_id, distance_m`` of each point's nearest line and all at most 1 cm farther.

    ``points`` have ``point_id, geom``, one row each, ``lines`` have ``line_id, geometry``.  Without
    lines there are no rows.  Distances are metres on the ground.  Lines aren't sought across the
    180th meridian.
    """
    spark = points.sparkSession
    root = f"{checkpoint_root(spark).rstrip('/')}/nearest-{uuid.uuid4().hex}"
    pieces = replace_table(line_pieces(lines, line_id), f"{root}/pieces")
    left = points.select(F.col(point_id).alias("id"), F.col("geom.lon").alias("px"), F.col("geom.lat").alias("py"))
    left = replace_table(left.filter("px is not null and py is not null"), f"{root}/left-0")
    levels, starts = [], []
    while not levels or (len(levels) < LEVELS and not left.isEmpty() and not levels[0].isEmpty()):
        level = len(levels)
        levels.append(replace_table(_cells(levels[-1] if levels else pieces, level), f"{root}/cells-{level}"))
        hits = _around(left, level).join(levels[level], ["cx", "cy"]).groupBy("id", "px", "py").agg((F.min(_to_known()) * (1 + SLACK)).alias("most"))
        starts.append(replace_table(hits, f"{root}/start-{level}"))
        left = replace_table(left.join(starts[level].select("id"), "id", "left_anti"), f"{root}/left-{level + 1}")

    opened = None
    for level in reversed(range(len(levels))):
        found = _within(starts[level], level).join(levels[level], ["cx", "cy"])
        if opened is not None:
            parent = lambda c: F.floor(F.col(c) / F.lit(STEP)).cast("long")
            inner = levels[level].select(parent("cx").alias("_px"), parent("cy").alias("_py"), "cx", "cy", "at")
            outer = opened.withColumnsRenamed({"cx": "_px", "cy": "_py"})
            found = found.unionByName(outer.join(inner, ["_px", "_py"]).drop("_px", "_py"))
        opened = replace_table(_promising(found, level), f"{root}/open-{level}")
    middle = geo.sphere_distance(F.col("px"), F.col("py"), (F.col("ax") + F.col("bx")) / 2, (F.col("ay") + F.col("by")) / 2)
    close = opened.join(pieces, ["cx", "cy"]).filter(middle * (1 - SLACK) - HALF_PIECE_M <= F.col("most") + SAME_M)
    measured = geo.with_segment_projection(close, "px", "py", "ax", "ay", "bx", "by")
    exact = geo.with_far_distance(measured.select("id", line_id, "px", "py", "_fx", "_fy"), "px", "py", "_fx", "_fy", "_m")
    near = exact.groupBy("id", line_id).agg(F.min("_m").alias("distance_m"))
    least = F.min("distance_m").over(Window.partitionBy("id"))
    return near.withColumn("_least", least).filter(F.col("distance_m") <= F.col("_least") + SAME_M).select(F.col("id").alias(point_id), line_id, "distance_m")
