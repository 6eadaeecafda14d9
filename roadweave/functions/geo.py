"""Geometry as Spark column expressions.

A point is ``struct<lon double, lat double>`` in WGS 84 degrees and a line is an
array of points.  Everything here builds native Catalyst expressions, so the
arithmetic stays inside whole-stage code generation; the few array helpers use
Spark's higher-order functions.

Ground distances use the WGS 84 ellipsoid's local metric: at latitude phi one
degree of longitude is ``kx`` metres and one degree of latitude ``ky`` metres,
from the prime-vertical and meridian radii of curvature.  Point-to-segment
distances project the point onto the segment in that metric, then measure the
offset with the metric at the mean latitude of its two ends, which keeps the
error far below a centimetre over search distances of a few hundred metres.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS 84 semi-major axis (metres) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
_RAD = math.pi / 180.0
# Mean radius, metres.
EARTH_RADIUS = 6371008.8


def point(lon: Column, lat: Column) -> Column:
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def metres_per_degree(lat: Column) -> tuple[Column, Column]:
    """(kx, ky): metres per degree of longitude and of latitude at ``lat``."""
    s = F.sin(F.radians(lat))
    w = F.lit(1.0) - F.lit(WGS84_E2) * s * s
    kx = F.lit(_RAD * WGS84_A) * F.cos(F.radians(lat)) / F.sqrt(w)
    ky = F.lit(_RAD * WGS84_A * (1.0 - WGS84_E2)) / (w * F.sqrt(w))
    return kx, ky


def ground_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two nearby points, metric taken at their mean latitude."""
    kx, ky = metres_per_degree((lat1 + lat2) / F.lit(2.0))
    dx = (lon2 - lon1) * kx
    dy = (lat2 - lat1) * ky
    return F.sqrt(dx * dx + dy * dy)


def sphere_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two points of a sphere with the Earth's mean radius; within 0.6 % at any distance."""
    up = F.sin(F.radians(lat2 - lat1) / 2)
    across = F.sin(F.radians(lon2 - lon1) / 2)
    h = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def with_far_distance(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str, name: str) -> DataFrame:
    """Add ``name``: metres between two points at any distance, within 0.01 %.

    Up to 20 km this is :func:`ground_distance`.  Beyond, it is Lambert's formula: the arc between
    the points on a sphere, at reduced latitudes, corrected for the flattening.  Shared terms
    are columns of their own for a moment, as in :func:`with_segment_projection`.
    """
    c = F.col
    reduced = lambda lat: F.atan(F.lit(1 - WGS84_F) * F.tan(F.radians(c(lat))))
    s1 = df.select("*", ground_distance(c(lon1), c(lat1), c(lon2), c(lat2)).alias("_near"), reduced(lat1).alias("_b1"), reduced(lat2).alias("_b2"))
    across = F.pow(F.sin(F.radians(c(lon2) - c(lon1)) / 2), F.lit(2))
    up = F.pow(F.sin((c("_b2") - c("_b1")) / 2), F.lit(2))
    # kept off 0 and 1, by which is divided below
    s2 = s1.select("*", F.greatest(F.lit(1e-30), F.least(F.lit(1 - 1e-12), up + F.cos("_b1") * F.cos("_b2") * across)).alias("_h"))
    s3 = s2.select("*", (2 * F.asin(F.sqrt("_h"))).alias("_arc"), ((c("_b1") + c("_b2")) / 2).alias("_mean"), ((c("_b2") - c("_b1")) / 2).alias("_half"))
    x = (c("_arc") - F.sin("_arc")) * F.pow(F.sin("_mean") * F.cos("_half"), F.lit(2)) / (1 - c("_h"))
    y = (c("_arc") + F.sin("_arc")) * F.pow(F.cos("_mean") * F.sin("_half"), F.lit(2)) / c("_h")
    far = F.lit(WGS84_A) * (c("_arc") - F.lit(WGS84_F / 2) * (x + y))
    return s3.select(*df.columns, F.when(c("_near") < 20_000, c("_near")).otherwise(far).alias(name))


def planar_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Straight-line distance in plain degrees, as ``sqrt(dlon^2 + dlat^2)``."""
    dx = lon2 - lon1
    dy = lat2 - lat1
    return F.sqrt(dx * dx + dy * dy)


def _length(line: Column, distance: Callable[[Column, Column, Column, Column], Column]) -> Column:
    """Sum of the distances from point to point, added in drawing order; 0.0 for lines under two points.

    The point before is carried along, so that the line is gone through once.  Indexing into it would
    compute it anew for every segment if it is an expression.
    """
    nowhere = F.lit(None).cast("double")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(False).alias("begun"), nowhere.alias("lon"), nowhere.alias("lat"))

    def further(done: Column, p: Column) -> Column:
        total = F.when(done.begun, done["sum"] + distance(done.lon, done.lat, p.lon, p.lat)).otherwise(F.lit(0.0))
        return F.struct(total.alias("sum"), F.lit(True).alias("begun"), p.lon.alias("lon"), p.lat.alias("lat"))

    return F.when(line.isNull(), F.lit(0.0)).otherwise(F.aggregate(line, start, further, lambda done: done["sum"]))


def planar_length(line: Column) -> Column:
    """Sum of segment lengths in plain degrees, added in drawing order.

    The sum starts at 0.0 and adds segments left to right, so a two-point line
    gets a bit-identical value to ``planar_distance`` of its two points.
    """
    return _length(line, planar_distance)


def ground_length(line: Column) -> Column:
    """Sum of segment ground lengths in metres on the WGS 84 ellipsoid."""
    return _length(line, ground_distance)


def with_segment_projection(
    df: DataFrame,
    px: str, py: str, ax: str, ay: str, bx: str, by: str,
    scaled: bool = True,
    prefix: str = "_",
) -> DataFrame:
    """Add the projection of P onto segment AB as staged columns.

    Adds ``{prefix}t`` (clamped segment parameter), ``{prefix}fx``,
    ``{prefix}fy`` (the foot; exactly A or B when clamped) and ``{prefix}d``:
    the distance from P to the foot, in metres when ``scaled`` (the metric
    taken at P's latitude) and in plain degrees otherwise.  Each step is its
    own projection, so the optimizer keeps shared terms as columns instead of
    repeating them, and the whole computation stays in generated code.
    """
    c = F.col
    names = [f"{prefix}{n}" for n in ("kx", "ky", "ux", "uy", "vx", "vy", "vv")]
    kxn, kyn, uxn, uyn, vxn, vyn, vvn = names
    if scaled:
        kx, ky = metres_per_degree(c(py))
    else:
        kx = ky = F.lit(1.0)
    s1 = df.select("*", kx.alias(kxn), ky.alias(kyn))
    s2 = s1.select(
        "*",
        ((c(ax) - c(px)) * c(kxn)).alias(uxn),
        ((c(ay) - c(py)) * c(kyn)).alias(uyn),
        ((c(bx) - c(ax)) * c(kxn)).alias(vxn),
        ((c(by) - c(ay)) * c(kyn)).alias(vyn),
    )
    s3 = s2.select("*", (c(vxn) * c(vxn) + c(vyn) * c(vyn)).alias(vvn))
    raw = -(c(uxn) * c(vxn) + c(uyn) * c(vyn)) / F.when(c(vvn) > 0, c(vvn)).otherwise(F.lit(1.0))
    t = F.when(c(vvn) > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    s4 = s3.select("*", t.alias(f"{prefix}t"))
    tt = c(f"{prefix}t")
    ex = c(uxn) + tt * c(vxn)
    ey = c(uyn) + tt * c(vyn)
    s5 = s4.select(
        "*",
        F.when(tt <= 0, c(ax)).when(tt >= 1, c(bx)).otherwise(c(ax) + tt * (c(bx) - c(ax))).alias(f"{prefix}fx"),
        F.when(tt <= 0, c(ay)).when(tt >= 1, c(by)).otherwise(c(ay) + tt * (c(by) - c(ay))).alias(f"{prefix}fy"),
        F.sqrt(ex * ex + ey * ey).alias(f"{prefix}d"),
    )
    return s5.drop(*names)


def search_box(p: Column, radius_m: float) -> dict[str, Column]:
    """Longitude/latitude box holding every point within ``radius_m`` of ``p``."""
    kx, ky = metres_per_degree(p.lat)
    dlon = F.lit(float(radius_m)) / kx
    dlat = F.lit(float(radius_m)) / ky
    return {
        "min_lon": p.lon - dlon,
        "max_lon": p.lon + dlon,
        "min_lat": p.lat - dlat,
        "max_lat": p.lat + dlat,
    }


def round_half_even(x: Column) -> Column:
    """Round to a whole number, halves to even, as SQL's float-to-int cast does."""
    return F.rint(x).cast("int")
