"""Where a stop lies along a link, and on which side of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadweave.functions import geo
from roadweave.operators import spatial

# Differences below this many metres come from rounding.
SAME_M = 1e-6


def places_on_links(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """``sign_id, link_id, offset_m, side`` of each pair of a stop and a link.

    ``pairs`` carry the link's ``geometry``; ``stops`` have ``sign_id, geom``.  ``offset_m`` is the
    ground length from the start of the link to its point nearest the stop, the first such
    point if several.  ``side`` is 'left' or 'right', looking along the segment that holds this
    point, or 'on' if the stop lies on that segment's straight line.  Segments without length
    hold no point; a link of such segments only gives 0 and 'on'.

    The work is one row per segment of each pair, and no pair has more rows than its link has points.
    """
    at = stops.select("sign_id", F.col("geom.lon").alias("px"), F.col("geom.lat").alias("py"))
    segments = spatial.line_segments(pairs.select("sign_id", "link_id", "geometry").join(at, "sign_id"), "sign_id", "link_id", "px", "py")
    measured = geo.with_segment_projection(segments, "px", "py", "ax", "ay", "bx", "by")
    length = geo.ground_distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    kx, ky = geo.metres_per_degree(F.col("py"))
    # twice the area between the segment and the stop: positive on the left
    area = (F.col("bx") - F.col("ax")) * (F.col("py") - F.col("ay")) - (F.col("by") - F.col("ay")) * (F.col("px") - F.col("ax"))
    line = Window.partitionBy("sign_id", "link_id")
    before = line.orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    rows = measured.withColumns({"_len": length, "_area": area * kx * ky}).withColumns(
        {
            "_before": F.coalesce(F.sum("_len").over(before), F.lit(0.0)),
            "_least": F.min(F.when(F.col("_len") > 0, F.col("_d"))).over(line),
        }
    )
    holds = (F.col("_len") > 0) & (F.col("_d") <= F.col("_least") + SAME_M)
    off_line = F.col("_area") / F.when(F.col("_len") > 0, F.col("_len"))
    side = F.when(off_line > SAME_M, "left").when(off_line < -SAME_M, "right").otherwise("on")
    first = rows.filter(holds | F.col("_least").isNull()).groupBy("sign_id", "link_id").agg(
        F.min(F.struct("seg", (F.col("_before") + F.col("_t") * F.col("_len")).alias("offset_m"), side.alias("side"))).alias("_p")
    )
    return first.select("sign_id", "link_id", "_p.offset_m", "_p.side")
