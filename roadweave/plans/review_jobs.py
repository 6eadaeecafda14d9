"""Jobs that list places where the map or the detections should be reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadweave.functions import geo
from roadweave.operators import clusters, spatial
from roadweave.operators import topology as T
from roadweave.sources.tables import Inputs

# How near another sign must be to tell that an old one would have been seen too, metres.
NEARBY_M = 30.0
# How much newer the other detection must be.
STALE_DAYS = 365
# Grid cell for nearby signs: about 75 m x 110 m at mid latitudes.
SIGN_CELL_DEG = 0.001
# Observations this near each other show the same sign, metres ...
SAME_SIGN_M = 2.0
# ... if so many lie together.
MIN_SEEN = 3


def signs_left_behind(detections: DataFrame, radius_m: float = NEARBY_M, min_days: int = STALE_DAYS) -> DataFrame:
    """Signs last seen at least ``min_days`` before the newest detection within ``radius_m``.

    Cars that saw the newer sign passed the old one too, so it was probably removed.
    A sign without ``last_seen_at`` is never listed, but still counts as a neighbour.
    ``detections`` may repeat a ``stop_id`` with equal rows.

    Only neighbours that are newer by the limit pass the join's condition, and they
    are reduced to one maximum per sign before the shuffle.
    """
    signs = detections.groupBy(F.col("stop_id").alias("sign_id")).agg(
        F.min("geom.lon").alias("lon"),
        F.min("geom.lat").alias("lat"),
        F.max(F.greatest("first_seen_at", "last_seen_at")).alias("seen_at"),
        F.max("last_seen_at").isNotNull().alias("_dated"),
    )
    others = signs.select(
        F.col("sign_id").alias("_other"),
        F.col("lon").alias("_lon"),
        F.col("lat").alias("_lat"),
        F.col("seen_at").alias("_seen"),
        F.floor(F.col("lon") / F.lit(SIGN_CELL_DEG)).cast("long").alias("cx"),
        F.floor(F.col("lat") / F.lit(SIGN_CELL_DEG)).cast("long").alias("cy"),
    )
    dated = signs.filter("_dated").select("sign_id", "seen_at", "lon", "lat", geo.point(F.col("lon"), F.col("lat")).alias("geom"))
    probes = spatial.point_cells(dated, radius_m, SIGN_CELL_DEG).drop("geom")
    newer = F.col("_seen") >= F.col("seen_at") + F.make_dt_interval(F.lit(min_days))
    near = geo.ground_distance(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat")) <= F.lit(float(radius_m))
    pairs = probes.join(others, ["cx", "cy"]).filter((F.col("sign_id") != F.col("_other")) & newer & near)
    newest = pairs.groupBy("sign_id", "seen_at").agg(F.max("_seen").alias("newest_nearby_at"))
    return newest.withColumn("days_behind", F.expr("extract(DAY FROM newest_nearby_at - seen_at)").cast("int"))


def _side(ax: str, ay: str, bx: str, by: str, px: str, py: str):
    """Positive if P lies left of the line from A to B, negative if right, 0 on it."""
    c = F.col
    return (c(bx) - c(ax)) * (c(py) - c(ay)) - (c(by) - c(ay)) * (c(px) - c(ax))


def crossings_without_node(ways: DataFrame, nodes: DataFrame, cell_deg: float = spatial.DEFAULT_CELL_DEG) -> DataFrame:
    """Pairs of way segments that cross between their ends, with the point where they do.

    A segment joins two successive known nodes of a way.  Segments that only meet at
    an end or run along each other are no crossing.  Each pair is listed once, the
    segment with the lower way id and position first.

    Segments meet on a grid; a pair that shares several cells is reduced to one row
    after the crossing test, when few are left.
    """
    located = T.attach_node_geometry(T.explode_way_nodes(ways), nodes)
    along = Window.partitionBy("way_id").orderBy("pos")
    segments = located.select(
        "way_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("geom.lon").alias("ax"),
        F.col("geom.lat").alias("ay"),
        F.lead("geom.lon").over(along).alias("bx"),
        F.lead("geom.lat").over(along).alias("by"),
    ).filter("bx IS NOT NULL")
    cells = spatial.segment_cells(segments, cell_deg)
    first = cells.withColumnsRenamed({"way_id": "way_a", "pos": "pos_a"})
    second = cells.select("cx", "cy", F.col("way_id").alias("way_b"), F.col("pos").alias("pos_b"), F.col("ax").alias("px"), F.col("ay").alias("py"), F.col("bx").alias("qx"), F.col("by").alias("qy"))
    ordered = (F.col("way_a") < F.col("way_b")) | ((F.col("way_a") == F.col("way_b")) & (F.col("pos_a") < F.col("pos_b")))
    sides = first.join(second, ["cx", "cy"]).filter(ordered).select(
        "*",
        _side("ax", "ay", "bx", "by", "px", "py").alias("_p"),
        _side("ax", "ay", "bx", "by", "qx", "qy").alias("_q"),
        _side("px", "py", "qx", "qy", "ax", "ay").alias("_a"),
        _side("px", "py", "qx", "qy", "bx", "by").alias("_b"),
    )
    crossing = sides.filter((F.signum("_p") * F.signum("_q") < 0) & (F.signum("_a") * F.signum("_b") < 0))
    share = F.col("_a") / (F.col("_a") - F.col("_b"))
    return crossing.select(
        "way_a", "pos_a", "way_b", "pos_b",
        (F.col("ax") + share * (F.col("bx") - F.col("ax"))).alias("lon"),
        (F.col("ay") + share * (F.col("by") - F.col("ay"))).alias("lat"),
    ).dropDuplicates(["way_a", "pos_a", "way_b", "pos_b"])


def stale_signs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signs that were probably removed: a sign next to them was seen much later."""
    return signs_left_behind(Inputs(spark, base_dir).raw_stops())


def missing_junctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places where ways cross without a common node: bridges, or junctions to be mapped."""
    src = Inputs(spark, base_dir)
    return crossings_without_node(src.ways(), src.nodes())


def merged_signs(detections: DataFrame, sightings: DataFrame, radius_m: float = SAME_SIGN_M, min_seen: int = MIN_SEEN) -> DataFrame:
    """One row per physical sign, from all observations of signs under whatever ids.

    ``stop_ids`` are the ids it was given, ``lon, lat`` the mean of its observed positions.  Repeated rows
    of a detection or sighting count once.  Places seen fewer than ``min_seen`` times give no sign.
    """
    key = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).alias("number")).alias("id")
    first = detections.groupBy("stop_id").agg(F.min("geom").alias("geom"), F.max(F.greatest("first_seen_at", "last_seen_at")).alias("seen_at"))
    later = sightings.groupBy("sighting_id").agg(F.min("stop_id").alias("stop_id"), F.min("geom").alias("geom"), F.max("seen_at").alias("seen_at"))
    seen = first.select(key("detection", "stop_id"), "stop_id", "geom", "seen_at").unionByName(
        later.select(key("sighting", "sighting_id"), "stop_id", "geom", "seen_at")
    )
    grouped = seen.join(clusters.dense_groups(seen.select("id", "geom"), radius_m, min_seen), "id")
    return grouped.groupBy("group").agg(
        F.sort_array(F.collect_set("stop_id")).alias("stop_ids"),
        F.count("id").alias("observations"),
        F.avg("geom.lon").alias("lon"),
        F.avg("geom.lat").alias("lat"),
        F.max("seen_at").alias("last_seen_at"),
    ).drop("group")


def physical_signs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The signs that stand at the roadside, each once, from detections and later sightings."""
    src = Inputs(spark, base_dir)
    return merged_signs(src.raw_stops(), src.raw_sightings())
