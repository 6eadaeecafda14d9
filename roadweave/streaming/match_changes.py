"""List the signs whose matched roads change as new sightings of them arrive.

Every micro-batch holds one delivery of sightings.  Signs that were seen later than before move
there and are matched again; a late sighting changes nothing.  Where a sign's set of links
differs afterwards, the old and the new links are written to the change log.

Positions and matches are layered tables with one layer for each micro-batch, and each writes
a folder of the log.  A micro-batch that is replayed after a stop reads the layers before it and
writes the same rows again, so none is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadweave import COMPAT, schemas
from roadweave.operators import matching as M
from roadweave.operators import spatial
from roadweave.plans import conflate as C
from roadweave.sources.layered import LayeredTable
from roadweave.streaming import stop_matching, upkeep

MATCHES = T.StructType([f for f in stop_matching.MATCH_TABLE.fields if f.name in ("sign_id", "link_id", "dist_cm")])
CHANGES = "batch_id long, sign_id long, change string, link_id long, dist_cm int"


class MatchChangeSink:
    """``foreachBatch`` handler that keeps matches current and logs how they change.

    ``links`` are the stored links and ``cells`` the grid cells of the eligible ones
    (:func:`roadweave.streaming.stop_matching.store_road_cells`); ``store`` is the folder of the tables.
    """

    def __init__(self, links: DataFrame, cells: DataFrame, store: str, radius_m: float = M.RADIUS_M, buckets: int = 16):
        self.links, self.cells, self.store, self.radius_m = links, cells, store.rstrip("/"), radius_m
        schema, key = upkeep.TABLES["stops"]
        self.stops = LayeredTable(links.sparkSession, f"{self.store}/stops", schema, key, buckets)
        self.matches = LayeredTable(links.sparkSession, f"{self.store}/matches", MATCHES, key, buckets)

    def start(self, stops: DataFrame) -> None:
        """Store the signs known before the stream (``sign_id, geom``) and their matches."""
        unseen = {"seen_at": F.lit(None).cast("timestamp_ntz"), "sighting_id": F.lit(None).cast("long")}
        self.matches.write(0, self._match(self.stops.write(0, stops.withColumns(unseen))))

    def _match(self, stops: DataFrame) -> DataFrame:
        near = spatial.points_near_cells(stops, self.cells, self.radius_m)
        return M.choose_nearest(near.withColumn("dist_cm", M.dist_units(COMPAT)(F.col("distance_m"))), COMPAT)

    def __call__(self, sightings: DataFrame, number: int) -> None:
        deliveries = [r[0] for r in sightings.select("batch_id").distinct().limit(2).collect()]
        if len(deliveries) > 1:
            raise ValueError("a micro-batch must hold the sightings of one delivery")
        layer = int(number) + 1
        seen = upkeep.latest_sightings(sightings)
        moved = self.stops.write(layer, upkeep.later_seen(seen, self.stops.read(layer - 1, seen)))
        new = self.matches.write(layer, self._match(moved), moved)
        old = self.matches.read(layer - 1, moved)
        both = old.withColumn("change", F.lit("from")).unionByName(new.withColumn("change", F.lit("to")))
        single = both.groupBy("sign_id", "link_id").count().filter("count = 1").select("sign_id").distinct()
        changes = both.join(single, "sign_id", "left_semi").withColumn("batch_id", F.lit(deliveries[0] if deliveries else None).cast("long"))
        changes.select("batch_id", "sign_id", "change", "link_id", "dist_cm").write.mode("overwrite").parquet(f"{self.store}/changes/{layer}")

    def changes(self) -> DataFrame:
        """Every change so far, with the link's way, ends and geometry."""
        log = self.links.sparkSession.read.schema(CHANGES).parquet(f"{self.store}/changes/*")
        return log.join(self.links.select("link_id", "way_id", "ref_node_id", "non_ref_node_id", "geometry"), "link_id").select(
            "batch_id", "sign_id", "change", "link_id", "way_id", "ref_node_id", "non_ref_node_id", "geometry", "dist_cm"
        )


def read_sightings(spark: SparkSession, landing: str) -> DataFrame:
    """Sightings landing in ``landing`` as one Parquet file for each delivery, oldest first."""
    return spark.readStream.schema(schemas.STOP_SIGHTING).option("maxFilesPerTrigger", 1).parquet(landing)


def open_sink(links: DataFrame, stops: DataFrame, root: str) -> MatchChangeSink:
    """Store what a new stream needs under ``root``, and the matches before it."""
    roads = C.eligible_roads(links, COMPAT)
    sink = MatchChangeSink(links, stop_matching.store_road_cells(roads, f"{root}/road_cells"), f"{root}/store")
    sink.start(stops)
    return sink
