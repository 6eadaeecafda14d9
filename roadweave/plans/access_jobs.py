"""Jobs that tell where stops lie in the network and how far it is to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave import COMPAT, CORRECTED
from roadweave.operators import matching as M
from roadweave.operators import nearest_road, placing, shortest, traps
from roadweave.plans import conflate as C
from roadweave.plans.matching_jobs import stored_network
from roadweave.sources.tables import Inputs


def located_stops(links: DataFrame, stops: DataFrame) -> DataFrame:
    """Each stop's place on its nearest eligible links within reach; equally near links all count."""
    near = M.match_candidates(stops, C.eligible_roads(links, CORRECTED), CORRECTED)
    nearest = M.choose_nearest(near, COMPAT)  # keeps ties
    places = placing.places_on_links(nearest.join(links.select("link_id", "geometry"), "link_id"), stops)
    return places.join(links.select("link_id", "way_id", "ref_node_id", "non_ref_node_id"), "link_id").select(
        "sign_id", "link_id", "way_id", "ref_node_id", "non_ref_node_id", "offset_m", "side"
    )


def locate_stops_on_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each matched stop lies along its road link, and on which side of the road."""
    return located_stops(stored_network(spark, base_dir, CORRECTED)["links"], Inputs(spark, base_dir).stops())


def distance_to_nearest_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every network node's distance along the network to the nearest bus stop."""
    links = stored_network(spark, base_dir, CORRECTED)["links"]
    length = links.select("link_id", (F.col("length_cm") / 100).alias("length_m"))
    stops = located_stops(links, Inputs(spark, base_dir).stops()).join(length, "link_id")
    ends = F.explode(
        F.array(
            F.struct(F.col("ref_node_id").alias("node_id"), F.col("offset_m").alias("m")),
            F.struct(F.col("non_ref_node_id").alias("node_id"), F.greatest(F.lit(0.0), F.col("length_m") - F.col("offset_m")).alias("m")),
        )
    )
    places = stops.select(F.col("sign_id").alias("place"), ends.alias("_e")).select("_e.node_id", "_e.m", "place")
    steps = links.select(F.col("ref_node_id").alias("a"), F.col("non_ref_node_id").alias("b"), (F.col("length_cm") / 100).alias("m"))
    return shortest.nearest_places(steps, places).withColumnRenamed("place", "sign_id")


def stops_on_nearest_roads(links: DataFrame, stops: DataFrame) -> DataFrame:
    """The nearest of ``links`` for every stop, with no limit on distance.

    Of links that are equally near within a centimetre, the lowest way and end nodes win.
    """
    near = nearest_road.near_lines(stops, links).join(links.select("link_id", "way_id", "ref_node_id", "non_ref_node_id"), "link_id")
    least = F.min("distance_m").alias("distance_m")
    road = F.min(F.struct("way_id", "ref_node_id", "non_ref_node_id")).alias("_r")
    return near.groupBy("sign_id").agg(least, road).select("sign_id", "distance_m", "_r.*")


def nearest_road_any_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop's nearest eligible road however far away, to place or reject stops beyond the usual search."""
    links = stored_network(spark, base_dir, CORRECTED)["links"]
    return stops_on_nearest_roads(C.eligible_roads(links, CORRECTED), Inputs(spark, base_dir).stops())


def oneway_traps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road nodes that vehicles can enter but not leave, or leave but not enter, because of one-way tags."""
    roads = M.filter_roads(stored_network(spark, base_dir, CORRECTED)["links"])
    oneway = F.coalesce(F.col("oneway") == M.ONEWAY_YES, F.lit(False)).alias("oneway")
    return traps.oneway_traps(roads.select(F.col("ref_node_id").alias("a"), F.col("non_ref_node_id").alias("b"), oneway))
