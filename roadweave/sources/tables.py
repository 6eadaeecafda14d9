"""Scans of the input tables, always under a declared schema.

Each scan projects only the columns its callers use, so the Parquet reader
prunes the rest; filters written downstream are pushed into the scan by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadweave import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_osm_way(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.OSM_WAY).parquet(path)


def read_osm_node(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.OSM_NODE).parquet(path)


def read_bus_stop(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BUS_STOP).parquet(path)


def read_layer_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LAYER_FILE).parquet(path)


def _one_point_per_id(df: DataFrame, id_col: str, out_id: str) -> DataFrame:
    """One ``geom`` per id, for tables whose rows with equal id are copies."""
    return (
        df.groupBy(F.col(id_col).alias(out_id))
        .agg(F.min("geom.lon").alias("lon"), F.min("geom.lat").alias("lat"))
        .select(out_id, F.struct("lon", "lat").alias("geom"))
    )


def scan_ways(raw_ways: DataFrame) -> DataFrame:
    """Ways with their node lists and the five conflation tags, unchanged.

    NULL lists stay NULL, empty lists stay empty and tag text keeps its case and
    blanks: cleaning is a decision for the operators that compare tags.
    """
    return raw_ways.select("way_id", "nodes", *schemas.TAGS)


def scan_nodes(raw_nodes: DataFrame) -> DataFrame:
    """One position per node id.

    Repeated node rows are exact copies, so any one of them is kept.  The
    aggregate is over plain doubles, so it runs as a map-side hash aggregate:
    even a hot id costs one partial row per task.
    """
    return _one_point_per_id(raw_nodes, "node_id", "node_id")


def scan_stops(raw_stops: DataFrame) -> DataFrame:
    """Bus-stop detections as points with ``sign_id``, one row per detection id.

    Every detection is kept whatever its sign class, times or image count;
    repeated rows are copies and collapse to one.
    """
    return _one_point_per_id(raw_stops, "stop_id", "sign_id")


class Inputs:
    """The conflation inputs, and the edits delivered after them, read from one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def raw_ways(self) -> DataFrame:
        return read_osm_way(self.spark, table_path(self.base_dir, "osm_way"))

    def raw_nodes(self) -> DataFrame:
        return read_osm_node(self.spark, table_path(self.base_dir, "osm_node"))

    def raw_stops(self) -> DataFrame:
        return read_bus_stop(self.spark, table_path(self.base_dir, "bus_stop"))

    def raw_layer_files(self) -> DataFrame:
        return read_layer_file(self.spark, table_path(self.base_dir, "layer_file"))

    def _raw(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(table_path(self.base_dir, name))

    def raw_way_edits(self) -> DataFrame:
        return self._raw("way_edit", schemas.WAY_EDIT)

    def raw_node_edits(self) -> DataFrame:
        return self._raw("node_edit", schemas.NODE_EDIT)

    def raw_sightings(self) -> DataFrame:
        return self._raw("stop_sighting", schemas.STOP_SIGHTING)

    def ways(self) -> DataFrame:
        return scan_ways(self.raw_ways())

    def nodes(self) -> DataFrame:
        return scan_nodes(self.raw_nodes())

    def stops(self) -> DataFrame:
        return scan_stops(self.raw_stops())
