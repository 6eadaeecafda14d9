"""Small hand-built networks shared by the topology and matching tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadweave import schemas

WAY_SCHEMA = "way_id bigint, nodes array<bigint>, highway string, bicycle string, foot string, motor_vehicle string, oneway string"
NODE_SCHEMA = "node_id bigint, geom struct<lon:double,lat:double>"
STOP_SCHEMA = "sign_id bigint, geom struct<lon:double,lat:double>"

# Metres per degree near 48.18 degrees north, for placing test points.
KX = 74365.39
KY = 111193.82
LON0 = 11.5
LAT0 = 48.18


def grid_node(n: int) -> tuple[float, float]:
    """Position of numbered node n: an irregular curve so no three are collinear."""
    return (LON0 + n * 1e-4, LAT0 + n * n * 1e-5)


def metric_point(east: float, north: float) -> tuple[float, float]:
    """Point east/north metres from the test origin."""
    return (LON0 + east / KX, LAT0 + north / KY)


def ways_df(spark: SparkSession, ways: list, highway: str = "residential", oneway=None):
    rows = []
    for i, w in enumerate(ways, start=1):
        if isinstance(w, dict):
            rows.append((w.get("way_id", i), w["nodes"], w.get("highway", highway), None, None, None, w.get("oneway", oneway)))
        else:
            rows.append((i, w, highway, None, None, None, oneway))
    return spark.createDataFrame(rows, WAY_SCHEMA)


def nodes_df(spark: SparkSession, positions: dict):
    return spark.createDataFrame([(k, v) for k, v in positions.items()], NODE_SCHEMA)


def stops_df(spark: SparkSession, stops: dict):
    return spark.createDataFrame([(k, v) for k, v in stops.items()], STOP_SCHEMA)


def numbered_nodes(spark: SparkSession, ids=range(1, 7)):
    return nodes_df(spark, {n: grid_node(n) for n in ids})


def link_shapes(links_df, positions: dict) -> list:
    """Links as sorted lists of node numbers along their geometry."""
    back = {tuple(v): k for k, v in positions.items()}
    shapes = []
    for r in links_df.select("geometry").collect():
        shapes.append([back[(p.lon, p.lat)] for p in r.geometry])
    return sorted(shapes)


__all__ = ["schemas"]
