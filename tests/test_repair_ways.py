"""Repaired ways against a plain version, and odd tags by hand."""

from pyspark.sql import functions as F

from roadweave.operators import repair
from roadweave.plans import conflate
from roadweave.sources.tables import scan_ways
from tests.cases import numbered_nodes

TAGS = ("highway", "bicycle", "foot", "motor_vehicle", "oneway", "name")


def plain_repair(way, known):
    nodes = [n for n in way["nodes"] or [] if n in known]
    nodes = [n for i, n in enumerate(nodes) if i == 0 or n != nodes[i - 1]]
    for tag in TAGS[:5]:
        way[tag] = (way[tag] or "").strip().lower() or None
    way["name"] = " ".join((way["name"] or "").split()) or None
    if way["oneway"] == "-1":
        nodes.reverse()
    if way["oneway"] in ("-1", "1", "true"):
        way["oneway"] = "yes"
    return {**way, "nodes": nodes}


def test_odd_ways(spark):
    blank = "  \n"
    rows = [
        (1, [None, 1, 9, 1, 2, 2, None, 2, 3, 1], f"{blank}Residential{blank}", "-1 ", f"{blank}Große{blank} \tStraße　"),
        (2, [1, 9, 1], "service", None, None),  # one node left
        (3, None, None, None, None),
        (4, [], None, None, None),
        (5, [3, 2], blank, "TRUE", blank),
        (6, [3, 2], "a b", "reversible", "A"),
    ]
    ways = spark.createDataFrame(rows, "way_id long, nodes array<long>, highway string, oneway string, name string")
    ways = ways.withColumns({c: F.lit(None).cast("string") for c in TAGS[1:4]} | {"pos": F.lit(7)})
    found = repair.repair_ways(ways, numbered_nodes(spark))
    assert found.columns == ways.columns
    assert sorted(tuple(r) for r in found.select("way_id", "nodes", "highway", "oneway", "name", "pos").collect()) == [
        (1, [1, 3, 2, 1], "residential", "yes", "Große Straße", 7),
        (5, [3, 2], None, "yes", None, 7),
        (6, [3, 2], "a b", "reversible", "A", 7),
    ]
