"""The nearest road at any distance, against a comparison with every road."""

import math
import random

import pytest
from pyspark.sql import functions as F

from roadweave.functions import geo
from roadweave.operators import nearest_road
from roadweave.plans import access_jobs
from roadweave.plans import conflate as C
from roadweave.plans.matching_jobs import stored_network
from roadweave.sources.tables import Inputs
from tests.cases import LAT0, LON0, metric_point, stops_df

LINKS = "link_id long, way_id long, ref_node_id long, non_ref_node_id long, geometry array<struct<lon:double,lat:double>>"


def links_df(spark, lines):
    return spark.createDataFrame([(i, 100 - i, i, i + 1, line) for i, line in enumerate(lines, 1)], LINKS)


def metres(lat):
    """Metres of a degree of longitude and of latitude."""
    w = 1 - geo.WGS84_E2 * math.sin(math.radians(lat)) ** 2
    return math.radians(geo.WGS84_A) * math.cos(math.radians(lat)) / w**0.5, math.radians(geo.WGS84_A) * (1 - geo.WGS84_E2) / w**1.5


def distance(stop, line):
    """Ground distance from a stop to a line that is at most some kilometres away."""
    kx, ky = metres((stop[1] + sum(p[1] for p in line) / len(line)) / 2)
    at = [((x - stop[0]) * kx, (y - stop[1]) * ky) for x, y in line]
    best = math.inf
    for (ax, ay), (bx, by) in zip(at, at[1:]):
        vx, vy = bx - ax, by - ay
        t = min(1, max(0, -(ax * vx + ay * vy) / (vx * vx + vy * vy or 1)))
        best = min(best, math.hypot(ax + t * vx, ay + t * vy))
    return best


def test_equal_to_all_pairs(spark):
    """A dense centre, some roads around it, and stops from next to a road to 20 km away."""
    rng = random.Random(5)
    spot = lambda reach: (rng.uniform(-reach, reach), rng.uniform(-reach, reach))
    lines = []
    for i in range(400):
        x, y = spot(300 if i < 300 else 6000)
        lines.append([metric_point(x, y), metric_point(x + rng.uniform(-90, 90), y + rng.uniform(-900, 900) * (i % 9 == 0))])
    stops = {i: metric_point(*spot((200, 3000, 20_000)[i % 3])) for i in range(240)}
    rows = access_jobs.stops_on_nearest_roads(links_df(spark, lines), stops_df(spark, stops)).collect()
    assert len(rows) == len(stops)
    for row in rows:
        far = [distance(stops[row.sign_id], line) for line in lines]
        assert row.distance_m == pytest.approx(min(far), abs=0.01, rel=1e-4)
        assert far[row.ref_node_id - 1] <= min(far) * 1.0001 + 0.012


def test_equally_near_roads(spark):
    """Of roads within a centimetre the lowest way counts, and no farther one."""
    lines = [[metric_point(-10, y), metric_point(10, y)] for y in (5, -5.005, 5.02)]
    rows = access_jobs.stops_on_nearest_roads(links_df(spark, lines), stops_df(spark, {1: metric_point(0, 0)})).collect()
    assert [(r.way_id, r.ref_node_id, r.non_ref_node_id) for r in rows] == [(98, 2, 3)]


def test_other_side_of_the_globe_and_no_roads(spark):
    links = links_df(spark, [[(LON0, LAT0), (LON0, LAT0 + 0.001)]])
    stops = stops_df(spark, {1: (LON0, 0.0), 2: (-120.0, -45.0), 3: (LON0, LAT0)})
    rows = {r.sign_id: r.distance_m for r in access_jobs.stops_on_nearest_roads(links, stops).collect()}
    # the meridian's length from the equator to 48.18 degrees, by its series
    arc = 111132.9526 * LAT0 - 16038.509 * math.sin(math.radians(2 * LAT0)) + 16.833 * math.sin(math.radians(4 * LAT0))
    assert rows[1] == pytest.approx(arc, rel=1e-4) and rows[3] == 0 and 1e7 < rows[2] < 2e7
    assert not access_jobs.stops_on_nearest_roads(links.limit(0), stops).collect()
    assert not access_jobs.stops_on_nearest_roads(links, stops.limit(0)).collect()


def test_whole_extract(spark, odd):
    """Every stop has a road, as near as that of a comparison with all roads."""
    roads = [(r.way_id, [tuple(p) for p in r.geometry]) for r in C.eligible_roads(stored_network(spark, odd, "corrected")["links"], "corrected").collect()]
    stops = {r.sign_id: tuple(r.geom) for r in Inputs(spark, odd).stops().collect()}
    rows = access_jobs.nearest_road_any_distance(spark, odd).collect()
    assert sorted(r.sign_id for r in rows) == sorted(stops)
    for row in sorted(rows, key=lambda r: -r.distance_m)[:40] + rows[:40]:
        least = min(distance(stops[row.sign_id], line) for _, line in roads)
        assert row.distance_m == pytest.approx(least, abs=0.01, rel=1e-4)
