"""Jobs over one small extract, with rows derived by hand from its drawing.

    5               8---9
    |     6         | /
1---2-----3         7
    |               |
    4               10

Way 4 passes its own first node again, ways 5 and 6 hold node 99, which is missing.
"""

import datetime as dt
import json
import tempfile

import pytest
from pytest import approx

from roadweave import schemas
from roadweave.plans import matching_jobs, network_jobs
from tests.cases import KX, KY, metric_point

AT = dt.datetime(2024, 1, 1)
PLACES = {1: (0, 0), 2: (100, 0), 3: (200, 0), 4: (100, -80), 5: (100, 80), 6: (200, 60), 7: (600, 0), 8: (600, 50), 9: (650, 50), 10: (600, -50)}
WAYS = {
    1: ([1, 2, 3], "residential", None),
    2: ([4, 2, 5], "tertiary", "yes"),
    3: ([3, 6], "service", None),
    4: ([7, 8, 7, 9], "footway", None),
    5: ([10, 99, 7], "residential", "Yes"),
    6: ([99, 10], None, None),
    7: (None, None, None),
    8: ([], None, None),
}
STOPS = {11: (50, 10), 12: (112, 40), 13: (150, 29.6), 14: (380, 0), 15: (50.5, 10), 16: (5000, 0)}
LINKS = {(1, 1, 2), (1, 2, 3), (2, 4, 2), (2, 2, 5), (3, 3, 6), (4, 7, 7), (4, 7, 9), (5, 10, 7)}


@pytest.fixture(scope="module")
def extract(spark):
    folder = tempfile.mkdtemp(prefix="extract-", dir="/tmp")

    def feature(properties, kind="LineString", points=((1, 2), (3, 4))):
        return {"type": "Feature", "properties": properties, "geometry": {"type": kind, "coordinates": points if kind == "LineString" else points[0]}}

    layer = {"type": "FeatureCollection", "features": [
        feature({"link_id": 1, "sign_id": 2, "dist_cm": 3}), feature(None), feature({"link_id": 1, "sign_id": None}),
        feature({"link_id": 1, "sign_id": 3}, "Point"), feature({"link_id": 1, "sign_id": 4}, points=[(1, 2)]),
    ]}
    tables = {
        "osm_way": ([(w, n, h, None, None, None, o, None, 1, 2 if w == 2 else 1, AT) for w, (n, h, o) in WAYS.items()], schemas.OSM_WAY),
        "osm_node": ([(n, metric_point(*p), 1, 4 if n in (5, 8) else 3, AT) for n, p in PLACES.items()], schemas.OSM_NODE),
        "bus_stop": ([(s, metric_point(*p), "sign", AT, None, 1) for s, p in [*STOPS.items(), (11, STOPS[11])]], schemas.BUS_STOP),
        "layer_file": ([(1, "bus_stop_link", "a", json.dumps(layer), AT), (2, "roads", "b", '{"type": "Feat', AT)], schemas.LAYER_FILE),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_links_keep_only_known_ends(spark, extract):
    rows = network_jobs.enforce_link_integrity(spark, extract).collect()
    assert len(rows) == 8 and {(r.way_id, r.ref_node_id, r.non_ref_node_id) for r in rows} == LINKS


def test_lengths_on_the_ground(spark, extract):
    lengths = sorted(r.ground_cm for r in network_jobs.link_lengths(spark, extract).collect())
    assert lengths == approx([0, 5000, 6000, 5000 * 2**0.5, 8000, 8000, 10000, 10000], abs=1)


def test_quantiles(spark, extract):
    rows = {(r.highway, r.q): (r.links, r.length_m) for r in network_jobs.approx_link_length_quantiles(spark, extract).collect()}
    assert {k[0] for k in rows} == {"residential", "tertiary", "service", "footway"} and len(rows) == 12
    assert rows["residential", 0.9] == (3, approx(100, abs=0.01)) and rows["tertiary", 0.5] == (2, approx(80, abs=0.01))


def test_search_areas(spark, extract):
    areas = {r.sign_id: r for r in matching_jobs.stop_search_areas(spark, extract).collect()}
    assert set(areas) == set(STOPS)
    lon, lat = metric_point(*STOPS[11])
    box = areas[11]
    assert [(lon - box.min_lon) * KX, (box.max_lon - lon) * KX, (lat - box.min_lat) * KY, (box.max_lat - lat) * KY] == approx([30] * 4, abs=0.01)


def test_candidates_and_stops_of_links(spark, extract):
    near = matching_jobs.stop_link_distances(spark, extract).collect()
    assert sorted((r.sign_id, r.dist_cm) for r in near) == [(11, 10), (12, 12), (13, 30), (15, 10)]
    per_link = matching_jobs.stops_per_link(spark, extract).collect()
    assert sorted((r.way_id, r.stops, r.min_dist, r.max_dist) for r in per_link) == [(1, 1, 30, 30), (1, 2, 10, 10), (2, 1, 12, 12)]


def test_stops_out_of_reach_and_twins(spark, extract):
    rows = {r.sign_id: (r.nearest_m, r.way_id) for r in matching_jobs.unmatched_stop_nearest_road(spark, extract).collect()}
    assert rows == {14: (approx(180, abs=0.01), 1), 16: (None, None)}
    (twins,) = matching_jobs.twin_stops(spark, extract).collect()
    assert (twins.a, twins.b, twins.distance_m) == (11, 15, approx(0.5, abs=0.001))


def test_listing_is_sorted(spark, extract):
    rows = [tuple(r) for r in matching_jobs.sorted_listing(spark, extract).collect()]
    assert rows == sorted(rows)
    assert {(r[1], r[3]) for r in rows if r[0] == "segment"} == {(w, a) for w, a, _ in LINKS}
    assert [r[1] for r in rows if r[0] == "candidate"] == [11, 12, 13, 15]
