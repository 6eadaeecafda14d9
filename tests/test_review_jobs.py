"""Review lists against plain loops over the same rows, and cases derived by hand."""

import datetime as dt
import math

from roadweave.plans import review_jobs
from roadweave.sources.tables import Inputs
from tests.cases import metric_point, nodes_df, ways_df


def crossing_pairs(segments):
    """All proper crossings by comparing every pair of segments."""

    def side(a, b, p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    found = set()
    for i, (key, a, b) in enumerate(segments):
        for other, p, q in segments[i + 1 :]:
            if max(a[0], b[0]) < min(p[0], q[0]) or max(p[0], q[0]) < min(a[0], b[0]):
                continue
            if side(a, b, p) * side(a, b, q) < 0 and side(p, q, a) * side(p, q, b) < 0:
                found.add(key + other)
    return found


def test_crossings_equal_a_comparison_of_all_pairs(spark, odd):
    src = Inputs(spark, odd)
    place = {r.node_id: (r.geom.lon, r.geom.lat) for r in src.nodes().collect()}
    ways = src.ways().select("way_id", "nodes").orderBy("way_id").limit(700)
    segments = []
    for way in ways.collect():
        known = [(i, place[n]) for i, n in enumerate(way.nodes or [], 1) if n in place]
        segments += [((way.way_id, i), a, b) for (i, a), (_, b) in zip(known, known[1:])]
    rows = review_jobs.crossings_without_node(ways, src.nodes()).collect()
    assert {tuple(r)[:4] for r in rows} == crossing_pairs(sorted(segments))
    assert len(rows) == len({tuple(r)[:4] for r in rows})


def test_only_crossings_between_ends_count(spark):
    at = {1: (-50, 0), 2: (50, 0), 3: (0, -50), 4: (0, 50), 5: (20, 0), 6: (20, 50), 7: (-20, 0), 8: (30, 0)}
    ways = [
        {"way_id": 1, "nodes": [1, 2]},
        {"way_id": 2, "nodes": [4, 99, 3]},  # crosses way 1; its middle node is unknown
        {"way_id": 3, "nodes": [5, 6]},  # starts on way 1
        {"way_id": 4, "nodes": [7, 8]},  # runs along way 1, and crosses way 2
        {"way_id": 5, "nodes": [2, 6]},  # shares an end with way 1 and one with way 3
        {"way_id": 6, "nodes": []},
        {"way_id": 7, "nodes": None},
    ]
    rows = review_jobs.crossings_without_node(ways_df(spark, ways), nodes_df(spark, {n: metric_point(*p) for n, p in at.items()})).collect()
    assert sorted(tuple(r)[:4] for r in rows) == [(1, 1, 2, 1), (2, 1, 4, 1)]
    for row in rows:
        assert math.dist((row.lon, row.lat), metric_point(0, 0)) < 1e-9


def test_signs_left_behind(spark):
    day = dt.datetime(2020, 1, 1)
    later = lambda n, seconds=0: day + dt.timedelta(days=n, seconds=seconds)
    # sign, metres east, first seen, last seen
    signs = [
        (1, 0, day, day),  # sign 2 was seen 400 days later
        (2, 10, day, later(400)),
        (3, 35, day, later(35)),  # exactly 365 days before sign 2
        (4, 36, day, later(35, 1)),  # a second too late
        (5, 5, day, None),  # unknown when it was last seen
        (6, 500, day, day),  # alone
        (7, 1000, day, day),
        (8, 1010, later(500, -1), None),  # without a last time the first one counts
        (8, 1010, later(500, -1), None),
    ]
    rows = [(i, dict(zip(("lon", "lat"), metric_point(east, 0))), a, b) for i, east, a, b in signs]
    df = spark.createDataFrame(rows, "stop_id long, geom struct<lon double, lat double>, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")
    found = sorted(tuple(r) for r in review_jobs.signs_left_behind(df).collect())
    assert found == [(1, day, later(400), 400), (3, later(35), later(400), 365), (7, day, later(500, -1), 499)]
    assert not review_jobs.signs_left_behind(df.limit(0)).collect()
