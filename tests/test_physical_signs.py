"""Density clustering against a plain version that compares all points."""

import datetime as dt
import math
import random

import pytest

from roadweave.operators import clusters
from roadweave.plans import review_jobs
from tests.cases import KX, KY, metric_point

POINTS = "id long, geom struct<lon:double,lat:double>"


def plain_groups(points, radius, least):
    """Firm points by group, and for each other point near a firm one the groups it may join."""
    metres = lambda a, b: math.hypot((points[a][0] - points[b][0]) * KX, (points[a][1] - points[b][1]) * KY)
    near = {a: [b for b in points if metres(a, b) <= radius] for a in points}
    firm = {a for a in points if len(near[a]) >= least}
    group = {}
    for start in firm:
        todo = [start] if start not in group else []
        while todo:
            a = todo.pop()
            if a not in group:
                group[a] = start
                todo += [b for b in near[a] if b in firm]
    for a in set(points) - firm:
        others = [b for b in near[a] if b in firm]
        if others:
            group[a] = group[min(others, key=lambda b: metres(a, b))]
    return group


@pytest.mark.parametrize("radius, least", [(2.0, 3), (7.0, 6)])
def test_equal_to_a_comparison_of_all_points(spark, radius, least):
    """Scattered points, a chain, and two spots with many points a little more and less than the radius apart."""
    rng = random.Random(least)
    at = [(rng.uniform(0, 60), rng.uniform(0, 60)) for _ in range(500)]
    at += [(100 + 0.9 * i, 0.3 * i) for i in range(60)]
    for gap in (0.98, 1.02, 1.2):
        at += [(200 * gap + side * gap * radius + rng.uniform(-0.03, 0.03), rng.uniform(-0.03, 0.03)) for side in (0, 1) for _ in range(80)]
    points = {i: metric_point(*p) for i, p in enumerate(at)}
    rows = clusters.dense_groups(spark.createDataFrame(list(points.items()), POINTS), radius, least).collect()
    expected = plain_groups(points, radius, least)
    assert len(rows) == len(expected) and {r.id for r in rows} == set(expected)
    assert len({(r.group, expected[r.id]) for r in rows}) == len({r.group for r in rows}) == len(set(expected.values()))


def test_signs(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    spot = lambda *p: dict(zip(("lon", "lat"), metric_point(*p)))
    stops = [
        (1, spot(0, 0), day(1), day(3)),
        (1, spot(0, 0), day(1), day(3)),  # a repeated row
        (2, spot(1, 0), day(9), None),
        (3, spot(50, 0), day(1), day(1)),  # seen twice only
    ]
    seen = [(1, 1, spot(0, 1), day(5)), (2, 1, spot(50, 1), day(5)), (2, 1, spot(50, 1), day(5)), (3, 7, spot(90, 0), day(2)), (4, 7, spot(91, 0), day(2)), (5, 8, spot(90, 1), day(4))]
    first = spark.createDataFrame(stops, "stop_id long, geom struct<lon double, lat double>, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz")
    later = spark.createDataFrame(seen, "sighting_id long, stop_id long, geom struct<lon double, lat double>, seen_at timestamp_ntz")
    rows = sorted(review_jobs.merged_signs(first, later).collect())
    assert [(r.stop_ids, r.observations, r.last_seen_at) for r in rows] == [([1, 2], 3, day(9)), ([7, 8], 3, day(4))]
    assert (rows[0].lon, rows[0].lat) == pytest.approx(metric_point(1 / 3, 1 / 3), abs=1e-9)
    assert not review_jobs.merged_signs(first.limit(0), later.limit(0)).collect()
