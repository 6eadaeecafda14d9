"""Places along links, and shortest ways to the nearest of many places."""

import heapq
import random
from collections import defaultdict

import pytest

from roadweave.operators import placing, shortest
from roadweave.plans import access_jobs
from tests.cases import metric_point, stops_df

PAIRS = "sign_id long, link_id long, geometry array<struct<lon:double,lat:double>>"


@pytest.mark.parametrize(
    "line, stop, offset, side",
    [
        ([(0, 0), (100, 0)], (30, 5), 30, "left"),
        ([(100, 0), (0, 0)], (30, 5), 70, "right"),
        ([(0, 0), (100, 0)], (-5, 1), 0, "left"),
        ([(0, 0), (100, 0)], (104, 0), 100, "on"),
        ([(0, 0), (100, 0), (100, 50)], (104, 20), 120, "right"),
        # outside the bend: its corner is nearest, and the first segment tells the side
        ([(0, 0), (100, 0), (100, 50)], (103, -4), 100, "right"),
        ([(0, 0), (0, 0), (40, 0), (40, 0), (80, 0)], (60, -3), 60, "right"),
        # there and back: the first pass counts
        ([(0, 0), (20, 0), (0, 0)], (5, 5), 5, "left"),
        ([(7, 7), (7, 7)], (8, 8), 0, "on"),
    ],
)
def test_places(spark, line, stop, offset, side):
    pairs = spark.createDataFrame([(1, 2, [metric_point(*p) for p in line])], PAIRS)
    (row,) = placing.places_on_links(pairs, stops_df(spark, {1: metric_point(*stop)})).collect()
    assert row.offset_m == pytest.approx(offset, abs=0.01) and row.side == side


def dijkstra(links, places):
    beside, best = defaultdict(list), {}
    for a, b, m in links:
        beside[a].append((b, m))
        beside[b].append((a, m))
    heap = [(m, a) for a, m, _ in places]
    heapq.heapify(heap)
    while heap:
        m, a = heapq.heappop(heap)
        if a not in best:
            best[a] = m
            for b, more in beside[a]:
                heapq.heappush(heap, (m + more, b))
    return best


@pytest.mark.parametrize("few, many", [(4, 32), (2, 2)])
def test_nearest_places_equal_dijkstra(spark, monkeypatch, few, many):
    """A long chain, a grid, a star, loops and double links, and a part without places."""
    monkeypatch.setattr(shortest, "FEW", few)
    monkeypatch.setattr(shortest, "MANY", many)
    rng = random.Random(few)
    links = [(i, i + 1, rng.random() * 50) for i in range(1500)]
    at = lambda x, y: 10_000 + 12 * x + y
    links += [(at(x, y), at(x + dx, y + dy), rng.random() * 90) for x in range(11) for y in range(11) for dx, dy in ((0, 1), (1, 0))]
    links += [(20_000, 20_001 + i, 5.0) for i in range(60)] + [(20_001, 700, 1.0), (3, 3, 2.0), (5, 6, 0.5), (30_000, 30_001, 1.0)]
    places = [(0, 3.0, 1), (1500, 1.0, 2), (1500, 4.0, 3), (at(3, 4), 0.0, 4), (20_050, 2.0, 5)]
    found = shortest.nearest_places(spark.createDataFrame(links, "a long, b long, m double"), spark.createDataFrame(places, "node_id long, m double, place long")).collect()
    expected = dijkstra(links, places)
    assert len(found) == len(expected)
    assert {r.node_id: r.distance_m for r in found} == pytest.approx(expected, abs=1e-6)


def test_near_places_are_found_without_taking_nodes_out(spark, monkeypatch):
    """Where every node has a place a few links away, no direct links between neighbours are made."""
    monkeypatch.setattr(shortest, "_picked", lambda *_: pytest.fail("a node was taken out"))
    rng = random.Random(9)
    at = lambda x, y: 20 * x + y
    links = [(at(x, y), at(x + dx, y + dy), rng.random() * 90) for x in range(15) for y in range(15) for dx, dy in ((0, 1), (1, 0))]
    places = [(at(x, y), rng.random() * 9, x) for x in range(0, 15, 5) for y in range(0, 15, 5)]
    found = shortest.nearest_places(spark.createDataFrame(links, "a long, b long, m double"), spark.createDataFrame(places, "node_id long, m double, place long"))
    assert {r.node_id: r.distance_m for r in found.collect()} == pytest.approx(dijkstra(links, places), abs=1e-6)


def test_distances_in_a_whole_extract(spark, odd):
    """Across any link the distance changes by no more than the link's length."""
    from roadweave.plans.matching_jobs import stored_network

    found = {r.node_id: r.distance_m for r in access_jobs.distance_to_nearest_stop(spark, odd).collect()}
    links = [(r.ref_node_id, r.non_ref_node_id, r.length_cm / 100) for r in stored_network(spark, odd, "corrected")["links"].collect()]
    assert len(found) > 1000
    for a, b, m in links:
        assert (a in found) == (b in found)
        assert a not in found or abs(found[a] - found[b]) <= m + 0.01
