"""Hand-derived matching cases in both modes, and the grid join against brute force."""

import math

import numpy as np
import pytest

from roadweave import COMPAT, CORRECTED
from roadweave.functions.geo import WGS84_A, WGS84_E2
from roadweave.operators import matching as M
from roadweave.plans import conflate as C
from roadweave.plans import matching_jobs
from roadweave.sources.tables import Inputs
from tests.cases import KX, KY, metric_point, nodes_df, stops_df, ways_df


def network(spark, segments):
    """Ways of two nodes each from ((east, north), (east, north), tags) triples."""
    positions, ways = {}, []
    for i, (a, b, tags) in enumerate(segments, start=1):
        na, nb = 100 + 2 * i, 101 + 2 * i
        for n, p in ((na, a), (nb, b)):
            positions[n] = metric_point(*p)
        ways.append({"way_id": i, "nodes": [na, nb], **tags})
    return ways_df(spark, ways), positions


def shared_network(spark, segments):
    """Like :func:`network`, but points at the same position share one node."""
    ids, ways = {}, []
    for i, (a, b, tags) in enumerate(segments, start=1):
        nodes = []
        for p in (a, b):
            ids.setdefault(p, 500 + len(ids))
            nodes.append(ids[p])
        ways.append({"way_id": i, "nodes": nodes, **tags})
    return ways_df(spark, ways), {n: metric_point(*p) for p, n in ids.items()}


def run(spark, ways, positions, stop, mode):
    out = C.conflate(ways, nodes_df(spark, positions), stops_df(spark, {1: metric_point(*stop)}), mode)
    matches = sorted((r.dist_cm, r.link_id) for r in out["bus_stop_link"].collect())
    conns = out["connection"].collect()
    return [d for d, _ in matches], conns


ROAD = {"highway": "residential"}
BAR = [((-50, 0), (50, 0), ROAD)]


@pytest.mark.parametrize(
    "name, segments, stop, compat, corrected",
    [
        ("perpendicular", BAR, (0, 10), [10], [1000]),
        ("rounds_up", BAR, (0, 10.6), [11], [1060]),
        ("radius_before_rounding", BAR, (0, 30.3), [], []),
        ("tie_after_rounding", [((-50, 4.8), (50, 4.8), ROAD), ((-50, -5.3), (50, -5.3), ROAD)], (0, 0), [5, 5], [480]),
        ("nearer_non_road", [((-50, 2), (50, 2), {"highway": "cycleway"}), ((-50, 12), (50, 12), ROAD)], (0, 0), [12], [1200]),
        ("beyond_the_end", [((0, 0), (50, 0), ROAD)], (-3, 4), [5], [500]),
        ("diagonal", [((-50, -50), (50, 50), ROAD)], (10, -10), [14], [1414]),
    ],
)
def test_case(spark, name, segments, stop, compat, corrected):
    ways, positions = network(spark, segments)
    assert run(spark, ways, positions, stop, COMPAT)[0] == compat
    assert run(spark, ways, positions, stop, CORRECTED)[0] == corrected


def test_zero_length_link(spark):
    ways = ways_df(spark, [{"way_id": 1, "nodes": [7, 7]}])
    positions = {7: metric_point(0, 0)}
    assert run(spark, ways, positions, (3, 4), COMPAT)[0] == [5]
    assert run(spark, ways, positions, (3, 4), CORRECTED)[0] == [500]


def _metres(p, q):
    return math.hypot((q[0] - p[0]) * KX, (q[1] - p[1]) * KY)


def test_connector_feet(spark):
    ways, positions = network(spark, [((-50, -50), (50, 50), ROAD)])
    _, conns = run(spark, ways, positions, (10, -10), COMPAT)
    foot = (conns[0].geometry[1].lon, conns[0].geometry[1].lat)
    assert _metres(foot, metric_point(3.82, 3.82)) < 0.05
    _, conns = run(spark, ways, positions, (10, -10), CORRECTED)
    foot = (conns[0].geometry[1].lon, conns[0].geometry[1].lat)
    assert _metres(foot, metric_point(0, 0)) < 0.01
    ways, positions = network(spark, [((0, 0), (50, 0), ROAD)])
    _, conns = run(spark, ways, positions, (-3, 4), COMPAT)
    assert (conns[0].geometry[1].lon, conns[0].geometry[1].lat) == metric_point(0, 0)


def junction(bar_end):
    one_way = {"highway": "residential", "oneway": "yes"}
    segs = [((0, 0), (bar_end, 0), ROAD)]
    for x in (0, bar_end):
        segs += [((x, 0), (x, 50), one_way), ((x, 0), (x, -50), one_way)]
    return segs


def test_short_junction_link(spark):
    ways, positions = shared_network(spark, junction(20))
    assert run(spark, ways, positions, (8, 1), COMPAT)[0] == [8, 8]
    assert run(spark, ways, positions, (8, 1), CORRECTED)[0] == [800]


def test_long_junction_link(spark):
    ways, positions = shared_network(spark, junction(200))
    assert run(spark, ways, positions, (100, 5), COMPAT)[0] == []
    assert run(spark, ways, positions, (100, 5), CORRECTED)[0] == [500]


def _brute_force_pairs(stops, links, radius):
    """Every (stop, link) pair within ``radius`` metres, by checking all pairs."""
    out = {}
    sx = np.array([s[1] for s in stops])
    sy = np.array([s[2] for s in stops])
    w = 1 - WGS84_E2 * np.sin(np.radians(sy)) ** 2
    kx = math.pi / 180 * WGS84_A * np.cos(np.radians(sy)) / np.sqrt(w)
    ky = math.pi / 180 * WGS84_A * (1 - WGS84_E2) / w ** 1.5
    for link_id, line in links:
        pts = line if len(line) > 1 else line * 2
        best = np.full(len(stops), np.inf)
        for (ax, ay), (bx, by) in zip(pts[:-1], pts[1:]):
            ux, uy = (ax - sx) * kx, (ay - sy) * ky
            vx, vy = (bx - ax) * kx, (by - ay) * ky
            vv = vx * vx + vy * vy
            t = np.clip(np.divide(-(ux * vx + uy * vy), vv, out=np.zeros(len(stops)), where=vv > 0), 0, 1)
            best = np.minimum(best, np.hypot(ux + t * vx, uy + t * vy))
        for i in np.nonzero(best <= radius + 0.01)[0]:
            out[(stops[i][0], link_id)] = best[i]
    return out


def test_grid_join_equals_brute_force(spark, sf001):
    stops = [(r.sign_id, r.geom.lon, r.geom.lat) for r in Inputs(spark, sf001).stops().collect()]
    roads = matching_jobs.matchable_links(spark, sf001).collect()
    links = [(r.link_id, [(p.lon, p.lat) for p in r.geometry]) for r in roads]
    expected = _brute_force_pairs(stops, links, M.RADIUS_M)
    got = {(r.sign_id, r.link_id): r.distance_m for r in matching_jobs.links_within_radius(spark, sf001).collect()}
    sure = {k for k, d in expected.items() if d <= M.RADIUS_M - 0.01}
    assert sure <= set(got)
    assert set(got) <= set(expected)
    for k in got:
        assert got[k] == pytest.approx(expected[k], abs=1e-6)
