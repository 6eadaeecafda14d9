"""Properties that hold on any network, checked on the sf0.01 tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from roadweave import CORRECTED
from roadweave.operators import links as L
from roadweave.operators import matching as M
from roadweave.operators import topology
from roadweave.plans import conflate as C
from roadweave.sources.tables import Inputs


def test_degrees_sum_to_twice_the_road_count(spark, sf001):
    src = Inputs(spark, sf001)
    roads = M.filter_roads(C.build_links(src.ways(), src.nodes())["links"])
    total = M.node_degree(roads).agg(F.sum("count")).first()[0]
    assert total == 2 * roads.count()


def test_matched_and_unmatched_stops_partition_the_stops(spark, sf001):
    src = Inputs(spark, sf001)
    out = C.conflate(src.ways(), src.nodes(), src.stops())
    matched = {r.sign_id for r in out["connection"].select("sign_id").distinct().collect()}
    unmatched = {r.id for r in M.unmatched_stops(src.stops(), out["connection"]).collect()}
    every = {r.sign_id for r in src.stops().select("sign_id").collect()}
    assert not matched & unmatched
    assert matched | unmatched == every


def test_corrected_links_of_a_complete_way_concatenate_to_the_way(spark, sf001):
    src = Inputs(spark, sf001)
    ways, nodes = src.ways(), src.nodes()
    flagged = L.flag_occurrences(L.located_occurrences(ways, nodes), CORRECTED)
    links = L.corrected_links(flagged).collect()
    incomplete = {r.way_id for r in topology.dangling_node_refs(ways, nodes).select("way_id").collect()}
    lines = {
        r.way_id: [tuple(p) for p in r.geometry]
        for r in topology.way_polylines(ways, nodes).collect()
        if r.way_id not in incomplete and len(r.geometry) >= 2
    }
    per_way = defaultdict(list)
    for r in links:
        per_way[r.way_id].append(r)
    assert set(lines) <= set(per_way)
    for way_id, line in lines.items():
        parts = sorted(per_way[way_id], key=lambda r: r.ref_pos)
        assert parts[0].ref_pos == 1 and parts[-1].non_ref_pos == len(line)
        joined = [tuple(p) for p in parts[0].geometry]
        for prev, part in zip(parts, parts[1:]):
            assert part.ref_pos == prev.non_ref_pos
            joined += [tuple(p) for p in part.geometry[1:]]
        assert joined == line
