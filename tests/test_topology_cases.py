"""Hand-derived topology cases: node counts and link shapes in both modes."""

import pytest

from roadweave import COMPAT, CORRECTED
from roadweave.operators import topology
from roadweave.plans import conflate as C
from roadweave.sources.stage import replace_table
from tests.cases import grid_node, link_shapes, numbered_nodes, ways_df

POSITIONS = {n: grid_node(n) for n in range(1, 7)}

# (ways, end_nodes rows, new_nodes rows, compat links, corrected links)
CASES = {
    "two_nodes": ([[1, 2]], 2, 2, [[1, 2]], [[1, 2]]),
    "bend": ([[1, 2, 3]], 2, 2, [[1, 2, 3], [1, 3]], [[1, 2, 3]]),
    "crossing": ([[1, 2, 3], [4, 2, 5]], 6, 5, [[1, 2], [2, 3], [2, 5], [4, 2]], [[1, 2], [2, 3], [2, 5], [4, 2]]),
    "t_junction": ([[1, 2, 3], [2, 4, 5]], 5, 4, [[1, 2, 3], [1, 3], [2, 5]], [[1, 2], [2, 3], [2, 4, 5]]),
    "shape_point": ([[1, 2, 3, 4], [5, 3, 6]], 6, 5, [[1, 3], [3, 4], [3, 6], [5, 3]], [[1, 2, 3], [3, 4], [3, 6], [5, 3]]),
    "ring": ([[1, 2, 3, 1]], 1, 1, [[1, 1], [1, 2, 3, 1]], [[1, 2, 3, 1]]),
    "ends_on_itself": ([[1, 2, 3, 4, 2]], 3, 2, [[1, 2], [2, 2]], [[1, 2], [2, 3, 4, 2]]),
    "crosses_itself": ([[1, 2, 3, 4, 2, 5]], 2, 2, [[1, 2, 3, 4, 2, 5], [1, 5]], [[1, 2], [2, 3, 4, 2], [2, 5]]),
    "end_to_end": ([[1, 2], [2, 3]], 4, 3, [[1, 2], [2, 3]], [[1, 2], [2, 3]]),
    "missing_interior": ([[1, 99, 3]], 2, 2, [[1, 3]], [[1, 3]]),
    "missing_end": ([[1, 2, 99]], 1, 1, [], []),
    "empty": ([[]], 0, 0, [], []),
    "null_list": ([None], 0, 0, [], []),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_compat_case(spark, case):
    ways, n_end, n_new, compat, _ = CASES[case]
    out = C.build_links(ways_df(spark, ways), numbered_nodes(spark), COMPAT)
    assert out["end_nodes"].count() == n_end
    assert out["new_nodes"].count() == n_new
    assert link_shapes(out["links"], POSITIONS) == sorted(compat)


@pytest.mark.parametrize("case", sorted(CASES))
def test_corrected_case(spark, case):
    ways, _, _, _, corrected = CASES[case]
    out = C.build_links(ways_df(spark, ways), numbered_nodes(spark), CORRECTED)
    assert link_shapes(out["links"], POSITIONS) == sorted(corrected)


def test_link_ids_are_dense_and_stable(spark):
    ways = ways_df(spark, [[1, 2, 3], [4, 2, 5], [2, 6], [1, 2, 3, 1]])
    nodes = numbered_nodes(spark)
    first = C.build_links(ways, nodes, COMPAT)["links"]
    again = C.build_links(ways.repartition(3), nodes.repartition(2), COMPAT)["links"]
    ids = sorted(r.link_id for r in first.collect())
    assert ids == list(range(1, len(ids) + 1))
    key = lambda df: sorted((r.link_id, r.way_id, r.ref_node_id, r.non_ref_node_id, len(r.geometry)) for r in df.collect())
    assert key(first) == key(again)


def test_corrected_links_rebuild_each_complete_way(spark):
    ways = ways_df(spark, [[1, 2, 3, 4], [5, 3, 6], [2, 4]])
    links = C.build_links(ways, numbered_nodes(spark), CORRECTED)["links"]
    per_way = {}
    for r in sorted(links.collect(), key=lambda r: r.way_id):
        per_way.setdefault(r.way_id, []).append([(p.lon, p.lat) for p in r.geometry])
    for way_id, nodes in [(1, [1, 2, 3, 4]), (2, [5, 3, 6]), (3, [2, 4])]:
        order = [grid_node(n) for n in nodes]
        pieces = sorted(per_way[way_id], key=lambda g: order.index(g[0]))
        joined = pieces[0] + [p for piece in pieces[1:] for p in piece[1:]]
        assert joined == [grid_node(n) for n in nodes]


def test_compat_lengths_are_degrees_times_100(spark):
    links = C.build_links(ways_df(spark, [[1, 2]]), numbered_nodes(spark), COMPAT)["links"].collect()
    (a, b) = grid_node(1), grid_node(2)
    assert links[0].length_cm == pytest.approx(100 * ((b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2) ** 0.5, rel=1e-12)


@pytest.mark.parametrize("find", [topology.t_junctions, topology.crossings, topology.split_nodes])
def test_node_roles_are_not_sent_to_the_driver(spark, find, tmp_path):
    """A few ways can hold any number of nodes, so their roles are joined without a broadcast."""
    ways = replace_table(ways_df(spark, [list(range(1, 2001)), [5, 3000], [3001, 7, 3002]]), str(tmp_path / "ways"))
    found = find(ways)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    expected = {topology.t_junctions: {(2, 5)}, topology.crossings: {(1, 7), (3, 7)}}
    rows = {(r.way_id, r.node_id) for r in found.collect()}
    assert rows == expected.get(find, {(2, 5), (1, 7), (3, 7)})
