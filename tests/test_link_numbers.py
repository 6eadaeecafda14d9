"""Numbering of the final links."""

from roadweave import COMPAT
from roadweave.operators import links as L
from roadweave.plans import network_jobs
from tests.cases import numbered_nodes, ways_df
from tests.helpers import shuffled_columns


def test_links_are_stored_before_they_are_numbered(spark, tmp_path):
    """Numbering needs the links twice, so neither pass may cut the ways again."""
    ways_df(spark, [[1, 2, 3], [4, 2, 5], [6, 99]]).write.parquet(str(tmp_path / "osm_way.parquet"))
    numbered_nodes(spark).write.parquet(str(tmp_path / "osm_node.parquet"))
    links = network_jobs.assign_link_ids(spark, str(tmp_path))
    assert not [f for f in links.inputFiles() if str(tmp_path) in f]
    ends = {(r.way_id, r.ref_node_id, r.non_ref_node_id) for r in links.collect()}
    assert ends == {(1, 1, 2), (1, 2, 3), (2, 4, 2), (2, 2, 5)}
    assert sorted(r.link_id for r in links.collect()) == [1, 2, 3, 4]


def test_links_stay_with_their_way_when_numbered(spark):
    """Links come partitioned by way; only counts per way are shuffled to number them."""
    schema = "way_id long, ref_pos int, non_ref_pos int, ref_node_id long, non_ref_node_id long, length_cm double, geometry array<struct<lon:double,lat:double>>"
    rows = [(way, pos, pos + 1, pos, pos + 1, 1.0, [(0.0, 0.0), (1.0, float(pos))]) for way in range(40) for pos in range(1, 2 + way % 3)]
    numbered = L.assign_link_ids(spark.createDataFrame(rows, schema).repartition("way_id"), buckets=4, keep_positions=True)
    # by the call above
    assert len([c for c in shuffled_columns(numbered) if "geometry" in c]) == 1
    found = numbered.orderBy("link_id").collect()
    assert [r.link_id for r in found] == list(range(1, len(rows) + 1))
    places = {(r.way_id, r.ref_pos): r.link_id for r in found}
    assert all(places[way, pos] == places[way, 1] + pos - 1 for way, pos in places)


def test_occurrences_are_shuffled_once_for_their_roles(spark):
    located = L.located_occurrences(ways_df(spark, [[1, 2, 3], [4, 2, 5]]), numbered_nodes(spark))
    assert len([c for c in shuffled_columns(L.flag_occurrences(located, COMPAT)) if "way_id" in c]) == 2
