"""Links joined into whole streets."""

from collections import Counter, defaultdict

from roadweave.operators import streets
from roadweave.plans import network_jobs
from tests.cases import grid_node

LINKS = "link_id long, ref_node_id long, non_ref_node_id long, length_cm double, geometry array<struct<lon:double,lat:double>>"


def links_df(spark, pairs):
    """A link for each pair of nodes; a third value adds a point between them."""
    rows = []
    for i, (a, b, *bend) in enumerate(pairs, 1):
        line = [grid_node(a), *[grid_node(n) for n in bend], grid_node(b)]
        rows.append((i, a, b, 100.0, line))
    return spark.createDataFrame(rows, LINKS)


def found(df):
    rows = df.collect()
    assert all(r.links == len(r.nodes) - 1 and round(r.length_m, 6) == r.links for r in rows)
    back = {grid_node(n): n for n in range(100)}
    return sorted((r.nodes, [back.get(tuple(p)) for p in r.geometry]) for r in rows)


def test_streets_end_at_junctions_only(spark):
    pairs = [
        (3, 2), (3, 4), (5, 4), (5, 6), (5, 7),  # 2-3-4-5, then a junction
        (12, 11, 40), (12, 10), (10, 11),  # closed, without a junction
        (20, 21), (21, 20, 41),  # two links round
        (30, 30, 43, 42),  # one link round
        (50, 50, 53, 52), (50, 51),  # a loop at a junction
    ]
    assert found(streets.whole_streets(links_df(spark, pairs))) == [
        ([2, 3, 4, 5], [2, 3, 4, 5]),
        ([5, 6], [5, 6]),
        ([5, 7], [5, 7]),
        ([10, 11, 12, 10], [10, 11, 40, 12, 10]),
        ([20, 21, 20], [20, 21, 41, 20]),
        ([30, 30], [30, 42, 43, 30]),
        ([50, 50], [50, 52, 53, 50]),
        ([50, 51], [50, 51]),
    ]


def test_links_without_length_are_left_out(spark):
    df = links_df(spark, [(1, 2), (2, 3), (2, 9)])
    short = df.selectExpr("link_id", "ref_node_id", "non_ref_node_id", "if(link_id = 3, 0D, length_cm) length_cm", "geometry")
    assert found(streets.whole_streets(short)) == [([1, 2, 3], [1, 2, 3])]
    assert not streets.whole_streets(df.limit(0)).collect()


def test_long_street_and_long_ring(spark):
    """5,000 links in a row, and 3,001 in a ring whose lowest node lies somewhere on it."""
    row = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(1000, 6000)]
    name = lambda i: 10_000 + (i % 3001 * 7 + 5) % 3001
    ring = [(name(i), name(i + 1)) for i in range(3001)]
    rows = {r.links: r for r in streets.whole_streets(links_df(spark, row + ring)).collect()}
    assert sorted(rows) == [3001, 5000]
    assert rows[5000].nodes == list(range(1000, 6001))
    assert rows[3001].nodes[0] == rows[3001].nodes[-1] == 10_000 and len(set(rows[3001].nodes)) == 3001
    assert rows[3001].nodes[1] < rows[3001].nodes[-2]


def walked(links):
    """Streets by walking from link to link."""
    ends = defaultdict(list)
    for r in links:
        ends[r.ref_node_id].append((r, 0))
        ends[r.non_ref_node_id].append((r, 1))
    used, out = set(), []

    def walk(node, link, way):
        nodes, line = [node], []
        while link.link_id not in used:
            used.add(link.link_id)
            shape = [tuple(p) for p in (link.geometry if way == 0 else link.geometry[::-1])]
            node = link.non_ref_node_id if way == 0 else link.ref_node_id
            nodes, line = nodes + [node], line + shape[len(line) > 0 :]
            if len(ends[node]) != 2:
                break
            link, way = next(e for e in ends[node] if (e[0].link_id, e[1]) != (link.link_id, 1 - way))
        return min((nodes, line), (nodes[::-1], line[::-1]))

    for closed in (False, True):
        for node in sorted(ends):
            if closed or len(ends[node]) != 2:
                out += [walk(node, *e) for e in ends[node] if e[0].link_id not in used]
    return out


def test_whole_extract_equals_a_walk(spark, odd):
    from roadweave.plans.matching_jobs import stored_network

    links = [r for r in stored_network(spark, odd, "corrected")["links"].collect() if r.length_cm > 0]
    rows = network_jobs.whole_streets(spark, odd).collect()
    assert sum(r.links for r in rows) == len(links)
    assert abs(sum(r.length_m for r in rows) - sum(r.length_cm for r in links) / 100) < 0.1
    key = lambda nodes, line: (tuple(nodes), tuple(tuple(p) for p in line))
    assert Counter(key(r.nodes, r.geometry) for r in rows) == Counter(key(*s) for s in walked(links))


def test_finished_passes_are_not_moved_again(spark, tmp_path):
    """Of 200 streets with one link and one with six links, only the long one is followed after the first turn."""
    passes = [(2 * i, None) for i in range(200)] + [(1000 + i, 1001 + i if i < 5 else None) for i in range(6)]
    ranked, endless = streets._ranked(spark.createDataFrame([(0, *p) for p in passes], "start long, id long, next long"), f"{tmp_path}/open")
    assert {(r.id, r.last, r.steps) for r in ranked.collect()} == {(2 * i, 2 * i, 0) for i in range(200)} | {(1000 + i, 1005, 5 - i) for i in range(6)}
    assert endless.isEmpty()
    assert [spark.read.parquet(f"{tmp_path}/open/turn={turn}").count() for turn in range(4)] == [206, 5, 4, 2]
