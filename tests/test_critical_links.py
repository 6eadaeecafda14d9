"""Links whose loss cuts the network."""

import random
from collections import defaultdict

from roadweave.operators.critical import critical_links
from roadweave.plans import network_jobs

LINKS = "link_id long, ref_node_id long, non_ref_node_id long"


def found(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs, 1)], LINKS)
    rows = critical_links(df).collect()
    assert len({r.link_id for r in rows}) == len(rows)
    return {r.link_id: r.nodes_cut_off for r in rows}


def searched(pairs):
    """The same by a depth-first search."""
    near = defaultdict(list)
    for i, (a, b) in enumerate(pairs, 1):
        near[a].append((i, b))
        near[b].append((i, a))
    seen, low, below, out = {}, {}, {}, {}
    for start in near:
        if start in seen:
            continue
        order, cuts = len(seen), {}
        seen[start] = low[start] = order
        below[start] = 1
        path = [(start, None, iter(near[start]))]
        while path:
            node, came, rest = path[-1]
            for link, to in rest:
                if link == came:
                    continue
                if to in seen:
                    low[node] = min(low[node], seen[to])
                    continue
                seen[to] = low[to] = len(seen)
                below[to] = 1
                path.append((to, link, iter(near[to])))
                break
            else:
                path.pop()
                if path:
                    up = path[-1][0]
                    low[up] = min(low[up], low[node])
                    below[up] += below[node]
                    if low[node] > seen[up]:
                        cuts[came] = below[node]
        out |= {link: min(n, below[start] - n) for link, n in cuts.items()}
    return out


def test_cases(spark):
    pairs = [
        (1, 2), (2, 3), (3, 1),  # a ring
        (3, 4),  # leads to the next ring
        (4, 5), (5, 6), (6, 7), (7, 4),
        (6, 8), (8, 9),  # a dead end
        (9, 9),  # a loop
        (20, 21), (21, 20), (21, 22),  # side by side, then a dead end; apart from the rest
        (30, 30),  # nothing but a loop
    ]
    assert found(spark, pairs) == {4: 3, 9: 2, 10: 1, 14: 1}


def test_no_links(spark):
    assert found(spark, [(1, 1)]) == {}
    assert critical_links(spark.createDataFrame([], LINKS)).collect() == []


def test_random_networks_equal_a_search(spark):
    """Sparse random networks in one table, a star, and a chain of 3,000 links with one shortcut."""
    rng = random.Random(7)
    pairs = [(base + rng.randrange(60), base + rng.randrange(60)) for base in range(0, 2000, 100) for _ in range(rng.randrange(20, 90))]
    pairs += [(5000, 5001 + i) for i in range(500)]
    pairs += [(i, i + 1) if i % 3 else (i + 1, i) for i in range(10_000, 13_000)] + [(10_500, 12_200)]
    rng.shuffle(pairs)
    expected = searched(pairs)
    assert len(expected) > 1800
    assert found(spark, pairs) == expected


def test_whole_extract_equals_a_search(spark, odd):
    from roadweave.plans.matching_jobs import stored_network

    links = stored_network(spark, odd, "corrected")["links"].collect()
    expected = searched([(r.ref_node_id, r.non_ref_node_id) for r in links])
    key = lambda r: (r.way_id, r.ref_node_id, r.non_ref_node_id, str(r.geometry))
    rows = network_jobs.critical_links(spark, odd).collect()
    assert sorted((*key(r), r.nodes_cut_off) for r in rows) == sorted((*key(links[i - 1]), n) for i, n in expected.items())
