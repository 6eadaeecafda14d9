"""Places that one-way roads cut off in one direction."""

import random
from collections import defaultdict

from roadweave.operators.traps import oneway_traps
from roadweave.plans import access_jobs

ROADS = "a long, b long, oneway boolean"


def found(spark, roads):
    rows = oneway_traps(spark.createDataFrame(roads, ROADS)).collect()
    assert len({r.node_id for r in rows}) == len(rows)
    return {r.node_id: (r.core, r.problem) for r in rows}


def reach(near, start):
    seen, todo = {start}, [start]
    while todo:
        for n in near[todo.pop()]:
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def searched(roads):
    """The same by following roads from node to node."""
    ahead, back, either = defaultdict(set), defaultdict(set), defaultdict(set)
    for a, b, oneway in roads:
        for x, y in [(a, b)] if oneway else [(a, b), (b, a)]:
            ahead[x].add(y)
            back[y].add(x)
            either[x].add(y)
            either[y].add(x)
    out, done = {}, set()
    for start in sorted(either):
        if start in done:
            continue
        area = reach(either, start)
        done |= area
        circles, rest = [], set(area)
        while rest:
            n = min(rest)
            circles.append(reach(ahead, n) & reach(back, n))
            rest -= circles[-1]
        core = min(circles, key=lambda c: (-len(c), min(c)))
        after, before = reach(ahead, min(core)), reach(back, min(core))
        out |= {n: (min(core), "no_way_out" if n in after else "no_way_in" if n in before else "neither") for n in area - core}
    return out


def test_cases(spark):
    roads = [
        (1, 2, True), (2, 3, True), (3, 1, True),  # a core
        (3, 4, True), (4, 5, False),  # two nodes without a way out
        (6, 1, True), (6, 7, True),  # one without a way in, and one that only it leads to
        (20, 21, True), (22, 22, True),  # one road: the lower node is the core; a loop alone
    ]
    assert found(spark, roads) == {4: (1, "no_way_out"), 5: (1, "no_way_out"), 6: (1, "no_way_in"), 7: (1, "neither"), 21: (20, "no_way_out")}
    assert oneway_traps(spark.createDataFrame([], ROADS)).collect() == []


def test_random_networks_equal_a_search(spark):
    """Small random networks, a one-way ring of 300 nodes, and a one-way chain of 200 that leaves it."""
    rng = random.Random(5)
    roads = [(base + rng.randrange(40), base + rng.randrange(40), rng.random() < 0.8) for base in range(0, 600, 100) for _ in range(rng.randrange(20, 90))]
    roads += [(5000 + i, 5000 + (i + 1) % 300, True) for i in range(300)]
    roads += [(5150 if i == 0 else 7000 + i, 7001 + i, True) for i in range(200)]
    rng.shuffle(roads)
    expected = searched(roads)
    assert {p for _, p in expected.values()} == {"no_way_out", "no_way_in", "neither"}
    assert found(spark, roads) == expected


def test_whole_extract_equals_a_search(spark, odd):
    from roadweave.plans.matching_jobs import stored_network

    classes = {"primary", "secondary", "tertiary", "residential", "service"}
    links = stored_network(spark, odd, "corrected")["links"].collect()
    expected = searched([(r.ref_node_id, r.non_ref_node_id, r.oneway == "yes") for r in links if r.highway in classes])
    assert expected
    assert {r.node_id: (r.core, r.problem) for r in access_jobs.oneway_traps(spark, odd).collect()} == expected
