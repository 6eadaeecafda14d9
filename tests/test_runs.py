"""Runs over the same inputs leave each other's results alone, and store their sanity counts."""

from roadweave.plans import matching_jobs


def test_results_outlive_later_runs_and_checks_are_stored(spark, odd):
    matches = matching_jobs.match_stops(spark, odd)
    expected = matches.count()
    out = matching_jobs.conflate_tables(spark, odd, expected={"links": 1})
    assert matches.count() == expected == out["bus_stop_link"].count()

    stops = matching_jobs.stop_search_areas(spark, odd).select("sign_id").distinct().count()
    checks = {r.check: (r.actual, r.expected, r.passed) for r in out["checks"].collect()}
    links = out["links"].count()
    assert checks == {
        "unmatched_stops": (stops - out["connection"].select("sign_id").distinct().count(), None, None),
        "links": (links, 1, links == 1),
        "new_nodes": (out["new_nodes"].count(), None, None),
    }
    assert "checks" in out["checks"].inputFiles()[0]


def test_connectors_are_drawn_from_the_matches_alone(spark, odd):
    out = matching_jobs.conflate_tables(spark, odd)
    assert out["connection"].count() == out["bus_stop_link"].count()
