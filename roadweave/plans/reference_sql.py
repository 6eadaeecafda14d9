"""Plain SQL statements of what some jobs return, for checking them.

Each file in ``sql/`` states one job's result over the input tables
(``osm_way``, ``osm_node``, ``bus_stop``) in portable SQL, written
independently of the Spark code: node occurrences come from ``unnest``, pairs
of cut points from a window, junctions from self-joins.  The tests run them on
DuckDB and compare the rows with the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    """Job name -> SQL text, for every statement in ``sql/``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
