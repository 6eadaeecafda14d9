"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import json
import re
from collections import Counter

import duckdb
from pyspark.sql import Row


def plain(value):
    """Spark rows, DuckDB tuples, dicts and lists as plain JSON-able values."""
    if isinstance(value, Row):
        return {k: plain(v) for k, v in value.asDict(recursive=False).items()}
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    return value


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(json.dumps([plain(r[c]) for c in cols], sort_keys=True) for r in df.collect())


def duckdb_rows(sql: str, base_dir: str, tables=("osm_way", "osm_node", "bus_stop", "layer_file")) -> tuple[list, Counter]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    out = Counter(json.dumps([plain(v) for v in row], sort_keys=True) for row in rel.fetchall())
    return names, out


def shuffled_columns(df) -> list[set[str]]:
    """The columns that each shuffle of a query plan carries."""
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE)
    return [set(re.sub(r"#\d+L?", "", columns).split(", ")) for columns in inputs]
