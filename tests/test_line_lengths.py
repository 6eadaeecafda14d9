import time

from pyspark.sql import functions as F

from roadweave.functions import geo


def test_length_of_a_computed_line_takes_one_pass(spark):
    """A line that is itself an expression isn't computed anew for each of its segments."""
    at = lambda i: F.struct((i / 1e6).alias("lon"), F.lit(0.0).alias("lat"))
    line = F.transform(F.sequence(F.lit(0), F.col("id").cast("int")), at)
    began = time.monotonic()
    row = spark.range(20_000, 20_001).select(geo.planar_length(line).alias("plain"), geo.ground_length(line).alias("ground")).first()
    assert time.monotonic() - began < 20
    assert abs(row["plain"] - 0.02) < 1e-9 and abs(row["ground"] - 0.02 * 111_319.4908) < 1e-3


def test_short_lines_have_no_length(spark):
    lines = spark.createDataFrame([([],), ([(1.0, 2.0)],), (None,)], "line array<struct<lon:double,lat:double>>")
    assert [tuple(r) for r in lines.select(geo.planar_length(F.col("line")), geo.ground_length(F.col("line"))).collect()] == [(0.0, 0.0)] * 3
