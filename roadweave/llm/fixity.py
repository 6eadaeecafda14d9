"""Check replicas of web archives against each other with hash trees.

Records are hashed one by one.  The hashes of a range of offsets, in order, give the hash
of the range, those of neighbouring ranges the hash above them, and so on.  Replicas are
equal if their topmost hashes are.  Where they differ, only the ranges below the differing
hash are looked at, down to the records.  All of it is grouping and joining of hashes; the
records themselves are read once.

A null payload counts as empty.  Pages without an id are records like others, and different
pages with one id have places of their own.  Equal pages share a place.  A record that stands at the same place in the same
archive more than once is hashed with all its copies.  Two empty replicas agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadweave.llm.stored import stored

#: Bytes of an archive in a lowest range, ranges under one hash, and levels of hashes.
RANGE_BYTES, FAN_OUT, LEVELS = 1 << 18, 16, 3
#: Size at which a new archive file is begun, on average.
ARCHIVE_BYTES = 1 << 26


def web_records(pages: DataFrame) -> DataFrame:
    """WARC response records of pages, and where each lies in its archive file."""
    body = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    records = pages.select(F.col("page_id").alias("record_id"), F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    total = records.agg(F.coalesce(F.sum(F.octet_length("record")), F.lit(0))).first()[0]
    archives = max(1, -(-total // ARCHIVE_BYTES))
    # places are found from the lengths alone, so records need not meet in one task
    length = F.octet_length("record").cast("long").alias("length")
    before = Window.partitionBy("archive").orderBy("id", "of").rowsBetween(Window.unboundedPreceding, -1)
    records = records.withColumn("content", F.xxhash64("record"))
    archive = F.pmod(F.xxhash64(F.coalesce("record_id", "content")), F.lit(archives)).alias("archive")
    places = records.select(F.col("record_id").alias("id"), F.col("content").alias("of"), archive, length).distinct()
    places = places.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return records.join(places, F.col("record_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of"))).select("archive", "offset", "length", "record_id", "record")


def _hash_above(nodes: DataFrame, keys: list[str]) -> DataFrame:
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda x: F.concat_ws(":", x["at"], x["hash"]))
    return nodes.groupBy(*keys).agg(F.sha2(F.array_join(parts, ","), 256).alias("hash"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Hashes (archive, at, above, hash) of the records and of each level above them."""
    leaves = records.select("archive", F.col("offset").alias("at"), F.floor(F.col("offset") / RANGE_BYTES).alias("above"), F.sha2("record", 256).alias("hash"))
    levels = [stored(leaves, "fixity-records")]
    for level in range(LEVELS):
        over = _hash_above(levels[-1], ["archive", "above"]).withColumnRenamed("above", "at")
        levels.append(stored(over.select("archive", "at", F.floor(F.col("at") / FAN_OUT).alias("above"), "hash"), f"fixity-level-{level}"))
    return levels


def differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places (archive, offset) at which two replicas differ, and how."""
    trees = list(zip(hash_tree(left), hash_tree(right)))[::-1]
    differing = None
    for ours, theirs in trees:
        if differing is not None:  # look only below hashes that differ
            parents = differing.select("archive", F.col("at").alias("above")).distinct()
            ours, theirs = (x.join(parents, ["archive", "above"], "left_semi") for x in (ours, theirs))
        sides = [x.groupBy("archive", "at").agg(F.array_sort(F.collect_list("hash")).alias(name)) for x, name in ((ours, "ours"), (theirs, "theirs"))]
        differing = stored(sides[0].join(sides[1], ["archive", "at"], "full").filter(~F.col("ours").eqNullSafe(F.col("theirs"))), "fixity-differing")
    kind = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return differing.select("archive", F.col("at").alias("offset"), kind.alias("difference"))
