"""Group documents whose sets of word sequences are nearly equal.

Sequences have three words and sets are linked from a similarity of 85 percent, unless the
caller asks for others.

Each set gets a sketch by Fast Similarity Sketching: in every round a hash drops each
member into one bin of the sketch, and a bin keeps the smallest value of the first round
that reaches it.  After as many rounds as there are bins, each further round fills one bin
that is still empty.  So every bin has a value, and two sketches agree in a bin as often as
their sets are similar, with less spread than independent hashes give.

Runs of bins form bands.  Documents that agree in a band are candidates, and candidates
are compared by their full sets.  Three things keep large groups cheap:

* Documents with equal sets count as one from the start.
* Within a band, every document is first compared to one other only, the smallest.  That
  mostly connects a group with as many comparisons as it has documents.
* Only documents of a band that are then still in another group are compared to all others
  of the band.  This is done in blocks by the full sets, and gives one link for each group
  that a document reaches, never a row for each pair.

A linked pair shares no band with a probability of 3e-7 at a similarity of 85 percent, of 3e-5
at 80 percent, and of less above.

Null texts and texts without words have an empty set and are linked with nothing.  Rows that
repeat a `doc_id` belong to one group if they have any set.  Rows without a `doc_id` stand
alone.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.stored import stored
from roadweave.llm.words import LOWER, Hasher, blocks, find_words, mix, text_bytes
from roadweave.operators.graph import connected_components

BANDS, BAND_BINS = 26, 5
BINS = BANDS * BAND_BINS
PERCENT, WORDS = 85, 3
#: Most shingles, on average, of each of two blocks of a band that are compared at once.
BLOCK_SHINGLES = 1_000_000


def least_agreeing(percent: int) -> float:
    """Sketches of linked sets agree in fewer bins than this with a probability of about 1e-5."""
    share = percent / 100
    return BINS * share - 4.5 * (BINS * share * (1 - share)) ** 0.5


def shingle_sets(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word sequences of each text, and where each text's begin."""
    data, at = text_bytes(column)
    n = len(column)
    w = find_words(data, at)
    word = Hasher(LOWER[data]).slices(w.start, w.end)
    value, size = word.copy(), np.bincount(w.text, minlength=n)
    for k in range(1, words):
        shifted = np.zeros(len(word), np.uint64)
        shifted[:-k] = word[k:]
        there = np.zeros(len(word), bool)
        there[:-k] = w.text[k:] == w.text[:-k]
        value = np.where(there, mix(value * np.uint64(3) + shifted), value)
    last = np.cumsum(size)[w.text]
    whole = (np.arange(len(word)) + words <= last) | ((size[w.text] < words) & (np.arange(len(word)) == last - size[w.text]))
    text, value = w.text[whole], value[whole]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[: len(text)]
    return value[new], np.searchsorted(text[new], np.arange(n + 1))


def sketches(values: np.ndarray, at: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Sketch of each non-empty set, zeros for empty ones."""
    n = len(at) - 1
    out = np.zeros((n, bins), np.uint64)
    owner = np.repeat(np.arange(n), np.diff(at))
    none = np.uint64(2**64 - 1)
    for k in range(2 * bins):
        if not len(owner):
            break
        hashed = mix(values + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        drop = (hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if k < bins else np.full(len(values), k - bins, np.uint64)
        fresh = np.full((n, bins), none)
        np.minimum.at(fresh.reshape(-1), owner * bins + drop.astype(np.int64), hashed | np.uint64(1))
        empty = (out == 0) & (fresh != none)
        out[empty] = mix(fresh[empty] + np.uint64(k)) | np.uint64(1)
        left = (out == 0).any(1)[owner]
        values, owner = values[left], owner[left]
    return out


def _measure(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        values, at = shingle_sets(block.column("text"), words)
        size = np.diff(at)
        drawn = sketches(values, at)
        total = np.zeros((2, len(values) + 1), np.uint64)
        np.cumsum(mix(values), out=total[0, 1:])
        np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1, 1:])
        first, second = total[:, at[1:]] - total[:, at[:-1]]
        band = np.zeros((len(size), BANDS), np.uint64)
        for k in range(BAND_BINS):
            band = mix(band * np.uint64(3) + drawn[:, k::BAND_BINS])
        band += np.arange(BANDS, dtype=np.uint64)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(band.reshape(-1).view(np.int64)))
        short = [row.tobytes() for row in (drawn >> np.uint64(56)).astype(np.uint8)]
        columns = [block.column("doc_id"), pa.array(size), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), bands, pa.array(short, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_1", "set_2", "bands", "sketch"])


def _full_sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        values, at = shingle_sets(block.column("text"), words)
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))], ["node", "members"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = sets.select(F.col("node").alias("a"), F.col("members").alias("x")), sets.select(F.col("node").alias("b"), F.col("members").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").filter(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b")


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Put neighbouring rows with the same keys together again."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([np.asarray(batch.column(k)) for k in keys], axis=1)
        edges = np.flatnonzero((rows[1:] != rows[:-1]).any(1)) + 1
        for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
            group = tuple(rows[begin])
            if held and group != last:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(begin, end - begin))
            last = group
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _links_of_blocks(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the asking documents of a block to other groups, one for each group reached."""
    for rows in _groups(batches, ("band", "part", "asked")):
        node, component = (np.asarray(rows.column(c)) for c in ("node", "component"))
        members = rows.column("members")
        at = np.asarray(members.offsets).astype(np.int64)
        at, size = at - at[0], np.diff(at)
        values, ids = np.unique(np.asarray(members.flatten()), return_inverse=True)
        there = int(np.count_nonzero(~np.asarray(rows.column("asks").cast(pa.int8())).astype(bool)))
        if not there:
            continue
        others, own = ids[: at[there]], np.zeros(len(values), bool)
        a, b = [], []
        for i in range(there, len(node)):
            mine = ids[at[i] : at[i + 1]]
            own[mine] = True
            common = np.add.reduceat(own[others], at[:there], dtype=np.int64)
            own[mine] = False
            near = np.flatnonzero((common * 100 >= (size[:there] + size[i] - common) * percent) & (component[:there] != component[i]))
            near = near[np.unique(component[near], return_index=True)[1]]
            a.append(np.minimum(node[near], node[i]))
            b.append(np.maximum(node[near], node[i]))
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _links_between_groups(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) in bands that hold more than the group of their smallest document.

    Documents outside that group ask all others of the band.  Both sides are dealt into
    blocks with a bounded number of shingles, and each pair of blocks is one piece of work.
    """
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = found.select(F.col("node").alias("least"), F.col("component").alias("head"))
    placed = placed.join(heads, "least", "left").withColumn("asks", F.col("component") != F.coalesce("head", "least"))
    placed = stored(placed.select("band", "node", "component", "n_shingles", "asks"), "near-placed")
    blocks_of = lambda total: F.ceil(total / BLOCK_SHINGLES).cast("int")
    asking = F.sum(F.when(F.col("asks"), F.col("n_shingles")))
    open_ = placed.groupBy("band").agg(blocks_of(F.sum("n_shingles")).alias("parts"), blocks_of(asking).alias("askers")).filter("askers > 0")
    rows = placed.join(stored(open_, "near-open"), "band").join(sets, "node")
    drawn = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    resting = rows.withColumn("part", drawn("parts")).withColumn("asked", each("askers")).withColumn("asks", F.lit(False))
    asks = rows.filter("asks").withColumn("asked", drawn("askers")).withColumn("part", each("parts"))
    columns = ["band", "part", "asked", "asks", "node", "component", "members"]
    dealt = resting.select(columns).unionByName(asks.select(columns)).repartition("band", "part", "asked").sortWithinPartitions("band", "part", "asked", "asks")
    return dealt.mapInArrow(partial(_links_of_blocks, percent), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Set size, group and whether to keep each document; groups go by their smallest `doc_id`."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = stored(texts.mapInArrow(partial(_measure, words), "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, sketch binary"), "near-sketches")
    filled = measured.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # one node for all documents with one set
    nodes = filled.groupBy("set_1", "set_2", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes, "near-nodes")

    bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("size")).filter("size > 1").drop("size")
    members = stored(bands.join(stored(shared, "near-bands"), "band"), "near-members")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id").mapInArrow(partial(_full_sets, words), "node long, members array<long>"), "near-sets")

    stars = members.filter("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    agreeing = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + (F.substring("x", i, 1) == F.substring("y", i, 1)).cast("int"))
    short = nodes.select("node", "sketch")
    stars = stars.join(short.toDF("a", "x"), "a").join(short.toDF("b", "y"), "b").filter(agreeing >= least_agreeing(percent)).select("a", "b")
    links = stored(_confirmed(stars, sets, percent), "near-links")
    found = stored(_components(links), "near-first-groups")

    more = stored(_links_between_groups(members, found, sets, percent), "near-more-links")
    found = stored(_components(links.unionByName(more)), "near-groups")

    ids = nodes.join(found, "node", "left").select("set_1", "set_2", F.col("n_shingles").alias("size"), F.coalesce("component", "node").alias("component"))
    ids = stored(ids, "near-ids")
    same = (measured.set_1 == ids.set_1) & (measured.set_2 == ids.set_2) & (measured.n_shingles == ids["size"]) & (measured.n_shingles > 0) & measured.doc_id.isNotNull()
    component = F.coalesce(ids.component, measured.doc_id)
    kept = F.coalesce(component == measured.doc_id, F.lit(True))
    return measured.join(ids, same, "left").select(measured.doc_id, measured.n_shingles, component.alias("component_id"), kept.alias("kept"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select(F.col("node_id").alias("node"), "component")


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """One document of each group, the one with the smallest `doc_id`; all columns stay."""
    kept = near_duplicate_groups(docs, percent, words).filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept._id), "left_semi")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document of the `documents` table."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
