"""Quality rules: within-text counts and lines that many documents of a host share.

Pages of one site carry the same menus, licence lines and notices.  Lines are
hashed after folding case and spacing, and the distinct documents of each host that
hold a line are counted.  Lines above the limit are removed, and a document of which
too little is left is rejected.

Copies of one document share all their lines, but their lines are no boilerplate.  So
copies and near copies count as one document.  They are recognised by sketches of their
three-word sequences (:mod:`roadweave.llm.near_duplicates`): documents that agree in a band
of the sketch are compared to the first of the band by all of it.  Pages that consist mostly
of shared lines still differ in the bins that their own text fills.  Only where less than
about a twelfth of each page is its own do they pass for near copies, and keep their lines.

Null texts count as empty and are rejected for want of words; a null host is a host of
its own.  Repeated rows are copies.  An empty table gives an
empty result, and other columns are carried along by :func:`filter_documents` only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.near_duplicates import sketches
from roadweave.llm.stored import free_name, stored
from roadweave.llm.words import LOWER, Hasher, blocks, find_words, mix, per_text, text_bytes

#: Bins of a sketch, and how many of them are used in bands of which size.
BINS, BANDS, BAND_BINS = 128, 16, 4
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Limits:
    """When a document is rejected and a line removed."""

    least_words: int = 10
    most_repeated_percent: int = 20  # of words inside repeated five-word windows
    line_documents: int = 20  # distinct documents of a host that may share a line
    copy_percent: int = 85  # similarity from which documents count as one
    least_left_percent: int = 30  # of a document's words, after lines are removed


_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` neighbouring values."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(3) + hashes[k : k + n])
    return out


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def _sketch(words: np.ndarray, text: np.ndarray, n: int) -> dict[str, pa.Array]:
    """Sketch of each text in one byte a bin, a hash of it, and its bands."""
    three = _combine(words, 3)
    inner = np.flatnonzero(text[2:] == text[: len(three)])
    few = np.flatnonzero(np.bincount(text, minlength=n)[text] < 3)  # too short for a sequence: single words
    owner, value = np.concatenate([text[inner], text[few]]), np.concatenate([three[inner], words[few]])
    order = np.argsort(owner, kind="stable")
    drawn = sketches(value[order], np.searchsorted(owner[order], np.arange(n + 1)), BINS)
    band, whole = np.zeros((n, BANDS), np.uint64), np.zeros(n, np.uint64)
    for k in range(BAND_BINS):
        band = mix(band * np.uint64(3) + drawn[:, k * BANDS : (k + 1) * BANDS])
    band += np.arange(BANDS, dtype=np.uint64)
    for k in range(BINS):
        whole = mix(whole * np.uint64(3) + drawn[:, k])
    return {
        "content": pa.array(whole.view(np.int64)),
        "bands": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(band.reshape(-1).view(np.int64))),
        "sketch": pa.array([row.tobytes() for row in (drawn >> np.uint64(56)).astype(np.uint8)], pa.binary()),
    }


def _measure(column: pa.Array, sketched: bool = True) -> dict[str, np.ndarray | pa.Array]:
    """Counts, distinct lines and, if wanted, sketch of each text in a block."""
    data, at = text_bytes(column)
    n = len(column)
    w = find_words(data, at)
    raw, folded = Hasher(data), Hasher(LOWER[data])
    words, plain = raw.slices(w.start, w.end), folded.slices(w.start, w.end)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    owner = np.repeat(np.arange(n), np.diff(at))

    # five-word windows that occur twice in a text
    windows = _combine(words, 5)
    whole = w.text[4:] == w.text[: len(windows)] if len(windows) else np.zeros(0, bool)
    where = np.flatnonzero(whole)
    twice = where[_repeated(mix(windows[where] + w.text[where].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    # lines with a word, numbered through the block
    ends = np.zeros(len(data) + 1, bool)
    ends[np.flatnonzero(data == 10) + 1] = True
    ends[at] = True
    begins = np.flatnonzero(ends)
    line = np.searchsorted(begins, w.start, side="right") - 1
    lines, first = np.unique(line, return_index=True)
    text = w.text[first]
    start = begins[lines]
    stop = np.append(begins, len(data))[lines + 1]
    stop = stop - ((stop > start) & (data[stop - 1] == 10)) if len(lines) else stop
    exact = mix(raw.slices(start, stop) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(exact, return_index=True)
    later = np.ones(len(lines), bool)
    later[earliest] = False

    # the same lines with case and spacing folded
    count = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, count)
    value = mix(plain + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    norm = mix(np.add.reduceat(value, first)) if len(first) else np.zeros(0, np.uint64)

    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(norm.view(np.int64)), pa.array(count, pa.int32())], ["line", "words"]),
    )
    return {
        "n_words": np.bincount(w.text, minlength=n),
        "word_chars": per_text(chars[w.end] - chars[w.start], w.text, n),
        "n_symbols": np.bincount(owner[SYMBOLS[data]], minlength=n),
        "n_dup_lines": np.bincount(text[later], minlength=n),
        "n_repeat_words": np.bincount(w.text[repeated], minlength=n),
        "lines": lists,
        **(_sketch(plain, w.text, n) if sketched else {}),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = _measure(block.column("text"))
        yield pa.RecordBatch.from_arrays(
            [block.column("row"), block.column("doc_id"), block.column("host"), *(x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in found.values())],
            ["row", "doc_id", "host", *found],
        )


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document with its counts, its lines and its sketch, read from storage."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col(host).cast("string").alias("host"))
    schema = f"row long, doc_id long, host string, {_COUNTS}, lines array<struct<line: long, words: int>>, content long, bands array<long>, sketch binary"
    return stored(rows.mapInArrow(_measure_batches, schema), "quality-lines")


def _copies(measured: DataFrame, limits: Limits) -> DataFrame:
    """(content, original) of the documents that are near copies of an earlier one."""
    nodes = stored(measured.filter("n_words > 0").groupBy("content").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "quality-contents")
    bands = nodes.select("content", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("content").alias("original"), F.count("*").alias("size")).filter("size > 1").drop("size")
    pairs = stored(bands.join(stored(shared, "quality-bands"), "band").filter("content != original").select("content", "original").distinct(), "quality-pairs")
    agreeing = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + (F.substring("x", i, 1) == F.substring("y", i, 1)).cast("int"))
    short = nodes.select("content", "sketch")
    near = pairs.join(short.toDF("content", "x"), "content").join(short.toDF("original", "y"), "original").filter(agreeing * 100 >= BINS * limits.copy_percent)
    return near.groupBy("content").agg(F.min("original").alias("original"))


def frequent_lines(measured: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(host, line) of lines that too many different documents of a host share."""
    lines = measured.select("host", "content", F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    often = lines.groupBy("host", "line").agg(F.count("*").alias("contents")).filter(F.col("contents") > limits.line_documents).select(F.col("host").alias("of"), F.col("line").alias("often"))
    held = lines.join(stored(often, "quality-often"), F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often")), "left_semi")
    different = held.join(stored(_copies(measured, limits), "quality-copies"), "content", "left").select("host", "line", F.coalesce("original", "content").alias("document")).distinct()
    return different.groupBy("host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") > limits.line_documents).select("host", "line")


def judge(measured: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts, removed lines and verdict of each measured document."""
    frequent = stored(frequent_lines(measured, limits), "quality-frequent")
    lines = measured.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.line", "x.words")
    removed = (
        lines.join(frequent.withColumnRenamed("host", "of"), (F.col("host").eqNullSafe(F.col("of"))) & (lines.line == frequent.line))
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_set(lines.line).alias("removed_lines"))
    )
    failed = (F.col("n_words") < limits.least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * limits.most_repeated_percent)
    left = F.col("n_words") - F.col("removed_words")
    enough = left * 100 >= F.col("n_words") * limits.least_left_percent
    return (
        measured.drop("lines", "content", "bands", "sketch")
        .join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & enough)
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document of the `documents` table."""
    judged = judge(measure(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")


def _line_cutter(listed: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leave out of each text the lines listed with it in a column that then goes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, gone in enumerate(batch.column(listed).to_pylist()):
                if gone and texts[i]:
                    lines = texts[i].split("\n")
                    found = _measure(pa.array(lines), sketched=False)["lines"].to_pylist()
                    texts[i] = "\n".join(x for x, at in zip(lines, found) if not at or at[0]["line"] not in gone)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns([listed])

    return cut


def filter_documents(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """The documents worth keeping, without the lines that their host repeats; all columns stay.

    Documents are told apart by `doc_id`, so rows that repeat one are judged together:
    they stay if one of them passes.
    """
    number, listed = free_name("_id", docs), free_name("removed_lines", docs)
    judged = judge(measure(docs, host), limits).filter("kept")
    verdict = judged.groupBy(F.col("doc_id").alias(number)).agg(F.array_distinct(F.flatten(F.collect_list(F.coalesce("removed_lines", F.array().cast("array<long>"))))).alias(listed))
    kept = docs.join(verdict, docs.doc_id.eqNullSafe(verdict[number])).drop(number)
    return kept.mapInArrow(_line_cutter(listed), docs.schema)
