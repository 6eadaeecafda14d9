"""Remove passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of 400 bytes that covers it also starts anywhere else.  Strings
are compared in small groups that hold all their occurrences:

1. Each 400-byte window picks the 32-byte sequence in it with the smallest hash.  Equal
   windows pick equal sequences.  Neighbouring windows mostly pick the same one and form a
   segment, so there are few segments, and most sequences are picked only once.
2. Segments with equal bytes count as one from here on, with their number as a weight.
   If there are several, all their windows repeat.
3. A window reaches at least 184 bytes before or after the sequence it picks.  So different
   segments are compared only where they share a sequence together with the 184 bytes on
   that side of it.  Their texts are put together, and the windows that repeat are found by
   :mod:`roadweave.llm.substrings`.  Very large groups are split into parts; windows that are
   single in their part are compared by a hash across the parts.
4. The repeated windows are marked in all segments, and the texts are cut.

:func:`remove_repeated_text` also cuts passages of over 50 words that are shorter than that.  It
searches texts in which short words are spaced out, so that 51 words take 400 bytes or more.

Null texts count as empty.  Repeated rows are copies of each other, so a text of 400 bytes
or more loses everything.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.lexicon import spread
from roadweave.llm.stored import free_name, stored
from roadweave.llm.substrings import repeated_starts
from roadweave.llm.words import IS_SPACE, Hasher, blocks, find_words, mix, text_bytes

LENGTH, PICKED = 400, 32
#: A window reaches at least this far before or after the sequence it picks.
SIDE = (LENGTH - PICKED) // 2
#: A repeated passage of more words than this is cut even if it has fewer bytes.
WORDS = 50
#: Different segments of one group in a part, and most bytes sorted together.
PART_SEGMENTS, SORTED_BYTES = 2500, 500_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of `width` neighbours."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that pick the same sequence."""
    for block in blocks(batches):
        data, at = text_bytes(block.column("text"))
        long_ = np.flatnonzero(np.diff(at) >= LENGTH)
        if not len(long_):
            continue
        hasher = Hasher(data)
        picked = hasher.windows(PICKED)
        room = np.uint64((1 << len(data).bit_length()) - 1)
        least = _sliding_least((picked & ~room) | np.arange(len(picked), dtype=np.uint64), LENGTH - PICKED + 1)
        windows = np.diff(at)[long_] - LENGTH + 1
        start = spread(at[long_], windows)
        choice = (least[start] & room).astype(np.int64)
        text = np.repeat(long_, windows)
        first = np.flatnonzero(np.append(True, (choice[1:] != choice[:-1]) | (text[1:] != text[:-1])))
        size = np.diff(np.append(first, len(start)))
        begin, text = start[first], text[first]
        end, chosen = begin + size + LENGTH - 1, choice[first]
        # the bytes of a segment and where the sequence lies in them
        content = mix(hasher.slices(begin, end) + (chosen - begin).astype(np.uint64))
        columns = {"start": begin - at[text], "windows": size, "chosen": chosen - begin, "sequence": picked[chosen].view(np.int64), "content": content.view(np.int64)}
        for side, a, b in ("before", chosen - SIDE, chosen + PICKED), ("after", chosen, chosen + PICKED + SIDE):
            inside = (a >= begin) & (b <= end)
            columns[side] = pa.array(hasher.slices(np.where(inside, a, begin), np.where(inside, b, end)).astype(np.uint32).view(np.int32), mask=~inside)
        yield pa.RecordBatch.from_pydict({"key": block.column("key").take(pa.array(text)), **columns})


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted segments of each text."""
    schema = pa.schema([("side", pa.int64()), ("part", pa.int32()), ("parts", pa.int32()), ("content", pa.int64()), ("weight", pa.int64()), ("first", pa.int32()), ("bytes", pa.binary())])
    for block in blocks(batches):
        rows = []
        for text, wanted in zip(block.column("text").cast(pa.large_binary()).to_pylist(), block.column("wanted").to_pylist()):
            rows += [{**w, "bytes": text[w["start"] + w["first"] : w["start"] + w["last"] + LENGTH]} for w in wanted]
        yield pa.RecordBatch.from_pylist(rows, schema)


_FOUND = pa.schema([("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("side", pa.int64()), ("bucket", pa.int32()), ("windows", pa.binary())])


def _across(table: pa.Table) -> pa.Table:
    """Windows of a bucket that several parts of a group hold, without those of repeated segments."""
    entries = np.concatenate([np.frombuffer(x.as_py(), np.int64).reshape(3, -1) for x in table.column("windows")], axis=1)
    _, same, times = np.unique(entries[0], return_inverse=True, return_counts=True)
    _, content, place = entries[:, (times[same] > 1) & (entries[2] >= 0)]
    return pa.table({"content": content, "first": place.astype(np.int32), "last": place.astype(np.int32)})


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each single segment as ranges; for split groups also packed hashes of all windows."""

    def search(rows: list[dict]) -> pa.RecordBatch:
        size = np.array([len(r["bytes"]) for r in rows])
        data, begin = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8), np.cumsum(size) - size
        owned = spread(begin, size - LENGTH + 1)
        owner = np.repeat(np.arange(len(rows)), size - LENGTH + 1)
        single = np.array([r["weight"] == 1 for r in rows])[owner]
        weight = np.zeros(len(data), np.int64)
        weight[owned] = 2 - single
        marked = repeated_starts(data, LENGTH, weight)[owned] & single
        content, place = np.array([r["content"] for r in rows]), owned - (begin - np.array([r["first"] for r in rows]))[owner]
        new = np.append(True, (marked[1:] != marked[:-1]) | (owner[1:] != owner[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        runs = marked[first]
        first, last = first[runs], last[runs]
        out = [{"content": c, "first": a, "last": b} for c, a, b in zip(content[owner[first]].tolist(), place[first].tolist(), place[last].tolist())]
        for side, buckets in {(r["side"], r["parts"]) for r in rows if r["parts"] > 1}:
            own = np.flatnonzero(np.array([r["side"] == side for r in rows])[owner])
            # one entry for each different window of the part
            window, one = np.unique(Hasher(data).slices(owned[own], owned[own] + LENGTH), return_index=True)
            one = own[one]
            entries = np.stack([window.view(np.int64), content[owner[one]], np.where(single[one], place[one], -1)])
            bucket = window % np.uint64(buckets)
            out += [{"side": side, "bucket": k, "windows": entries[:, bucket == k].tobytes()} for k in range(buckets)]
        return pa.RecordBatch.from_pylist(out, _FOUND)

    held: list[dict] = []
    size, last = 0, None
    for batch in batches:
        for row in batch.to_pylist():
            group = (row["side"], row["part"])
            if size >= SORTED_BYTES and group != last:
                yield search(held)
                held, size = [], 0
            held.append(row)
            size, last = size + len(row["bytes"]), group
    if held:
        yield search(held)


def repeated_ranges(docs: DataFrame, spaced: bool = False) -> DataFrame:
    """For each text with repeated passages the byte ranges they cover, by a hash of `doc_id` and text.

    The ranges are those of the spaced out texts if `spaced` is set.
    """
    read = _spaced if spaced else iter  # in the worker that searches, as a second one would double the memory
    columns = "key long, start long, windows long, chosen long, sequence long, content long, before int, after int"
    segments = stored(docs.mapInArrow(lambda batches: _segments(read(batches)), columns), "text-segments")
    # stored, so that the join can split a sequence that very many segments pick
    picked = stored(segments.groupBy("sequence").agg(F.count("*").alias("times")).filter("times > 1").select("sequence"), "text-sequences")
    shared = stored(segments.join(picked, "sequence"), "text-shared")
    sample = F.min_by(F.struct("key", "start", "windows", "chosen", "before", "after"), F.struct("key", "start")).alias("sample")
    different = stored(shared.groupBy("sequence", "content").agg(F.count("*").alias("weight"), sample).select("sequence", "content", "weight", "sample.*"), "text-different")

    # every window is in one of the two, or it would count twice
    reach, final = F.col("chosen") - SIDE, F.col("windows") - 1
    before = F.struct(F.lit(0).alias("kind"), F.col("before").alias("hash"), F.lit(0).alias("first"), F.least(reach - 1, final).cast("int").alias("last"))
    after = F.struct(F.lit(1).alias("kind"), F.col("after").alias("hash"), F.greatest(reach, F.lit(0)).cast("int").alias("first"), final.cast("int").alias("last"))
    sides = different.select("*", F.inline(F.array(before, after))).filter("hash IS NOT NULL AND first <= last")
    sides = sides.select(F.xxhash64("sequence", "kind", "hash").alias("side"), "content", "weight", "key", "start", "first", "last")
    counts = stored(sides.groupBy("side").agg(F.count("*").alias("contents")).filter("contents > 1"), "text-sides")

    parts = F.ceil(F.col("contents") / PART_SEGMENTS).cast("int")
    compared = sides.join(counts, "side").select("*", F.pmod("content", parts).cast("int").alias("part"), parts.alias("parts"))
    wanted = compared.groupBy("key").agg(F.collect_list(F.struct("side", "part", "parts", "content", "weight", "start", "first", "last")).alias("wanted"))
    bytes_ = docs.join(wanted, "key").select("text", "wanted").mapInArrow(lambda batches: _fetched(read(batches)), "side long, part int, parts int, content long, weight long, first int, bytes binary")
    dealt = bytes_.repartition("side", "part").sortWithinPartitions("side", "part")
    found = stored(dealt.mapInArrow(_found, "content long, first int, last int, side long, bucket int, windows binary"), "text-found")

    across = found.filter("bucket IS NOT NULL").groupBy("side", "bucket").applyInArrow(_across, "content long, first int, last int")
    ranges = found.filter("bucket IS NULL").select("content", "first", "last").unionByName(across)
    copies = different.filter("weight > 1").select("content", F.lit(0).alias("first"), (F.col("windows") - 1).cast("int").alias("last"))
    ranges = stored(ranges.unionByName(copies).distinct(), "text-ranges")
    placed = shared.join(ranges, "content").select("key", (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + LENGTH).alias("end"))
    return placed.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def _left(size: int, ranges: list[dict] | None) -> tuple[np.ndarray, int]:
    """Which bytes stay, and the number of passages removed."""
    edge = np.zeros(size + 1, np.int64)
    for r in ranges or ():
        edge[r["begin"]] += 1
        edge[r["end"]] -= 1
    gone = np.cumsum(edge)[:-1] > 0
    return ~gone, int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (size and gone[0]))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows = []
        for doc_id, text, ranges in zip(block.column("doc_id").to_pylist(), block.column("text").cast(pa.binary()).to_pylist(), block.column("ranges").to_pylist()):
            text = text or b""
            removed = spans = 0
            if ranges:
                stays, spans = _left(len(text), ranges)
                removed, text = len(text), np.frombuffer(text, np.uint8)[stays].tobytes()
                removed -= len(text)
            rows.append((doc_id, len(text) + removed, removed, spans, hashlib.sha256(text).hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document of the `documents` table, and a hash of the rest."""
    docs = _keyed(spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    cut = docs.join(repeated_ranges(docs), "key", "left").select("doc_id", "text", "ranges")
    return cut.mapInArrow(_report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _spacing(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often to write each byte so that words of a text begin at least LENGTH / WORDS bytes apart.

    Only the space before a word is repeated, so equal passages stay equal.
    """
    w = find_words(data, at)
    times = np.ones(len(data), np.int64)
    inner = np.flatnonzero(w.text[1:] == w.text[:-1]) + 1
    times[w.start[inner] - 1] += np.maximum(0, LENGTH // WORDS - (w.start[inner] - w.start[inner - 1]))
    return times


def _spaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with spaced out texts."""

    def spaced(column: pa.Array) -> pa.Array:
        data, at = text_bytes(column)
        times = _spacing(data, at)
        ends = np.append(0, np.cumsum(times))[at]
        return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(ends), pa.py_buffer(np.repeat(data, times)))

    for block in blocks(batches):
        yield block.set_column(block.schema.get_field_index("text"), "text", spaced(block.column("text")))


def _without(text: str, ranges: list[dict]) -> str:
    """The text without the long passages among ranges of its spaced form."""
    data = np.frombuffer(text.encode(), np.uint8)
    at = np.array([0, len(data)])
    ends = np.cumsum(_spacing(data, at))
    stays = _left(int(ends[-1]), ranges)[0][np.append(0, ends[:-1])]
    w = find_words(data, at)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], stays, [True]]).astype(np.int8)))
    for begin, end in edge.reshape(-1, 2):
        whole = np.searchsorted(w.end, end, side="right") - np.searchsorted(w.start, begin)
        if whole <= WORDS and end - begin < LENGTH:
            stays[begin:end] = True
        elif IS_SPACE[data[begin]]:  # the words around the passage stay apart
            stays[begin] = True
    return data[stays].tobytes().decode(errors="ignore")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages of over 50 words or at least 400 bytes; all columns stay.

    A character of which only some bytes are covered goes as a whole.
    """

    key, listed = free_name("_key", docs), free_name("_ranges", docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, ranges in enumerate(batch.column(listed).to_pylist()):
                if ranges:
                    texts[i] = _without(texts[i], ranges)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns([listed])

    found = repeated_ranges(_keyed(docs.select("doc_id", F.col("text").cast("string"))), spaced=True).toDF(key, listed)
    return docs.join(found, F.xxhash64(docs.doc_id, docs.text) == found[key], "left").drop(key).mapInArrow(cut, docs.schema)
