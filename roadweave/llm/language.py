"""Label texts with their language, word by word, so that mixed texts get spans.

A word is a run of letters.  Its script narrows the languages it can be in: only those
that use the script in the labelled texts.  Each of them scores the word by its letters in
their surroundings, with counts learned from all labelled documents.  A Viterbi pass over
the words of a text then finds the best labels, where changing the language costs a fixed
penalty.  So a stray foreign word doesn't break a span, but a passage does.

Counts are kept for a fixed number of hashed letter triples, so the model's size depends
on the number of languages only.  Null texts and texts without letters are `und`, with
score 0.  With no labelled text at all, every text is.  Repeated rows give equal rows, an
empty table gives none, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.words import blocks, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Cost of changing the language between two words, in natural-log units.
SWITCH = 12.0
#: Least share of a language's letters that must be in a script for it to count as used.
SCRIPT_SHARE = 0.01

#: First code points of ranges and their script; letters outside them all form script 0.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


@dataclass
class Letters:
    """For each code point: its lower case, or 0 if it is no letter, and its script."""

    lower: np.ndarray
    script: np.ndarray


_LETTERS: list[Letters] = []


def _letters() -> Letters:
    if not _LETTERS:
        signs = [chr(i) for i in range(0x110000)]
        lower = np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in signs], np.uint32)
        script = np.zeros(0x110000, np.uint8)
        for k, ranges in enumerate(SCRIPTS.values(), 1):
            for first, last in ranges:
                script[first : last + 1] = k
        _LETTERS.append(Letters(lower, script))
    return _LETTERS[0]


@dataclass
class Features:
    """Letters of a block: hashed surroundings and script, by word; words by text."""

    bucket: np.ndarray
    script: np.ndarray
    first: np.ndarray  # first letter of each word
    text: np.ndarray
    begin: np.ndarray  # first character of each word in its text


def features(column: pa.Array) -> Features:
    data, at = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    at = heads[at]
    table = _letters()
    low = np.zeros(len(points) + 2, np.uint32)
    low[1:-1] = table.lower[points]
    inside = low[1:-1] > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[1:-1][at[1:-1] < len(points)]
    first[edges] = inside[edges]
    where = np.flatnonzero(inside)
    begin = np.flatnonzero(first)
    triple = low[where] * np.uint32(0x9E3779B1) + low[where + 1] * np.uint32(0x85EBCA77) + low[where + 2] * np.uint32(0xC2B2AE3D)
    triple ^= triple >> np.uint32(15)
    text = np.searchsorted(at, begin, side="right") - 1
    return Features((triple * np.uint32(0x2C1B3C6D)) >> np.uint32(16), table.script[points[where]], np.searchsorted(where, begin), text, begin - at[text])


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log probability of each bucket in each language
    scripts: np.ndarray  # whether a language is written in a script


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count buckets, then scripts, by language."""
    counts: dict[str, np.ndarray] = {}
    for block in blocks(batches):
        found, langs = features(block.column("text")), block.column("lang").dictionary_encode()
        owner = np.repeat(np.asarray(langs.indices)[found.text], np.diff(np.append(found.first, len(found.bucket))))
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            own = owner == k
            new = np.concatenate([np.bincount(found.bucket[own], minlength=BUCKETS), np.bincount(found.script[own], minlength=len(SCRIPTS) + 1)])
            counts[lang] = counts.get(lang, 0) + new
    for lang, n in counts.items():
        kept = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kept), pa.string()), pa.array(kept, pa.int32()), pa.array(n[kept], pa.int64())], ["lang", "feature", "n"])


def fit(docs: DataFrame) -> Model:
    """Learn from the `text` and `lang` of all rows that have both."""
    rows = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    counted = rows.mapInArrow(_count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[counted["feature"].to_numpy(int), np.searchsorted(languages, counted["lang"].to_numpy(str))] = counted["n"].to_numpy()
    letters, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((letters + 0.1) / (letters.sum(0) + 0.1 * BUCKETS))
    return Model(languages, scores.astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(0))


def best_labels(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Viterbi labels for the words of many texts at once.

    `scores` has a row per word and `first` the first word of each text plus the end.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")  # texts longer than t
    came = np.zeros(scores.shape, np.uint8)  # label of the word before
    labels = np.zeros(len(scores), np.uint8)
    same = np.arange(scores.shape[1], dtype=np.uint8)
    best = np.zeros((len(size), scores.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        at, last = begin[:n] + t, best[:n]
        top = last.argmax(1)
        change = last[np.arange(n), top][:, None] - switch
        came[at] = np.where(last >= change, same, top[:, None])
        best[:n] = scores[at] + np.maximum(last, change)
    now = best.argmax(1).astype(np.uint8)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


def _labeller(model: Model, with_spans: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, words, letters, begins, rows = [], [], [], [], 0
            for block in blocks(iter([batch])):
                found = features(block.column("text"))
                if len(found.first) and model.languages:
                    size = np.diff(np.append(found.first, len(found.bucket)))
                    score = np.add.reduceat(model.scores[found.bucket], found.first, axis=0)
                    fits = model.scripts[found.script[found.first]]
                    score[~fits & fits.any(1, keepdims=True)] = -1e9
                    parts.append(score), words.append(found.text + rows), letters.append(size), begins.append(found.begin)
                rows += block.num_rows
            languages, share, spans = [UNKNOWN] * rows, np.zeros(rows), [[] for _ in range(rows)]
            if parts:
                text, size = np.concatenate(words), np.concatenate(letters)
                first = np.searchsorted(text, np.arange(rows + 1))
                labels = best_labels(np.concatenate(parts), first)
                amount = np.bincount(text * len(model.languages) + labels, weights=size, minlength=rows * len(model.languages)).reshape(rows, -1)
                top, total = amount.argmax(1), amount.sum(1)
                share = amount.max(1) / np.maximum(total, 1)
                languages = [model.languages[k] if n else UNKNOWN for k, n in zip(top.tolist(), total.tolist())]
                if with_spans:
                    begin = np.concatenate(begins)
                    new = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])))
                    last = np.append(new[1:], len(labels)) - 1
                    for i, a, b, k in zip(text[new].tolist(), begin[new].tolist(), (begin + size)[last].tolist(), labels[new].tolist()):
                        spans[i].append({"start": a, "end": b, "lang": model.languages[k]})
            columns = {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(languages, pa.string()), "score": pa.array(share, pa.float64())}
            if with_spans:
                columns["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))
            yield pa.RecordBatch.from_pydict(columns)

    return label


def label_languages(docs: DataFrame, model: Model, with_spans: bool = True) -> DataFrame:
    """Main language of each text, the share of its letters in it, and spans by language."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = ", spans array<struct<start: long, end: long, lang: string>>" * with_spans
    return rows.mapInArrow(_labeller(model, with_spans), "doc_id long, lang_pred string, score double" + spans)


def held_out(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document of the `documents` table, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labelled = label_languages(docs, fit(docs.filter(~held_out())), with_spans=False)
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
