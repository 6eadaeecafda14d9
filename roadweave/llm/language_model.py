"""Score texts with a word-pair language model learned from the corpus.

The model smooths the counts of word pairs with those of single words:

    P(w | u) = (c(u, w) + m P(w)) / (c(u) + m),   P(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))

The numerator needs only what is known about `w`, and the denominator only what is known
about `u`.  In the logarithm they are separate terms, so each can be added up where its
word is counted.  One shuffle by word therefore serves for counting and scoring, and no
task needs the whole model.

In a task the counts of its words form a trie with two levels, words and the words before
them, in compact files that are mapped into memory (:mod:`roadweave.llm.elias_fano`).
Below a word, the words before it rise from where those of the last word ended, so the
search for one starts relative to its parent.  The smoothed probabilities of pairs are
stored in steps of two bytes.

A few words make up much of any text.  Words above a fixed share of all tokens, of which
there can only be so many, are split over tasks by the word before; their counts are sent
along.  Pairs above that share consist of two such words.  They are split once more, by the
block of texts they stand in, and their counts are sent along too.  Texts travel as blocks of sorted distinct pairs with the documents that hold them.

Every text ends with an end token, which also stands before its first word.  Null texts
count as empty.  Repeated rows are scored one by one, and an empty table gives no rows.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.elias_fano import Rising, mapped
from roadweave.llm.language import held_out
from roadweave.llm.stored import stored
from roadweave.llm.words import LOWER, Hasher, blocks, find_words, mix, text_bytes

END = np.uint64(0xE4D)
#: Weight of the single-word distribution, in tokens.
PRIOR = 2000.0
#: Words and pairs with a larger share of the tokens are split; at most the inverse of each can be.
SPLIT_SHARE = 1 / 1000
#: Tokens per task of the shuffle, and most tokens in a block of texts.
TASK_TOKENS, BLOCK_TOKENS = 2_000_000, 1_000_000
CONTEXT_BITS = np.uint64(40)


@dataclass
class Corpus:
    """Token counts of the training texts; `words` and `counts` list the words to split.

    `pair_words`, `pair_contexts` and `pair_counts` list the pairs to split.
    """

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    shards: int
    pair_words: np.ndarray
    pair_contexts: np.ndarray
    pair_counts: np.ndarray

    @property
    def weight(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every token, end tokens included."""
    data, at = text_bytes(column)
    w = find_words(data, at)
    ends = np.searchsorted(w.text, np.arange(len(column)), side="right")
    return np.insert(Hasher(LOWER[data]).slices(w.start, w.end), ends, END), np.insert(w.text, ends, np.arange(len(column)))


def _contexts(word: np.ndarray) -> np.ndarray:
    """What is kept of the word before each token; before the first stands the end of another text."""
    return mix(np.append(END, word[:-1])) >> (np.uint64(64) - CONTEXT_BITS)


def _places(values: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each asked value in sorted values, and whether it is there."""
    if not len(values):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(values, asked), len(values) - 1)
    return at, values[at] == asked


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    for block in blocks(batches):
        held.append(_tokens(block.column("text"))[0])
        if sum(map(len, held)) > 2 * BLOCK_TOKENS:
            yield flush()
    if held:
        yield flush()


def _count_pairs(words: np.ndarray, contexts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs of given words and contexts, numbered row by row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) * len(contexts), np.int64)
        for block in blocks(batches):
            word = _tokens(block.column("text"))[0]
            (row, known), (column, common) = _places(words, word), _places(contexts, _contexts(word))
            both = known & common
            total += np.bincount(row[both] * len(contexts) + column[both], minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return count


def count_corpus(docs: DataFrame, training: Column) -> Corpus:
    """Count the tokens of all training texts."""
    rows = docs.filter(training).select(F.col("text").cast("string"))
    words = stored(rows.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.filter(F.col("n") > tokens * SPLIT_SHARE).collect()
    word, n = (np.array([r[k] for r in frequent], np.int64) for k in ("word", "n"))
    order = np.argsort(word.view(np.uint64))
    word, n = word.view(np.uint64)[order], n[order]
    contexts = np.unique(mix(word) >> (np.uint64(64) - CONTEXT_BITS))
    pairs = rows.mapInArrow(_count_pairs(word, contexts), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    common = pairs.filter(F.col("n") > tokens * SPLIT_SHARE).collect() if len(word) else []
    pair, together = (np.array([r[k] for r in common], np.int64) for k in ("pair", "n"))
    row, column = np.divmod(pair, max(1, len(contexts)))
    return Corpus(tokens, distinct, word, n, max(1, -(-tokens // TASK_TOKENS)), word[row], contexts[column], together)


BLOCK = "shard int, block long, docs binary, words binary, contexts_of binary, context_low binary, context_high binary, held_by binary, holders binary"


def _split(corpus: Corpus) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal out the pairs of each block of texts by their second word."""
    common_pairs = np.sort(mix(corpus.pair_words + corpus.pair_contexts))

    def packed(doc_id: pa.Array, training: np.ndarray, word: np.ndarray, text: np.ndarray, number: int) -> pa.RecordBatch:
        context = _contexts(word)
        shard = mix(word)
        many = _places(corpus.words, word)[1]
        pair = mix(word[many] + context[many])
        common = _places(common_pairs, pair)[1]
        pair[common] = mix(pair[common] + np.uint64(number))
        shard[many] = pair
        shard %= np.uint64(corpus.shards)
        order = np.lexsort((context, word, shard))
        shard, word, context = shard[order], word[order], context[order]
        holder = (text[order] * 2 + training[text[order]]).astype(np.uint32)
        new_word = np.append(True, (word[1:] != word[:-1]) | (shard[1:] != shard[:-1]))
        pairs = np.flatnonzero(new_word | np.append(True, context[1:] != context[:-1]))
        words = np.flatnonzero(new_word)
        held_by = np.diff(np.append(pairs, len(word))).astype(np.uint32)
        contexts_of = np.diff(np.append(np.searchsorted(pairs, words), len(pairs))).astype(np.uint32)
        rows = []
        for k in np.union1d(shard, np.zeros(1, np.uint64)).tolist():  # the first shard also gets the documents
            a, b = np.searchsorted(shard, np.array([k, k + 1], np.uint64))
            p, q = np.searchsorted(pairs, [a, b])
            w, x = np.searchsorted(words, [a, b])
            documents = np.stack([np.asarray(doc_id.fill_null(0)), np.asarray(doc_id.is_null()), training, np.bincount(text, minlength=len(training))]) if k == 0 else np.zeros(0)
            mine = context[pairs[p:q]]
            parts = documents.astype(np.int64), word[words[w:x]], contexts_of[w:x], mine.astype(np.uint32), (mine >> np.uint64(32)).astype(np.uint8), held_by[p:q], holder[a:b]
            rows.append([k, number, *(v.tobytes() for v in parts)])
        schema = pa.schema([("shard", pa.int32()), ("block", pa.int64()), *((x.split()[0], pa.binary()) for x in BLOCK.split(", ")[2:])])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids, training, word, text = zip(*held)
            begin = np.cumsum([0, *map(len, ids)])
            held.clear()
            return packed(pa.concat_arrays(ids), np.concatenate(training), np.concatenate(word), np.concatenate([t + b for t, b in zip(text, begin)]), number)

        for block in blocks(batches):
            held.append((block.column("doc_id"), np.asarray(block.column("training")), *_tokens(block.column("text"))))
            if sum(len(h[2]) for h in held) >= BLOCK_TOKENS:
                yield flush()
                number += 1
        if held:
            yield flush()

    return split


class PairTrie:
    """Counts of words, and below each word smoothed probabilities by the word before."""

    def __init__(self, word: np.ndarray, context: np.ndarray, n: np.ndarray, corpus: Corpus, folder: Path):
        known = np.union1d(word, corpus.words)
        place = np.searchsorted(known, word)
        counts = np.bincount(place, weights=n, minlength=len(known)).astype(np.int64)
        counts[np.searchsorted(known, corpus.words)] = corpus.counts  # other tasks count these as well
        self.words = Rising(known, folder, "words")
        self.counts = mapped(folder, "counts", counts)
        common = (np.searchsorted(known, corpus.pair_words).astype(np.uint64) << CONTEXT_BITS) | corpus.pair_contexts
        seen = (place.astype(np.uint64) << CONTEXT_BITS) | context
        pair = np.union1d(seen, common)
        together = np.bincount(np.searchsorted(pair, seen), weights=n, minlength=len(pair))
        together[np.searchsorted(pair, common)] = corpus.pair_counts
        single = PRIOR * (counts[(pair >> CONTEXT_BITS).astype(np.int64)] + 0.5) / corpus.weight
        gain = np.log10(1 + together / single)
        self.step = max(float(gain.max(initial=0)), 1e-9) / 65535
        self.pairs = Rising(pair, folder, "pairs")
        self.gains = mapped(folder, "gains", np.round(gain / self.step).astype(np.uint16))

    def look_up(self, word: np.ndarray, contexts_of: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, and for each pair how much the word before adds to its log probability."""
        at, found = self.words.successor(word)
        counts = np.zeros(len(word), np.int64)
        counts[found] = self.counts[at[found]]
        parent, known = np.repeat(at, contexts_of), np.repeat(found, contexts_of)
        place, there = self.pairs.successor((parent[known].astype(np.uint64) << CONTEXT_BITS) | context[known])
        gain = np.zeros(len(context))
        gain[np.flatnonzero(known)[there]] = self.gains[place[there]] * self.step
        return counts, gain


def _scorer(corpus: Corpus) -> Callable[[pa.Table], pa.Table]:
    """Build the trie of a shard, and score all tokens that fall to it."""

    def unpacked(row: dict) -> tuple[np.ndarray, ...]:
        context = np.frombuffer(row["context_low"], np.uint32).astype(np.uint64) | (np.frombuffer(row["context_high"], np.uint8).astype(np.uint64) << np.uint64(32))
        return np.frombuffer(row["words"], np.uint64), np.frombuffer(row["contexts_of"], np.uint32).astype(np.int64), context, np.frombuffer(row["held_by"], np.uint32).astype(np.int64), np.frombuffer(row["holders"], np.uint32)

    def score(table: pa.Table) -> pa.Table:
        seen, out = [], []
        rows = [{n: table.column(n)[i].as_py() for n in table.column_names} for i in range(table.num_rows)]
        for row in rows:
            word, contexts_of, context, held_by, holders = unpacked(row)
            if len(word):
                n = np.add.reduceat(holders & 1, np.cumsum(held_by) - held_by)
                kept = n > 0
                seen.append((np.repeat(word, contexts_of)[kept], context[kept], n[kept]))
        with tempfile.TemporaryDirectory() as folder:
            parts = [np.concatenate(x) for x in zip(*seen)] if seen else [np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0)]
            seen.clear()
            trie = PairTrie(*parts, corpus, Path(folder))
            del parts
            for row in rows:
                word, contexts_of, context, held_by, holders = unpacked(row)
                counts, gain = trie.look_up(word, contexts_of, context)
                base = np.log10((counts + 0.5) / corpus.weight)
                model = np.repeat(base + np.log10(PRIOR) - np.log10(counts + PRIOR), contexts_of) + gain
                text = (holders >> 1).astype(np.int64)
                per_pair = np.repeat(np.arange(len(context)), held_by)
                per_word = np.repeat(np.arange(len(word)), contexts_of)[per_pair]
                size = int(text.max(initial=-1)) + 1
                sums = [np.bincount(text, weights=x, minlength=size) for x in (base[per_word], model[per_pair], (counts > 0)[per_word])]
                there = np.flatnonzero(np.bincount(text, minlength=size))
                out.append({"block": row["block"], "docs": row["docs"], "texts": there.astype(np.uint32).tobytes(), "sums": np.stack([s[there] for s in sums]).tobytes()})
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("texts", pa.binary()), ("sums", pa.binary())]))

    return score


def _add_up(table: pa.Table) -> pa.Table:
    """Put the sums of all shards for a block of texts together."""
    docs = next(np.frombuffer(x.as_py(), np.int64) for x in table.column("docs") if len(x.as_py())).reshape(4, -1)
    total = np.zeros((3, docs.shape[1]))
    for texts, sums in zip(table.column("texts"), table.column("sums")):
        total[:, np.frombuffer(texts.as_py(), np.uint32)] += np.frombuffer(sums.as_py(), np.float64).reshape(3, -1)
    ids = pa.array(docs[0], mask=docs[1].astype(bool))
    return pa.table({"doc_id": ids, "held_out": docs[2] == 0, "n_tokens": docs[3], "n_known": total[2].round().astype(np.int64), "base_score": total[0], "score": total[1]})


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of every text, learned from the texts marked as training."""
    corpus = count_corpus(docs, training)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), training.alias("training"))
    pairs = rows.mapInArrow(_split(corpus), BLOCK)
    sums = pairs.groupBy("shard").applyInArrow(_scorer(corpus), "block long, docs binary, texts binary, sums binary")
    scored = sums.groupBy("block").applyInArrow(_add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document of the `documents` table; a fifth of them is held out."""
    scored = score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out(folds=5, fold=1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
