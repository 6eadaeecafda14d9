"""Pack documents into training sequences of equal length and even attention cost.

The work of a sequence has a part that grows with its tokens and a part that grows
with the square of each document in it, as attention stays inside a document.
Documents are taken in descending cost, and each goes to the sequence with the lowest
cost so far among those with room for it.  There are just as many sequences as the tokens
need.  So a document that fits nowhere whole is cut to fill the room left, and at most
one sequence's worth of padding remains in each packed group.

A group holds the documents that one task reads, up to a number of tokens.  Only pieces
leave the task, and nothing is shuffled.  Each document ends with one closing id, so
null and empty texts give one piece of one token.  Repeated rows are packed like any
others, and an empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.lexicon import WordIds, spread
from roadweave.llm.words import LOWER, Hasher, Words, blocks, find_words, text_bytes

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Most tokens packed together; bounds a task's memory.
GROUP_TOKENS = 8_000_000
#: Document length at which attention costs as much as everything else.
EVEN_LENGTH = 4096

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def assign(lengths: np.ndarray, room: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut and place documents: (document, start in it, tokens, sequence), sequences from 0."""
    whole = lengths // room
    sequence = 0
    for doc in np.flatnonzero(whole).tolist():
        for k in range(int(whole[doc])):
            yield doc, k * room, room, sequence
            sequence += 1
    rest = lengths % room
    count = -(-int(rest.sum()) // room)
    free = np.full(count, room, np.int64)
    cost = np.zeros(count)
    # cost rises with length, so descending cost is descending length
    order = np.argsort(-rest, kind="stable")
    for doc in order[: np.count_nonzero(rest)].tolist():
        begin, left = int(whole[doc]) * room, int(rest[doc])
        while left:
            at = int(np.argmin(np.where(free >= left, cost, np.inf)))
            if free[at] < left:
                at = int(np.argmax(free))
            size = min(left, int(free[at]))
            yield doc, begin, size, sequence + at
            free[at] -= size
            cost[at] += size + size * size / EVEN_LENGTH
            begin, left = begin + size, left - size


#: How byte-level vocabularies write each byte: printable ones as they are, the rest from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: b for b in _PRINTED} | {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


@lru_cache(maxsize=1)
def _word_lexicon(path: str) -> WordIds:
    """Encoder for runs of text without white space; kept between the tasks of a worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize

    def encode(runs: list[bytes]) -> list[list[int]]:
        texts = [r.decode() for r in runs]
        # a run of plain letters is lower-cased and goes to the merges at once
        plain = [bool(_LETTERS.fullmatch(x)) for x in texts]
        other = iter(tokenizer.encode_batch_fast([x for x, easy in zip(texts, plain) if not easy], add_special_tokens=False))
        return [[t.id for t in merge(x.lower().encode().decode("latin-1").translate(_BYTE_SIGNS))] if easy else next(other).ids for x, easy in zip(texts, plain)]

    return WordIds(encode)


_LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def letter_runs(data: np.ndarray, w: Words) -> Words:
    """Cut words where letters meet other ASCII characters.

    Such a tokenizer takes letters apart from what stands beside them, so the parts have
    the ids they have in the word.  An apostrophe can take letters with it, and bars mark
    special tokens; there is no cut behind the one and beside the other.
    """
    ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    accented = np.zeros(len(data), bool)  # second bytes of the letters from U+00C0 to U+00FF
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter_end = ascii_letter | accented
    letter_begin = ascii_letter.copy()
    letter_begin[:-1] |= accented[1:]
    other = (data < 128) & ~ascii_letter & (data != 124)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (letter_end[:-1] & other[1:]) | (other[:-1] & (data[:-1] != 39) & letter_begin[1:])
    cut[w.start] = True
    cut[w.end] = True
    edges = np.flatnonzero(cut)
    begin, end = edges[:-1], edges[1:]
    word = np.searchsorted(w.start, begin, side="right") - 1
    inside = (word >= 0) & (begin < w.end[word]) if len(w.start) else np.zeros(len(begin), bool)
    return Words(begin[inside], end[inside], w.text[word[inside]])


def _packer(path: str, room: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(doc_id: pa.Array, ids: np.ndarray, lengths: np.ndarray, first: int) -> pa.RecordBatch:
        doc, start, size, sequence = np.array(list(assign(lengths, room)), np.int64).reshape(-1, 4).T
        order = np.lexsort((start, doc, sequence))
        doc, start, size, sequence = doc[order], start[order], size[order], sequence[order]
        begin = (np.cumsum(lengths) - lengths)[doc] + start
        before = np.cumsum(size) - size
        offset = before - before[np.searchsorted(sequence, sequence)]
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + size).tolist())]
        columns = [doc_id.take(pa.array(doc)), start, size, crc, lengths[doc], first + sequence, offset]
        names = [x.split()[0] for x in PIECES.split(", ")]
        if with_ids:
            flat = ids[spread(begin, size)].astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(flat)))
            names.append("ids")
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _word_lexicon(path)
        first = TaskContext.get().partitionId() << 32
        docs: list[pa.Array] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first
            if docs:
                size = np.concatenate(lengths)
                yield packed(pa.concat_arrays(docs), np.concatenate(ids), size, first)
                first += -(-int(size.sum()) // room) + len(size)
                docs.clear(), ids.clear(), lengths.clear()

        held = 0
        for block in blocks(batches):
            data, at = text_bytes(block.column("text"))
            w = letter_runs(data, find_words(data, at))
            bars = np.append(0, np.cumsum(data == 124))
            hashes = Hasher(LOWER[data]).slices(w.start, w.end)
            exact = np.flatnonzero(bars[w.end] > bars[w.start])  # special tokens heed case
            if len(exact):
                hashes[exact] = ~Hasher(data).slices(w.start[exact], w.end[exact])
            flat, per_word = lexicon.of(data, w.start, w.end, hashes)
            size = np.bincount(w.text, weights=per_word, minlength=block.num_rows).astype(np.int64)
            flat = np.insert(flat.astype("<u4"), np.cumsum(size), END_ID)
            docs.append(block.column("doc_id"))
            ids.append(flat)
            lengths.append(size + 1)
            held += len(flat)
            if held >= GROUP_TOKENS:
                yield from flush()
                held = 0
        yield from flush()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their place in a sequence and, if asked for, their token ids."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_packer(tokenizer, room, with_ids), PIECES + ", ids array<int>" * with_ids)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document of the `documents` table lies, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
