"""Encode texts with a SentencePiece model, and decode them again.

A model of the merging kind joins neighbouring pieces in the order of their scores.
Its result for a text can be found from left to right: the last piece of a prefix is
the one piece whose seam with the piece before it would survive the merging.  That is a
Viterbi pass in which a seam scores 0 or minus infinity.  The state at a position depends
on the text before it only, so words with a common prefix share it.

Spaces are marked, and no piece runs from a word into the next mark.  Texts are also cut
between characters that stand together in no piece.  Each block's new words are sorted, which lays them out as a trie in depth-first order, and every word goes
on from where it leaves the word before.  Characters without a piece become byte pieces.

Null texts count as empty and have no ids.  Decoding gives the text back, but for the
mark character itself, which comes back as a space.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.lexicon import WordIds, spread
from roadweave.llm.packing import tokenizer_file
from roadweave.llm.words import Hasher, blocks, text_bytes

MARK = "▁"


class Pieces:
    """Vocabulary of a merging SentencePiece model with byte pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.id = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.score = {p: model.get_score(i) for p, i in self.id.items()}
        self.plain = [b""] * len(ids)
        for piece, i in self.id.items():
            self.plain[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.plain[i] = bytes([value])
        # what can stand at the end of a piece's beginning, to end a search early
        self.tails = {p[i:] for p in self.id for i in range(len(p))}
        self.seams: dict[int, bool] = {}
        # neighbouring bytes in some piece; other neighbours are never joined
        self.joined = np.zeros((256, 256), bool)
        for piece in self.plain:
            self.joined[list(piece[:-1]), list(piece[1:])] = True

    def merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _seam(self, key: int, left: str, right: str) -> bool:
        """Whether two pieces side by side survive the merging as they are."""
        if len(self.seams) > 1_000_000:
            self.seams.clear()
        found = self.seams[key] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of marked words; words are taken in sorted order to share prefixes."""
        marked = [w.decode().replace(" ", MARK) for w in words]
        out: list[list[int]] = [[]] * len(words)
        ids, tails, seams, base = self.id, self.tails, self.seams, len(self.plain)
        last, width = [0], [0]  # last piece of each prefix of the word before, and its length
        before = ""
        for k in sorted(range(len(marked)), key=marked.__getitem__):
            word = marked[k]
            same = len(commonprefix((word, before)))
            del last[same + 1 :], width[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                begin, found, size = end - 1, -1, 1  # a character without a piece
                while begin >= 0 and (piece := word[begin:end]) in tails:
                    this = ids.get(piece)
                    if this is not None:
                        left = last[begin]
                        if left >= 0:
                            key = left * base + this
                            fits = seams.get(key)
                            if fits is None:
                                fits = self._seam(key, word[begin - width[begin] : begin], piece)
                        else:
                            fits = self._seam(this, "", piece) if seams.get(this) is None else seams[this]
                        if fits:
                            found, size = this, end - begin
                            break
                    begin -= 1
                last.append(found)
                width.append(size)
            before, end, back = word, len(word), []
            while end:
                if last[end] >= 0:
                    back.append(last[end])
                else:
                    back += [self.bytes[x] for x in reversed(word[end - 1].encode())]
                end -= width[end]
            out[k] = back[::-1]
        return out


@lru_cache(maxsize=1)
def _piece_lexicon(path: str) -> tuple[Pieces, WordIds]:
    """Vocabulary and words seen so far; kept between the tasks of a worker process."""
    pieces = Pieces(path)
    return pieces, WordIds(pieces.encode)


def _marked_words(data: np.ndarray, at: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every part that no piece can leave, and the text of each."""
    first = np.zeros(len(data), bool)
    first[1:] = ~joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    first[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(first)
    return start, np.searchsorted(at, start, side="right") - 1


def _coder(path: str, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, lexicon = _piece_lexicon(path)
        size = np.fromiter(map(len, pieces.plain), np.int64, len(pieces.plain))
        plain, begin = np.frombuffer(b"".join(pieces.plain), np.uint8), np.cumsum(size) - size
        for block in blocks(batches):
            text = pc.replace_substring(pc.fill_null(block.column("text"), ""), MARK, " ")
            text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
            data, at = text_bytes(text)
            start, owner = _marked_words(data, at, pieces.joined)
            end = np.append(start[1:], len(data)) if len(start) else start
            ids, per_word = lexicon.of(data, start, end, Hasher(data).slices(start, end))
            count = np.bincount(owner, weights=per_word, minlength=block.num_rows).astype(np.int64)
            stop = np.append(0, np.cumsum(count))
            # decode, and compare with what was encoded
            back = plain[spread(begin[ids], size[ids])]
            shown = np.append(0, np.cumsum(size[ids]))[stop]
            same = [np.array_equal(back[a:b], data[c:d]) for a, b, c, d in zip(shown[:-1], shown[1:], at[:-1], at[1:])]
            ids = ids.astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(stop[:-1].tolist(), stop[1:].tolist())]
            columns = [block.column("doc_id"), pa.array(count), pa.array(crc, pa.int64()), pa.array(same, pa.bool_())]
            names = ["doc_id", "n_ids", "ids_crc32", "round_trip"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(stop, pa.int32()), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return encode


def encode_documents(docs: DataFrame, model: str, with_ids: bool = True) -> DataFrame:
    """Ids of every document's whole text, and whether decoding them gives the text back."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_coder(model, with_ids), "doc_id long, n_ids long, ids_crc32 long, round_trip boolean" + ", ids array<int>" * with_ids)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of the ids that :func:`encode_documents` gives."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = Pieces(model).plain
        for batch in batches:
            texts = [b"".join(plain[i] for i in ids or ())[1:].decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of the ids of every document of the `documents` table."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"), with_ids=False)
