"""Encode texts with a byte-level vocabulary of merges, and decode them again.

A vocabulary gives each token a rank, and a piece of text is encoded by joining the
neighbours with the lowest rank until none can be joined.  :class:`Transducer` turns these
merges into a machine that reads one byte after the other.  Which tokens stand before a
position depends on the text before it only.  What is open is how the last few bytes go on:
they may be the beginning of several tokens.  A state holds these bytes, all ways to cut
them, and the token before.  A token is put out once all ways that can still go on agree on
it, so the machine never looks ahead farther than the longest token.  States and their
transitions are made when a text first needs them, and forgotten together once there are
too many.

:class:`Decoder` gives text back as token ids arrive.  A token can end inside a character, so
it keeps the bytes of an unfinished one, at most three.

Texts are cut by a pattern first, and no token crosses such a cut.  Null texts count as
empty and have no ids.  Texts of any length are handled in parts.  Repeated rows give equal
rows, an empty table gives none, and columns other than `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.lexicon import WordIds
from roadweave.llm.words import IS_SPACE, Hasher, blocks, per_text, text_bytes

#: How the public rank files want texts to be cut.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cuts of a text handled at once.
PART = 100_000
#: Most cached transitions, verdicts on neighbours, and words; bounds a worker's memory.
MOST_STEPS, MOST_SEAMS, MOST_WORDS = 600_000, 500_000, 100_000
#: Longest word that is worth remembering.
LONG_WORD = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Bytes not put out yet, the last token before each position in them, and where a token can still begin.
State = tuple[bytes, tuple[bytes, ...], tuple[int, ...]]


class Transducer:
    """Finite-state machine of a set of merges, built as it is used."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.begun = {token[:k] for token in ranks for k in range(len(token))}
        self.seams: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._number((b"", (b"",), (0,)))

    def _number(self, state: State) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def merged(self, piece: bytes) -> list[bytes]:
        """Join neighbours by rank, leftmost first, until none can be joined."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        none = len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens side by side are left as they are by the merges."""
        fits = self.seams.get((left, right))
        if fits is None:
            if len(self.seams) >= MOST_SEAMS:
                self.seams.clear()
            fits = self.seams[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return fits

    def _path(self, last: tuple[bytes, ...], begin: int, end: int) -> tuple[int, ...]:
        """Ids of the tokens between two positions."""
        back = []
        while end > begin:
            back.append(self.ranks[last[end]])
            end -= len(last[end])
        return tuple(back[::-1])

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        held, last, begins = self.states[state]
        if len(self.steps) >= MOST_STEPS:
            self._forget()
            state = self._number((held, last, begins))
        held += bytes((byte,))
        token, alive = b"", []
        for i in begins:
            tail = held[i:]
            if not token and tail in self.ranks and self._fits(last[i], tail):
                token = tail
            if tail in self.begun:
                alive.append(i)
        last += (token,)
        ends = {*alive, len(held)}
        alive.append(len(held))
        # go back from all places where a token can begin to where their paths meet
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end]))
        agreed = ends.pop()
        # the token before the first place matters only if one can begin there
        before = last[agreed] if alive[0] == agreed else b""
        rest = held[agreed:], (before, *last[agreed + 1 :]), tuple([i - agreed for i in alive])
        found = self.steps[state << 8 | byte] = self._number(rest), self._path(last, 0, agreed)
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = self._step(state, byte)
                steps = self.steps
            state, ready = step
            if ready:
                out += ready
        held, last, _ = self.states[state]
        out += self._path(last, 0, len(held))
        return out


class _Words(dict):
    """Ids of words seen before; those of a new word come from the machine."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.machine = ranks, Transducer(ranks)

    def __missing__(self, word: str) -> tuple[int, ...]:
        piece = word.encode()
        whole = self.ranks.get(piece)
        ids = tuple(self.machine.encode(piece)) if whole is None else (whole,)
        if len(word) <= LONG_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts, with the ids of short words kept for their next use."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.pattern, self.words = regex.compile(pattern), _Words(ranks)

    def parts(self, text: str) -> Iterator[list[int]]:
        """Ids of a text of any length, in lists that are not empty."""
        cuts = (m.group() for m in self.pattern.finditer(text)) if len(text) > PART else iter(self.pattern.findall(text))
        while words := list(islice(cuts, PART)):
            yield list(chain.from_iterable(map(self.words.__getitem__, words)))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.parts(text)))


def _after(first: int) -> tuple[int, int, int]:
    """Bytes that follow the first byte of a character, and the range of the second."""
    if 0xC2 <= first < 0xE0:
        return 1, 0x80, 0xBF
    if 0xE0 <= first < 0xF0:
        return 2, 0xA0 if first == 0xE0 else 0x80, 0x9F if first == 0xED else 0xBF
    if 0xF0 <= first < 0xF5:
        return 3, 0x90 if first == 0xF0 else 0x80, 0x8F if first == 0xF4 else 0xBF
    return 0, 0, 0


class Decoder:
    """Text of token ids as they arrive; bytes that belong to no character give U+FFFD."""

    def __init__(self, tokens: dict[int, bytes], steps: dict | None = None):
        self.tokens = tokens
        # text put out and bytes kept, by the bytes kept before and the token
        self.steps: dict[tuple[bytes, int], tuple[str, bytes]] = {} if steps is None else steps
        self.held = b""

    def _step(self, held: bytes, token: int) -> tuple[str, bytes]:
        out = []
        for byte in self.tokens[token]:
            if held:
                more, low, high = _after(held[0])
                if len(held) > 1:
                    low, high = 0x80, 0xBF
                if low <= byte <= high:
                    held += bytes([byte])
                    if len(held) > more:
                        out.append(held.decode())
                        held = b""
                    continue
                out.append("�")
                held = b""
            if byte < 0x80:
                out.append(chr(byte))
            elif _after(byte)[0]:
                held = bytes([byte])
            else:
                out.append("�")
        return "".join(out), held

    def feed(self, ids: Iterable[int]) -> str:
        """The text that some more ids complete."""
        out, held, steps = [], self.held, self.steps
        for token in ids:
            step = steps.get((held, token))
            if step is None:
                if len(steps) >= MOST_STEPS:
                    steps.clear()
                step = steps[held, token] = self._step(held, token)
            text, held = step
            out.append(text)
        self.held = held
        return "".join(out)

    def close(self) -> str:
        """What an unfinished character at the end gives."""
        held, self.held = self.held, b""
        return "�" if held else ""


#: Last bytes of white space beyond ASCII, in two or three bytes.
_WIDE_SPACE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_OTHER = ~_LETTER & (np.arange(256) < 128)


def _units(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of parts that no match of the pattern leaves, and the text of each.

    A match never runs from a character into white space behind it.
    """
    first = np.zeros(len(data), bool)
    first[1:] = IS_SPACE[data[1:]] & (data[:-1] > 32)
    wide = np.flatnonzero(first[1:] & (data[:-1] > 127)) + 1
    two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
    first[wide[np.isin(two, _WIDE_SPACE) | np.isin(data[wide - 3].astype(np.int64) << 16 | two, _WIDE_SPACE)]] = False
    # nor does it hold a letter together with another ASCII character behind it
    first[1:] |= _LETTER[data[:-1]] & _OTHER[data[1:]]
    first[at[:-1][np.diff(at) > 0]] = True
    start = np.flatnonzero(first)
    return start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(at, start, side="right") - 1


@lru_cache(maxsize=1)
def _coders(path: str) -> tuple[WordIds, dict[int, bytes], dict]:
    """Encoder and decoding steps; kept between the tasks of a worker process."""
    ranks = read_ranks(path)
    encoder = Encoder(ranks)
    return WordIds(lambda parts: [encoder.encode(p.decode()) for p in parts]), {rank: token for token, rank in ranks.items()}, {}


def _encoded(lexicon: WordIds, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, and where each text's ids begin and end."""
    data, at = text_bytes(block.column("text"))
    start, end, owner = _units(data, at)
    ids, each = lexicon.of(data, start, end, Hasher(data).slices(start, end))
    return ids, np.append(0, np.cumsum(per_text(each, owner, block.num_rows)))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """The token ids of every document's whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, stop = _encoded(_coders(ranks)[0], block)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.ListArray.from_arrays(pa.array(stop, pa.int32()), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Texts of the ids that :func:`encode_documents` gives."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokens, steps = _coders(ranks)
        for batch in batches:
            decoder = Decoder(tokens, steps)
            texts = [decoder.feed(ids or ()) + decoder.close() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def _joined(table: pa.Array, ids: np.ndarray, stop: np.ndarray) -> list[memoryview]:
    """For each text, the entries of its ids side by side."""
    _, offsets, data = table.take(pa.array(ids)).buffers()
    at, data = np.frombuffer(offsets, np.int64)[stop].tolist(), memoryview(data or b"")
    return [data[a:b] for a, b in zip(at, at[1:])]


def _digester(ranks: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, tokens, steps = _coders(ranks)
        every = range(max(tokens) + 1)
        written = pa.array([b"%d " % i for i in every], pa.large_binary())
        # tokens that hold whole characters leave the decoder as it was, so their texts need no steps
        alone = [Decoder(tokens, steps)._step(b"", i) if i in tokens else ("", b"") for i in every]
        shown = pa.array([text.encode() for text, _ in alone], pa.large_binary())
        split = np.array([bool(held) or "\ufffd" in text for text, held in alone])
        for block in blocks(batches):
            ids, stop = _encoded(lexicon, block)
            back = _joined(shown, ids, stop)
            cut = np.append(0, np.cumsum(split[ids]))[stop]
            for i in np.flatnonzero(np.diff(cut)).tolist():
                decoder = Decoder(tokens, steps)
                back[i] = (decoder.feed(ids[stop[i] : stop[i + 1]].tolist()) + decoder.close()).encode()
            columns = [block.column("doc_id"), pa.array(np.diff(stop)), *(pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()) for texts in ([x[:-1] for x in _joined(written, ids, stop)], back))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of what they decode to."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_digester(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document of the `documents` table, as counts and hashes."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
