"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns with checks on the digits find the usual written forms.  A character
tagger (:mod:`roadweave.llm.tagger`) adds forms that they miss, such as phone numbers
without a country code.  It learns from the spans that the patterns find in a bounded
sample of the corpus, in part rewritten into other forms.  Every added span must pass
the checks of its kind, and pattern spans always stay.

A span of any kind holds a digit or an @.  So text farther from such a character than a
window reaches cannot hold one and is not tagged.  Elsewhere each character lies in two
overlapping windows.  Their spans are reconciled over the whole text: a span cut by the
edge of its window gives way to one seen whole, and of overlapping spans the longer stays.

Null texts count as empty.  Repeated rows give equal rows, an empty table gives none, and
other columns are kept by :func:`mask_documents` and ignored elsewhere.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave.llm.stored import stored
from roadweave.llm.tagger import Tagger
from roadweave.llm.words import blocks, text_bytes

KINDS = ("email", "ip", "card", "phone")
#: Patterns that a search from left to right follows in one go, whatever the text.
PATTERNS = {
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(\.[0-9]+)*")

WINDOW, STEP = 96, 48
#: Most windows that the tagger is fitted on, drawn from the whole corpus by a hash.
SAMPLE_WINDOWS = 2500

#: Bytes that a match of the number patterns can hold, and of the address pattern.
_NUMBER = np.isin(np.arange(256), list(b"0123456789 ().+-"))
_ADDRESS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check digit of card numbers."""
    total = sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def passes(kind: str, text: str) -> bool:
    """Whether a span of a kind can be what it looks like."""
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == "ip":
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in text.split(".")))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _runs(mask: np.ndarray, must: np.ndarray) -> list[tuple[int, int]]:
    """Runs of marked bytes that hold a byte of the second mask."""
    where = np.flatnonzero(must)
    if not len(where):
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    held = np.unique(np.searchsorted(begin, where, side="right") - 1)
    return list(zip(begin[held].tolist(), end[held].tolist()))


def _emails(part: str) -> Iterator[tuple[int, int]]:
    """Matches of `[A-Za-z0-9._%+-]+@` and a domain in a run of address characters.

    Searched from each @ outwards, as a search from left to right would read a long run anew
    from every character.
    """
    begin, at = 0, part.find("@")
    while at >= 0:
        domain = _DOMAIN.match(part, at + 1) if at > begin else None
        if domain:
            yield begin, domain.end()
        begin = domain.end() if domain else at + 1
        at = part.find("@", begin)


def _addresses(part: str) -> Iterator[tuple[int, int]]:
    """Matches of four numbers with dots between them; longer rows of numbers hold several."""
    for row in _DOTTED.finditer(part):
        begin, numbers = row.start(), row.group().split(".")
        for k in range(0, len(numbers) - 3, 4):
            end = begin + sum(map(len, numbers[k : k + 4])) + 3
            yield begin, end
            begin = end + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start; offsets count characters.

    No match leaves a run of the characters its pattern knows, so only such runs around a
    digit or an @ are searched.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    runs = {"email": _runs(_ADDRESS[data], data == 64), "number": _runs(_NUMBER[data], _DIGIT[data])}
    if not (runs["email"] or runs["number"]):
        return []
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    found = []
    search = {"email": _emails, "ip": _addresses} | {kind: lambda part, p=p: (m.span() for m in p.finditer(part)) for kind, p in PATTERNS.items()}
    for kind in KINDS:
        for begin, end in runs["email" if kind == "email" else "number"]:
            part, at = data[begin:end].tobytes().decode(), int(chars[begin])
            found += [(kind, at + a, at + b) for a, b in search[kind](part) if passes(kind, part[a:b])]
    return found


def _codes(text: str) -> np.ndarray:
    """Character codes for the tagger: ASCII as it is, all else as one code."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(points, 127).astype(np.int64)


def _windows(codes: np.ndarray) -> np.ndarray:
    """Starts of overlapping windows around all digits and @ signs."""
    near = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64)) // STEP
    return np.unique(np.concatenate([near - 1, near])) * STEP


def _padded(codes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(STEP, np.uint8), codes.astype(np.uint8), np.zeros(WINDOW, np.uint8)])


def _cut(padded: np.ndarray, start: np.ndarray) -> np.ndarray:
    return padded[start[:, None] + STEP + np.arange(WINDOW)]


def _rewritten(text: str, spans: list[Span], rng: Random) -> tuple[str, list[Span]]:
    """The text with some spans in forms that the patterns don't find, and where all spans are now."""
    out, at, moved = [], 0, []
    size = 0
    for kind, begin, end in sorted(spans, key=lambda s: s[1]):
        if begin < at:
            continue
        part = text[begin:end]
        if rng.random() < 0.4:
            if kind == "phone":
                local = re.sub(r"^\+[0-9]+[ .-]*", "", part)
                part = rng.choice([local, re.sub("[() ]+", "-", local).strip("-"), "00" + part[1:]])
            elif kind == "card":
                digits = re.sub("[ -]", "", part)
                part = ".".join(digits[k : k + 4] for k in range(0, len(digits), 4))
            elif kind == "email":
                part = part.replace("@", rng.choice([" @ ", "@ "]))
        out += [text[at:begin], part]
        size += begin - at
        moved.append((kind, size, size + len(part)))
        size, at = size + len(part), end
    return "".join([*out, text[at:]]), moved


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with their tags, for training."""
    for block in blocks(batches):
        rows = []
        holding = block.take(pa.array(np.flatnonzero(_has_trigger(block))))
        for doc_id, text in zip(holding.column("doc_id").to_pylist(), holding.column("text").to_pylist()):
            rng = Random(f"{doc_id}:{len(text)}")
            new, spans = _rewritten(text, pattern_spans(text), rng)
            codes = _codes(new)
            tags = np.zeros(len(codes), np.int64)
            for kind, begin, end in spans:
                tags[begin:end] = 2 * KINDS.index(kind) + 2
                tags[begin] -= 1
            start = _windows(codes)
            rows += [(rng.random(), x.tobytes(), y.tobytes()) for x, y in zip(_cut(_padded(codes), start), _cut(_padded(tags), start))]
        yield pa.RecordBatch.from_pylist([{"draw": a, "codes": b, "tags": c} for a, b, c in rows], pa.schema([("draw", pa.float64()), ("codes", pa.binary()), ("tags", pa.binary())]))


def fit_tagger(docs: DataFrame, windows: int = SAMPLE_WINDOWS) -> Tagger | None:
    """Train on windows drawn from all documents; None if no text has a digit or an @."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    examples = stored(rows.mapInArrow(_examples, "draw double, codes binary, tags binary"), "tagger-windows")
    # the draw is even, so about twice the windows asked for pass, whatever the corpus holds
    share = 2 * windows / max(1, examples.count())
    sample = examples.filter(F.col("draw") < share).orderBy("draw", "codes").limit(windows).collect()
    if not sample:
        return None
    both = [np.frombuffer(b"".join(r[k] for r in sample), np.uint8).reshape(-1, WINDOW).astype(np.int64) for k in ("codes", "tags")]
    return Tagger(128, 2 * len(KINDS) + 1).fit(*both)


def _tagged_spans(tags: np.ndarray, start: np.ndarray) -> list[tuple[bool, Span]]:
    """Spans of each window's tags in the text, and whether the window shows them whole."""
    found = []
    for row, at in zip(tags.tolist(), start.tolist()):
        k = 0
        while k < WINDOW:
            if tag := row[k]:
                inner, begin = tag + tag % 2, k
                k += 1
                while k < WINDOW and row[k] == inner:
                    k += 1
                found.append((begin > 0 and k < WINDOW, (KINDS[(inner - 2) // 2], at + begin, at + k)))
            else:
                k += 1
    return found


def _reconciled(text: str, base: list[Span], found: list[tuple[bool, Span]]) -> list[Span]:
    """Pattern spans plus tagged spans that pass their checks and overlap nothing better."""
    begins, ends = [], []  # of what is taken, apart from each other and in order
    for _, b, e in sorted(base, key=lambda s: s[1]):
        if ends and b < ends[-1]:
            ends[-1] = max(ends[-1], e)
        else:
            begins.append(b)
            ends.append(e)
    kept = list(base)
    for _, (kind, begin, end) in sorted(set(found), key=lambda x: (not x[0], x[1][1] - x[1][2], x[1])):
        begin, end = min(max(begin, 0), len(text)), min(end, len(text))
        while begin < end and text[begin] in " ,;:":
            begin += 1
        while begin < end and text[end - 1] in " ,.;:":
            end -= 1
        part = text[begin:end]
        if kind == "email":
            good = re.fullmatch(r"[\w.%+-]+ ?@ ?[\w-]+(\.[\w-]+)+", part)
        elif kind == "ip":
            good = re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", part)
        else:
            good = re.fullmatch(r"[(+]?[0-9][0-9 ().-]*[0-9]", part)
        # digits beside a span would make it part of a longer number
        cut = (begin and text[begin - 1].isalnum()) or (end < len(text) and text[end].isalnum())
        place = bisect_right(ends, begin)
        free = place == len(ends) or end <= begins[place]
        if good and not cut and passes(kind, part) and free:
            begins.insert(place, begin)
            ends.insert(place, end)
            kept.append((kind, begin, end))
    return sorted(kept, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and these with the tagged ones."""
    base = [pattern_spans(t) for t in texts]
    coded = {i: c for i, t in enumerate(texts) if len(s := _windows(c := _codes(t)))} if tagger else {}
    starts = {i: _windows(c) for i, c in coded.items()}
    found: dict[int, list] = {i: [] for i in coded}
    if coded:
        owner = np.concatenate([np.full(len(s), i) for i, s in starts.items()])
        start, padded = np.concatenate(list(starts.values())), {i: _padded(c) for i, c in coded.items()}
        for k in range(0, len(start), 2048):
            here = np.unique(owner[k : k + 2048]).tolist()
            tags = tagger.tag(np.concatenate([_cut(padded[i], start[k : k + 2048][owner[k : k + 2048] == i]) for i in here]))
            for i in here:
                own = owner[k : k + 2048] == i
                found[i] += _tagged_spans(tags[own], start[k : k + 2048][own])
    return [(b, _reconciled(t, b, found[i]) if found.get(i) else b) for i, (t, b) in enumerate(zip(texts, base))]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{b}:{e}" for k, b, e in spans)


def _has_trigger(block: pa.RecordBatch) -> np.ndarray:
    """Which texts hold a digit or an @."""
    data, at = text_bytes(block.column("text"))
    hits = np.append(0, np.cumsum(_DIGIT[data] | (data == 64)))
    return hits[at[1:]] > hits[at[:-1]]


def _finder(tagger: Tagger | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            where = np.flatnonzero(_has_trigger(block))
            found = dict(zip(where.tolist(), find_spans(block.column("text").take(pa.array(where)).to_pylist(), tagger)))
            both = [found.get(i, ([], [])) for i in range(block.num_rows)]
            counts = [pa.array([sum(s[0] == kind for s in full) for _, full in both], pa.int64()) for kind in KINDS]
            digest = [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in both]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *counts, pa.array(digest), pa.array([_joined(full) for _, full in both])], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return find


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Number of spans of each kind and their places, for every document."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_finder(tagger), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; all columns stay."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts, where = block.column("text").to_pylist(), np.flatnonzero(_has_trigger(block)).tolist()
            for i, (_, spans) in zip(where, find_spans([texts[i] for i in where], tagger)):
                for kind, begin, end in sorted(spans, key=lambda s: (-s[1], -s[2])):
                    texts[i] = f"{texts[i][:begin]}[{kind.upper()}]{texts[i][end:]}"
            at = block.schema.get_field_index("text")
            yield block.set_column(at, block.schema.field(at), pa.array(texts, block.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document of the `documents` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_personal_data(docs, fit_tagger(docs))
