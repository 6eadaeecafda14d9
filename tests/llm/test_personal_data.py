"""Personal data: the fast search against its patterns, long runs, and the tagger."""

import itertools
import random
import re
import time

import numpy as np
import pytest

from roadweave.llm import personal_data
from roadweave.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    for alphabet in ("a@.-", "ab.@ _é", "19.", "012.25 ", "0123456789 -", "+1(). -2", "a1@.+ -é\n"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40)))
            expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if personal_data.passes(k, m.group())]
            assert personal_data.pattern_spans(text) == expected, text


@pytest.fixture(scope="module")
def tagger():
    """Trained on made-up phone numbers among made-up words."""
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        words = [rng.choice(["call", "me", "at", "12", "the", "old", "house"]) for _ in range(20)]
        number = f"0{rng.randrange(10, 99)}-{rng.randrange(10**6, 10**7)}"
        words.insert(at := rng.randrange(8), number)
        begin = len(" ".join(words[:at])) + bool(at)
        text, tags = " ".join(words)[:96].ljust(96), np.zeros(96, np.int64)
        tags[begin : begin + len(number)], tags[begin] = 8, 7
        rows.append((np.frombuffer(text.encode(), np.uint8).astype(np.int64), tags))
    codes, tags = map(np.array, zip(*rows))
    return Tagger(128, 9).fit(codes[:500], tags[:500], passes=15), codes[500:], tags[500:]


def test_tagger_learns_and_spans_cross_windows(tagger):
    model, codes, tags = tagger
    assert (model.tag(codes) == tags).mean() > 0.99
    for before in range(0, 200, 7):  # wherever the number stands against the windows' edges
        text = ("the old house " * 20)[:before].rstrip() + " call me at 044-1234567 the old house"
        begin = text.index("044")
        assert personal_data.find_spans([text], model)[0][1] == [("phone", begin, begin + 11)]


def test_best_path_equals_trying_all():
    model, codes = Tagger(5, 3, hidden=4, seed=2), np.random.default_rng(1).integers(0, 5, (6, 5))
    scores, move = model.emissions(codes.T)[0], model.p["move"]
    for i, found in enumerate(model.tag(codes)):
        total = lambda path: sum(scores[t, i, k] for t, k in enumerate(path)) + sum(move[a, b] for a, b in itertools.pairwise(path))
        assert total(found) == pytest.approx(max(map(total, itertools.product(range(3), repeat=5))), abs=1e-5)


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6 + "@" + "b" * 10**6, "a@" + "b" * 10**6, "9" * 5000 + ".1.1.1", "1." * 500_000, "+1(" * 300_000, "a@b.c " * 100_000])
def test_long_runs_take_seconds(text, tagger):
    began = time.process_time()
    base, _ = personal_data.find_spans([text], tagger[0])[0]
    assert len(base) == {"1.": 125_000, "a@": 100_000 if text[3:4] == "." else 0}.get(text[:2], 0)
    assert time.process_time() - began < 60
