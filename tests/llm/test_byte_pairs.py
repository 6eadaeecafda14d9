"""Byte-level token ids against the public library, and decoding piece by piece."""

import hashlib
import os
import random

import pytest
import tiktoken

from roadweave.llm import byte_pairs

SCHEMA = "doc_id long, text string, n_tokens string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(path):
    return byte_pairs.read_ranks(path)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts(ranks):
    """Made-up texts: glued tokens, repeated letters, characters of all lengths, long runs."""
    rng, tokens = random.Random(3), list(ranks)
    out = [b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 12))).decode(errors="ignore") for _ in range(1500)]
    out += ["".join(rng.choice("aabcdesst'") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    out += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(128, 2048), rng.randrange(2048, 0xD800), rng.randrange(0x10000, 0x20000)])) for _ in range(20)) for _ in range(500)]
    spaces = " \t\n\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u200b\u2010"
    out += ["".join(rng.choice(spaces + "aé,1") for _ in range(30)) for _ in range(500)]
    return [*out, "", " ", "\n \t\n", "a" * 3000, " " * 3000 + "x", "-" * 3001, "<|endoftext|>", "it's " * 60_000]


def test_ids_equal_the_library(ranks, library, texts, monkeypatch):
    encoder = byte_pairs.Encoder(ranks)
    for text in texts:
        assert encoder.encode(text) == library.encode_ordinary(text)
    # forgetting what is cached, also in the middle of a word, changes nothing
    for name in ("MOST_STEPS", "MOST_SEAMS", "MOST_WORDS"):
        monkeypatch.setattr(byte_pairs, name, 50)
    encoder = byte_pairs.Encoder(ranks)
    for text in texts[::10]:
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_little_is_held_back(ranks):
    machine = byte_pairs.Transducer(ranks)
    machine.encode(random.Random(1).randbytes(3000).hex().encode())
    assert max(len(held) for held, *_ in machine.states) <= max(map(len, ranks))


def test_decoding_in_parts(ranks):
    tokens, rng = {i: t for t, i in ranks.items()}, random.Random(2)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(len(ranks)), rng.randrange(256)]) for _ in range(8)]
        decoder = byte_pairs.Decoder(tokens)
        shown = [decoder.feed([i]) for i in ids] + [decoder.close()]
        assert "".join(shown) == b"".join(tokens[i] for i in ids).decode(errors="replace")


def test_documents(spark, path, library, texts):
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(-1, None, None), (0, texts[0], "again"), (None, "x y", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), sha(" ".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, byte_pairs.token_digests(docs, path).collect()), key=str) == sorted(expected, key=str)
    back = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((i, t or "") for i, t, _ in rows), key=str)
    assert byte_pairs.token_digests(docs.limit(0), path).collect() == []
