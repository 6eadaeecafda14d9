"""Corpus operations on small made-up documents, against plain Python versions."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadweave.llm import fixity, language, language_model, near_duplicates, neighbours, packing, personal_data, pieces, quality, repeated_text

SCHEMA = "doc_id long, text string, lang string, source string, row long, key long"
WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, odd and empty ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    out = {}
    for i in range(60):
        out[i] = " ".join(rng.choice(words) for _ in range(rng.randint(5, 300))) + ".\nThe end\n"
    passage = " ".join(rng.choice(words) for _ in range(120))
    for i in range(60, 70):
        out[i] = out[i - 60] + passage
    for i in range(70, 80):
        parts = out[50].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        out[i] = " ".join(parts)
    return out | {80: None, 81: "", 82: " \n\t ", 83: "x", 84: out[3], 85: "Ünï 日本 ▁ a" * 300, 86: "in " * 500, 87: "<|endoftext|> it's 'x' ''s b.c"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2] * 2, None if i % 5 == 0 else f"s{i % 2}", 1, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts(docs, texts):
    for i, row in by_id(quality.judge(quality.measure(docs))).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_shared_lines_go_and_copies_stay(spark):
    rng = random.Random(1)
    line = "this made up notice stands on every page of the site"
    rows = [(i, " ".join(str(rng.random()) for _ in range(300)) + "\n" + line, "en", "host", 1, 1) for i in range(40)]
    rows += [(100 + i, " ".join(f"w{k}" for k in range(30)), "en", "host", 1, 1) for i in range(40)]
    rows += [(200, line + "\nsmall rest", "en", "host", 1, 1)]
    kept = by_id(quality.filter_documents(spark.createDataFrame(rows, SCHEMA)))
    assert set(kept) == {r[0] for r in rows} - {200}
    assert not any(line in r.text for r in kept.values())


@pytest.mark.parametrize("shared", [70, 80, 90])
def test_lines_of_short_template_pages_go(spark, shared):
    """Made-up hosts whose pages are mostly template, next to one with as many near copies."""
    rng = random.Random(shared)
    text = lambda n: " ".join(str(rng.randrange(10**9)) for _ in range(n))
    rows = []
    for host in range(12):
        template = "\n".join(text(10) for _ in range(shared // 10))
        rows += [(1000 * host + i, template + "\n" + text(100 - shared), "en", f"h{host}", 1, 1) for i in range(60)]
    page = [text(10) for _ in range(30)]
    for i in range(60):
        rows.append((50000 + i, "\n".join([*page[: i % 30], text(10), *page[i % 30 + 1 :]]), "en", "copies", 1, 1))
    found = by_id(quality.judge(quality.measure(spark.createDataFrame(rows, SCHEMA))))
    assert {i: r.removed_words for i, r in found.items()} == {r[0]: shared if r[0] < 50000 else 0 for r in rows}
    assert all(r.kept == (i >= 50000 or shared <= 70) for i, r in found.items())


def test_groups_of_near_copies(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(low(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}


def test_corpus_keeps_scattered_edits_and_drops_added_blocks(spark):
    """Made-up texts: one with a block added, and one with a word changed here and there."""
    words = [[f"{name}{k}" for k in range(200)] for name in "ab"]
    edited = ["changed" if k % 40 == 20 else w for k, w in enumerate(words[1])]
    texts = [words[0], words[0] + [f"c{k}" for k in range(42)], words[1], edited]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "host", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    assert set(by_id(corpus_pipeline.near_duplicate_removal(spark, docs, ""))) == {0, 2, 3}
    assert set(by_id(near_duplicates.drop_near_duplicates(docs))) == {0, 1, 2}


@pytest.mark.parametrize("part", [2500, 2])
def test_repeated_bytes(docs, texts, monkeypatch, part):
    monkeypatch.setattr(repeated_text, "PART_SEGMENTS", part)
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = collections.Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    found = {r.key: r.ranges for r in repeated_text.repeated_ranges(repeated_text._keyed(docs.select("doc_id", "text"))).collect()}
    keys = by_id(repeated_text._keyed(docs.select("doc_id", "text")))
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if times[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert np.array_equal(~gone, repeated_text._left(len(b), found.get(keys[i].key))[0]), i


def test_passages_of_over_fifty_words_go(spark):
    """Made-up passages of short words, and one without spaces, each in two texts."""
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefghijklmnop") for _ in range(n))
    text = lambda words, size: " ".join(word(size) for _ in range(words))
    gone = [text(51, 2), text(51, 4), text(60, 5), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(140))]
    stay = [text(50, 2), text(50, 6), text(40, 8)]
    rows = [(2 * i + k, f"{text(30, 9)} {x} {text(30, 9)}", "en", "host", 1, 1) for i, x in enumerate(gone + stay) for k in (0, 1)]
    left = by_id(repeated_text.remove_repeated_text(spark.createDataFrame(rows, SCHEMA)))
    for i, (before, passage) in enumerate(zip([r[1] for r in rows], [x for x in gone + stay for _ in (0, 1)])):
        assert left[i].text.split() == (before.replace(passage, "") if passage in gone else before).split()


def test_personal_data_patterns(docs):
    text = "Write to jo@made-up.example.com, +1 (543) 555-9258, 10.0.0.1 or 300.1.1.1; card 4111 1111 1111 1111 é 4111111111111112"
    spans = personal_data.find_spans([text, ""], None)
    assert [(k, text[a:b]) for k, a, b in spans[0][0]] == [("email", "jo@made-up.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (543) 555-9258")]
    empty = by_id(personal_data.find_personal_data(docs, personal_data.fit_tagger(docs)))[80]
    assert (empty.n_email, empty.spans, empty.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_packing_and_pieces_match_the_tokenizers(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    ids, sequences = collections.defaultdict(list), collections.defaultdict(int)
    rows = packing.pack_documents(docs, f"{folder}/word_bpe_49k.json").orderBy("doc_id", "start").collect()
    for r in rows:
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += r.ids
        sequences[r.sequence_id] += r.length
    assert ids == {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    assert max(sequences.values()) <= packing.SEQUENCE_TOKENS
    model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoded = pieces.encode_documents(docs, f"{folder}/piece_bpe_32k.model")
    assert {i: r.ids for i, r in by_id(encoded).items()} == {i: model.encode(t or "") for i, t in texts.items()}
    back = by_id(pieces.decode_documents(encoded, f"{folder}/piece_bpe_32k.model"))
    assert all(back[i].text == (t or "").replace("▁", " ") for i, t in texts.items())


def test_language_model_scores(docs, texts):
    tokens = {i: [*WORD.findall(low(t)), None] for i, t in texts.items()}
    single, pairs = collections.Counter(), collections.Counter()
    for i, w in tokens.items():
        if i % 3:
            single.update(w)
            pairs.update(zip([None, *w], w))
    weight = sum(single.values()) + 0.5 * (len(single) + 1)
    for i, r in by_id(language_model.score_documents(docs, F.col("doc_id") % 3 != 0)).items():
        share = {x: (single[x] + 0.5) / weight for x in tokens[i]}
        assert (r.n_tokens, r.n_known) == (len(tokens[i]), sum(single[x] > 0 for x in tokens[i]))
        assert r.base_score == pytest.approx(sum(np.log10(share[x]) for x in tokens[i]))
        m = language_model.PRIOR
        assert r.score == pytest.approx(sum(np.log10((pairs[u, x] + m * share[x]) / (single[u] + m)) for u, x in zip([None, *tokens[i]], tokens[i])), rel=1e-3)


def test_common_pairs_are_split_over_tasks(spark, monkeypatch):
    """One pair makes up half of all tokens; scores don't depend on the number of tasks."""
    rows = [(i, "to be " * 200 + f"or not {i}") for i in range(300)] + [(300, "be to to"), (301, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(16, "doc_id")
    training = F.col("doc_id") % 3 != 0
    whole = by_id(language_model.score_documents(frame, training))
    monkeypatch.setattr(language_model, "TASK_TOKENS", 10_000)
    corpus = language_model.count_corpus(frame, training)
    assert corpus.shards == 9
    assert sorted(corpus.pair_counts)[-2:] == [200 * 199, 200 * 200]
    dealt = frame.withColumn("training", training).mapInArrow(language_model._split(corpus), language_model.BLOCK)
    loads = [r.n for r in dealt.groupBy("shard").agg(F.sum(F.length("holders") / 4).alias("n")).collect()]
    assert max(loads) < 0.4 * sum(loads) and len(loads) > 6
    for i, r in by_id(language_model.score_documents(frame, training)).items():
        assert (r.n_tokens, r.n_known) == (whole[i].n_tokens, whole[i].n_known)
        assert (r.base_score, r.score) == pytest.approx((whole[i].base_score, whole[i].score), rel=1e-3)


def test_mixed_language_spans(spark):
    rows = [(1, "the thing and that other thing with them", "en"), (2, "der das und ein schloss mit burg", "de"), (3, "это русский текст", "ru")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the other thing and that with them der das und ein schloss mit burg das"), (2, "1 !"), (3, None), (4, "русский")]
    found = by_id(language.label_languages(spark.createDataFrame(asked, "doc_id long, text string"), model))
    assert [s.lang for s in found[1].spans] == ["en", "de"]
    assert [found[i].lang_pred for i in (2, 3, 4)] == ["und", "und", "ru"]


def test_neighbours_and_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(30)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    fine = {i: np.array(v) for i, v in rows if i < 400}
    for q in (0, 100, 200, 300):
        best = sorted((float(np.linalg.norm(v - fine[q])), i) for i, v in fine.items() if i != q)[:10]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [i for _, i in best]


def test_audit_finds_damage(spark):
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", None if i == 3 else "<p>" * i * 50) for i in range(200)], "page_id long, url string, html string")
    records = fixity.web_records(pages)
    assert fixity.differing_records(records, records).count() == 0
    other = records.filter("record_id != 7").withColumn("record", F.when(F.col("record_id") == 9, F.lit(b"x")).otherwise(F.col("record")))
    places = {r.record_id: r.offset for r in records.collect()}
    assert {(r.offset, r.difference) for r in fixity.differing_records(records, other).collect()} == {(places[7], "missing"), (places[9], "changed")}


def test_pages_without_or_with_one_id_are_audited(spark):
    rows = [(None, "http://made.up/a", "a"), (None, "http://made.up/b", "bb"), (5, "http://made.up/c", "c"), (5, "http://made.up/d", "dd"), (6, "http://made.up/e", "e")]
    records = fixity.web_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert records.count() == records.select("archive", "offset").distinct().count() == len(rows)
    other = records.withColumn("record", F.when(F.col("record_id").isNull(), F.lit(b"x")).otherwise(F.col("record")))
    assert [r.difference for r in fixity.differing_records(records, other).collect()] == ["changed"] * 2


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    counts = [quality.filter_documents(none), near_duplicates.drop_near_duplicates(none), repeated_text.remove_repeated_text(none), personal_data.mask_documents(none, personal_data.fit_tagger(none)), language.label_languages(none, language.fit(none)), language_model.score_documents(none, F.lit(True)), packing.pack_documents(none, packing.tokenizer_file("word_bpe_49k.json"))]
    assert [x.count() for x in counts] == [0] * len(counts)


def test_stages_keep_columns_named_like_working_ones(spark):
    """Extra columns keep their values, whatever they are called."""
    rng = random.Random(8)
    passage = " ".join(f"w{rng.randrange(1000)}" for _ in range(70))
    rows = [(i, " ".join(str(rng.random()) for _ in range(80)) + "\n" + passage, "en", "host", f"a{i}", i, -i, str(i), i) for i in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _ID string, removed_lines long, _key long, _ranges string, band long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, "")
        assert {r.doc_id: tuple(r)[4:] for r in frame.collect()} == {r[0]: r[4:] for r in rows}
