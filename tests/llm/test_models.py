"""Classifiers, personal data, near duplicates and packing on small made-up texts."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import (
    language,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    toxicity,
)
from panelcast.llm.components import components
from panelcast.llm.textbytes import inverse_powers, slices

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SYLLABLES = "ka lo mi ne pu ra si to vu ze bi do fa ge".split()


def _prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")


def _pairs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def test_groups_equal_an_exhaustive_comparison(spark):
    rng, rows = random.Random(3), [(0, None), (1, ""), (2, "one"), (3, "one"), (4, "ONE  two"), (5, "one two")]
    for _ in range(25):
        words = _prose(rng, 60).split()
        for _ in range(4):
            copy = [w if rng.random() > 0.04 else "new" + w for w in words]
            rows.append((len(rows), " ".join(copy)))
    sets, parent = {i: _pairs(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            parent[max(top(a), top(b))] = min(top(a), top(b))
    found = near_duplicates.find_groups(_docs(spark, rows), width=2).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == {i: top(i) for i in sets}
    assert near_duplicates.find_groups(_docs(spark, rows).limit(0)).isEmpty()


def test_one_copy_stays_with_all_columns(spark):
    docs = _docs(spark, [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "other words here"), (3, "other words here"),
                         (4, None), (5, "a b c d e f g"), (5, "only here are these words"), (None, "a b c d e f g")])
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5, 5]


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("text", [
    "", "one two", " lead", "two  spaces", "tail ", "a\n b\t c \n\n d", "it's 'quoted' x's", "naïve – café №5 ",
    "<|endoftext|> stays text", "a  b　c", "word... (and) more!!"])
def test_word_by_word_ids_equal_the_tokenizer(text):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = packing._encoder(file.read())
    assert np.frombuffer(encoder.document(text), "<u4").tolist() == plain.encode(
        text, add_special_tokens=False).ids


def test_white_space_of_any_length_is_tokenised():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = packing._encoder(file.read())
    assert len(encoder.document(" " * 2_000_000)) > len(encoder.document("word" + "\n" * 2_000_000 + "word")) > 0


@pytest.mark.parametrize("lengths, sequences", [
    ({1: 10_000}, 5), ({5: 100_000}, 245), ({2048: 7}, 7), ({1500: 10, 548: 10}, 10), ({1025: 6, 3: 1}, 6), ({}, 0)])
def test_plans_take_as_few_sequences_as_they_can(lengths, sequences):
    histogram = np.zeros(2049, np.int64)
    for length, n in lengths.items():
        histogram[length] = n
    plan, held = packing.plan_sequences(histogram), np.zeros(2049, np.int64)
    for n, contents in plan:
        assert sum(length * times for length, times in contents) <= 2048
        for length, times in contents:
            held[length] += n * times
    assert (held == histogram).all() and sum(n for n, _ in plan) == sequences


def test_packing_is_whole_gapless_and_tight(spark):
    rng = random.Random(5)
    rows = [(i, _prose(rng, rng.randint(0, 60))) for i in range(300)] + [(300, None), (301, _prose(rng, 900))]
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    docs = _docs(spark, rows)
    placed = packing.pack_documents(docs, file, capacity=256)
    found = placed.collect()
    held = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 256 and len(held) <= 1.03 * sum(held.values()) / 256 + 1
    long = sorted((r.piece, r.start, r.length) for r in found if r.doc_id == 301)
    assert all(r[2] == 256 for r in long[1:]) and [r[0] for r in long] == list(range(len(long)))
    sequences = {r.sequence_id: len(r.ids) // 4 for r in packing.token_sequences(docs, placed, file, 256).collect()}
    assert sequences == held
    assert packing.pack_documents(docs.limit(0), file).isEmpty()


def test_personal_data_patterns_and_masks(spark):
    # All addresses and numbers here are made up for the test.
    rows = [(1, "mail a.b@x.example.com or 10.0.0.255 now"), (2, "card 4111 1111 1111 1111, call +1 (555) 010-9999."),
            (3, None), (4, ""), (5, "300.1.1.1 a@b 1234567890123456"), (6, "é😀 x@y.zz")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in personal_data.find_spans(_docs(spark, rows), None).collect()}
    assert found == {1: [("email", 5, 22), ("ip", 26, 36)], 2: [("card", 5, 24), ("phone", 31, 48)],
                     3: [], 4: [], 5: [], 6: [("email", 3, 9)]}
    docs = _docs(spark, rows)
    masked = dict(docs.select("doc_id", personal_data.mask(docs["text"], None)).collect())
    assert masked[1] == "mail <EMAIL> or <IP> now" and masked[3] is None and masked[5] == rows[4][1]


def test_random_field_learns_from_the_patterns(spark):
    # Numbers are made up for the test.
    rng = random.Random(1)
    rows = [(i, f"{_prose(rng, 5)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} {_prose(rng, 3)} "
                f"x{i}@mail.example.com {_prose(rng, 2)} {rng.randint(1, 99)} {_prose(rng, 2)}") for i in range(60)]
    weights = personal_data.fit(_docs(spark, rows))
    text = "call (415) 555-2671 or 7 people"
    assert [(text[s["start"]:s["end"]], s["kind"]) for s in personal_data.all_spans(text, weights)] == [
        ("(415) 555-2671", "phone")]


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _prose(rng, 80) if i % 2 else " ".join(w.upper() + "!!" for w in _prose(rng, 40).split()) + " ##")
            for i in range(200)]
    x = quality_model.text_statistics(_docs(spark, rows)).cache()
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, label int")
    model = quality_model.fit(x.join(labels, "doc_id"))
    scores = dict(quality_model.score(x, model).collect())
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(100, 200))
    odd = quality_model.text_statistics(_docs(spark, [(1, None), (2, ""), (3, "x" * 9999)]))
    assert all(0 <= r.score <= 1 for r in quality_model.score(odd, model).collect())
    empty = quality_model.fit(x.join(labels.limit(0), "doc_id"))
    assert {r.score for r in quality_model.score(x, empty).collect()} == {0.5}


def test_toxic_examples_are_found_exactly(spark):
    # The marked words are made up for the test; the short ones are the only sign of some texts.
    rng = random.Random(4)
    bad = ["grumbo", "skazzle", "vorniq", "zut", "wex"]
    rows = [(i, _prose(rng, 40) + (" " + ", ".join(rng.choices(bad[:3] if i % 8 else bad[3:], k=3)) if i % 4 == 0 else ""))
            for i in range(400)] + [(400, None), (401, ""), (402, "?!"), (403, _prose(rng, 60_000)), (3, "ka zut")]
    docs = _docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, label int")
    index = toxicity.fit(docs.filter("text != 'ka zut'"), labels)
    scored = toxicity.score(docs, index).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert len(scored) == len(rows) and all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[400] == scores[401] == scores[402] == index.prior == 0.25 and 0 <= scores[403] <= 1
    assert toxicity.score(docs.limit(0), index).isEmpty()
    none = toxicity.fit(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.0}


def test_neighbours_equal_a_plain_cosine(monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(toxicity, "COMMON", 4)
    doc, term = np.divmod(np.flatnonzero(rng.random(500 * 300) < np.tile(rng.random(300) ** 3, 500)), 300)
    times = rng.integers(1, 4, len(doc))
    known = doc < 400
    labels = rng.integers(0, 2, 400)
    index = toxicity.Index.build(np.arange(400), labels, np.where(labels, 1.0, 5.0), doc[known], term[known], times[known])
    assert 0 < len(index.rows) < 300
    full = np.zeros((500, len(index.terms) + 1))
    at = np.minimum(np.searchsorted(index.terms, term), len(index.terms) - 1)
    at = np.where(index.terms[at] == term, at, len(index.terms))      # no example has it
    full[doc, at] = (1 + np.log(times)) * index.weight[at]
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    for row, near, cosines in index.search(*index.vectors(doc[~known] - 400, term[~known], times[~known])):
        every = full[400 + row] @ full[:400].T
        np.testing.assert_allclose(cosines, np.sort(every)[::-1][:len(cosines)], atol=1e-5)
        np.testing.assert_allclose(every[index.ids[near]], cosines, atol=1e-5)


def test_rare_languages_are_learned(spark):
    rows = [(i, "kato milu senna pirro", "aa") for i in range(3000)] + [(3000, "wugh zrft krolm shtup", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"), docs=20)
    assert model["langs"] == ["aa", "bb"]


def test_long_pieces_are_scored(spark):
    docs = spark.createDataFrame([(1, "information different", "aa"), (2, "kato milu", "bb")],
                                 "doc_id long, text string, lang string")
    model = language.fit(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    _, _, words = next(slices(pa.array(["information"])))
    logs = language.Scorer(model).documents(words, inverse_powers(len(words.prefix)))
    assert model["longest"] >= len("information") and np.exp(logs[0, 0]) > model["p"].max(0)[0] / 2


def test_languages_of_held_out_texts(spark):
    words = {"aa": "kato milu senna pirro".split(), "bb": "wugh zrft krolm shtup".split()}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words["aa" if i % 2 else "bb"], k=20)), "aa" if i % 2 else "bb") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 40"), os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert found == {i: lang for i, _, lang in rows}
    odd = _docs(spark, [(1, None), (2, ""), (3, "123 !?"), (4, "ж" * 200), (5, "kato")])
    assert [r.lang_pred == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [
        True, True, True, False, False]
