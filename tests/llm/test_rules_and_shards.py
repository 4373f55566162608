"""Quality rules, sharding, decontamination and licences on small made-up texts."""

import re
from collections import Counter
from importlib.resources import files

from panelcast.llm import decontamination, licenses, quality_rules, sharding

PROSE = ("The river ran past the old mill and into the valley, where it was joined by a stream "
         "that came from the hills in the north of the country.")
ODD = [(1, PROSE), (2, PROSE), (2, PROSE), (3, None), (4, ""), (5, " \n\t "), (6, "word"),
       (7, "#### $$$$ " * 40), (None, PROSE), (8, "a b c d e f g h i " * 5), (9, "x" * 50_000),
       (10, PROSE + "\n" + PROSE + "\n\n" + PROSE)]
SCHEMA = "doc_id long, text string, n_words string, row string"


def _docs(spark, rows):
    """Documents with further columns whose names clash with those used inside."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def _brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {p for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for p in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rows = quality_rules.measure(_docs(spark, ODD)).select(
        "row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(rows) == len(ODD)
    for text, *measures in rows:
        assert tuple(measures) == _brute(text)


def test_rules_keep_prose_and_all_columns(spark):
    docs = _docs(spark, ODD)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 2]
    assert quality_rules.keep_good(docs.limit(0)).isEmpty()


def test_clean_texts_of_other_languages_are_kept(spark):
    russian = ("Река текла мимо старой мельницы и уходила в долину, где к ней присоединялся ручей, который "
               "спускался с холмов на севере страны и не замерзал даже зимой.")
    basque = ("Ibaia errota zaharraren ondotik igarotzen zen haranerantz, bertan mendietatik zetorren erreka batekin "
              "elkartzen zen, neguan ere, herriaren iparraldean kokatuta zegoen eta.")
    assert quality_rules.keep_good(spark.createDataFrame([(1, russian)], "doc_id long, text string")).count() == 1
    docs = spark.createDataFrame([(1, russian, "ru"), (2, basque, "eu"), (3, basque, "en"), (4, basque, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {1, 2}


def test_texts_without_spaces_are_judged_by_letters(spark):
    chinese = "河水流过老磨坊，进入山谷，在那里与一条从北方山丘流下来的小溪汇合，冬天也从不结冰。"
    japanese = "川は古い水車小屋のそばを流れ、谷に入り、そこで北の丘から流れてくる小川と合流する。"
    thai = "แม่น้ำไหลผ่านโรงสีเก่าเข้าสู่หุบเขาซึ่งมีลำธารจากเนินเขาทางเหนือของประเทศไหลมาบรรจบกัน"
    docs = spark.createDataFrame(enumerate([chinese, japanese, thai, "短い。", "#$" * 90 + chinese[:9], chinese[:9] + " word" * 9]),
                                 "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {0, 1, 2}


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = _docs(spark, ODD * 9)
    plan = [tuple(r) for r in sharding.plan_shards(docs, shards=4, bucket_rows=10).collect()]
    assert len(plan) == len(ODD) * 9
    slots = {s: sorted(r[4] for r in plan if r[3] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = [tuple(r) for r in sharding.plan_shards(docs, shards=4, bucket_rows=10).collect()]
    assert sorted(map(str, plan)) == sorted(map(str, again))
    assert sharding.plan_shards(docs.limit(0)).isEmpty()


def test_written_shards_hold_every_row_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "out"), shards=4, slots_per_file=10)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.text for r in back.collect()) == sorted(f"text {i}" for i in range(100))


def test_sharded_documents_keep_their_texts_and_columns(spark, tmp_path):
    docs = _docs(spark, ODD * 3)
    placed = sharding.shard_documents(docs, shards=4, bucket_rows=10)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(str, placed.drop("shard", "slot").collect())) == sorted(map(str, docs.collect()))
    sharding.write_shards(docs, str(tmp_path / "out"), shards=4)
    back = spark.read.parquet(str(tmp_path / "out")).select(docs.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, docs.collect()))


QUESTION = "Anna has 12 apples and gives 5 apples to Boris while Clara eats 3 of them today"


def test_leaks_are_found_with_other_numbers_and_names(spark):
    changed = QUESTION.replace("Anna", "Maria").replace("12", "40").replace("Boris", "Peter")
    muddled = "Paul has 1 apples and gives 2 apples to Boris while Clara eats 3 of them today"
    docs = _docs(spark, [(1, f"{PROSE} {QUESTION} {PROSE}"), (2, f"{PROSE} {changed} {PROSE}"),
                         (3, PROSE), (4, None), (5, ""), (6, muddled)])
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (10, QUESTION)],
                                  "item_id long, text string")
    leaks = decontamination.find_leaks(docs, items).collect()
    found = {r.doc_id: r for r in leaks}
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(d, i) for d in (1, 2, 6) for i in (7, 10)]
    assert found[1].changed_slots == 0 and found[2].changed_slots == 3
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5}
    assert decontamination.find_leaks(docs, items.limit(0)).isEmpty()


def test_one_asked_value_must_not_become_several(spark):
    item = "Tom buys 7 red pens and 7 blue pens and 7 green pens and 7 black pens there"
    mixed = "Tom buys 1 red pens and 2 blue pens and 3 green pens and 4 black pens there"
    even = mixed.replace("1", "9").replace("2", "9").replace("3", "9").replace("4", "9")
    docs = _docs(spark, [(1, mixed), (2, even)])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.find_leaks(docs, items).collect()] == [2]


def test_each_item_of_a_template_is_compared(spark):
    first = "Tom has 3 apples and 3 pears in the basket by the door"
    second = "Ann has 3 apples and 5 pears in the basket by the door"
    items = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string")
    found = decontamination.find_leaks(_docs(spark, [(1, f"{PROSE} {second} {PROSE}")]), items).collect()
    assert [(r.item_id, r.changed_slots) for r in found] == [(2, 0)]


def test_shared_numbers_alone_are_no_leak(spark):
    series = "Which number comes next in the series 2, 4, 8, 16, 32, 64, 128, 256, 512?"
    plain = "what is 2 plus 2 and " * 4
    items = spark.createDataFrame([(1, series), (2, plain)], "item_id long, text string")
    docs = _docs(spark, [
        (1, f"{PROSE} Sales were 310 295 402 388 417 in that order. {PROSE}"),
        (2, f"{PROSE} They ask what is 7 plus 7 and go on. {PROSE}"),
        (3, f"{PROSE} {series} {PROSE}"), (4, f"{PROSE} {series.replace('in the', 'in all the')} {PROSE}")])
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_slots) for r in found) == [(3, 1, 0), (4, 1, 0)]


def test_copies_in_other_case_are_leaks(spark):
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    docs = _docs(spark, [(1, QUESTION.upper()), (2, f"{PROSE} {QUESTION.lower()} {PROSE}"), (3, PROSE.upper()),
                         (4, QUESTION.upper().replace("12", "40"))])
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.changed_slots) for r in found) == [(1, 0), (2, 0), (4, 1)]


def test_full_licence_texts_within_documents(spark):
    def text(name):
        return (files("panelcast.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")

    mit = text("MIT").replace("MIT License\n", "MIT License\n\nCopyright (c) 2020 Someone\n")
    unwrapped = re.sub(r"(?<!\n)\n(?!\n)", " ", text("ISC"))
    docs = _docs(spark, [(1, f"{PROSE}\n\n{mit}\n\n{PROSE}"), (2, text("GPL-3.0-only")), (3, unwrapped),
                         (4, f"{PROSE}\n\n{text('Apache-2.0')}\n\n{PROSE}\n\n{text('BSD-3-Clause')}"),
                         (5, f"{PROSE}\n\n{text('BSD-2-Clause').replace('2. Red', chr(10) + '2. Red').replace('1. Red', chr(10) + '1. Red')}\n\n{PROSE}")])
    found = {(r.doc_id, r.license_id): r.whole_text
             for r in licenses.find_licenses(docs, licenses.known_notices(spark)).collect()}
    assert found == {(1, "MIT"): False, (2, "GPL-3.0-only"): True, (3, "ISC"): True,
                     (4, "Apache-2.0"): False, (4, "BSD-3-Clause"): False,
                     (5, "BSD-2-Clause"): False}


def test_licences_by_line_and_whole_text(spark):
    body = "First clause of it.\nSecond clause of it."
    known = licenses.known_notices(spark).unionByName(
        spark.createDataFrame([("House-1.0", body)], "license_id string, text string"))
    docs = _docs(spark, [
        (1, f"{PROSE}\nlicenced under the APACHE licence v2.0\n{PROSE}"), (2, "Released under the MIT License."),
        (3, f"Copyright 2020 Someone\n{body}"), (4, f"{PROSE}\n\n{body}\n\n{PROSE}"), (5, PROSE), (6, None), (7, ""),
        (8, "All rights reserved.\nAll rights reserved.")])
    found = {(r.doc_id, r.license_id): (r.places, r.whole_text)
             for r in licenses.find_licenses(docs, known).collect()}
    assert found == {(1, "Apache-2.0"): (1, False), (2, "MIT"): (1, True), (3, "House-1.0"): (1, True),
                     (4, "House-1.0"): (1, False), (8, "all-rights-reserved"): (2, False)}


def test_sentences_of_a_common_form_are_no_leaks(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who is the author of Hamlet?")],
                                  "item_id long, text string")
    clean = ["Berlin is the capital of Germany", "Anna is the author of Gardens", "what is the capital of Norway"]
    docs = _docs(spark, [*((i, f"{PROSE} {t}. {PROSE}") for i, t in enumerate(clean)),
                         (8, f"{PROSE} What is the capital of France? {PROSE}"), (9, "who is the author of hamlet")])
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(8, 1), (9, 2)}


def test_items_with_a_common_opening_are_told_apart(spark):
    opening = "Read the following passage with care and then answer the question below it"
    letter = "bcdfghjklmnpqrstvwxz".__getitem__
    ends = [" ".join(f"o{letter(i // 20)}a{letter(i % 20)}u{letter(k)}e" for k in range(16)) for i in range(40)]
    items = spark.createDataFrame([(i, f"{opening} {e}") for i, e in enumerate(ends)], "item_id long, text string")
    docs = _docs(spark, [(i, f"{opening} {PROSE}") for i in range(60)] + [(90, f"{PROSE} {opening} {ends[7]}"), (91, ends[9])])
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(90, 7), (91, 9)}


def test_a_licence_name_needs_a_licence_context(spark):
    texts = ["mit", "Stanford\nMIT\nYale", "ISC", "License: MIT", "SPDX-License-Identifier: MIT", "MIT License", "Apache 2.0"]
    found = licenses.find_licenses(_docs(spark, list(enumerate(texts))), licenses.known_notices(spark)).collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(3, "MIT"), (4, "MIT"), (5, "MIT"), (6, "Apache-2.0")}
