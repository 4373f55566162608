"""Benchmark decontamination that also catches re-parameterised questions.

Texts are canonicalised word by word: numbers, units after a number and
capitalised names become typed placeholders. Hashed windows of five canonical
words are joined with those of the benchmark; a window of placeholders alone
says nothing, so there the values themselves must agree. Since capitals mark the
names, windows are also joined in lower case, with names as they are: copies in
capitals or without any are found too. Shared windows count
together if they lie along one alignment of item and document, in which edits
may shift words by about a quarter of the item. Where they cover enough of an
item, the placeholders are compared: a copied question maps each of the item's
numbers and names to one value of the document (itself, or its replacement),
chance matches of templates do not. Short sentences of one form are common, so changed
values count only beside eight or more shared literal words; a shorter item must be
there in full.

Openings that many items share would pair them with every document that has one too. So
documents are first joined on an item's rarer windows: all but the commonest ones, which
by themselves can't cover enough of it.

Defined results: null and empty texts, and benchmark items shorter than a
window, match nothing; items with the same template, or even the same text, are
each compared and reported; repeated documents are each reported; an empty
table on either side gives no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import bind, covered, windows, words
from panelcast.llm.tables import small
from panelcast.workspace import checkpointed

WINDOW = 5
LITERAL_WORDS = 8

# Units of measure that count as a slot when they follow a number.
UNITS = ("mm|cm|dm|m|km|mg|g|kg|t|ml|cl|l|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|"
         "months?|years?|miles?|feet|foot|inch|inches|yards?|pounds?|ounces?|lb|oz|usd|eur|"
         "dollars?|euros?|cents?|percent|degrees?|watts?|volts?|kw|mph")


def _bare(text: Column) -> Column:
    """The text without punctuation; white space, and with it word positions, stays."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")


def _counted(text: Column) -> Column:
    """Placeholders for numbers (0) and units (U), one word for one word."""
    def replaced(t: Column) -> Column:
        numbers = F.regexp_replace(t, r"\p{Nd}++", "0")
        units = F.regexp_replace(numbers, rf"0([\x20\x09-\x0D]*)(?:{UNITS})\b", "0$1U")
        return F.when(t.rlike(r"\p{Nd}"), units).otherwise(t)

    return bind(text, replaced)


def _template(bare: Column) -> Column:
    """Placeholders for names (N), numbers (0) and units (U), one word for one word."""
    return _counted(F.regexp_replace(bare, r"\p{Lu}[\p{L}]*+", "N"))


def _runs_of_slots(template: Column) -> Column:
    """Whether a window's length of words in a row are placeholders."""
    return template.rlike(rf"(?<![^\x20\x09-\x0D])(?:[N0U]++[\x20\x09-\x0D]++){{{WINDOW - 1}}}"
                          r"[N0U]++(?![^\x20\x09-\x0D])")


def _aligned(runs: Column) -> Column:
    """(item_at, shift) of shared windows; each window of item and document is used once.

    ``runs`` holds the windows by shift, those of the best supported shift first.
    """
    def add(used: Column, run: Column) -> Column:
        fresh = F.array_except(
            F.array_except(run["starts"], F.transform(used, lambda u: u["item_at"])),
            F.transform(used, lambda u: u["item_at"] + u["shift"] - run["shift"]))
        return F.concat(used, F.transform(fresh, lambda i: F.struct(
            i.alias("item_at"), run["shift"].alias("shift"))))
    return F.aggregate(runs, F.array().cast("array<struct<item_at:int,shift:int>>"), add)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", coverage: float = 0.5,
               consistency: float = 0.8) -> DataFrame:
    """(doc_id, item_id, coverage, slots, changed_slots) for each leaked benchmark item.

    ``coverage``: least share of the item's words inside shared windows.
    ``consistency``: least share of the item's distinct slot values that map to
    a single value in the document.
    """
    bare_item = benchmark.select(F.col(item_id).alias("item_id"), _bare(F.col(item_text)).alias("b"))
    items = checkpointed(
        bare_item.select("item_id", words(F.lower("b")).alias("item_raw"),
                         words(_template(F.col("b"))).alias("item_words"),
                         words(_counted(F.lower("b"))).alias("item_lower"))
        .withColumn("template", F.xxhash64("item_words", "item_lower")))

    def item_windows(form: str, tested: str, literal: bool) -> DataFrame:
        """Windows of one form whose tested words have a literal word among them, or have none."""
        found = F.exists(F.slice("tested", F.col("item_at") + 1, WINDOW), lambda w: w.rlike("[^N0U]"))
        return items.select("template", F.size("item_words").alias("n_words"), F.col(tested).alias("tested"),
                            F.posexplode(windows(F.col(form), WINDOW)).alias("item_at", "key")
                            ).filter(found == literal).drop("tested")

    # Items often share a template: its windows are joined once, its items compared later.
    keys = checkpointed(item_windows("item_words", "item_words", True)
                        .unionByName(item_windows("item_lower", "item_lower", True))
                        .unionByName(item_windows("item_raw", "item_words", False)).distinct())

    def forms(bare: Column) -> Column:
        return bind(_template(bare), lambda t: F.array(
            windows(words(t), WINDOW), windows(words(_counted(F.lower(bare))), WINDOW),
            F.when(_runs_of_slots(t), windows(words(F.lower(bare)), WINDOW))
            .otherwise(F.array().cast("array<bigint>"))))

    # Of each template, the commonest windows are left out as long as they cover too little of it.
    common = keys.groupBy("key").agg(F.count_distinct("template").alias("n"))
    ordered = keys.join(common, "key").groupBy("template", "n_words").agg(
        F.array_sort(F.collect_set(F.struct((-F.col("n")).alias("n"), "item_at", "key"))).alias("w"))
    telling = checkpointed(ordered.select("template", F.explode(F.filter("w", lambda x, i: covered(F.array_distinct(
        F.slice(F.transform("w", lambda y: y["item_at"]), F.lit(1), i + 1)), WINDOW) >= coverage * F.col("n_words"))
    ).alias("x")).select("template", "x.key").distinct())

    def hashed(rows: DataFrame) -> DataFrame:
        """(doc_id, at, key): every window of every form."""
        return rows.select("doc_id", F.explode(bind(_bare(F.col("body")), forms)).alias("w")).select(
            "doc_id", F.posexplode("w").alias("at", "key"))

    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body"))
    pairs = checkpointed(hashed(bodies).join(small(telling), "key").select("doc_id", "template").distinct())
    # Only documents that hold a telling window are read again.
    likely = checkpointed(bodies.join(small(pairs.select("doc_id").distinct()), "doc_id", "left_semi"))

    drift = F.greatest(F.floor(F.col("n_words") / 4), F.lit(1))
    band = F.floor(F.col("shift") / drift)
    by_shift = (hashed(likely).join(pairs.join(keys, "template"), ["doc_id", "key"])
                .groupBy("doc_id", "template", "n_words", (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.collect_set("item_at").alias("starts")))
    # Overlapping bands of shifts: any two shifts that differ by less than the drift share one.
    runs = by_shift.withColumn("band", F.explode(F.array(band - 1, band))).groupBy(
        "doc_id", "template", "n_words", "band").agg(F.sort_array(F.collect_list(F.struct(
            (-F.size("starts")).alias("rank"), "shift", "starts"))).alias("runs"))
    most = covered(F.array_distinct(F.flatten(F.col("runs.starts"))), WINDOW) / F.col("n_words")
    share = F.least(
        covered(F.transform("aligned", lambda a: a["item_at"]), WINDOW),
        covered(F.transform("aligned", lambda a: a["item_at"] + a["shift"]), WINDOW)) / F.col("n_words")
    found = checkpointed(
        runs.filter(most >= coverage).withColumn("aligned", _aligned(F.col("runs")))
        .withColumn("coverage", share).filter(F.col("coverage") >= coverage)
        .select("doc_id", "template", "coverage", "aligned").distinct())

    matched = likely.join(small(found.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", words(F.lower(_bare(F.col("body")))).alias("raw"))
    places = F.array_distinct(F.flatten(F.transform("aligned", lambda a: F.transform(
        F.sequence(F.lit(0), F.lit(WINDOW - 1)),
        lambda k: F.struct((a["item_at"] + k).alias("i"), a["shift"].alias("shift"))))))
    matches = F.filter(
        F.transform(places, lambda p: F.struct(
            F.get("item_raw", p["i"]).alias("asked"), F.get("raw", p["i"] + p["shift"]).alias("given"),
            F.get("item_words", p["i"]).rlike("[N0U]").alias("slot"), p["i"].alias("i"))),
        lambda m: m["given"].isNotNull())

    def compared(m: Column) -> Column:
        slots = F.array_distinct(F.transform(
            F.filter(m, lambda s: s["slot"]), lambda s: F.struct(s["asked"], s["given"])))
        literal = F.filter(m, lambda s: ~s["slot"] & (s["asked"] == s["given"]))
        equal = F.filter(m, lambda s: s["asked"] == s["given"])
        return bind(slots, lambda v: F.struct(
            F.size(F.array_distinct(F.transform(v, lambda s: s["asked"]))).alias("values"),
            F.size(v).alias("pairs"), F.size(F.filter(v, lambda s: s["asked"] != s["given"])).alias("changed"),
            F.size(F.array_distinct(F.transform(literal, lambda s: s["i"]))).alias("literal"),
            F.size(F.array_distinct(F.transform(equal, lambda s: s["i"]))).alias("equal")))

    checked = found.join(items, "template").join(matched, "doc_id").select(
        "doc_id", "item_id", "coverage", F.size("item_raw").alias("n"), bind(matches, compared).alias("s")).filter(
        (F.col("s.literal") >= LITERAL_WORDS) | (F.col("s.equal") == F.col("n")))
    return checked.filter(F.col("s.values") >= consistency * F.col("s.pairs")).groupBy(
        "doc_id", "item_id").agg(
        F.max("coverage").alias("coverage"), F.max("s.values").alias("slots"),
        F.min("s.changed").alias("changed_slots"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The documents without those that hold a benchmark item; rows without an id stay."""
    leaked = checkpointed(find_leaks(docs, benchmark, doc_id, text)
                          .select(F.col("doc_id").alias(doc_id)).distinct())
    return docs.join(small(leaked), doc_id, "left_anti").select(*docs.columns)
