"""Rule-based document filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text, so the filter runs
inside the scan stage without a shuffle or a user function.

Defined results: a null or empty text has no words and is rejected; repeated
rows are judged alike; an empty table gives an empty result; further columns
of the input, whatever their names, pass through untouched. Texts in a language
without a list of stop words have no share of them, and aren't judged by it. Where most
letters belong to scripts without spaces, each counts as a word for lengths and ratios.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import bind, covered, windows, words

REPEAT_WINDOW = 8
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
UNSPACED = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"

# Common function words by language. Texts of unknown language are compared with all.
STOP_WORDS = {
    "en": "the of and to in is that it for was on are with as be at by this from or an",
    "fr": "le la les de des du et un une en que qui dans pour par sur au est pas avec",
    "de": "der die das und ist in den von zu mit des ein eine im dem nicht sich auf für",
    "es": "el la los las de del y en que un una por con para se su es al como no",
    "it": "il lo gli di e che un una per con del della non sono da",
    "pt": "o os as de do da e que em um uma para com não por",
    "nl": "de het een en van in is dat op te zijn met voor niet",
    "sv": "och att det som en på är av för med den till inte om ett",
    "da": "og at det som en på er af for med den til ikke om et",
    "no": "og at det som en på er av for med den til ikke om et",
    "fi": "ja on ei että se oli hän mutta ovat kun myös tai joka",
    "pl": "w na z do nie się jest że to jak od po ale przez oraz",
    "cs": "se na je že to v s z do jako ale pro by jsou byl",
    "ro": "și în de la cu pe este nu din care pentru mai sau",
    "hu": "az és hogy nem is egy ez volt meg csak vagy mint",
    "tr": "ve bir bu da için ile de çok daha olarak olan gibi ne ama",
    "id": "yang dan di dari untuk dengan ini itu pada dalam tidak adalah",
    "vi": "và của là có không được trong cho một các người với",
    "ru": "и в не на что с он как по это но из к у за от для был",
    "uk": "і в не на що з як до це та за від для є був",
    "bg": "и на в не да се за от с че е са по като",
    "el": "και το να η ο του της με για από την που στο είναι",
    "ar": "في من على إلى أن عن هذا التي الذي ما لا مع كان",
    "fa": "و در به از که این را با است برای آن یک",
    "he": "של את על לא הוא זה עם גם כי היא או יש",
    "hi": "के में की है और से का को पर यह एक नहीं",
    "ko": "이 그 및 수 있는 있다 것 등 한 더 할",
}


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies within [at_least, at_most]."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("n_units", at_least=20),
    Rule("repeat_share", at_most=0.30),
    Rule("mean_word_chars", at_least=2, at_most=15),
    Rule("symbols_per_word", at_most=0.25),
    Rule("dup_line_share", at_most=0.50),
    Rule("stop_word_share", at_least=0.01),
)


def _repeated_words(tokens: Column) -> Column:
    """Words inside a window of eight words that occurs twice or more in the text."""
    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ranked, lambda r: F.flatten(F.zip_with(
            F.slice(r, 1, F.size(r) - 1), F.slice(r, 2, F.size(r) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
                          .otherwise(F.array().cast("array<int>")))))
        # Few texts repeat a window; the others stop at the cheaper distinct count.
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      covered(starts, REPEAT_WINDOW)).otherwise(F.lit(0).cast("long"))
    return bind(windows(tokens, REPEAT_WINDOW), count)


def _unspaced(body: Column) -> Column:
    """How many letters of scripts without spaces the text has, if they outnumber the others."""
    def count(b: Column) -> Column:
        letters = F.length(F.regexp_replace(b, rf"[^{UNSPACED}]+", ""))
        return F.when(2 * letters > F.length(F.regexp_replace(b, r"\P{L}+", "")), letters)

    return F.when(body.rlike(f"[{UNSPACED}]"), bind(body, count)).cast("long")


def _has_stop_words(docs: DataFrame, lang: str) -> Column:
    """Whether a list fits the text's language; true where the language isn't known."""
    if dict(docs.dtypes).get(lang) != "string":
        return F.lit(True)
    code = F.lower(F.regexp_extract(F.col(lang), r"^\s*(\p{L}*)", 1))
    return F.coalesce(code.isin("", "und", *STOP_WORDS), F.lit(True))


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The input rows as a struct ``row``, beside the measures of each text.

    ``lang``: the column of language codes, if the table has one.
    """
    stop = sorted({w for line in STOP_WORDS.values() for w in line.split()})
    body = F.coalesce(F.col(text), F.lit(""))
    tokens = docs.select(F.struct("*").alias("row"), body.alias("body"), words(body).alias("w"),
                         _has_stop_words(docs, lang).alias("listed"))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "")
    counts = tokens.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))
        ).alias("lines"),
        _repeated_words(F.col("w")).alias("n_repeat_words"),
        F.size(F.filter("w", lambda x: x.isin(stop))).alias("n_stop_words"), "listed",
        _unspaced(F.col("body")).alias("unspaced"),
    ).withColumn("n_units", F.coalesce("unspaced", "n_words"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return counts.select(
        "row", "n_words", "n_units", "word_chars", "n_symbols",
        F.col("lines.dup").cast("long").alias("n_dup_lines"), "n_repeat_words",
        share("n_repeat_words", "n_words").alias("repeat_share"),
        F.when(F.col("unspaced").isNull(), share("word_chars", "n_words")).alias("mean_word_chars"),
        share("n_symbols", "n_units").alias("symbols_per_word"),
        share("lines.dup", "lines.n").alias("dup_line_share"),
        F.when(F.col("listed") & F.col("unspaced").isNull(), share("n_stop_words", "n_words")).alias("stop_word_share"),
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression; a measure without a value isn't judged."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.at_least is not None:
            verdict &= F.coalesce(F.col(rule.measure) >= rule.at_least, F.lit(True))
        if rule.at_most is not None:
            verdict &= F.coalesce(F.col(rule.measure) <= rule.at_most, F.lit(True))
    return verdict


def keep_good(docs: DataFrame, text: str = "text",
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The input rows whose text passes every rule, all columns unchanged."""
    return measure(docs, text).filter(passes(rules)).select("row.*")
