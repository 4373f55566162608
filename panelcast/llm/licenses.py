"""Licence notices and texts in documents, found by digests of their canonical form.

Whole texts are compared: the document, each paragraph, each line, and runs of
paragraphs as long as a known text that starts alike. Both sides are put in lower case, lose copyright lines and punctuation, and get one
spelling for equivalent phrases; their digests are then joined by hash.

Defined results: null and empty texts hold no licence; a document that repeats
a notice gets one row with the number of places, where a notice inside a text of
the same licence is no further place; repeated rows are each reported; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import bind
from panelcast.llm.tables import small

# Licence names by SPDX id; each may be spelled in several ways.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL version 2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL version 3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL version 3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPL version 3"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",
                     "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}
# The usual one-line notices around a name. A name alone is a notice if it can't mean
# anything else: it has a version, or says that it is a licence.
NOTICES = ("License: {}", "Licensed under {}", "Released under {}", "Distributed under {}",
           "This work is licensed under {}", "This file is licensed under {}",
           "This project is licensed under {}", "SPDX-License-Identifier: {}")
# Fixed notices without a licence name.
RESERVED = ("All rights reserved",)

# Equivalent spellings, applied in order to text without capitals and punctuation,
# wherever its lines are broken.
SPELLINGS = (
    (r"\blicen[cs](e[ds]?)\b", "licens$1"),
    (r" *\n *", "\n"),
    (r"\bterms(?: |(\n))of(?: |(?=\n))", "$1"),
    (r"\b(?:the|a|an)(?: |(?=\n))", ""),
    (r"\bversion(?: ?(?=[0-9])|(?=\n[0-9]))|\bv(?=[0-9])", ""),
    (r"\bgnu[ \n]general[ \n]public[ \n]license\b", "gpl"),
)


# Where the terms of a text end; advice on how to apply them follows.
END = "END OF TERMS AND CONDITIONS"
# Characters of a paragraph that tell whether a known text may start there.
HEAD = 32
# Places are numbered by paragraph, and within it by line.
LINES = 1 << 32


def _editions(text: str) -> list[str]:
    """The text with and without its title, a reservation of rights, and what follows its terms."""
    title, body = text.split("\n\n", 1)
    bodies = {body, body.split(END)[0] + END} if END in body else {body}
    bodies |= {re.sub(r"\n(?=[0-9]\. )", "\n\n", b) for b in bodies}   # clauses set apart by blank lines
    return ["\n\n".join((*lead, b)) for b in sorted(bodies)
            for lead in ((title,), (title, *RESERVED), RESERVED, ())]


def known_notices(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the common notices and of the licence texts in ``license_texts``."""
    rows = [(key, notice.format(name)) for key, names in NAMES.items()
            for name in (*names, key)
            for notice in (*NOTICES, *["{}"] * bool(re.search("[0-9]|licen[cs]e", name.lower())))]
    for file in files("panelcast.llm").joinpath("license_texts").iterdir():
        rows += [(file.name.removesuffix(".txt"), x) for x in _editions(file.read_text("utf-8"))]
    return spark.createDataFrame(rows + [("all-rights-reserved", x) for x in RESERVED],
                                 "license_id string, text string")


def canonical(text: Column) -> Column:
    """The comparable form of a text; line breaks stay."""
    steps = [
        (r"(?m)^[ \t]*(?:copyright\b(?! +(?:notice|holders?|owners?|laws?|licen[cs]e|statement|interest|and|or)\b)"
         r"|\(c\)(?! +you must\b)|©).*$", ""),
        (r"[^\p{L}\p{N}\n]+", " "),
        *SPELLINGS,
        (r" *\n *", "\n"),
    ]
    result = F.lower(F.coalesce(text, F.lit("")))
    for pattern, by in steps:
        result = F.regexp_replace(result, pattern, by)
    return F.trim(result)


def _flat(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _paragraphs(body: Column) -> Column:
    return F.filter(F.split(body, r"\n\n+"), lambda p: F.trim(F.translate(p, "\n", " ")) != "")


def _head(paragraph: Column) -> Column:
    start = F.ltrim(F.translate(F.substring(paragraph, 1, HEAD + 8), "\n", " "))
    return F.substring(start, 1, HEAD)


def _unit(text: Column, start: Column, end: Column, whole: bool = False) -> Column:
    return F.struct(F.lit(whole).alias("whole"), text.alias("unit"),
                    start.cast("long").alias("start"), end.cast("long").alias("end"))


def _runs(paragraphs: Column, lengths: dict[str, list[int]]) -> Column:
    """Runs of paragraphs that start like a known text and have as many paragraphs."""
    by_head = F.create_map(*(x for head, n in sorted(lengths.items())
                             for x in (F.lit(head), F.array(*map(F.lit, n)))))
    fitting = lambda p, i: F.filter(
        F.coalesce(F.element_at(by_head, _head(p)), F.array().cast("array<int>")),
        lambda n: i + n <= F.size(paragraphs))
    return F.flatten(F.transform(paragraphs, lambda p, i: F.transform(fitting(p, i), lambda n: _unit(
        _flat(F.array_join(F.slice(paragraphs, i + 1, n), " ")), i * F.lit(LINES), (i + n) * F.lit(LINES) - 1))))


def _separate(places: Column) -> Column:
    """How many of the places don't lie within an earlier one."""
    ordered = F.array_sort(F.transform(places, lambda p: F.struct(p["start"].alias("start"), (-p["end"]).alias("back"))))
    return F.aggregate(
        ordered, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda a, p: F.when(p["start"] > a["end"], F.struct((a["n"] + 1).alias("n"), (-p["back"]).alias("end")))
        .otherwise(a), lambda a: a["n"])


def find_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(doc_id, license_id, places, whole_text) for each licence a document states.

    ``whole_text``: the document is nothing but this licence or notice.
    """
    form = known.select("license_id", canonical(F.col("text")).alias("body"))
    digests = form.select("license_id", F.sha2(_flat(F.col("body")), 256).alias("digest")) \
        .groupBy("digest").agg(F.min("license_id").alias("license_id"))
    several = form.select(_paragraphs(F.col("body")).alias("p")).filter(F.size("p") > 1)
    lengths = {r["head"]: sorted(r["n"]) for r in several.groupBy(
        _head(F.get("p", F.lit(0))).alias("head")).agg(F.collect_set(F.size("p")).alias("n")).collect()}
    body = docs.select(F.col(doc_id).alias("doc_id"), canonical(F.col(text)).alias("body"))

    def within(p: Column, i: Column) -> Column:
        start = i * F.lit(LINES)
        lines = F.transform(F.split(p, "\n"), lambda x, k: _unit(F.trim(x), start + k, start + k))
        return F.when(p.contains("\n"), F.concat(
            F.array(_unit(_flat(p), start, start + (LINES - 1))), lines)).otherwise(lines)

    units = bind(F.col("body"), lambda b: bind(_paragraphs(b), lambda ps: F.concat(
        F.array(_unit(_flat(b), F.lit(0), F.lit(0), whole=True)), F.flatten(F.transform(ps, within)),
        *([_runs(ps, lengths)] if lengths else []))))
    return (body.select("doc_id", F.explode(units).alias("u")).filter("u.unit <> ''")
            .select("doc_id", "u.whole", "u.start", "u.end", F.sha2("u.unit", 256).alias("digest"))
            .join(small(digests), "digest").groupBy("doc_id", "license_id").agg(
                F.greatest(_separate(F.collect_list(F.when(~F.col("whole"), F.struct("start", "end")))),
                           F.lit(1)).alias("places"),
                F.max("whole").alias("whole_text")))
