"""Small array expressions shared by the DataFrame-only operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The text's words: maximal runs of anything but ASCII white space."""
    return bind(F.btrim(text, F.lit(WHITE_SPACE)), lambda t: F.when(
        t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def windows(items: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` consecutive items, in order; empty if too short.

    Built by joining hashes of shorter runs, so each item is hashed once.
    """
    def joined(runs: Column, step: int) -> Column:
        return bind(runs, lambda r: F.transform(r, lambda h, i: F.xxhash64(h, F.get(r, i + step))))

    runs, length = F.transform(items, lambda x: F.xxhash64(x)), 1
    while length < width:
        step = min(length, width - length)
        runs, length = joined(runs, step), length + step
    return bind(runs, lambda r: F.slice(r, 1, F.greatest(F.size(r) - (width - 1), F.lit(0))))


def covered(starts: Column, width: int) -> Column:
    """How many positions the runs of ``width`` from the given starts cover together."""
    return F.aggregate(
        F.array_sort(starts),
        F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end")),
        lambda a, p: F.struct((a["n"] + p + width - F.greatest(p, a["end"])).alias("n"),
                              (p + width).alias("end")),
        lambda a: a["n"].cast("long"))
