"""Card and report text: exact binary rounding, ties to even, signs near zero."""

from pyspark.sql import functions as F

from panelcast.functions.text import (matchup, one_decimal_text, thousands_text,
                                      whole_number_text)


def test_whole_numbers(spark):
    values = [2.5, 3.5, -2.5, -0.3, 0.3, 0.49999999999999994, 1234567.5, -7.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(whole_number_text(F.col("x"))).collect()]
    assert got == [format(v, ".0f") if v is not None else None for v in values]
    assert got[:4] == ["2", "4", "-2", "-0"]


def test_one_decimal_and_thousands(spark):
    values = [0.25, 0.15, 0.35, 24.45, 2.675, 33.5, -0.04, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(one_decimal_text(F.col("x"))).collect()]
    assert got == [format(v, ".1f") if v is not None else None for v in values]
    assert got[:2] == ["0.2", "0.1"]
    counts = spark.createDataFrame([(12519.0,), (7.0,), (1234567.0,)], "x double")
    assert [r[0] for r in counts.select(thousands_text(F.col("x"))).collect()] == [
        "12,519", "7", "1,234,567"]


def test_matchup(spark):
    df = spark.createDataFrame([("KLM0012", 0), ("KLM0012", 1), ("AB C", None)],
                               "opp string, h int")
    got = [r[0] for r in df.select(matchup(F.col("opp"), F.col("h"))).collect()]
    assert got == ["KLM0012 (Away)", "KLM0012 (Home)", "AB C (Away)"]
