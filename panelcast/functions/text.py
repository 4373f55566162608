"""Text shown on game cards and printed reports.

Whole numbers and one-decimal values are rounded from the exact binary value
of the double with exact ties to even, as Python's format specifiers do:
2.5 shows as '2', 0.25 as '0.2', 0.15 (stored slightly below) as '0.1', and a
value in (-0.5, 0) as '-0'.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def matchup(opponent: Column, is_home: Column) -> Column:
    """'OPP (Home)' when the flag is 1, otherwise 'OPP (Away)'; the code is copied exactly."""
    return F.concat(opponent, F.when(is_home == 1, F.lit(" (Home)")).otherwise(F.lit(" (Away)")))


def whole_number_text(x: Column) -> Column:
    """Round half to even to a whole number, keeping the sign of negative values near 0.

    Halves are exact in binary, so ``bround`` (which rounds the shortest decimal
    form) agrees with the exact value here; ``%.0f`` then prints the integral value.
    """
    r = F.bround(x, 0)
    text = F.format_string("%.0f", r)
    return (F.when(x.isNull(), F.lit(None).cast(T.StringType()))
            .when((x < 0) & (r == 0), F.lit("-0"))
            .otherwise(text))


def thousands_text(x: Column) -> Column:
    """Counts with a comma every three digits ('12,519')."""
    return F.format_number(x.cast(T.LongType()), 0)


def _one_decimal(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                      else format(float(v), ".1f"))


@F.pandas_udf(T.StringType())
def one_decimal_text(values: pd.Series) -> pd.Series:
    """Exactly one decimal from the exact binary value, ties to even (0.15 -> '0.1').

    Spark's decimal rounding works from the shortest decimal form of a double,
    which turns 0.15 into an exact tie; Python's formatter works from the exact
    binary value, so this small helper runs as a vectorised pandas UDF.
    """
    return _one_decimal(values)
