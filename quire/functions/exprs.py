"""Column expressions shared by the pipelines.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Spark runs with ANSI mode on, where ``x / 0`` raises, so every ratio here is
guarded explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.config import DEFAULT, Settings
from quire.sources.schemas import MONEY

# Wide decimal for exact sums of money and counts that are later combined
# (leave-one-out means, shares); used on aggregated, catalogue-sized frames.
EXACT = T.DecimalType(38, 12)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_n(c: str | Column, n: int) -> Column:
    """Round half to even at ``n`` places: rint(x * 10^n) / 10^n.

    Spark's ``round`` rounds half up, and ``bround`` rounds the shortest decimal
    text of the double; this form rounds the binary value itself.
    """
    if n == 0:
        return F.rint(col(c))
    scale = float(10**n)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_int(c: str | Column) -> Column:
    """Half-to-even rounding to a whole number, as a long."""
    return F.rint(col(c)).cast("long")


def ratio(num: str | Column, den: str | Column, when_zero: Column | float | None = 0.0, positive_only: bool = True) -> Column:
    """``num / den`` as a double; ``when_zero`` if the denominator is not above 0.

    With ``positive_only=False`` only a zero denominator is guarded.
    """
    n = col(num).cast("double")
    d = col(den).cast("double")
    guard = d > 0 if positive_only else d != 0
    fallback = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    return F.when(guard, n / d).otherwise(fallback)


def territory_of(marketplace: str | Column, settings: Settings = DEFAULT) -> Column:
    """GB for the one UK marketplace (exact text), US for everything else, NULL included."""
    return F.when(col(marketplace) == F.lit(settings.gb_marketplace), F.lit("GB")).otherwise(F.lit("US"))


def parse_whole_number(raw: str | Column) -> Column:
    """Hand-typed id text to a long: thousands commas removed, ``1153.0`` accepted.

    Anything else (``n/a``, empty, ``12.5``, ``1e5``) becomes NULL.
    """
    whole = F.regexp_extract(F.regexp_replace(col(raw), ",", ""), r"^\s*([+-]?\d+)(\.0*)?\s*$", 1)
    return F.when(whole != "", whole.try_cast(T.LongType()))


def first_number(text: str | Column) -> Column:
    """The first run of digits in a text as a long: ``Book 2.5`` is 2, ``Prequel`` NULL."""
    digits = F.regexp_extract(col(text), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))


def valid_genre(c: str | Column = "genre") -> Column:
    """A usable genre: not NULL and not the text ``nan`` left by an upstream export."""
    return col(c).isNotNull() & (col(c) != F.lit("nan"))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def mean(c: str | Column) -> Column:
    """Mean of the non-null values of a double column; NULL when there are none.

    Native double aggregation: converting every value to a wide decimal would
    make the sum order-independent but costs a BigDecimal per row.
    """
    return F.avg(col(c).cast("double"))


def decimal_avg(c: str | Column) -> Column:
    """Mean of a decimal column as a double, from its exact sum."""
    c = col(c)
    n = F.count(c)
    return F.when(n > 0, F.sum(c).cast("double") / n.cast("double"))


def zero_if_null(c: str | Column, dtype: str | None = None) -> Column:
    v = F.coalesce(col(c), F.lit(0))
    return v.cast(dtype) if dtype else v


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")
