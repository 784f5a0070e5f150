"""Column expressions shared by the operators: ordered bands, exact rounding,
guarded ratios and growth percentages.

Everything here builds plain Catalyst expressions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 0)


def first_match(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds, else ``default``.

    A NULL condition counts as false, so NULL inputs fall through every rule
    to the default label.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def as_exact(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """An integer or decimal column as a decimal, so divisions stay exact."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(dtype or EXACT)


def round_half_up(c: Column, places: int) -> Column:
    """Round a decimal half up to ``places`` and return it as a double."""
    return F.round(c, places).cast("double")


def round_double(c: Column, places: int) -> Column:
    """Round a double half up, treating binary noise below 1e-8 as a tie.

    The double is moved to an 8-place decimal first, so 1.005 rounds to 1.01
    as its exact decimal would, instead of to 1.0 as its binary value does.
    """
    return F.round(c.cast(T.DecimalType(30, 8)), places).cast("double")


def rounded_ratio(num: Column, den: Column, places: int = 2, times: int = 1) -> Column:
    """``times * num / den`` of decimals, rounded half up once; NULL when den is 0.

    A decimal quotient is itself rounded to a few places, and rounding that
    again can turn a value just below a half into one.  So the nearest
    multiple of the last place is found by integral division instead.
    """
    top, bottom = F.abs(num), F.abs(den)
    units = F.call_function("div", top * F.lit(2 * times * 10**places) + bottom,
                            F.when(den != 0, bottom * F.lit(2)))
    return F.when((num < 0) != (den < 0), -units).otherwise(units) / F.lit(float(10**places))


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """r2(100 * num / den) computed on exact decimals; NULL when den is 0."""
    return rounded_ratio(num, den, places, times=100)


def growth_pct(value: Column, base: Column, places: int = 2) -> Column:
    """r2(100 * (value - base) / base) when base > 0, else NULL."""
    return F.when(base > 0, pct(value - base, base, places))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
