"""Scalar column helpers: white-space stripping, safe numerics, validity tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from text ends: ASCII white space plus the no-break space.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{A0}]"
STRIP_PATTERN = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, STRIP_PATTERN, "")


def norm_name(col: Column | str) -> Column:
    """Name as compared across sources: stripped and lower-cased."""
    return F.lower(strip_ws(col))


def is_finite(col: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_probability(col: Column | str) -> Column:
    """True for a finite number in [0, 1]; NULL input gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c <= 1), F.lit(False))


def is_missing(col: Column | str, floating: bool) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c) if floating else c.isNull()


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (the metric convention)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """100 x num / den rounded half-even, NULL on a zero denominator."""
    return F.bround(F.lit(100.0) * safe_ratio(num, den), digits)


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def micros(col: Column | str) -> Column:
    """A money amount as whole millionths (exact for amounts with up to 6 decimals)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(1_000_000)).cast("long")


def half_even_div(num: Column, den: Column) -> Column:
    """num / den rounded half-to-even to a whole number, in exact integer
    arithmetic (den > 0). Independent of floating-point summation order."""
    r = F.pmod(num, den)
    q = ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (F.pmod(q, F.lit(2)) == 1))
    return q + F.when(up, 1).otherwise(0)


def money_mean(sum_micros: Column, n: Column) -> Column:
    """Mean of amounts summed as micros, rounded half-even to 2 decimals."""
    return (half_even_div(sum_micros, n * F.lit(10_000)).cast("double") / F.lit(100.0))


def utc_date(moment: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """First day of a timestamp's UTC month."""
    return F.trunc(utc_date(moment), "month")
