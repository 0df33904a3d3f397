"""Numeric helpers: zero-safe ratios, money rounding, the normal tail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dbl(c: Column | str) -> Column:
    """Column as DOUBLE (decimal sums are cast before dividing)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(dbl(num), dbl(den))


def pct(num: Column, den: Column, digits: int | None = None) -> Column:
    """100 * num / den, optionally rounded half up; NULL when den is 0."""
    v = F.try_divide(F.lit(100.0) * dbl(num), dbl(den))  # one rounding: 23 of 80 is 28.75
    return v if digits is None else F.round(v, digits)


def money(c: Column, precision: int = 28) -> Column:
    """Round half up to cents, typed decimal(precision, 2)."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def money_mean(c: Column | str) -> Column:
    """Mean of an amount with so many decimals that rounding it to cents rounds only once."""
    return F.avg((F.col(c) if isinstance(c, str) else c).cast("decimal(30,12)"))


def money_pct(num: Column, den: Column, digits: int = 2) -> Column:
    """100 * num / den for amounts with 2 decimals, rounded half away from zero to ``digits``, exactly.

    A double quotient can land just below a half (69.375 as 69.37499999999999) and
    round down; whole-cent integers and one floor division round the true quotient.
    NULL when den is 0.
    """
    n, d = [(c * F.lit(100)).cast("bigint") for c in (num, den)]
    a = F.lit(2) * F.abs(n) * F.lit(10 ** (digits + 2)) + F.abs(d)
    b = F.lit(2) * F.abs(d)
    units = ((a - F.pmod(a, b)) / b).cast("bigint")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** digits)))


def round_int(c: Column) -> Column:
    """Round half up to a whole number, typed BIGINT."""
    return F.round(dbl(c), 0).cast("bigint")


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0 (rational approximation, rel. error < 1.2e-7).

    Spark has no built-in erfc; this form keeps the two-sided normal p-value inside
    the JVM. Coefficients are those of the Chebyshev fit published in Numerical Recipes.
    """
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return F.least(F.lit(1.0), t * F.exp(-x * x + poly))


def significant(c: Column, digits: int = 2) -> Column:
    """Round a positive double to ``digits`` significant digits."""
    return F.format_string(f"%.{digits - 1}e", c).cast("double")
