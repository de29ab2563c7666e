"""Exact money arithmetic on decimals.

Amounts are ``decimal(18,2)`` and rates ``decimal(18,12)`` from ingestion on.
Casting a double to a decimal goes through the double's shortest decimal text
and rounds half up, so 1.005 becomes 1.01 and 0.125 becomes 0.13. Sums are
exact decimal sums, reported as ``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schemas import CREDIT, DEBIT, MONEY, RATE, TOTAL

_WHOLE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: Column | str) -> Column:
    """Two-place money, rounded half up."""
    return _c(col).cast(MONEY)


def to_rate(col: Column | str) -> Column:
    """Twelve-place FX rate, rounded half up."""
    return _c(col).cast(RATE)


def to_total(col: Column | str) -> Column:
    """Widen an aggregated amount to ``decimal(38,2)``."""
    return _c(col).cast(TOTAL)


def _whole(value: int) -> Column:
    """A whole-number literal of any size as ``decimal(38,0)``."""
    return F.lit(str(value)).cast(_WHOLE)


def _whole_div(a: Column, b: Column) -> Column:
    """Exact integer part of a / b for non-negative whole decimals."""
    return ((a - a % b) / b).cast(_WHOLE)


def div_half_up(numerator: Column, denominator: Column) -> Column:
    """Quotient of two whole numbers, rounded half away from zero, exactly.

    Spark's decimal division rounds to a type-dependent scale first, so
    rounding its result again could round twice; ``(2|n| + |d|) div 2|d|`` on
    whole numbers is the exactly rounded quotient. Null if either is null.
    """
    n = numerator.cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    twice_d = (F.abs(d) * 2).cast(_WHOLE)
    magnitude = _whole_div((F.abs(n) * 2 + F.abs(d)).cast(_WHOLE), twice_d)
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast(_WHOLE)


def divide_money(amount: Column, rate: Column) -> Column:
    """``amount / rate`` rounded half up to cents, for a 2-place amount and a
    12-place rate: cents = round(amount_cents * 10^12 / rate_units)."""
    cents = div_half_up((amount * 100).cast(_WHOLE) * _whole(10**12),
                        (rate * _whole(10**12)).cast(_WHOLE))
    return (cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY)


def multiply_money(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded half up to cents (the product is exact)."""
    return (amount.cast(MONEY) * rate.cast(RATE)).cast(MONEY)


def convert_total(amount: Column | str, rate: Column | str) -> Column:
    """A summed amount times a twelve-place rate, rounded half away from zero to
    cents; on whole numbers, as a wide decimal product would lose places."""
    product = (_c(amount) * 100).cast(_WHOLE) * (_c(rate) * _whole(10**12)).cast(_WHOLE)
    cents = div_half_up(product, _whole(10**12))
    return to_total(cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)"))


def reciprocal_half_up(value: Column, scale: int = 12) -> Column:
    """``1 / value`` rounded half up to ``scale`` places, exactly.

    ``value`` is a decimal with at most 18 places (a quote read from its
    shortest text); the result is ``decimal(18, scale)``.
    """
    units = (value.cast("decimal(38,18)") * _whole(10**18)).cast(_WHOLE)
    numerator = _whole(10 ** (18 + scale))
    whole = div_half_up(numerator, units)
    step = F.lit(f"1e-{scale}").cast(f"decimal({scale + 1},{scale})")
    return (whole.cast("decimal(24,0)") * step).cast(f"decimal(18,{scale})")


def debit_amount(side: Column | str, amount: Column | str) -> Column:
    """The amount on DEBIT lines, 0 on every other side."""
    a = _c(amount)
    return F.when(_c(side) == DEBIT, a).otherwise(F.lit(0).cast(MONEY))


def credit_amount(side: Column | str, amount: Column | str) -> Column:
    """The amount on CREDIT lines, 0 on every other side."""
    return F.when(_c(side) == CREDIT, _c(amount)).otherwise(F.lit(0).cast(MONEY))


def net_amount(side: Column | str, amount: Column | str) -> Column:
    """+amount on DEBIT lines and -amount on every other side, unknown sides
    included."""
    a = _c(amount)
    return F.when(_c(side) == DEBIT, a).otherwise(-a)
