"""Sums, means and ratios that preserve decimal precision."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return F.zeroifnull(amount).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Return the sum of the non-null counts, or 0 if there are none."""
    return F.zeroifnull(F.sum(count))


def rounded_quotient(
    total: Column, count: Column, precision: int, scale: int
) -> Column:
    """Return ``total / count`` rounded once, half away from zero; null if ``count`` is 0.

    Decimal division can keep as few as six decimal places, so rounding its result risks a
    double-rounding error. Subtracting the remainder first truncates the quotient to ``scale + 1``
    places, which makes the division exact and leaves only the final rounding.
    """
    if not 0 <= scale <= 5:
        raise ValueError("scale must be between 0 and 5")
    divisor = F.nullifzero(count)
    remainder = total % (divisor * F.lit(Decimal(1).scaleb(-scale - 1)))
    return ((total - remainder) / divisor).cast(f"decimal({precision},{scale})")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


# DuckDB integer version of rounded_quotient; total and scale are limited to four decimal places.
ROUNDED_QUOTIENT_SQL = """
    (sign({total}) * ((2 * abs(({total}) * 10000)::HUGEINT * 1e{scale}::HUGEINT + ({count}) * 10000)
                      // nullif(({count})::HUGEINT * 20000, 0)))::DECIMAL(30,0)
    * '1e-{scale}'::DECIMAL(5,4)"""
