"""Lenient numeric parsing and monetary arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marquee.schemas import MONEY, MONEY_TOTAL

_DIGITS = r"(?:\d++(?:\.\d*+)?|\.\d++)"
# Limit exponents to four significant digits because the cast would try to expand larger ones.
_NUMBER = rf"\A *[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})? *\z"
_EFFECTIVELY_ZERO_PATTERN = (
    rf"\A *[+-]?(?:{_DIGITS}[eE]-0*[1-9]\d{{4,}}|(?:0++\.?0*|\.0+)[eE][+-]?\d+) *\z"
)


def read_decimal(text: Column, kind: DecimalType = MONEY) -> Column:
    """Parse `text` as a decimal, rounding half away from zero; null if invalid or out of range."""
    return F.coalesce(
        F.when(text.rlike(_NUMBER), text.try_cast(kind)),
        F.when(text.rlike(_EFFECTIVELY_ZERO_PATTERN), F.lit(0).cast(kind)),
    )


def read_int(text: Column) -> Column:
    """Parse an integer using the `read_decimal` rules: '12.7' is 13 and '1e3' is 1000."""
    return read_decimal(text, DecimalType(10, 0)).try_cast("int")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly; null if the group has no non-null values."""
    return F.sum(_to_column(amount).cast(MONEY_TOTAL))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null monetary amount with 0."""
    return F.coalesce(_to_column(amount), F.lit(0).cast(MONEY_TOTAL))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double; null if the divisor is 0."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the change as a fraction of `previous`; null if `previous` is 0."""
    return safe_divide(_to_column(current) - _to_column(previous), previous)


def relative_drop(current: Column | str, following: Column | str) -> Column:
    """Return the fractional decrease from `current` to `following`; null unless `current` > 0."""
    return F.when(_to_column(current) > 0, 1 - safe_divide(following, current))


def quotient_in_cents(amount: Column, divisor: Column) -> Column:
    """Divide a monetary amount by an integer, rounding once to cents, half away from zero.

    Decimal division rounds to six places first, so double rounding can turn 0.0049996 into a cent.
    Truncating the dividend to a multiple of the divisor makes the division exact in mills ($0.001).
    """
    mills = (amount * 1000).cast("decimal(32,0)")
    decimal_divisor = divisor.cast("decimal(20,0)")
    quotient = F.try_divide(mills - F.try_mod(mills, decimal_divisor), decimal_divisor)
    return F.round(quotient / 1000, 2).cast("double")
