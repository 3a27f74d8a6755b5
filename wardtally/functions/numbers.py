"""Strict number parsing and arithmetic helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardtally.functions.text import is_full_match

DIGITS_PATTERN = "[0-9]++"
INTEGER = "[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``Infinity``, ``4.1d`` and ``0x1p3``.
    """
    number = F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def identifier(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, or return null if invalid or out of range."""
    return F.when(is_full_match(text, DIGITS_PATTERN), text.try_cast("bigint"))


def plain_integer(text: Column) -> Column:
    """Strip the plus sign and leading zeros from an integer string of any length."""
    return F.regexp_replace(text, r"\A(?:\+|(-))?0*(?=[0-9])", "$1")


def zero_if_null(number: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(number, F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or 0 if ``total`` is zero or either input is null."""
    return zero_if_null(F.try_divide(part * 100.0, total))


def ratio_to_tenths(numerator: Column, denominator: Column) -> Column:
    """Divide two counts and round half to even to one decimal place; division by zero returns 0.

    Uses integer arithmetic because a double cannot represent values such as 0.15 exactly, so
    rounding a floating-point quotient would break some ties in the wrong direction.
    """
    divisor = F.nullif(denominator, F.lit(0))
    tenths = F.call_function("div", numerator * 10, divisor)
    twice_remainder = (numerator * 10 - tenths * divisor) * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (tenths % 2 == 1)
    )
    return zero_if_null((tenths + round_up.cast("bigint")) / 10)
