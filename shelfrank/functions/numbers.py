"""Numeric parsing of untrusted text, and column arithmetic helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"


def to_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null.

    Allows surrounding spaces, a sign and an exponent. Unlike a plain cast, rejects ``4d``, ``NaN`` and ``0x1p2``.
    """
    # Fast path: most ratings are a single digit and skip the regex, which costs several times as much as the cast.
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    number = text.try_cast("double")
    return F.when(is_digit, text.try_cast("int").cast("double")).when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def to_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def round_to_cents(number: Column) -> Column:
    """Round the binary value to two decimal places, half to even. ``round`` and ``bround`` use the decimal string."""
    return F.rint(number * 100) / 100


def numeric_array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a large, non-empty numeric array literal. ``lit`` would build and plan one expression per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right, returning 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0))


def total(value: Column | str) -> Column:
    """Return the aggregate sum, with 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def dot(left: Column, right: Column, length: int) -> Column:
    """Compute the dot product of two arrays, unrolled to stay within whole-stage codegen."""
    return sum_columns(left[index] * right[index] for index in range(length))
