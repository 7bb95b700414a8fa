"""Lenient parsing of metric text into numbers, as native column expressions.

A number is decimal text, optionally signed, optionally with an exponent, with no surrounding
blanks, finite and within the target type. Anything else (null, empty, ``nan``, ``N/A``,
``-``, ``1e400``) parses as 0, so bad metrics never fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchcohort.schemas import MONEY

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number_text(text: Column) -> Column:
    """True when the text is a well-formed decimal number (finiteness is checked later)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


# Decimal text split into sign, integer digits, fraction digits and an optional exponent.
_PARTS = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
# Whole numbers that always fit a bigint. Nearly all counts are written so, and need no digit work.
_WHOLE = r"^[+-]?[0-9]{1,18}\z"
# A bigint has at most 19 digits; larger exponents are clamped to this many.
_MAX_DIGITS = 19


def count_or_null(text: Column) -> Column:
    """Number truncated toward zero as bigint, or null when the text is not a number or the
    value does not fit a bigint.

    Truncation works on the digits themselves: the exponent only moves the decimal point and
    every digit after it is dropped, so the result is exact (no rounding through double).
    """
    sign = F.regexp_extract(text, _PARTS, 1)
    int_digits = F.regexp_extract(text, _PARTS, 2)
    exp_text = F.regexp_extract(text, _PARTS, 4)
    digits = F.concat(int_digits, F.regexp_extract(text, _PARTS, 3))
    significant = F.regexp_replace(digits, "^0+", "")
    leading_zeros = F.length(digits) - F.length(significant)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(
        F.coalesce(
            exp_text.try_cast("int"),
            F.when(exp_text.startswith("-"), F.lit(-10 * _MAX_DIGITS)).otherwise(F.lit(10 * _MAX_DIGITS)),
        )
    )
    exponent = F.greatest(F.least(exponent, F.lit(10 * _MAX_DIGITS)), F.lit(-10 * _MAX_DIGITS))
    point = F.length(int_digits) + exponent - leading_zeros
    whole = F.substring(F.rpad(significant, F.greatest(point, F.lit(0)), "0"), 1, _MAX_DIGITS + 1)
    value = (
        F.when((significant == "") | (point <= 0), F.lit(0).cast("bigint"))
        .when(point > _MAX_DIGITS, F.lit(None).cast("bigint"))
        .otherwise(F.concat(sign, whole).try_cast("bigint"))
    )
    return F.when(text.rlike(_WHOLE), text.try_cast("bigint")).when(is_number_text(text), value)


def parse_count(text: Column) -> Column:
    """Counts such as impressions and reach: truncated toward zero, junk gives 0."""
    return F.coalesce(count_or_null(text), F.lit(0).cast("bigint"))


def money_or_null(text: Column, dtype=MONEY) -> Column:
    """Exact decimal value of the text, or null when it is not a number within the type."""
    return F.when(is_number_text(text), text.try_cast(dtype))


def parse_money(text: Column, dtype=MONEY) -> Column:
    """Money such as spend: exact decimal, junk or out-of-range gives 0."""
    return F.coalesce(money_or_null(text, dtype), F.lit(0).cast(dtype))


def double_or_null(text: Column) -> Column:
    """Finite double value of the text, or null."""
    as_double = text.try_cast("double")
    return F.when(is_number_text(text) & _finite(as_double), as_double)


def parse_ratio(text: Column) -> Column:
    """Ratios such as ctr: a finite double, junk gives 0."""
    return F.coalesce(double_or_null(text), F.lit(0.0))


def non_finite_to_null(x: Column) -> Column:
    """NaN and infinities become null; finite values and nulls pass through."""
    return F.when(_finite(x), x)


def is_finite(x: Column) -> Column:
    """True for a finite number, false for NaN, infinities and null."""
    return F.coalesce(_finite(x), F.lit(False))
