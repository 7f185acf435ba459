"""Strict casts for trimmed strings. Unparseable values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import MONEY

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_MANTISSA_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def to_date(text: Column) -> Column:
    """Parse a valid year-month-day date; month and day may be single digits."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_money(text: Column) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to nine decimal places.

    Values with an extreme exponent that evaluate to zero are replaced with ``0`` before the cast, which would
    otherwise reject ``0e99`` and take minutes on ``1e-99999999``.
    """
    exponent = F.substring_index(F.translate(text, "E", "e"), "e", -1).try_cast(
        "double"
    )
    rounds_to_zero = text.rlike(r"\A[+-]?[0.]++[eE]") | (
        exponent < -10 - F.length(text)
    )
    scientific = F.when(rounds_to_zero, F.lit("0")).otherwise(text)
    return (
        F.when(text.rlike(_MANTISSA_PATTERN + r"\z"), text)
        .when(text.rlike(_MANTISSA_PATTERN + r"[eE][+-]?[0-9]++\z"), scientific)
        .try_cast(MONEY)
    )
