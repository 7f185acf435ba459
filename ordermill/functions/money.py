"""Arithmetic and formatting for monetary amounts stored as ``decimal(38,9)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import MONEY


def _cast(value: Column | str, data_type: str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(data_type)


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match the condition; 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def subtract(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` at scale 9. Precision 38 rounds to scale 8, so it is used only above 28 integer digits."""
    exact = _cast(left, MONEY).try_cast("decimal(37,9)") - _cast(right, MONEY).try_cast(
        "decimal(37,9)"
    )
    return F.coalesce(exact, (_cast(left, MONEY) - _cast(right, MONEY)).cast(MONEY))


def multiply(price: Column | str, quantity: Column | str) -> Column:
    """Return ``price * quantity``: exact for prices of up to 13 integer digits, else at scale 6; null on overflow."""
    price = _cast(price, MONEY)
    quantity = _cast(quantity, "bigint")
    exact = price.try_cast("decimal(22,9)") * quantity.try_cast("decimal(15,0)")
    return F.coalesce(exact, F.try_multiply(price, quantity).try_cast(MONEY))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_cast(numerator, "double"), _cast(denominator, "double"))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous`` to ``current``; null when ``previous`` is 0 or null."""
    return safe_divide(subtract(current, previous), previous) * 100


def divide_half_up(amount: Column | str, divisor: Column | str, scale: int) -> Column:
    """Return ``amount / divisor`` rounded half up to ``scale`` decimal places; null when the divisor is 0.

    Decimal division also rounds, and double rounding can turn 0.0049999995 into 0.01. To avoid this, the fractional
    part is computed from the exact remainder, truncated to ``scale + 1`` places, and rounded once. The integer part
    stays in a decimal type throughout.
    """
    scale_factor = 10 ** (scale + 1)
    amount = _cast(amount, MONEY)
    divisor = F.nullif(_cast(divisor, MONEY), F.lit(0))
    quotient = amount / divisor
    remainder = amount % divisor
    integer_part = F.round(quotient - remainder / divisor)
    fraction_digits = F.call_function(
        "div", F.try_multiply(remainder, F.lit(scale_factor)), divisor
    )
    exact = (
        integer_part + fraction_digits.cast(f"decimal({scale + 1},0)") / scale_factor
    )
    return F.round(F.coalesce(exact, quotient), scale).cast(f"decimal(38,{scale})")


def format_usd(amount: Column | str) -> Column:
    """Format an amount as ``$1,234.50`` or ``-$3.10``, rounded half up, regardless of locale."""
    rounded = _cast(amount, "decimal(38,2)")
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"), F.format_number(F.abs(rounded), 2)
    )


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as ``7.0%``, rounded half up; null when the denominator is 0."""
    percent = divide_half_up(numerator, denominator, 3).cast("decimal(20,3)") * 100
    return F.concat(percent.cast("decimal(20,1)").cast("string"), F.lit("%"))
