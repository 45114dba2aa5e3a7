"""Numeric parsing, rounding and formatting, and exact monetary arithmetic."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.text import fits, trimmed

NUMERIC_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
MONEY_TYPE = "decimal(32,6)"


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double. Other formats a cast accepts, such as 'NaN' or '1d', return null."""
    stripped = trimmed(text)
    value = stripped.try_cast("double")
    return F.when(
        fits(stripped, NUMERIC_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def round_half_away_from_zero(value: Column) -> Column:
    """Round a double half away from zero, avoiding the BigDecimal that `round` allocates for every row."""
    half_even = F.rint(value)
    return F.when(
        F.abs(value - half_even) == 0.5, value + F.signum(value) / 2
    ).otherwise(half_even)


def to_integer(value: Column) -> Column:
    """Round a double to the nearest bigint. Return null on overflow."""
    return round_half_away_from_zero(value).try_cast("bigint")


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def number_text(value: Column) -> Column:
    """Format a double in its shortest plain decimal form: '5', '0.378', '1760000000000', never '1.76E12'."""
    abs_text = F.abs(value).cast("string")
    digits = F.regexp_replace(abs_text, r"\.|0*E.*", "")
    decimal_position = F.substring_index(abs_text, "E", -1).try_cast("int") + 1
    unsigned = (
        F.when(~abs_text.contains("E"), abs_text)
        .when(
            decimal_position <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_position), digits),
        )
        .when(
            decimal_position >= F.length(digits), F.rpad(digits, decimal_position, "0")
        )
        .otherwise(F.overlay(digits, F.lit("."), decimal_position + 1, 0))
    )
    is_small_integer = (value == F.rint(value)) & (F.abs(value) < 1e15)
    return (
        F.when(is_small_integer, value.try_cast("bigint").cast("string"))
        .when(value < 0, F.concat(F.lit("-"), unsigned))
        .otherwise(unsigned)
    )


def to_money(amount: Column) -> Column:
    """Cast an amount to a decimal rounded to six places, so that sums do not depend on row order."""
    return amount.try_cast(MONEY_TYPE)


def multiply_money(left: Column, right: Column) -> Column:
    """Multiply two numeric strings exactly, then round half away from zero to `MONEY_TYPE`. Return null on overflow.

    No decimal type can represent both a rate of 1e-30 and an amount of 1e15, so the significands (up to 38 digits
    in total) are multiplied as integers and the exponents are added.
    """
    (left_digits, left_exp), (right_digits, right_exp) = map(
        _parse_significand_and_exponent, (left, right)
    )
    digits = F.try_multiply(left_digits, right_digits).cast("string")
    return to_money(
        F.concat(
            digits,
            F.lit("E"),
            F.greatest(left_exp + right_exp, F.lit(-99)).cast("string"),
        )
    )


def total(values: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are no non-null values."""
    return total(to_money(amounts))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is zero."""
    return ratio(part * 100, whole)


def divide_and_round(amount: Column, count: Column, decimal_places: int) -> Column:
    """Divide an integer or decimal by a positive count, rounding half away from zero.

    Integer division keeps this exact; a decimal or double quotient would be rounded twice.
    """
    scale_factor = 10**decimal_places
    scaled_quotient = F.call_function(
        "div", F.abs(amount) * (2 * scale_factor) + count, F.nullif(count * 2, F.lit(0))
    )
    return (
        F.when(amount < 0, -scaled_quotient).otherwise(scaled_quotient) / scale_factor
    )


def _parse_significand_and_exponent(text: Column) -> tuple[Column, Column]:
    """Split a numeric string into an integer significand without trailing zeros and a base-10 exponent."""
    digits = F.regexp_replace(text, r"\.|[eE].*", "")
    significand = F.regexp_replace(digits, r"(?<=[0-9])0+$", "")
    explicit_exp = null_to_zero(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("bigint")
    )
    decimal_places = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    return significand.try_cast(
        "decimal(38)"
    ), explicit_exp - decimal_places + F.length(digits) - F.length(significand)
