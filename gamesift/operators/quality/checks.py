"""Data quality checks for individual values.

A check maps a column to a predicate that its non-null values must satisfy. A null result counts as a failure.
"""

from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.json_values import (
    as_array,
    as_number,
    as_string,
    get_json_path,
    parse_json,
)
from gamesift.functions.logic import all_of, any_of, evaluate_once
from gamesift.functions.numbers import parse_number
from gamesift.functions.text import fits, trimmed
from gamesift.functions.times import (
    epoch_millis,
    timestamp_literal,
    to_millis,
    parse_iso_time,
)

Check = Callable[[Column], Column]

# Epoch values above this threshold are interpreted as milliseconds, and all others as seconds.
MAX_EPOCH_SECONDS = 10**12

# Regex patterns for common identifiers, for use with `full_match`.
TRANSACTION_ID = "[A-Za-z0-9._-]{5,}"
MD5_HASH = "[0-9a-f]{32}"
SHORT_HEX = "[0-9A-Fa-f]{4,10}"
UUID = "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
OS_VERSION = r"[0-9]+(?:\.[0-9]+){1,2}|(?s:(?:Android OS|Mac OS X) .*)"


def every(*checks: Check) -> Check:
    return lambda value: all_of(check(value) for check in checks)


def either(*checks: Check) -> Check:
    return lambda value: any_of(check(value) for check in checks)


def after(convert: Callable[[Column], Column], check: Check) -> Check:
    """Apply a check to the converted value, as in `after(trimmed, ...)` or `after(parse_number, ...)`."""
    return lambda value: check(convert(value))


def between(lower_bound: float, upper_bound: float = float("inf")) -> Check:
    return lambda value: value.between(lower_bound, upper_bound)


def whole_number(value: Column) -> Column:
    return value % 1 == 0


def one_of(allowed: Collection[Any]) -> Check:
    return lambda value: value.isin(list(allowed))


def loosely_one_of(allowed: Collection[Any]) -> Check:
    """Check membership for stringified values: '1.0' matches 1, and 'true' and 'false' are case-insensitive."""
    bool_strings = [str(item).lower() for item in allowed if isinstance(item, bool)]
    numbers = [float(item) for item in allowed if type(item) in (int, float)]
    strings = [item for item in allowed if isinstance(item, str)]
    is_allowed = either(
        one_of(strings),
        after(parse_number, one_of(numbers)),
        after(F.lower, one_of(bool_strings)),
    )
    return lambda value: is_allowed(trimmed(value.cast("string")))


def or_null_string(check: Check) -> Check:
    """Extend a check to accept the strings clients send for null: 'null', 'none' and the empty string."""
    return either(
        lambda value: fits(trimmed(value.cast("string")), "(?i)null|none|"), check
    )


def full_match(pattern: str) -> Check:
    """Check that the pattern matches the entire string."""
    return lambda text: fits(text, pattern)


def prefix_match(pattern: str) -> Check:
    """Check that the pattern matches at the start of the string."""
    return lambda text: text.rlike(rf"\A(?:{pattern})")


def not_blank(text: Column) -> Column:
    return trimmed(text) != ""


def comma_list(item_check: Check) -> Check:
    """Check that every comma-separated item passes `item_check` after trimming."""
    return lambda text: F.forall(F.split(text, ","), after(trimmed, item_check))


def labelled(label: Check, value: Check) -> Check:
    """Check for a 'label:value' string with exactly one colon, whose trimmed parts pass their checks."""

    def check(text: Column) -> Column:
        left, right = (trimmed(F.substring_index(text, ":", side)) for side in (1, -1))
        return fits(text, "[^:]*:[^:]*") & label(left) & value(right)

    return check


def fraction(numerator_check: Check, denominator_check: Check) -> Check:
    """Check for an 'x/y' string of non-negative integers that pass their respective checks."""

    def check(text: Column) -> Column:
        numerator, denominator = (
            F.substring_index(text, "/", side).try_cast("double") for side in (1, -1)
        )
        return (
            fits(text, "[0-9]+/[0-9]+")
            & numerator_check(numerator)
            & denominator_check(denominator)
        )

    return check


def progress_fraction(text: Column) -> Column:
    """Check for an 'x/y' string of arbitrary-length integers with 0 <= x <= y and y > 0."""
    numerator, denominator = (
        F.lpad(F.substring_index(text, "/", side), F.length(text), "0")
        for side in (1, -1)
    )
    return fits(text, "[0-9]+/0*[1-9][0-9]*") & (numerator <= denominator)


def iso_time(latest: datetime) -> Check:
    return lambda text: parse_iso_time(text) <= timestamp_literal(latest)


def epoch_time(
    unit: timedelta,
    earliest: datetime,
    latest: datetime,
    max_decimals: int | None = None,
) -> Check:
    """Check that a numeric string, read as an epoch timestamp in `unit`, is within an inclusive range."""
    lower_bound, upper_bound = (
        Decimal(epoch_millis(bound)) / to_millis(unit) for bound in (earliest, latest)
    )

    def check(value: Column) -> Column:
        in_range = value.between(lower_bound, upper_bound)
        return (
            in_range
            if max_decimals is None
            else in_range & (F.round(value, max_decimals) == value)
        )

    return lambda text: evaluate_once(_parse_epoch_decimal(text), check)


def fresh(arrival: str, behind: timedelta, ahead: timedelta) -> Check:
    """Check that a timestamp string (ISO, epoch seconds or milliseconds) is within tolerance of the `arrival` time."""

    def check(text: Column) -> Column:
        micros = F.coalesce(
            evaluate_once(_parse_epoch_decimal(text), _epoch_micros),
            F.unix_micros(parse_iso_time(text)),
        )
        return evaluate_once(
            micros,
            lambda timestamp: _is_within_arrival_window(
                timestamp, arrival, behind, ahead
            ),
        )

    return check


def fresh_epoch(arrival: str, behind: timedelta, ahead: timedelta) -> Check:
    """Build the equivalent of `fresh` for a numeric epoch column."""
    return lambda number: _is_within_arrival_window(
        _epoch_micros(number.cast("double")), arrival, behind, ahead
    )


def valid_json(text: Column) -> Column:
    return parse_json(text).isNotNull()


def json_array(element_check: Check, min_items: int = 0) -> Check:
    """Check that a string is a JSON array whose elements all pass `element_check`, which receives them as variants."""

    def check(items: Column) -> Column:
        return (F.array_size(items) >= min_items) & F.forall(items, element_check)

    return lambda text: evaluate_once(as_array(parse_json(text)), check)


def json_object(**field_checks: Check) -> Check:
    """Check that an object has all the given keys and that their values pass. Extra keys are allowed."""
    return every(
        has_keys(*field_checks),
        lambda value: all_of(
            check(get_json_path(value, key)) for key, check in field_checks.items()
        ),
    )


def has_keys(*keys: str) -> Check:
    """Check that an object has all the given keys, regardless of their values. The result is never null."""
    return lambda value: all_of(get_json_path(value, key).isNotNull() for key in keys)


def first_matching_shape(*schemas: dict[str, Check]) -> Check:
    """Validate an object against the first `json_object` schema whose keys are all present."""

    def check(value: Column) -> Column:
        is_valid = F.lit(False)
        for schema in reversed(schemas):
            is_valid = F.when(
                has_keys(*schema)(value), json_object(**schema)(value)
            ).otherwise(is_valid)
        return is_valid

    return check


def json_string(value: Column) -> Column:
    return as_string(value).isNotNull()


def json_number(value: Column) -> Column:
    return as_number(value).isNotNull()


def _parse_epoch_decimal(text: Column) -> Column:
    """Parse a numeric string as a decimal, because a double loses precision on fractional epoch milliseconds."""
    return F.when(parse_number(text).between(1, 1e15), text.try_cast("decimal(38,22)"))


def _epoch_micros(number: Column) -> Column:
    return F.when(number > MAX_EPOCH_SECONDS, number * 1000).otherwise(
        number * 1_000_000
    )


def _is_within_arrival_window(
    micros: Column, arrival: str, behind: timedelta, ahead: timedelta
) -> Column:
    arrival_micros = F.unix_micros(arrival)
    return micros.between(
        arrival_micros - 1000 * to_millis(behind),
        arrival_micros + 1000 * to_millis(ahead),
    )
