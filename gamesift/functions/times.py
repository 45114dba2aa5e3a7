"""Calendar periods and strict date and timestamp parsing. All times are in UTC."""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.logic import build_struct
from gamesift.functions.text import fits

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
UTC_OFFSET_PATTERN = r"Z|[+-][0-9]{2}:?[0-9]{2}"
TIMESTAMP_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"

GRAINS = ("day", "week", "month")
WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)
MONTHS = "january february march april may june july august september october november december".split()

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, not as system local time."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC timestamp literal."""
    return F.lit(to_utc(timestamp))


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_duration_string(duration: timedelta) -> str:
    """Format a duration for use with `window` and `withWatermark`."""
    return f"{to_millis(duration)} milliseconds"


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {to_duration_string(duration)}")


def epoch_millis(timestamp: datetime) -> int:
    """Convert a datetime to milliseconds since the Unix epoch."""
    return to_millis(to_utc(timestamp) - EPOCH)


def floor_timestamp(timestamp: datetime, interval: timedelta) -> datetime:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch."""
    return to_utc(timestamp) - (to_utc(timestamp) - EPOCH) % interval


def inclusive_date_range(start: date, end: date) -> list[date]:
    """List every date in an inclusive range. Raise ValueError unless both bounds are dates and `start <= end`."""
    if type(start) is not date or type(end) is not date or start > end:
        raise ValueError(f"not a date range: {start!r} to {end!r}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def within(value: Column, start: date | None, end: date | None) -> Column:
    """Check whether a date or timestamp is in an inclusive range. A bound of None leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= value >= (
            timestamp_literal(start) if isinstance(start, datetime) else start
        )
    if end is not None:
        condition &= value <= (
            timestamp_literal(end) if isinstance(end, datetime) else end
        )
    return condition


def is_in_dates(expression: str, days: Iterable[date]) -> Column:
    """Check whether a SQL date expression is in `days`. Avoids `isin`, which makes several JVM calls per value."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return (
        F.expr(f"{expression} IN ({date_literals})") if date_literals else F.lit(False)
    )


def period_start(day: Column, grain: str, week_start: str = "sunday") -> Column:
    """Truncate a date to the start of its day, week, month or year."""
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(
            day, F.pmod(F.dayofweek(day) - 1 - WEEKDAYS.index(week_start), F.lit(7))
        )
    if grain in ("month", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain: {grain!r}")


def explode_periods(day: Column, grains: Sequence[str]) -> Column:
    """Generator function: explode a date into one row per grain, with columns `grain` and `period_start`."""
    return F.inline(
        F.array(
            *(
                build_struct(grain=grain, period_start=period_start(day, grain))
                for grain in grains
            )
        )
    )


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for other formats or invalid dates."""
    return F.when(fits(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_written_day(text: Column) -> Column:
    """Text like 'January 2, 2026'; null if it is anything else or no real date."""
    pattern = r"\A([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
    month, day, year = (F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    return F.concat_ws(
        "-", year, F.array_position(F.lit(MONTHS), F.lower(month)), day
    ).try_cast("date")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an optional UTC offset. Return null for invalid input."""
    return F.when(
        fits(text, rf"{ISO_DATE_PATTERN}[T ]{TIME_PATTERN}(?:{UTC_OFFSET_PATTERN})?"),
        text.try_cast("timestamp"),
    )
