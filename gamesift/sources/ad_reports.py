"""Parsing of ad network reports, which contain one CSV record per impression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.csv_records import csv_fields
from gamesift.functions.numbers import null_to_zero, parse_number
from gamesift.functions.text import fits
from gamesift.functions.times import TIME_PATTERN, ISO_DATE_PATTERN, parse_day
from gamesift.operators.frames import with_column_evaluated_once

# The declared record schema, with fields in file order.
REPORT_FIELDS = (
    "impression_time",
    "ad_unit_id",
    "ad_unit_name",
    "waterfall",
    "ad_format",
    "placement",
    "country",
    "device_type",
    "idfa",
    "idfv",
    "user_id",
    "revenue",
    "ad_placement",
)
IMPRESSION_COLUMNS = (
    "line_id",
    "impression_time",
    "impression_date",
    *REPORT_FIELDS[1:],
    "platform",
)

# Lookback window: a daily report covers this many days before its fetch date.
REPORT_DAYS = 2


def parse_ad_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a row with its `run_date`. `impression_date` is null for malformed or undated lines."""
    fields = {
        name: F.get("fields", position) for position, name in enumerate(REPORT_FIELDS)
    }
    is_complete = F.array_size("fields") == len(REPORT_FIELDS)
    split = with_column_evaluated_once(lines, "fields", csv_fields(F.col("raw_line")))
    parsed = with_column_evaluated_once(
        split,
        "impression_time",
        F.when(is_complete, _parse_time(fields.pop("impression_time"))),
    )
    converted = {
        "impression_date": F.to_date("impression_time"),
        "country": F.upper(fields["country"]),
        "revenue": null_to_zero(parse_number(fields["revenue"])),
        "platform": _normalize_platform(),
        "run_date": F.to_date("fetched_at"),
    }
    return parsed.withColumns(fields | converted).select(
        *IMPRESSION_COLUMNS, "run_date"
    )


def get_covered_dates(lines: DataFrame) -> DataFrame:
    """Return the latest `run_date` for each platform and date covered by the fetched daily reports.

    A report covers its dates even if it contains no valid records for them.
    """
    days_back = F.explode(F.sequence(F.lit(1), F.lit(REPORT_DAYS)))
    return (
        lines.select(
            _normalize_platform().alias("platform"),
            F.to_date("fetched_at").alias("run_date"),
        )
        .withColumn("days_back", days_back)
        .groupBy(
            "platform", F.date_sub("run_date", "days_back").alias("impression_date")
        )
        .agg(F.max("run_date").alias("run_date"))
    )


def get_latest_impressions(parsed: DataFrame, covered_dates: DataFrame) -> DataFrame:
    """Return the impressions from the latest report covering each platform and date."""
    # Safe to broadcast: `covered_dates` has at most one row per platform and calendar day.
    latest = parsed.join(
        F.broadcast(covered_dates),
        ["platform", "impression_date", "run_date"],
        "left_semi",
    )
    return latest.select(*IMPRESSION_COLUMNS)


def _normalize_platform() -> Column:
    return F.when(fits(F.col("platform"), "(?i)ios"), "Apple").otherwise("Android")


def _parse_time(text: Column) -> Column:
    """Parse a timestamp, falling back to midnight on the string's date prefix."""
    timestamp = F.when(
        fits(text, f"{ISO_DATE_PATTERN} {TIME_PATTERN}"), text.try_cast("timestamp")
    )
    return F.coalesce(timestamp, parse_day(F.substring(text, 1, 10)).cast("timestamp"))
