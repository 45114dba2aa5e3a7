"""Parsing of live-ops calendar exports. CSV records and nested JSON pages produce the same schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.csv_records import csv_fields
from gamesift.functions.json_values import (
    as_boolean,
    as_string,
    is_object,
    get_json_path,
    parse_json,
)
from gamesift.functions.logic import is_true, build_struct
from gamesift.functions.text import empty_to_null, null_to_empty, trimmed
from gamesift.functions.times import parse_day, parse_written_day
from gamesift.operators.frames import with_column_evaluated_once

# The declared schema of an entry: each column's property name and type, in the order of the CSV fields that
# follow the entry's own URL.
PROPERTIES = {
    "name": ("Name", "title"),
    "date": ("Date", "date"),
    "due_date": ("Due Date", "date"),
    "badge": ("Badge", "url"),
    "eligible_chapter": ("Eligible chapter", "rich_text"),
    "event_title": ("Event Title", "rich_text"),
    "item_id": ("Item ID", "rich_text"),
    "design_link": ("Design Link", "url"),
    "liveop_type": ("Liveop Type", "select"),
    "popup": ("Popup", "url"),
    "push_notification_text": ("Push Notification Text", "rich_text"),
    "ready_for_production": ("Ready for production", "checkbox"),
    "store_promo_images": ("Store Promo Images", "url"),
    "config_file": ("Config File", "files"),
}
# Values that represent a checked checkbox in the CSV export.
CHECKED_VALUES = ("yes", "true", "checked", "✓", "☑", "✅")
DATE_RANGE_SEPARATOR = "→"


def parse_calendar_records(documents: DataFrame) -> DataFrame:
    """Parse each document into a row; `is_readable` is true only if its body is a single, complete CSV record."""
    values = {"url": trimmed(F.get("fields", 0))}
    for position, (column, (_, property_type)) in enumerate(
        PROPERTIES.items(), start=1
    ):
        values |= _parse_field(
            column, property_type, trimmed(F.get("fields", position))
        )
    is_readable = is_true(F.array_size("fields") == len(PROPERTIES) + 1)
    return _build_entries(
        with_column_evaluated_once(documents, "fields", csv_fields(F.col("body"))),
        values,
        is_readable,
    )


def parse_calendar_pages(documents: DataFrame) -> DataFrame:
    """Parse each document into a row; `is_readable` is true only if its body is a JSON object."""
    page = F.col("page")
    values = {"url": null_to_empty(as_string(get_json_path(page, "url")))}
    for column, (name, property_type) in PROPERTIES.items():
        values |= _parse_property(
            column,
            property_type,
            get_json_path(page, "properties", name, property_type),
        )
    return _build_entries(
        with_column_evaluated_once(documents, "page", parse_json(F.col("body"))),
        values,
        is_object(page),
    )


def overlaps_date_range(start_date: date, end_date: date) -> Column:
    """Return whether an entry starts in the range, or starts earlier and has not ended when the range begins."""
    start = F.col("date_start")
    return start.between(start_date, end_date) | (
        (start < start_date) & (F.col("date_end") >= start_date)
    )


def _build_entries(
    documents: DataFrame, values: dict[str, Column], is_readable: Column
) -> DataFrame:
    entries = with_column_evaluated_once(
        documents, "entry", build_struct(**values, is_readable=is_readable)
    )
    return entries.select("document_id", "entry.*")


def _parse_field(column: str, property_type: str, text: Column) -> dict[str, Column]:
    match property_type:
        case "date":
            bounds = (
                trimmed(F.get(F.split(text, DATE_RANGE_SEPARATOR, 2), index))
                for index in (0, 1)
            )
            start, end = (
                F.coalesce(parse_day(bound), parse_written_day(bound))
                for bound in bounds
            )
            return {
                f"{column}_start": start,
                f"{column}_end": F.when(start.isNotNull(), end),
            }
        case "checkbox":
            return {column: F.lower(text).isin(*CHECKED_VALUES)}
        case "select":
            return {column: empty_to_null(text)}
        case "files":
            return {
                column: F.when(
                    text.startswith("http"), trimmed(F.substring_index(text, ",", 1))
                )
            }
        case _:
            return {column: text}


def _parse_property(
    column: str, property_type: str, value: Column
) -> dict[str, Column]:
    match property_type:
        case "date":
            bounds = {
                bound: as_string(get_json_path(value, bound))
                for bound in ("start", "end")
            }
            return {
                f"{column}_{bound}": parse_day(F.substring_index(bounds[bound], "T", 1))
                for bound in bounds
            }
        case "checkbox":
            return {column: is_true(as_boolean(value))}
        case "select":
            return {column: as_string(get_json_path(value, "name"))}
        case "files":
            return {
                column: F.coalesce(
                    *(
                        as_string(get_json_path(value, 0, key, "url"))
                        for key in ("file", "external")
                    )
                )
            }
        case "url":
            return {column: null_to_empty(as_string(value))}
        case _:
            return {
                column: null_to_empty(as_string(get_json_path(value, 0, "plain_text")))
            }
