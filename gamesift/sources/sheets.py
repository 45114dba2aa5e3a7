"""Manually maintained spreadsheets, stored as one row of header/cell pairs per sheet row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.numbers import parse_number
from gamesift.functions.text import trimmed
from gamesift.functions.times import parse_day
from gamesift.operators.ranking import latest_per_key


def get_latest_sheet_rows(
    sheets_df: DataFrame,
    sheet_name: str,
    key_columns: Sequence[str] = ("live_ops_id", "row_key"),
) -> DataFrame:
    """Return the latest row per key in a sheet, with `cells` as a map from each header to its first cell."""
    latest_df = latest_per_key(
        sheets_df.where(F.col("sheet") == sheet_name), key_columns, ["row_id"]
    )

    def is_first_header_occurrence(cell: Column, index: Column) -> Column:
        return F.array_position(F.col("cells.header"), cell["header"]) == index + 1

    return latest_df.select(
        *key_columns,
        F.map_from_entries(F.filter("cells", is_first_header_occurrence)).alias("cells")
    )


def cell(header: str | Column) -> Column:
    """Return the cell text for `header` in a row from `get_latest_sheet_rows`, or null if the header is missing."""
    return F.try_element_at("cells", F.lit(header))


def currency_rates(sheets_df: DataFrame) -> DataFrame:
    """Return USD per unit of each `currency` by `day`, as a double and as the source text; null if not numeric."""
    daily_rates_df = get_latest_sheet_rows(sheets_df, "currency_rates", ["row_key"])
    return daily_rates_df.select(
        "row_key", F.explode("cells").alias("currency", "rate")
    ).select(
        parse_day(F.col("row_key")).alias("day"),
        "currency",
        parse_number("rate").alias("usd_rate"),
        F.when(parse_number("rate").isNotNull(), trimmed("rate")).alias("written_rate"),
    )
