"""Builders for small raw test tables. All IDs and text in the tests are synthetic."""

import itertools
import json
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamesift.functions.times import epoch_millis, to_utc
from gamesift.operators.frames import create_literal_df
from gamesift.sources.inputs import SCHEMAS
from tests.compare import collect_dicts

_ids = itertools.count(1)


def at(text: str, **offset: float) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, with an optional offset given as `timedelta` arguments."""
    return to_utc(datetime.fromisoformat(text)) + timedelta(**offset)


def event(user: str | None, name: str, time: datetime, **fields) -> dict:
    """Build a game event row with no ingestion delay."""
    row = {
        "event_id": next(_ids),
        "event_date": time.date(),
        "loaded_at": time,
        "mp_country_code": "US",
    }
    return {
        **row,
        "distinct_id": user,
        "mp_event_name": name,
        "res_timestamp": float(epoch_millis(time)),
        **fields,
    }


def purchase(
    user: str | None, time: datetime, usd: float | None = 5.0, **fields
) -> dict:
    return event(
        user,
        "purchase_successful",
        time,
        **{"price_usd": usd, "price_original": 5.0, "currency": "USD"} | fields,
    )


def player(user: str, installed: str | None = "2025-06-01", **fields) -> dict:
    row = {"distinct_id": user, "install_date": installed and at(installed).date()}
    return {**row, "first_country": "US", "first_platform": "Apple", **fields}


def list_entry(list_name: str, user: str | None, **fields) -> dict:
    return {
        "entry_id": next(_ids),
        "list_name": list_name,
        "distinct_id": user,
        **fields,
    }


def rule(kind: str, name: str, **fields) -> dict:
    return {"rule_id": next(_ids), "rule_kind": kind, "event_name": name, **fields}


def line(
    feed: str, text: str | None, fetched_at: datetime, platform: str | None = None
) -> dict:
    return {
        "line_id": next(_ids),
        "feed": feed,
        "platform": platform,
        "fetched_at": fetched_at,
        "raw_line": text,
    }


def export_line(
    name: str,
    time: datetime,
    fetched_at: datetime | None = None,
    insert_id: str | None = None,
    **extra_properties,
) -> dict:
    properties = {
        "time": int(time.timestamp()),
        "$insert_id": insert_id or f"id{next(_ids):06d}",
        **extra_properties,
    }
    return line(
        "events",
        json.dumps({"event": name, "properties": properties}),
        fetched_at or time,
    )


def ad_line(
    day: str,
    fetched_at: str,
    platform: str = "ios",
    revenue: str = "1",
    feed: str = "ads",
) -> dict:
    return line(
        feed,
        f"{day} 10:00:00,unit,name,fall,REWARD,place,us,phone,a,b,user,{revenue},board",
        at(fetched_at),
        platform,
    )


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    inputs: Iterable,
    kind: str = "string",
) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    df = create_literal_df(spark, [[value] for value in inputs], f"value {kind}")
    return [
        row["value"]
        for row in collect_dicts(df.select(expression(df["value"]).alias("value")))
    ]
