"""Breakdowns of collected events by their schemaless JSON properties."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.json_values import as_number, as_string, get_json_path
from gamesift.functions.logic import any_of, build_struct
from gamesift.functions.numbers import sum_money, parse_number
from gamesift.functions.text import null_to_unknown
from gamesift.operators.frames import with_column_evaluated_once
from gamesift.operators.ranking import top_k_per_group


def get_top_property_values(
    collected_events: DataFrame, property_filters: Mapping[str, Column], k: int = 20
) -> DataFrame:
    """Return the k most frequent values of each property, with distinct user counts and total `price_usd`.

    `property_filters` maps each string property name to a predicate selecting the events that have it.
    """
    matching_events = collected_events.where(any_of(property_filters.values()))
    parsed = with_column_evaluated_once(
        matching_events, "json", F.try_parse_json("properties")
    )
    json = F.col("json")
    property_structs = [
        F.when(
            condition,
            build_struct(
                property_name=name,
                property_value=null_to_unknown(as_string(get_json_path(json, name))),
            ),
        )
        for name, condition in property_filters.items()
    ]
    raw_price = get_json_path(json, "price_usd")
    price_usd = F.coalesce(as_number(raw_price), parse_number(as_string(raw_price)))
    counts = (
        parsed.select(
            "distinct_id", price_usd.alias("usd"), F.inline(F.array(*property_structs))
        )
        .dropna(subset="property_name")
        .groupBy("property_name", "property_value")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("distinct_id").alias("users"),
            sum_money(F.col("usd")).alias("revenue_usd"),
        )
    )
    ranked = top_k_per_group(
        counts,
        ["property_name"],
        [F.desc("event_count"), "property_value"],
        k,
        "value_rank",
    )
    return ranked.select(
        "property_name",
        "property_value",
        "value_rank",
        "event_count",
        "users",
        "revenue_usd",
    )
