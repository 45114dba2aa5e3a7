"""Report filters and helpers for removing test traffic and excluded users."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import all_of, exact_column, build_struct
from gamesift.functions.times import within

# Countries where the game is developed, and the wider set where it is tested.
STUDIO_COUNTRIES = ("UA", "IL")
TEST_COUNTRIES = ("UA", "IL", "AM")
# User exclusion lists: revenue metrics exclude confirmed fraudsters, and all other metrics exclude every suspect.
REVENUE_EXCLUSIONS = ("fraudsters", "temp_users")
ACTIVITY_EXCLUSIONS = ("potential_fraudsters", "temp_users")

MAX_BROADCAST_USERS = 1_000_000


@dataclass(frozen=True)
class Selection:
    """Dashboard filters, combined with AND.

    `values` maps a column to its allowed values and `flags` maps a boolean column to its required value.
    Unset date bounds, empty value lists and flags set to None are ignored.
    """

    first_day: date | None = None
    last_day: date | None = None
    values: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    flags: Mapping[str, bool | None] = field(default_factory=dict)

    def apply(self, rows: DataFrame, day_column: str = "install_date") -> DataFrame:
        value_conditions = (
            F.col(column).isin(*allowed)
            for column, allowed in self.values.items()
            if allowed
        )
        flag_conditions = (
            F.col(column) == expected
            for column, expected in self.flags.items()
            if expected is not None
        )
        in_range = within(F.col(day_column), self.first_day, self.last_day)
        return rows.where(all_of([in_range, *value_conditions, *flag_conditions]))


def is_country_not_in(
    countries: Sequence[str], column: str = "mp_country_code"
) -> Column:
    """Check that the country is not in `countries`. A null country does not pass the filter."""
    return ~F.col(column).isin(*countries)


def exclude_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows belonging to the given users. Null IDs on either side never match."""
    excluded_ids = users.select(F.col("distinct_id").alias("_listed_id"))
    return rows.join(
        excluded_ids, F.col("distinct_id") == F.col("_listed_id"), "left_anti"
    )


def filter_to_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Keep only rows belonging to the given users."""
    return rows.join(users.select("distinct_id"), "distinct_id", "left_semi")


def can_broadcast_users(users: DataFrame) -> bool:
    """Check whether `users` is small enough to broadcast. Triggers a count action."""
    return users.count() <= MAX_BROADCAST_USERS


def exclude_user_events(
    events: DataFrame, users: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Skew-safe variant of `exclude_users` for the raw event log, where one user's rows can overload a task.

    A small user list is broadcast to avoid shuffling the log. A large one is joined on user and date.
    """
    if can_broadcast:
        return exclude_users(events, F.broadcast(users))
    join_keys = ["distinct_id", "event_date"]
    excluded_user_days = filter_to_users(events.select(*join_keys).distinct(), users)
    return events.join(excluded_user_days, join_keys, "left_anti").select(
        *map(exact_column, events.columns)
    )


def filter_valid_players(players: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Drop excluded players and those who installed in a test country or an unknown country."""
    return exclude_users(
        players.where(is_country_not_in(TEST_COUNTRIES, "first_country")),
        excluded_users,
    )


def filter_valid_events(events: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Drop events from excluded users, test countries and unknown countries."""
    return exclude_user_events(
        events.where(is_country_not_in(TEST_COUNTRIES)),
        excluded_users,
        can_broadcast_users(excluded_users),
    )


def count_users_by_dimension(
    rows: DataFrame, dimensions: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Sum `weight` as `users` per `dimension` and `label` in a single pass, including null labels."""
    labels = [
        build_struct(dimension=name, label=label.cast("string"))
        for name, label in dimensions.items()
    ]
    return (
        rows.select(weight.alias("users"), F.inline(F.array(*labels)))
        .groupBy("dimension", "label")
        .agg(F.sum("users").alias("users"))
    )
