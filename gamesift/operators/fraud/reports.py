"""Fraud list reports for dashboards and for validating a run before it is published."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label
from gamesift.functions.text import null_to_unknown
from gamesift.operators.filters import count_users_by_dimension
from gamesift.operators.frames import union_all
from gamesift.operators.fraud.policy import FLAGS, PATTERNS
from gamesift.operators.fraud.scorecard import total_flag_count
from gamesift.operators.merging import diff_snapshots


def build_dashboard_panels(
    fraudsters: DataFrame,
    suspects: DataFrame,
    players: DataFrame,
    today: date,
    lookback_days: int = 90,
    top_countries: int = 20,
) -> DataFrame:
    """Count users per `panel` and `label`: totals for the three lists, and fraudsters by five dimensions."""
    inserted_date = F.to_date("inserted_at")
    dimensions = {
        "list": F.lit("fraudsters"),
        "day": F.when(
            inserted_date >= today - timedelta(days=lookback_days), inserted_date
        ),
        "primary_flag": first_matching_label(
            {flag: F.col(flag) == 1 for flag in ("manual_flag", *FLAGS)}
        ),
        "detection": F.when(F.col("manual_flag") == 1, "manual").otherwise("automated"),
        "platform": F.col("platform"),
        "country": F.col("country"),
    }
    suspect_lists = {
        "all": F.lit("potential_fraudsters"),
        "cheaters": F.when(F.col("is_offerwall_cheater"), "offerwall_cheaters"),
    }
    counts = union_all(
        [
            count_users_by_dimension(
                _add_player_attributes(fraudsters, suspects, players),
                dimensions,
                F.lit(1),
            ),
            count_users_by_dimension(suspects, suspect_lists, F.lit(1)).withColumn(
                "dimension", F.lit("list")
            ),
        ]
    )
    rank = F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.desc("users"), "label")
    )
    return (
        counts.dropna(subset="label")
        .withColumn("rank", rank)
        .where((F.col("dimension") != "country") | (F.col("rank") <= top_countries))
        .select(F.col("dimension").alias("panel"), "label", "users")
    )


def get_latest_fraudsters(
    fraudsters: DataFrame, suspects: DataFrame, players: DataFrame, count: int = 1000
) -> DataFrame:
    """Return the most recently added fraudsters, ranked newest first, with their player attributes."""
    sort_order = [F.desc("inserted_at"), F.asc("distinct_id")]
    latest_fraudsters = (
        fraudsters.orderBy(*sort_order)
        .limit(count)
        .withColumn("list_position", F.row_number().over(Window.orderBy(*sort_order)))
    )
    return _add_player_attributes(latest_fraudsters, suspects, players).select(
        "distinct_id",
        "list_position",
        "inserted_at",
        "platform",
        "country",
        "install_date",
        "manual_flag",
        total_flag_count().alias("total_flags"),
    )


def build_partner_report(suspects: DataFrame) -> DataFrame:
    """List offer-wall cheaters for partner networks, with device and advertising IDs and matched patterns as `reasons`."""
    matched_patterns = (
        F.when(F.col(flag) == 1, pattern) for pattern, flag in zip(PATTERNS, FLAGS)
    )
    identity_columns = (
        "source_network",
        "distinct_id",
        "device_id",
        "idfa",
        "gaid",
        "install_date",
    )
    return suspects.where("is_offerwall_cheater").select(
        *identity_columns, F.concat_ws(", ", *matched_patterns).alias("reasons")
    )


def diff_fraud_lists(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the users added, removed and kept between two fraud lists, with their current flag counts."""
    old = previous.select("distinct_id").dropna().distinct()
    new = current.select("distinct_id", total_flag_count().alias("total_flags"))
    changes = diff_snapshots(old, new, key=["distinct_id"], tracked=[])
    return changes.select("distinct_id", "change", "new.total_flags").replace(
        "unchanged", "kept", "change"
    )


def _add_player_attributes(
    fraudsters: DataFrame, suspects: DataFrame, players: DataFrame
) -> DataFrame:
    return (
        fraudsters.join(
            players.select("distinct_id", "first_platform", "install_date"),
            "distinct_id",
            "left",
        )
        .join(suspects.select("distinct_id", "first_country"), "distinct_id", "left")
        .withColumns(
            {
                "platform": null_to_unknown("first_platform"),
                "country": null_to_unknown("first_country"),
            }
        )
    )
