"""Activation and retention of install cohorts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.numbers import ratio, divide_and_round
from gamesift.operators.events import ONBOARDING_COMPLETED, is_event


def compute_cohort_retention(
    events: DataFrame,
    players: DataFrame,
    today: date,
    retention_days: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Compute installs, same-day activation and day-N retention (active exactly N days later) per install date.

    Day-N retention is null until day N is complete, to avoid understating retention for recent cohorts.
    """
    installs = players.select("distinct_id", "install_date").dropna()
    days_since_install = F.datediff("event_date", "install_date")
    cohort_counts = (
        events.groupBy("distinct_id", "event_date")
        .agg(F.bool_or(is_event(ONBOARDING_COMPLETED)).alias("onboarded"))
        .join(installs, "distinct_id")
        .groupBy("install_date")
        .agg(
            F.count_if(F.col("onboarded") & (days_since_install == 0)).alias(
                "activated"
            ),
            *(
                F.count_if(days_since_install == day).alias(f"d{day}")
                for day in retention_days
            ),
        )
    )
    cohort_size = F.col("installs")
    retained = {
        day: F.when(F.datediff(F.lit(today), "install_date") > day, F.col(f"d{day}"))
        for day in retention_days
    }
    return (
        installs.groupBy("install_date")
        .agg(F.count("*").alias("installs"))
        .join(cohort_counts, "install_date", "left")
        .fillna(0)
        .select(
            "install_date",
            "installs",
            "activated",
            ratio(F.col("activated"), cohort_size).alias("activation_rate"),
            *(retained[day].alias(f"d{day}_retained") for day in retention_days),
            *(
                divide_and_round(retained[day] * 100, cohort_size, 2).alias(
                    f"d{day}_retention_pct"
                )
                for day in retention_days
            ),
        )
    )


def compute_monthly_cohort_activity(
    active_days: DataFrame, players: DataFrame
) -> DataFrame:
    """Count active players by install month and day offset from the start of that month."""
    cohorts = players.select(
        "distinct_id", F.trunc("install_date", "month").alias("cohort_month")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        active_days.join(cohorts, "distinct_id")
        .groupBy(
            "cohort_month", F.datediff("event_date", "cohort_month").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
    )
