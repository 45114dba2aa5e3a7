"""Incremental refresh of the player dimension, segments and acquisition cube from `player_daily`.

All three are derived from `player_summaries`. Like the dimension and the cube, that table is partitioned by install
month, and only partitions with restated activity, changed player records or changed costs are read and overwritten.
`cohort_digests` stores the player and cost checksums and the rollup version used in the last refresh.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.times import inclusive_date_range, is_in_dates
from gamesift.operators.filters import filter_to_users, exclude_users
from gamesift.operators.frames import create_literal_df, union_all
from gamesift.operators.metrics import summaries
from gamesift.parallel import run_concurrently
from gamesift.plans.steps import Report
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import Workspace
from gamesift.sources.warehouse import BY_COHORT, Warehouse

DIGEST_SCHEMA = "month date, digest bigint, rollup_version bigint"
# Install months, with None for users without an install date.
Cohorts = set[date | None]


class PlayerTables:
    """Incrementally refresh the derived player tables. Instantiate before overwriting any rollup partitions.

    If the rollup version differs from the one used in the last refresh, due to an interrupted run or a write by
    another job, the stored aggregates may be stale. `refresh` then falls back to a full rebuild from the rollup.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse, dates: Sequence[date]):
        self._players = inputs.players
        self._costs = inputs.read("marketing_costs")
        self._warehouse, self._dates = warehouse, dates
        self._rollup = warehouse["player_daily"]
        self._summaries = warehouse["player_summaries"]
        # Safe to collect: at most one row per month.
        digest_rows = (
            warehouse["cohort_digests"].read().collect()
            if warehouse["cohort_digests"].exists()
            else []
        )
        is_in_sync = (
            digest_rows
            and digest_rows[0].rollup_version == self._rollup.current().number
        )
        self._digests = {(row.month, row.digest) for row in digest_rows}
        self._before = self._rollup.read(dates) if is_in_sync else None

    def refresh(self, run_date: date) -> Report:
        """Sync the derived tables with the current rollup and return the number of rows written to each."""
        warehouse = self._warehouse
        digests = self._current_digests()
        if self._before is None:
            cohorts = None
            self._summaries.replace(
                summaries.build_player_summaries(self._rollup.read(), self._players)
            )
        else:
            cohorts = self._restate({month for month, _ in digests ^ self._digests})

        players = self._players.where(_is_in_cohorts(cohorts))
        costs = self._costs.where(_is_in_cohorts(cohorts, "cost_date"))
        summaries_df = self._summaries.read(cohorts)
        writes = {}
        if cohorts is None or cohorts:
            cube = summaries.cohort_cube(summaries_df, players, costs).withColumn(
                "as_of", F.lit(run_date)
            )
            derived_tables = {
                "player_dimension": summaries.derive_player_lifetimes(
                    summaries_df, players
                ),
                "cohort_cube": cube,
            }
            writes = {
                name: partial(warehouse[name].replace, df, cohorts)
                for name, df in derived_tables.items()
            }
        segments = summaries.derive_mission_segments(self._summaries.read(), run_date)
        writes["player_segments"] = partial(
            warehouse["player_segments"].replace, segments
        )
        report = run_concurrently(warehouse.spark, writes)

        rollup_version = self._rollup.current().number
        digests_df = create_literal_df(
            warehouse.spark,
            [(*entry, rollup_version) for entry in digests],
            DIGEST_SCHEMA,
        )
        warehouse["cohort_digests"].replace(digests_df.coalesce(1))
        return report

    def _current_digests(self) -> set[tuple[date | None, int]]:
        sources = self._players, self._costs.withColumnRenamed(
            "cost_date", "install_date"
        )
        # Hash the row as JSON: hashing the columns directly would miss a value moving to a previously null column.
        digest = F.xxhash64(F.to_json(F.struct("*"))).alias("digest")
        row_hashes = union_all(
            df.select(BY_COHORT.value.alias("month"), digest) for df in sources
        )
        return set(
            map(tuple, row_hashes.groupBy("month").agg(F.bit_xor("digest")).collect())
        )

    def _restate(self, changed_cohorts: Cohorts) -> Cohorts:
        """Update the player summaries and return the affected cohorts."""
        with Workspace(self._warehouse.spark, "upkeep") as workspace:
            restated_df = workspace.keep(
                summaries.restated_days(self._before, self._rollup.read(self._dates)),
                "restated",
            )
            restated_users = (
                restated_df.select("distinct_id")
                .distinct()
                .join(self._players, "distinct_id", "left")
            )
            # A new player may already have a summary in the partition for users without an install date.
            cohorts = {
                *self._summaries.partitions_of(restated_users),
                *changed_cohorts,
                *([None] if changed_cohorts else []),
            }
            if not cohorts:
                return cohorts
            existing_df = self._summaries.read(cohorts)
            players = self._players.where(_is_in_cohorts(cohorts))
            stale_df = workspace.keep(
                summaries.find_summaries_to_rebuild(existing_df, restated_df, players),
                "stale",
            )
            updated_df = summaries.apply_restatements(
                exclude_users(existing_df, stale_df),
                exclude_users(restated_df, stale_df),
                self._dates,
                players,
            )
            first_day, last_day = stale_df.agg(
                F.min("first_active"), F.max("last_active")
            ).first()
            if first_day:
                history_df = filter_to_users(
                    self._rollup.read(
                        [*inclusive_date_range(first_day, last_day), *self._dates]
                    ),
                    stale_df,
                )
                updated_df = updated_df.unionByName(
                    summaries.build_player_summaries(history_df, players)
                )
            self._summaries.replace(updated_df, cohorts)
        return cohorts


def _is_in_cohorts(
    cohorts: Cohorts | None, date_column: str = "install_date"
) -> Column:
    if cohorts is None:
        return F.lit(True)
    return is_in_dates(f"trunc({date_column}, 'month')", cohorts - {None}) | (
        F.isnull(date_column) & F.lit(None in cohorts)
    )
