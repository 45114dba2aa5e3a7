"""Jobs that rebuild the fraud lists."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import timestamp_literal
from gamesift.operators.frames import count_rows_by_value, union_all
from gamesift.operators.fraud.conviction import identify_fraudsters, merge_manual_flags
from gamesift.operators.fraud.policy import DEFAULT_POLICY, FraudPolicy
from gamesift.operators.fraud.reports import diff_fraud_lists
from gamesift.operators.fraud.scorecard import (
    gather_evidence,
    score_suspects,
    select_scoring_population,
)
from gamesift.plans.lists.jobs import load_current_list, publish_list
from gamesift.plans.steps import Report, run_steps
from gamesift.sources.inputs import Inputs
from gamesift.sources.warehouse import Warehouse


def find_suspects(inputs: Inputs, policy: FraudPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return the scorecard and supporting evidence for each suspect."""
    population = select_scoring_population(
        inputs.players, inputs.user_list("exclusion"), policy
    )
    evidence = gather_evidence(
        inputs.events, population, inputs.read("store_orders"), policy
    )
    return score_suspects(evidence, population, policy)


def rebuild_suspects(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    period_start: date | None = None,
    policy: FraudPolicy = DEFAULT_POLICY,
) -> Report:
    """Score players and overwrite `potential_fraudsters` and `offerwall_cheaters`."""
    policy = replace(policy, period_start=period_start or policy.period_start)
    audit_columns = {
        "analysis_time": timestamp_literal(run_time),
        "period_start": F.lit(policy.period_start),
    }
    suspects_table = warehouse["potential_fraudsters"]
    suspect_count = suspects_table.replace(
        find_suspects(inputs, policy).withColumns(audit_columns)
    )
    cheater_count = warehouse["offerwall_cheaters"].replace(
        suspects_table.read().where("is_offerwall_cheater")
    )
    return {"suspects": suspect_count, "offerwall_cheaters": cheater_count}


def confirm_fraudsters(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    policy: FraudPolicy = DEFAULT_POLICY,
) -> Report:
    """Overwrite `fraudsters` with the stored suspects who meet the fraud criteria, keeping manually flagged users."""
    detected = identify_fraudsters(
        warehouse["potential_fraudsters"].read(), inputs.events, policy
    )
    confirmed = merge_manual_flags(
        detected, _load_known_fraudsters(inputs, warehouse), run_time
    )
    return {"fraudsters": warehouse["fraudsters"].replace(confirmed)}


def run_fraud_day(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    policy: FraudPolicy = DEFAULT_POLICY,
) -> Report:
    """Rebuild the suspect list, then confirm and publish the fraudsters.

    A failed step leaves its tables unchanged, so later steps continue with the existing data.
    """
    return run_steps(
        {
            "rebuild_suspects": lambda: rebuild_suspects(
                inputs, warehouse, run_time, policy=policy
            ),
            "confirm_fraudsters": lambda: confirm_fraudsters(
                inputs, warehouse, run_time, policy
            ),
            "publish_fraudsters": lambda: publish_list(
                inputs, warehouse, "fraudsters", run_time
            ),
        }
    )


def stage_fraud_lists(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    policy: FraudPolicy = DEFAULT_POLICY,
) -> Report:
    """Build the fraud lists in staging tables only, and write the diff against current lists to `fraud_list_changes`.

    The staging tables start empty, with the schemas of the current lists, so a failed run leaves no stale results.
    """
    current = {
        name: load_current_list(inputs, warehouse, name)
        for name in ("potential_fraudsters", "fraudsters")
    }
    warehouse.replace_all(
        **{f"staging_{name}": df.limit(0) for name, df in current.items()}
    )

    def stage(name: str, df: DataFrame) -> DataFrame:
        warehouse[f"staging_{name}"].append(df)
        return warehouse[f"staging_{name}"].read()

    suspects = stage("potential_fraudsters", find_suspects(inputs, policy))
    detected = identify_fraudsters(suspects, inputs.events, policy)
    fraudsters = stage(
        "fraudsters",
        merge_manual_flags(
            detected, _load_known_fraudsters(inputs, warehouse), run_time
        ),
    )
    changes_table = warehouse["fraud_list_changes"]
    changes_table.replace(
        union_all(
            diff_fraud_lists(current[name], staged).select(
                F.lit(name).alias("list_name"), "*"
            )
            for name, staged in zip(current, (suspects, fraudsters))
        )
    )
    return count_rows_by_value(
        changes_table.read(), F.concat_ws(" ", "list_name", "change")
    )


def _load_known_fraudsters(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Union the stored fraudsters with the raw list to include manually added entries."""
    fraudster_lists = [
        load_current_list(inputs, warehouse, "fraudsters"),
        inputs.user_list("fraudsters"),
    ]
    return union_all(
        df.select("distinct_id", "manual_flag", "inserted_at") for df in fraudster_lists
    )
