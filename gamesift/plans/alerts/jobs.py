"""Jobs that evaluate alert rules. Outbox writes are idempotent, so alerts are never duplicated."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gamesift.functions.times import (
    inclusive_date_range,
    timestamp_literal,
    floor_timestamp,
    to_utc,
    within,
)
from gamesift.operators.alerts import thresholds, tiers
from gamesift.operators.alerts.cooldown import apply_cooldown
from gamesift.operators.alerts.rules import get_active_rules, prepare_count_rules
from gamesift.operators.alerts.tiers import HISTORY_KEY, QueryRule
from gamesift.operators.frames import create_literal_df
from gamesift.parallel import run_concurrently
from gamesift.plans.steps import Report, format_error, logger, run_steps
from gamesift.sources.inputs import SCHEMAS, Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.warehouse import Warehouse

MINUTE = timedelta(minutes=1)
RESOLUTIONS = ("H", "D")
POLL_KEY = ("rule_id", "poll_time")
QUERY_HISTORY_SCHEMA = """
    rule_name string, tier string, threshold bigint, row_count bigint, all_zero boolean, fired boolean,
    high_volume boolean, error string"""


def detect_anomalies(
    inputs: Inputs, warehouse: Warehouse, start: datetime, end: datetime
) -> Report:
    """Upsert per-minute threshold breaches in `collected_events` into `minute_alert_outbox`, with sample events.

    If an earlier run processed only part of a minute, its counts are updated without creating a duplicate alert.
    """
    first_minute = floor_timestamp(start, MINUTE)
    last_minute = floor_timestamp(end, MINUTE)
    events = _read_collected_events(
        warehouse, first_minute, last_minute + MINUTE - timedelta.resolution
    )
    breaches = thresholds.find_minute_breaches(
        thresholds.count_events_per_minute(events),
        prepare_count_rules(inputs.read("alert_rules")),
    )
    breaches = materialize(breaches, "breaches")
    return {
        "alerts": warehouse["minute_alert_outbox"].merge(
            breaches, breaches.select("rule_id", "minute_start")
        )
    }


def poll_event_counts(
    inputs: Inputs,
    warehouse: Warehouse,
    poll_time: datetime,
    first_poll: datetime | None = None,
) -> Report:
    """Append trailing-window threshold breaches in `collected_events` to `trailing_alert_outbox`.

    Polls run every two minutes, and both timestamps are rounded down to that interval. If `first_poll` is set,
    all polls from then through `poll_time` are replayed in a single pass.
    """
    first_poll, poll_time = _align_poll_times(
        first_poll, poll_time, thresholds.COUNT_POLL_INTERVAL
    )
    rules = prepare_count_rules(inputs.read("alert_rules"))
    max_window_minutes = max(rules.agg(F.max("window_minutes")).first()[0] or 0, 0)
    events = _read_collected_events(
        warehouse, first_poll - timedelta(minutes=max_window_minutes + 1), poll_time
    )
    breaches = materialize(
        thresholds.find_trailing_window_breaches(events, rules, first_poll, poll_time),
        "breaches",
    )
    return {"alerts": warehouse["trailing_alert_outbox"].append_new(breaches, POLL_KEY)}


def poll_user_counts(
    inputs: Inputs,
    warehouse: Warehouse,
    poll_time: datetime,
    first_poll: datetime | None = None,
    cooldown_seconds: int = 7200,
    name_column: str = "mp_event_name",
    user_column: str = "distinct_id",
    time_column: str = "res_timestamp",
) -> Report:
    """Record distinct-user threshold breaches in `user_alert_history` and send alerts subject to a cooldown.

    Polls run every ten minutes, and both timestamps are rounded down to that interval. If `first_poll` is set,
    all polls from then through `poll_time` are replayed in a single pass. `time_column` may contain timestamps
    or epoch milliseconds. Sent alerts are appended to `user_alert_outbox`.
    """
    first_poll, poll_time = _align_poll_times(
        first_poll, poll_time, thresholds.USER_POLL_INTERVAL
    )
    date_bounds = (
        to_utc(first_poll - thresholds.USER_WINDOW).date(),
        to_utc(poll_time).date(),
    )
    source = inputs.events.where(F.col("event_date").between(*date_bounds))
    event_time = F.col(time_column)
    if isinstance(source.schema[time_column].dataType, NumericType):
        event_time = F.timestamp_millis(event_time.cast("bigint"))
    events = source.select(name_column, user_column, event_time, "loaded_at").toDF(
        "name", "user", "time", "loaded_at"
    )
    breaches = materialize(
        thresholds.find_distinct_user_breaches(
            events, _rules(inputs, "users"), first_poll, poll_time
        ),
        "breaches",
    )

    history = warehouse["user_alert_history"]
    cooldown = timedelta(seconds=cooldown_seconds)
    previous_alerts = None
    if history.exists():
        in_cooldown = within(
            F.col("poll_time"), first_poll - cooldown, first_poll - timedelta.resolution
        )
        previous_alerts = history.read().where(F.col("sent") & in_cooldown)
    outcomes = materialize(
        apply_cooldown(breaches, "poll_time", cooldown, previous_alerts), "outcomes"
    )
    # Write the outbox first so that every alert marked as sent in the history is already in the outbox.
    sent_count = warehouse["user_alert_outbox"].append_new(
        outcomes.where("sent").drop("sent"), POLL_KEY
    )
    recorded_count = history.append_new(outcomes, POLL_KEY)
    return {"breaches": recorded_count, "sent": sent_count}


def run_tiered_alerts(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    resolutions: Sequence[str] = RESOLUTIONS,
    replay: bool = False,
) -> Report:
    """Evaluate tiered rules for the last complete hour ('H') or day ('D'), or for all periods if `replay` is set.

    Every evaluated tier is recorded in `tier_history`, and sent alerts in `tier_alert_outbox`. A period is
    re-evaluated if its count has changed, but its alert is never sent twice. All rules share a single scan. If that
    fails, each rule is retried individually so that one broken rule cannot block the others.
    """
    if unknown := set(resolutions) - set(RESOLUTIONS):
        raise ValueError(
            f"unknown resolutions {sorted(unknown)}; choose from {RESOLUTIONS}"
        )
    resolution = F.when(F.col("resolution") == "H", "H").otherwise("D")
    rules = _rules(inputs, "tiered").where(resolution.isin(list(resolutions)))
    evaluate = partial(_evaluate_tiers, inputs, warehouse, run_time, replay)
    try:
        return evaluate(rules)
    except Exception:
        logger.exception("the tiered rules failed together; trying them one by one")
    rule_ids = sorted(row.rule_id for row in rules.select("rule_id").collect())
    return run_steps(
        {
            f"rule {rule_id}": partial(
                evaluate, rules.where(F.col("rule_id") == rule_id)
            )
            for rule_id in rule_ids
        }
    )


def run_query_rules(
    warehouse: Warehouse, rules: Sequence[QueryRule], run_time: datetime
) -> Report:
    """Append one row per rule and tier to `query_rule_history`. Rule errors are recorded rather than raised."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("every rule needs a name of its own")

    def evaluate_rule(rule: QueryRule) -> list[tuple]:
        try:
            return [(*row, None) for row in tiers.evaluate_query_rule(rule).collect()]
        except Exception as error:
            logger.exception("rule %s failed", rule.name)
            return [
                (rule.name, *tier, None, None, False, None, format_error(error))
                for tier in rule.thresholds.items()
            ]

    results_by_rule = run_concurrently(
        warehouse.spark, {rule.name: partial(evaluate_rule, rule) for rule in rules}
    )
    history_rows = [row for rule_rows in results_by_rule.values() for row in rule_rows]
    history_df = create_literal_df(
        warehouse.spark, history_rows, QUERY_HISTORY_SCHEMA
    ).withColumn("run_time", timestamp_literal(run_time))
    recorded_count = warehouse["query_rule_history"].append_new(
        history_df.coalesce(1), ["rule_name", "tier", "run_time"]
    )
    return {
        "tiers": recorded_count,
        "errors": {name: error for name, *_, error in history_rows if error},
    }


def run_sql_rules(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    rules: Mapping[str, str],
    tier_thresholds: Mapping[str, int] = tiers.DEFAULT_TIER_THRESHOLDS,
) -> Report:
    """Run Spark SQL rules against the raw tables. `rules` maps each rule name to its query."""

    def build_query(sql: str) -> DataFrame:
        for table in SCHEMAS:
            if table in sql.lower():
                inputs.read(table).createOrReplaceTempView(table)
        # Wrap the SQL in parentheses to allow only queries and reject commands such as DROP or INSERT.
        return inputs.spark.sql(f"({sql}\n)")

    query_rules = [
        QueryRule(name, partial(build_query, sql), tier_thresholds)
        for name, sql in rules.items()
    ]
    return run_query_rules(warehouse, query_rules, run_time)


def _rules(inputs: Inputs, rule_type: str) -> DataFrame:
    return get_active_rules(inputs.read("alert_rules"), rule_type)


def _align_poll_times(
    first_poll: datetime | None, last_poll: datetime, interval: timedelta
) -> tuple[datetime, datetime]:
    return floor_timestamp(first_poll or last_poll, interval), floor_timestamp(
        last_poll, interval
    )


def _read_collected_events(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    partition_dates = inclusive_date_range(to_utc(start).date(), to_utc(end).date())
    return (
        warehouse["collected_events"]
        .read(partition_dates)
        .where(within(F.col("event_timestamp"), start, end))
    )


def _evaluate_tiers(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    replay: bool,
    rules: DataFrame,
) -> Report:
    if replay:
        counts = tiers.tier_counts(inputs.events, rules)
        history_filter = F.lit(True)
    else:
        current_hour = to_utc(run_time).replace(minute=0, second=0, microsecond=0)
        previous_hour = current_hour - timedelta(hours=1)
        previous_day = current_hour.replace(hour=0) - timedelta(days=1)
        target_period = F.when(F.col("is_hourly"), previous_hour).otherwise(
            previous_day
        )
        recent_events = inputs.events.where(
            F.col("event_date").between(previous_day.date(), current_hour.date())
        )
        counts = tiers.tier_counts(recent_events, rules).where(
            F.col("period_start") == target_period
        )
        history_filter = within(F.col("period_start"), previous_day, None)
    history = warehouse["tier_history"]
    outcomes = tiers.compute_tier_outcomes(
        counts, history.read().where(history_filter) if history.exists() else None
    )
    outcomes = materialize(
        outcomes.withColumn("run_time", timestamp_literal(run_time)), "tiers"
    )
    sent_alerts = outcomes.where(F.col("outcome") == "sent")
    sent_count = warehouse["tier_alert_outbox"].merge(
        sent_alerts, sent_alerts.select(*HISTORY_KEY)
    )
    return {
        "tiers": history.merge(outcomes, outcomes.select(*HISTORY_KEY)),
        "sent": sent_count,
    }
