"""Streaming jobs. Each resumes from its checkpoint in the warehouse.

`ingest_events`, `alert_on_minutes` and `send_with_cooldown` form a pipeline in which each job reads the previous
job's output. Their results do not depend on backlog file order or micro-batch size, except that
`send_with_cooldown` does not support a batch size limit.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.operators.alerts.rules import get_active_rules, prepare_count_rules
from gamesift.plans.steps import Report
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import Workspace
from gamesift.sources.warehouse import Warehouse
from gamesift.streaming import alerts
from gamesift.streaming.ingest import load_batch, find_out_of_order_deliveries
from gamesift.streaming.runner import Feed, Pace, StreamJob
from gamesift.streaming.temporary_users import find_restored_starts

CATCH_UP_TRIGGER = Pace()


def ingest_events(
    inputs: Inputs, warehouse: Warehouse, pace: Pace = CATCH_UP_TRIGGER
) -> Report:
    """Stream the event export into `collected_events`, with counts of skipped lines in `ingest_log`."""
    feed = Feed.of_input(inputs, "vendor_lines")
    is_event = F.col("feed") == "events"
    count_rules = prepare_count_rules(inputs.read("alert_rules"))
    out_of_order = None
    with Workspace(inputs.spark, "backlog") as workspace:
        if feed.may_take_several_batches(pace):
            out_of_order = find_out_of_order_deliveries(
                feed.so_far().where(is_event), count_rules, workspace
            )
        load = partial(
            load_batch, watched=count_rules, warehouse=warehouse, overtaken=out_of_order
        )
        StreamJob(warehouse, "event_ingest", pace).run(
            feed.stream(pace).where(is_event).writeStream.foreachBatch(load)
        )
    return {"output": warehouse["collected_events"].path}


def alert_on_minutes(
    inputs: Inputs, warehouse: Warehouse, pace: Pace = CATCH_UP_TRIGGER
) -> Report:
    """Stream `collected_events` and emit alerts for one-minute windows that exceed a rule's threshold."""
    stream = StreamJob(warehouse, "minute_alerts", pace)
    events, ticks = stream.read_with_ticks(
        Feed.of_appends(warehouse["collected_events"]), "inserted_at"
    )
    return stream.append(
        alerts.minute_alerts(
            events, prepare_count_rules(inputs.read("alert_rules")), ticks
        )
    )


def send_with_cooldown(
    inputs: Inputs,
    warehouse: Warehouse,
    cooldown_seconds: Sequence[int] = alerts.COOLDOWN_SECONDS,
    pace: Pace = CATCH_UP_TRIGGER,
) -> Report:
    """Stream the minute alerts into an outbox, suppressing repeats within the cooldown period."""
    source_path = StreamJob(warehouse, "minute_alerts").output_path
    breaches = inputs.spark.readStream.schema(alerts.BREACH_SCHEMA).parquet(source_path)
    return StreamJob(warehouse, "alert_outbox", pace).append(
        alerts.apply_alert_cooldown(breaches, cooldown_seconds)
    )


def alert_on_users(
    inputs: Inputs, warehouse: Warehouse, pace: Pace = CATCH_UP_TRIGGER
) -> Report:
    """Stream the event log and emit alerts for sliding windows whose affected user count exceeds a rule's threshold."""
    stream = StreamJob(warehouse, "user_alerts", pace)
    events, ticks = stream.read_with_ticks(
        Feed.of_input(inputs, "game_events"), "loaded_at"
    )
    return stream.append(
        alerts.sliding_user_alerts(
            events, get_active_rules(inputs.read("alert_rules"), "users"), ticks
        )
    )


def spot_temporary_users(
    inputs: Inputs, warehouse: Warehouse, pace: Pace = CATCH_UP_TRIGGER
) -> Report:
    """Stream the event log and write temporary users' privacy screen views to `temporary_user_matches`."""
    stream = StreamJob(warehouse, "temporary_users", pace)
    table = warehouse["temporary_user_matches"]

    def write_batch(matches: DataFrame, _: int) -> None:
        with Workspace(inputs.spark, "matches") as workspace:
            table.append_new(
                workspace.keep(matches, "batch"), ["event_id", "privacy_time"]
            )

    events, ticks = stream.read_with_ticks(
        Feed.of_input(inputs, "game_events"), "loaded_at"
    )
    stream.run(
        find_restored_starts(events, ticks).writeStream.foreachBatch(write_batch)
    )
    return {"output": table.path}
