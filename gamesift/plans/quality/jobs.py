"""Jobs that profile tables and validate app versions."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.operators.filters import filter_valid_events
from gamesift.operators.quality import drift, profiles, rulebook, validation
from gamesift.operators.quality.checks import Check
from gamesift.operators.quality.digests import digest_values
from gamesift.operators.quality.sampling import sample_versions
from gamesift.operators.quality.values import count_values
from gamesift.parallel import run_concurrently
from gamesift.plans.lists.jobs import load_current_list
from gamesift.plans.steps import Report
from gamesift.sources.exports import write_export
from gamesift.sources.inputs import Inputs
from gamesift.sources.warehouse import Warehouse

# Added during ingestion, so these are not client-sent event parameters.
METADATA_COLUMNS = ("event_id", "event_date", "loaded_at")
# Timestamps are always new, so reporting them as unseen values only adds noise.
TIME_COLUMNS = ("res_timestamp", "timestamp_client")
BASELINE_TABLES = (
    "learned_rules",
    "learned_value_sets",
    "baseline_values",
    "baseline_examples",
)


def parameters(
    df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> list[str]:
    """Return the columns in `include` (all non-metadata columns by default), minus those in `exclude`."""
    if missing_columns := set(include) - set(df.columns):
        raise ValueError(f"no such columns: {sorted(missing_columns)}")
    selected_columns = include or [
        column for column in df.columns if column not in METADATA_COLUMNS
    ]
    return [column for column in selected_columns if column not in exclude]


def is_version(version: float) -> Column:
    return F.col("version_float") == version


def profile_table(
    inputs: Inputs,
    warehouse: Warehouse,
    table: str = "game_events",
    columns: Sequence[str] = (),
) -> Report:
    """Overwrite `column_profile` and `fixed_set_values` with the exact profile of any table in the input directory."""
    df = inputs.read_all_columns(table)
    value_counts = count_values(df, parameters(df, columns)).materialized()
    profile = warehouse["column_profile"]
    num_columns = profile.replace(profiles.compute_exact_profile(value_counts))
    num_fixed_values = warehouse["fixed_set_values"].replace(
        profiles.fixed_set_values(value_counts, profile.read())
    )
    return {"columns": num_columns, "fixed_set_values": num_fixed_values}


def learn_rules(
    inputs: Inputs,
    warehouse: Warehouse,
    version: float,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Build and store a baseline from a trusted app version for validating later releases.

    Overwrites `learned_rules`, `learned_value_sets`, `baseline_values` (digests of all values) and
    `baseline_examples` (a few raw values per column).
    """
    events = _load_events_to_validate(inputs, warehouse, first_day, last_day).where(
        is_version(version)
    )
    return _store_baseline(warehouse, events, parameters(events))


def validate_release(
    inputs: Inputs,
    warehouse: Warehouse,
    old_version: float,
    new_version: float,
    first_day: date | None = None,
    last_day: date | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    use_stored_rules: bool = False,
    explicit: Mapping[str, Check] = rulebook.EXPLICIT_RULES,
    known_tickets: Mapping[str, str] = rulebook.KNOWN_TICKETS,
) -> Report:
    """Validate a new app version against explicit rules and rules learned from an old version.

    Overwrites `applied_rules`, `validation_report`, `validation_failures`, `unseen_values` and `column_changes`.
    The old version is stored as the baseline, as in `learn_rules`. If `use_stored_rules` is set, the existing
    baseline is reused and only the new version's events are read.
    """
    events = _load_events_to_validate(inputs, warehouse, first_day, last_day)
    columns = parameters(events, include, exclude)
    digest_tasks = {
        "new": partial(
            digest_values, events.where(is_version(new_version)), columns, explicit
        )
    }
    if not use_stored_rules:
        digest_tasks["old"] = partial(
            _store_baseline, warehouse, events.where(is_version(old_version)), columns
        )
    new_digests = run_concurrently(inputs.spark, digest_tasks)["new"]
    rules, value_sets, baseline, examples = (
        warehouse[name].read() for name in BASELINE_TABLES
    )

    def write_validation_results() -> Report:
        report_table = warehouse["validation_report"]
        num_rows = report_table.replace(
            validation.validate(new_digests, rules, value_sets, explicit, known_tickets)
        )
        return {"validation_report": num_rows} | warehouse.replace_all(
            applied_rules=validation.apply_explicit_overrides(rules, explicit),
            validation_failures=validation.summarize_failures(report_table.read()),
        )

    def write_unseen_values() -> int:
        return warehouse["unseen_values"].replace(
            drift.unseen_values(baseline, new_digests, TIME_COLUMNS)
        )

    def write_column_changes() -> int:
        return warehouse["column_changes"].replace(
            drift.detect_column_drift(baseline, examples, new_digests)
        )

    writes = {
        "rules": write_validation_results,
        "unseen_values": write_unseen_values,
        "column_changes": write_column_changes,
    }
    return run_concurrently(inputs.spark, writes)


def export_samples(
    inputs: Inputs,
    warehouse: Warehouse,
    versions: Sequence[float],
    first_day: date | None = None,
    last_day: date | None = None,
    target: int = 10_000,
    modes: Sequence[str] = ("plain",),
    file_format: str = "csv",
) -> Report:
    """Overwrite `version_samples` and export each mode's sample as CSV or JSON Lines, partitioned by version."""
    events = _load_events_to_validate(inputs, warehouse, first_day, last_day)
    samples_table = warehouse["version_samples"]
    num_rows = samples_table.replace(sample_versions(events, versions, target, modes))
    paths = {
        mode: warehouse.new_export_path(f"version_samples_{mode}") for mode in modes
    }
    for mode, path in paths.items():
        sample_df = (
            samples_table.read().where(F.col("sample_mode") == mode).drop("sample_mode")
        )
        write_export(sample_df, path, file_format, split_by="source_version")
    return {"rows": num_rows, "exports": paths}


def _load_events_to_validate(
    inputs: Inputs, warehouse: Warehouse, first_day: date | None, last_day: date | None
) -> DataFrame:
    suspects = load_current_list(inputs, warehouse, "potential_fraudsters")
    return filter_valid_events(
        inputs.read_all_columns("game_events", first_day, last_day), suspects
    )


def _store_baseline(
    warehouse: Warehouse, events: DataFrame, columns: Sequence[str]
) -> Report:
    baseline_digests = digest_values(events, columns)
    rules, value_sets, values, examples = (warehouse[name] for name in BASELINE_TABLES)

    def write_rules() -> Report:
        num_rules = rules.replace(validation.learn_rules(baseline_digests))
        num_allowed_values = value_sets.replace(
            validation.learned_value_sets(baseline_digests, rules.read())
        )
        return {"columns": num_rules, "allowed_values": num_allowed_values}

    writes = {
        "rules": write_rules,
        "values": lambda: values.replace(baseline_digests.values.drop("passes")),
        "examples": lambda: examples.replace(
            drift.get_non_placeholder_examples(baseline_digests)
        ),
    }
    return run_concurrently(warehouse.spark, writes)
