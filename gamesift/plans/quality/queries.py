"""Queries that profile and audit the event log and compare two app versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.numbers import number_text
from gamesift.operators.filters import filter_valid_events
from gamesift.operators.quality import drift, profiles, rulebook
from gamesift.operators.quality.audits import audit_columns, audit_by_version
from gamesift.operators.quality.digests import digest_values
from gamesift.operators.quality.sampling import SAMPLE_MODES
from gamesift.operators.quality.values import count_values
from gamesift.plans.quality import jobs
from gamesift.plans.quality.jobs import is_version, parameters
from gamesift.plans.snapshot import set_up_trial_run
from gamesift.sources.inputs import Inputs

TRUSTED_VERSION, NEW_VERSION = 0.377, 0.378


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts, distinct counts, lengths and summary statistics for each event parameter."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.profile_table(inputs, warehouse)
    return warehouse["column_profile"].read()


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts and medians per event parameter and app version."""
    events = Inputs(spark, data_dir).events.dropna(subset="version_float")
    profile = profiles.compute_approx_profile(
        events, parameters(events), "version_float"
    )
    return profile.select(
        number_text(F.col("version_float")).alias("app_version"), "*"
    ).drop("version_float")


def infer_column_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which event parameters contain timestamps, fixed-format IDs or strings with a consistent pattern."""
    events = Inputs(spark, data_dir).events
    return profiles.infer_formats(count_values(events, parameters(events)))


def learn_validation_rules(
    spark: SparkSession, data_dir: str, *, version: float = TRUSTED_VERSION
) -> DataFrame:
    """Return the validation rule learned from the baseline version for each event parameter."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.learn_rules(inputs, warehouse, version)
    return warehouse["learned_rules"].read()


def release_validation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: float = TRUSTED_VERSION,
    new_version: float = NEW_VERSION
) -> DataFrame:
    """Validate each event parameter in the new version against its explicit or learned rule and return the report."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.validate_release(inputs, warehouse, old_version, new_version)
    return warehouse["validation_report"].read()


def new_value_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: float = TRUSTED_VERSION,
    new_version: float = NEW_VERSION
) -> DataFrame:
    """Return the values that appear only in the new version, per event parameter."""
    events = _load_events_to_validate(spark, data_dir)
    columns = parameters(events, exclude=jobs.TIME_COLUMNS)
    old_digests, new_digests = (
        digest_values(events.where(is_version(version)), columns)
        for version in (old_version, new_version)
    )
    return drift.unseen_values(old_digests.values, new_digests)


def column_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: float = TRUSTED_VERSION,
    new_version: float = NEW_VERSION
) -> DataFrame:
    """Return the event parameters added or removed in the new version."""
    events = _load_events_to_validate(spark, data_dir)
    version_filters = (is_version(old_version), is_version(new_version))
    drifted_columns = drift.find_drifted_columns(
        events, parameters(events), *version_filters
    )
    old_digests, new_digests = (
        digest_values(events.where(condition), drifted_columns)
        for condition in version_filters
    )
    return drift.detect_column_drift(
        old_digests.values, drift.get_non_placeholder_examples(old_digests), new_digests
    )


def export_version_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    old_version: float = TRUSTED_VERSION,
    new_version: float = NEW_VERSION
) -> DataFrame:
    """Export and return event samples for both versions, with and without full purchase coverage."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.export_samples(
        inputs, warehouse, (old_version, new_version), modes=SAMPLE_MODES
    )
    samples = warehouse["version_samples"].read()
    return samples.select(
        "sample_mode", "event_id", "source_version", "sample_type", "mp_event_name"
    )


def audit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range numeric parameters per app version."""
    return audit_by_version(Inputs(spark, data_dir).events, rulebook.RANGES)


def audit_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parameters with values outside their allowed sets, per app version."""
    return audit_by_version(Inputs(spark, data_dir).events, rulebook.VALUE_SETS)


def audit_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed IDs, hashes and version strings per app version."""
    return audit_by_version(Inputs(spark, data_dir).events, rulebook.FORMATS)


def audit_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON arrays with missing keys, invalid types or unknown values, per app version."""
    return audit_by_version(Inputs(spark, data_dir).events, rulebook.JSON_PAYLOADS)


def audit_packed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed multi-value string parameters per app version."""
    return audit_by_version(Inputs(spark, data_dir).events, rulebook.PACKED_FIELDS)


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report client and server timestamps that are malformed, implausible or far from the event's arrival time."""
    return audit_columns(Inputs(spark, data_dir).events, rulebook.TIMESTAMPS)


def _load_events_to_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return filter_valid_events(inputs.events, inputs.user_list("potential_fraudsters"))
