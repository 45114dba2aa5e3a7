"""The warehouse folder where jobs store their tables, exports and streaming checkpoints."""

from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gamesift.operators.erasure.mentions import remove_user_references
from gamesift.parallel import run_concurrently
from gamesift.sources.files import Folder
from gamesift.sources.scratch import create_scratch_folder
from gamesift.sources.tables import Layout, Table


def _monthly_layout(column: str) -> Layout:
    return Layout("month", f"trunc({column}, 'month')")


def _bloom_filter_options(column: str, row_group_bytes: int) -> dict[str, object]:
    """Return Parquet Bloom filter options tuned so lookups of thousands of values still skip non-matching row groups."""
    return {
        "parquet.block.size": row_group_bytes,
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 1e-6,
        # Size each filter to its row group's cardinality, so small appends produce small files.
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{column}": 10,
    }


BY_DATE = Layout("event_date")
BY_COHORT = _monthly_layout("install_date")
BY_CATALOG_TABLE = Layout("bucket", "pmod(xxhash64(related_table), 32)")

# Layouts of the partitioned tables. All other tables are unpartitioned.
LAYOUTS = {
    "ad_impressions": Layout("impression_date"),
    "cohort_cube": BY_COHORT,
    "collected_event_ids": Layout(
        "bucket",
        "pmod(id_hash, 16)",
        clustered_by=["id_hash"],
        options=_bloom_filter_options("id_hash", 2 << 20),
    ),
    "collected_events": Layout(
        "event_date", options=_bloom_filter_options("event_id", 8 << 20)
    ),
    "column_catalog": BY_CATALOG_TABLE,
    "column_vectors": BY_CATALOG_TABLE,
    "daily_user_sketches": BY_DATE,
    # Open tickets are recent, so partitioning by ID range avoids rewriting older, closed tickets.
    "erasure_ledger": Layout(
        "block",
        "pmod(ledger_id div 1024, 256)",
        options={
            "parquet.bloom.filter.enabled#ticket_id": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        },
    ),
    "event_daily_summary": Layout(
        "event_date", clustered_by=["mp_event_name", "distinct_id"]
    ),
    "event_log": Layout(
        "event_date", clustered_by=["mp_event_name", "distinct_id", "event_id"]
    ),
    "ingest_log": Layout("block", "batch_id div 256"),
    "minute_alert_outbox": _monthly_layout("minute_start"),
    "player_chapter_daily": BY_DATE,
    "player_daily": BY_DATE,
    "player_dimension": BY_COHORT,
    "player_summaries": BY_COHORT,
    "state_losses": BY_DATE,
    "temporary_user_matches": _monthly_layout("privacy_time"),
    "tier_alert_outbox": _monthly_layout("period_start"),
    "tier_history": _monthly_layout("period_start"),
    "trailing_alert_outbox": _monthly_layout("poll_time"),
    "user_alert_history": _monthly_layout("poll_time"),
    "user_alert_outbox": _monthly_layout("poll_time"),
}

# These record the deletion requests themselves, and are the only tables allowed to reference an erased user.
ERASURE_AUDIT_TABLES = (
    "erased_users",
    "erasure_ledger",
    "erasure_outbox",
    "erasure_tickets",
    "ledger_backfill",
    "ledger_repair",
)


class Warehouse:
    """Named tables under one root folder. Writes never reintroduce users listed in `erased_users`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder, for running a job without retaining its tables."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def __getitem__(self, name: str) -> Table:
        make_table = partial(
            Table, self.spark, f"{self.root}/{name}", LAYOUTS.get(name, Layout())
        )
        return (
            make_table()
            if name in ERASURE_AUDIT_TABLES
            else make_table(screen=self.without_erased)
        )

    def table_names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if self[name].exists()
        ]

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Remove all references to erased users from `df`."""
        erased_users = self["erased_users"]
        return (
            remove_user_references(df, erased_users.read())
            if erased_users.exists()
            else df
        )

    def replace_all(self, **tables: DataFrame) -> dict[str, int]:
        """Overwrite several tables concurrently, and return the row count of each."""
        return run_concurrently(
            self.spark,
            {name: partial(self[name].replace, df) for name, df in tables.items()},
        )

    def new_export_path(self, name: str) -> str:
        """Return a unique export path, so previously delivered exports are never overwritten."""
        return f"{self.root}/exports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    def stream_path(self, name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/streams/{name}"

    def index_path(self, name: str) -> str:
        """Return the storage path of a search index."""
        return f"{self.root}/indexes/{name}"
