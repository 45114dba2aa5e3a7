"""The raw tables and their declared schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.times import within
from gamesift.session import configure
from gamesift.sources.files import Folder

SCHEMAS = {
    "game_events": """
        event_id bigint, event_date date, loaded_at timestamp, distinct_id string, device_id string,
        mp_event_name string, res_timestamp double, counter_per_session_game_side bigint,
        version_float double, mp_os string, mp_country_code string, chapter double, end_of_content int,
        mode_status int, delta_credits double, bubble_cost bigint, credit_balance double,
        metapoint_balance double, is_turbo_tip_jar int, revenue double, price_usd double,
        price_original double, currency string, payment_platform string, purchase_id string,
        google_order_number string, checkout_id string, purchase_funnel_id string, live_ops_id bigint,
        recipes_milestone_id bigint, missions_snapshot string, race_live_ops_id bigint,
        race_board_level int, race_snapshot string, task_cycle int, goal_item_id_1 double,
        tbt_snapshot string, active_segments string, server_segments string, screen_name string,
        mp_os_version string, version_hash string, timestamp_client string, click_on_screen string,
        reward_center string, presented_offers_string string, stickers_state string,
        received_stickers_list string, pack_rarities_weights string""",
    "players": """
        distinct_id string, install_date date, first_platform string, first_country string,
        is_low_payers_country boolean, first_app_version double, first_mediasource string,
        last_mediasource string, media_type string, campaign_name string, first_device_id string,
        last_device_id string, first_idfa string, last_idfa string, first_gaid string, last_gaid string""",
    "user_lists": """
        entry_id bigint, list_name string, distinct_id string, manual_flag int, segment string,
        inserted_at timestamp""",
    "vendor_lines": "line_id bigint, feed string, platform string, fetched_at timestamp, raw_line string",
    "store_orders": """
        order_number string, order_charged_date date, financial_status string, charged_amount double,
        currency_of_sale string, sku_id string, country_of_buyer string""",
    "marketing_costs": """
        cost_id bigint, cost_date date, platform string, country string, mediasource string,
        media_type string, campaign_name string, net_share string, cost double, rt_cost double""",
    "alert_rules": """
        rule_id bigint, rule_kind string, event_name string, match_type string, enabled boolean,
        alert_threshold double, time_window_minutes int, alert_channel string, resolution string,
        threshold_sandbox bigint, threshold_non_critical bigint, threshold_critical bigint,
        cap_sandbox bigint, cap_non_critical bigint, cap_critical bigint""",
    "config_sheets": """
        row_id bigint, sheet string, live_ops_id bigint, row_key string,
        cells array<struct<header: string, cell: string>>""",
    "erasure_messages": "message_ts string, message_text string, reactions array<struct<name: string>>",
    "erasure_ledger": """
        ledger_id bigint, ticket_id string, distinct_id string, request_date date, message_ts string,
        analytics_request_id string, attribution_request_id string, analytics_status string,
        attribution_status string, ad_network_status string, warehouse_status string,
        game_state_status string, is_request_completed boolean, install_date date,
        last_activity_date date, inserted_at timestamp, analytics_reply string, attribution_reply string""",
    "column_catalog": """
        catalog_id bigint, origin string, index_space string, related_table string, column_name string,
        column_type string, is_partition boolean, is_cluster boolean, is_primary_key boolean,
        column_description string, updated_at timestamp, embedding array<float>""",
    "workspace_docs": """
        document_id bigint, kind string, file_name string, index_space string, embedding array<float>,
        body string""",
    "documents": "doc_id bigint, text string",
}


class Inputs:
    """A read-only folder with one Parquet file or folder per raw table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_all_columns(
        self, table: str, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read a table with schema merging, for jobs that need to inspect or preserve undeclared columns.

        The optional date range filters on `event_date` and prunes partitions if the table is partitioned by it.
        """
        path = self.path(table)
        reader = self.spark.read.option("mergeSchema", True)
        in_range = within(F.col("event_date"), first_day, last_day)
        first_partition = f"event_date={first_day or date.min}"
        last_partition = f"event_date={last_day or date.max}"
        partitions = [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith("event_date=")
        ]
        if not partitions or first_day is last_day is None:
            return reader.parquet(path).where(in_range)
        selected_partitions = [
            name for name in partitions if first_partition <= name <= last_partition
        ] or partitions[-1:]
        return (
            reader.option("basePath", path)
            .parquet(*(f"{path}/{name}" for name in selected_partitions))
            .where(in_range)
        )

    @property
    def events(self) -> DataFrame:
        return self.read("game_events")

    @property
    def players(self) -> DataFrame:
        return self.read("players")

    def user_list(self, *names: str) -> DataFrame:
        """Return the entries of the named user lists. IDs may be duplicated or null."""
        return self.read("user_lists").where(F.col("list_name").isin(*names))

    def feed(self, name: str) -> DataFrame:
        """Return the downloaded lines of one vendor feed."""
        return self.read("vendor_lines").where(F.col("feed") == name)

    def workspace(self, kind: str) -> DataFrame:
        """Return the exported workspace documents of the given kind."""
        return self.read("workspace_docs").where(F.col("kind") == kind)

    def catalog(self, origin: str) -> DataFrame:
        """Return the curated ('stored') or current ('live') rows of the column catalog."""
        return self.read("column_catalog").where(F.col("origin") == origin)
