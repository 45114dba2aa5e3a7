"""Profile updates that sync user list membership to the event analytics vendor."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import build_struct
from gamesift.functions.numbers import floor_div
from gamesift.functions.times import to_utc

# Marker value for each list, which the corresponding vendor cohort filters on.
MARKERS = {
    "fraudsters": "fraudster_cohort_active_v8",
    "temp_users": "state_loss_temp_user_cohort_v1",
}
# Profile properties for the marker and update timestamp. Each list has its own, so a user can be on both lists.
PROPERTY_NAMES = {
    "fraudsters": ("fraudster_cohort_marker", "fraudster_last_updated"),
    "temp_users": ("state_loss_temp_user_cohort_marker", "state_loss_last_updated"),
}
BATCH_SIZE = 200
BATCHES_PER_BUCKET = 50


def build_marker_batches(
    users: DataFrame, list_name: str, run_time: datetime, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build one row per request, with its `distinct_ids` and a JSON array of their profile updates as `body`.

    Ids are hashed into buckets of about `BATCHES_PER_BUCKET` batches and batched within each bucket, which fills
    nearly all batches without a global sort. `batch_id` is a hash of the body, so identical requests share an id.
    """
    user_ids = users.select("distinct_id").dropna().distinct()
    num_buckets = user_ids.agg(
        F.greatest(F.ceil(F.count("*") / (batch_size * BATCHES_PER_BUCKET)), F.lit(1))
    ).scalar()
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("distinct_id")
    )
    profile = {
        "marker": MARKERS[list_name],
        "updated_at": f"{to_utc(run_time):%Y-%m-%d %H:%M:%S}",
    }
    properties = build_struct(**dict(zip(PROPERTY_NAMES[list_name], profile.values())))
    updates = F.transform(
        "distinct_ids",
        lambda user_id: build_struct(**{"$distinct_id": user_id, "$set": properties}),
    )
    return (
        user_ids.withColumn("bucket", F.pmod(F.xxhash64("distinct_id"), num_buckets))
        .withColumn("batch", floor_div(row_number - 1, batch_size))
        .groupBy("bucket", "batch")
        .agg(F.sort_array(F.collect_list("distinct_id")).alias("distinct_ids"))
        .withColumn("body", F.to_json(updates))
        .select(
            F.concat(F.lit(f"{list_name}-"), F.md5("body")).alias("batch_id"),
            F.lit(list_name).alias("list_name"),
            *(F.lit(value).alias(name) for name, value in profile.items()),
            "distinct_ids",
            "body",
        )
    )


def explode_batch_updates(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per user, with that user's profile update as `payload`."""
    payloads = F.from_json("body", "array<string>").alias("payload")
    updates = F.inline(
        F.arrays_zip(F.col("distinct_ids").alias("distinct_id"), payloads)
    )
    user_updates = batches.select("*", updates)
    return user_updates.select(
        "list_name", "distinct_id", "marker", "updated_at", "payload", "batch_id"
    )
