"""Parse deletion requests from free-text support channel messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import all_of, any_of, first_matching_label, build_struct
from gamesift.functions.numbers import parse_number
from gamesift.functions.text import regexp_extract_or_null, fits, null_to_empty, trimmed
from gamesift.functions.times import parse_day
from gamesift.operators.frames import with_column_evaluated_once

# A request must contain all of these keywords. Each field is extracted by the first pattern that matches.
REQUEST_KEYWORDS = ("delete", "user", "ticket")
USER_ID_PATTERNS = (
    r"(?:user|distinct)[_\s]?id[:\s=]+([\w-]+)",
    r"id[:\s=]+([\w-]+)",
    r"(?<!\w)([a-z0-9]{8,})(?!\w)",
)
TICKET_PATTERNS = (
    r"ticket\s+number\s+(\d+)",
    r"ticket\s+(\d+)",
    r"ticket(?:[_\s]?id)?[:\s=]+(\d+)",
    r"#(\d+)",
    r"ticket[:\s=]+([\w-]+)",
)
# Names and characters of the emoji that support uses to acknowledge a request.
ACKNOWLEDGED_REACTIONS = {"computer": "💻", "white_check_mark": "✅"}

ADVERTISING_ID_COLUMNS = ("first_idfa", "last_idfa", "first_gaid", "last_gaid")
SECONDS_PER_DAY = 86_400


def message_date() -> Column:
    """Return the UTC date a message was sent, or null if its timestamp cannot be parsed."""
    epoch_days = F.floor(parse_number("message_ts") / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.try_cast("int"))


def is_deletion_request() -> Column:
    """Check whether a message contains all `REQUEST_KEYWORDS`, even if no user ID can be extracted."""
    return all_of(
        F.col("message_text").rlike(f"(?i){keyword}") for keyword in REQUEST_KEYWORDS
    )


def extract_requests(messages: DataFrame) -> DataFrame:
    """Extract the user ID, ticket ID, request date and stage from deletion requests that identify a user.

    The fallback user ID patterns are heuristics, so `id_pattern` records which pattern matched.
    """
    text = F.col("message_text")
    user_id_candidates = {
        pattern_number: regexp_extract_or_null(text, f"(?i){pattern}")
        for pattern_number, pattern in enumerate(USER_ID_PATTERNS, start=1)
    }
    ack_markers = [
        marker
        for name, emoji in ACKNOWLEDGED_REACTIONS.items()
        for marker in (f":{name}:", emoji)
    ]
    has_reaction = F.arrays_overlap(
        "reactions.name", F.lit(list(ACKNOWLEDGED_REACTIONS))
    )
    request = build_struct(
        stage=F.when(
            has_reaction | any_of(map(text.contains, ack_markers)), "in_progress"
        ).otherwise("new"),
        distinct_id=F.coalesce(*user_id_candidates.values()),
        id_pattern=first_matching_label(
            {
                pattern_number: user_id.isNotNull()
                for pattern_number, user_id in user_id_candidates.items()
            }
        ),
        ticket_id=F.coalesce(
            *(
                regexp_extract_or_null(text, f"(?i){pattern}")
                for pattern in TICKET_PATTERNS
            )
        ),
        request_date=F.coalesce(
            parse_day(regexp_extract_or_null(text, r"(\d{4}-\d{2}-\d{2})")),
            *(_parse_month_first_date(text, separator) for separator in "/-"),
            message_date(),
        ),
    )
    requests = with_column_evaluated_once(
        messages.where(is_deletion_request()), "request", request
    )
    return requests.select("message_ts", "request.*").dropna(subset="distinct_id")


def get_advertising_ids(users: DataFrame, players: DataFrame) -> DataFrame:
    """Return each user's valid advertising IDs for ad network deletion. Users with none get one row with ''."""

    def is_valid_id(value: Column) -> Column:
        return (F.length(value) == 36) & fits(value, "[^-]*(?:-[^-]*){4}")

    valid_ids = F.array_distinct(
        F.filter(F.array(*map(trimmed, ADVERTISING_ID_COLUMNS)), is_valid_id)
    )
    return (
        users.select("distinct_id")
        .distinct()
        .join(players, "distinct_id", "left")
        .select("distinct_id", F.explode_outer(valid_ids).alias("id"))
        .select(
            "distinct_id",
            null_to_empty("id").alias("advertising_id"),
            F.isnotnull("id").alias("needs_request"),
        )
    )


def _parse_month_first_date(text: Column, separator: str) -> Column:
    date_string = regexp_extract_or_null(
        text, rf"(\d{{2}}{separator}\d{{2}}{separator}\d{{4}})"
    )
    return parse_day(F.regexp_replace(date_string, r"(..).(..).(....)", "$3-$1-$2"))
