"""String trimming and pattern matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
PADDING_PATTERN = r"[ \t\r\n]*"


def trimmed(text: Column | str) -> Column:
    """Strip spaces, tabs and line breaks from both ends; Spark's built-in `trim` strips spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.coalesce(trimmed(text) == "", F.lit(True))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_to_unknown(label: Column | str) -> Column:
    """Replace a null report label with 'Unknown'."""
    return F.coalesce(label, F.lit("Unknown"))


def fits(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire text. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is empty or nothing matches."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))
