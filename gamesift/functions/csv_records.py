"""Parse CSV records stored one per row.

`from_csv` pads short records with nulls and cannot distinguish them from records with empty trailing fields,
so it would load a truncated line as a complete record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.text import fits

FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\r\n]*+'


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Return null for an unclosed quote or multiple records."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    is_single_record = fits(
        record, rf"(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+(?:\r?\n)?"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({FIELD_PATTERN})"), 1
    )
    return F.when(is_plain, F.split(record, ",")).when(
        is_single_record, F.transform(raw_fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
