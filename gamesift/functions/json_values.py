"""Strict, type-aware JSON parsing and value extraction.

`from_json` coerces numbers to strings and returns partial results for truncated documents. Variants preserve each
value's JSON type, so these helpers return null for a malformed document and treat a field of the wrong type as missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.logic import evaluate_once


def parse_json(text: Column) -> Column:
    """Parse text as a variant. Return null unless the entire input is exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is parsed as the
    first element of an array whose second element must equal the text's checksum.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == checksum,
            get_json_path(pair, 0),
        )

    return F.when(
        text.isNotNull(), evaluate_once(F.try_parse_json(wrapped), unwrap_if_valid)
    )


def get_json_path(value: Column, *path: str | int) -> Column:
    """Return the variant at a path of keys and indices, or SQL null if absent. A JSON null counts as present."""
    json_path = "".join(
        f"[{segment}]" if isinstance(segment, int) else f'["{segment}"]'
        for segment in path
    )
    return F.try_variant_get(value, "$" + json_path, "variant")


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object. The result is never null."""
    return value.try_cast("struct<_: variant>").isNotNull()


def is_integer(value: Column) -> Column:
    """Check whether the variant is an integer literal (no fraction or exponent) of any size."""
    variant_type = F.schema_of_variant(value)
    return (variant_type == "BIGINT") | (
        variant_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
    )


def as_array(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Return an unescaped JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Return a JSON integer literal (no fraction or exponent) as a bigint, or null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_id(value: Column) -> Column:
    """Return an integer-valued JSON number, such as 7 or 7.0, as a bigint, or null for anything else."""
    return F.when(as_number(value) % 1 == 0, value.try_cast("bigint"))
