"""CSV, JSON lines and Parquet exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# By default Spark's CSV writer trims values, escapes with backslashes and truncates timestamps to milliseconds, and
# its reader treats empty strings as null. Null is written as an unquoted empty field and an empty string as "".
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT_MICROS,
    },
    "json": {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT_MICROS},
    "parquet": {},
}
NULL_SENTINEL = "\0null\0"


def write_export(
    df: DataFrame, path: str, file_format: str = "csv", split_by: str | None = None
) -> None:
    """Write `df` to a new folder, optionally partitioned by the `split_by` column.

    CSV does not support nested types, so arrays, maps and structs are serialized as JSON strings.
    """
    if file_format == "csv":
        nested_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, ArrayType | MapType | StructType)
        ]
        df = df.withColumns(
            {name: F.to_json(name, FORMAT_OPTIONS["json"]) for name in nested_columns}
        )
    writer = df.write.format(file_format).options(**_get_format_options(file_format))
    writer.partitionBy([split_by] if split_by else []).save(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an export written by `write_export`. For CSV, the schema must declare nested columns as strings."""
    reader = spark.read.format(file_format).options(
        **_get_format_options(file_format), nullValue=NULL_SENTINEL
    )
    return reader.schema(schema).load(path)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown export format {file_format!r}; choose from {sorted(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]
