"""Reference SQL for the expected query results, in DuckDB's dialect over views named after the raw tables."""

import re
from pathlib import Path

import pytz

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_expected_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `{{other}}` with that file's SQL in parentheses."""
    if name == "country_codes":
        # The assigned ISO 3166-1 alpha-2 codes, taken from the time zone database.
        return ", ".join(f"'{code}'" for code in sorted(pytz.country_names))
    template = SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])}\n)", template
    )
