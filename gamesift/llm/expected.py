"""Reference DuckDB SQL for the expected results of some queries. Runs on views of the tables and assumes unique ids."""

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")

BENCHMARK_CONTAMINATION = (_FOLDER / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_CLASSES = (_FOLDER / "near_duplicate_classes.sql").read_text(
    encoding="utf-8"
)
