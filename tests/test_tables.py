from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gamesift.operators.frames import create_literal_df
from gamesift.operators.merging import (
    backfill_columns,
    delete_where,
    merge_snapshots,
    update_by_key,
    upsert,
)
from gamesift.sources.exports import read_export, write_export
from gamesift.sources.scratch import materialize, create_scratch_folder, stage
from gamesift.sources.tables import Layout, Table
from tests.builders import at, collect_tuples, values
from tests.scans import changed_partitions, files_by_partition

DAYS = [date(2026, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(
        spark, [(DAYS[day], name) for day, name in pairs], "day date, name string"
    )


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, tmp_path / "table", Layout("day"))
    table.replace(rows((0, "a"), (1, "b"), (2, "c")))
    return table


def test_replace_overwrites_only_target_partitions_and_clears_those_without_new_rows(
    table, rows
):
    untouched_files = table.read(DAYS[:1]).inputFiles()
    assert table.replace(rows((1, "new")), DAYS[1:]) == 1
    assert collect_tuples(table.read()) == [(DAYS[0], "a"), (DAYS[1], "new")]
    assert table.read(DAYS[:1]).inputFiles() == untouched_files
    assert [Path(path).name for path in table.retired_folders()] == [
        "day=2026-01-02",
        "day=2026-01-03",
    ]


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((0, "stray")), DAYS[1:])
    assert values(table.read(), "name") == ["a", "b", "c"]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "name", F.when(F.col("name") == "c", F.raise_error("lost")).otherwise("new")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert values(table.read(), "name") == ["a", "b", "c"]


def test_table_can_be_overwritten_from_itself(table):
    original_df = table.read()
    for _ in range(5):
        table.replace(table.read().withColumn("name", F.concat("name", F.lit("+"))))
    assert values(table.read(), "name") == ["a+++++", "b+++++", "c+++++"]
    assert (table.current().number, values(original_df, "name")) == (6, ["a", "b", "c"])


@pytest.mark.parametrize("day_column", ["day", None])
def test_repeated_appends_are_compacted(spark, tmp_path, rows, monkeypatch, day_column):
    table = Table(spark, tmp_path / "appended", Layout(day_column))
    for name in "abcdefghi":
        monkeypatch.setattr("gamesift.sources.tables.THIS_RUN", name)
        table.append(rows((0, name)))
    assert (table.current().number, len(list(Path(table.path, "data").iterdir()))) == (
        2,
        2,
    )
    assert values(table.read(), "name") == list("abcdefghi")
    table.replace(rows())
    assert len(table.purge()) == 2


def test_merge_rewrites_only_partitions_derived_from_merge_keys(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "merged", Layout("size", "length(name)"))
    table.replace(rows((0, "a"), (0, "b"), (0, "cc"), (0, None)))
    files_before = files_by_partition(table)
    assert table.merge(rows((1, "a")), rows((0, "a"), (0, None)).select("name")) == -1
    assert collect_tuples(table.read()) == [
        (DAYS[0], "b"),
        (DAYS[0], "cc"),
        (DAYS[1], "a"),
    ]
    assert set(files_before) - changed_partitions(table, files_before) == {"2"}


def test_purge_deletes_only_folders_written_by_current_run(table, rows, monkeypatch):
    monkeypatch.setattr("gamesift.sources.tables.THIS_RUN", "later")
    for name in ("first", "second"):
        table.replace(rows((1, name)), DAYS[1:2])
    retired_folders = table.retired_folders()
    (previous_run_folder,) = table.purge()
    assert (
        [path for path in retired_folders if Path(path).exists()]
        == [previous_run_folder]
        != retired_folders
    )
    assert values(table.read(), "name") == ["a", "c", "second"]


def test_append_new_is_idempotent(table, rows):
    assert [table.append_new(rows((0, "a"), (0, "d")), ["name"]) for _ in range(2)] == [
        1,
        0,
    ]
    assert values(table.read(), "name") == ["a", "b", "c", "d"]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows((0, "d")).withColumn("size", F.lit(4)))
    assert values(table.read(), "size") == [None, None, None, 4]
    with pytest.raises(ValueError, match="size"):
        table.append(rows((0, "e")).withColumn("size", F.lit("large")))


def test_truncated_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == [("day", "date"), ("name", "string")]
    assert table.read().isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    conf_overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: conf_overrides.get(key) or original_get(key, *default),
    )
    assert all(
        str(tmp_path) in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "anything")


def test_stage_counts_rows_when_all_are_filtered_out_and_cleans_up_files(spark):
    with stage(spark.range(10), F.col("id") < 0, odd=F.col("id") % 2 == 1) as (
        staged_df,
        counts,
    ):
        assert (staged_df.count(), counts) == (0, {"odd": 5})
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in staged_df.inputFiles()
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trip_preserves_data(spark, tmp_path, file_format):
    texts = [
        'say "hi", twice',
        "two\nlines\r\nand\rmore",
        " padded\t",
        "back\\slash\\",
        "#",
        '""',
        "",
        None,
        "😀",
    ]
    rows = [
        (text, at("2026-01-01", microseconds=1), 0.1 + 0.2, f"v{index % 2}")
        for index, text in enumerate(texts)
    ]
    df = create_literal_df(
        spark,
        [*rows, (None, None, None, "v0")],
        "text string, time timestamp, x double, v string",
    )
    write_export(df, str(tmp_path / "out"), file_format, split_by="v")
    assert sorted(path.name for path in (tmp_path / "out").glob("v=*")) == [
        "v=v0",
        "v=v1",
    ]
    assert collect_tuples(
        read_export(spark, str(tmp_path / "out"), df.schema, file_format)
    ) == collect_tuples(df)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "id int, a string, b string")


def test_delete_where_keeps_rows_with_null_condition(pairs):
    assert values(
        delete_where(pairs((1, "x", None), (2, None, None)), F.col("a") == "x"), "id"
    ) == [2]


def test_update_by_key_applies_only_non_null_values(pairs):
    updated_df = update_by_key(
        pairs((1, "a", "b"), (2, "a", "b")),
        pairs((1, None, "new"), (3, "x", "y")),
        ["id"],
    )
    assert collect_tuples(updated_df) == [(1, "a", "new"), (2, "a", "b")]


def test_upsert_uses_null_safe_key_matching(pairs):
    source_df = pairs((None, "new", None))
    merged_df = upsert(
        pairs((None, "old", None), (1, "old", None)), source_df, source_df.select("id")
    )
    assert collect_tuples(merged_df, "id", "a") == [(None, "new"), (1, "old")]


def test_backfill_adds_missing_columns(pairs):
    target_df = pairs((1, "old", None), (2, "old", None)).drop("b")
    backfilled_df = backfill_columns(
        target_df, pairs((1, None, "b"), (2, None, None)), ["id"], "filled"
    )
    assert collect_tuples(backfilled_df) == [
        (1, None, "b", True),
        (2, "old", None, False),
    ]


def test_merge_snapshots_preserves_curated_columns(pairs):
    old_df = pairs((1, "same", "mine"), (2, None, None), (3, "gone", "mine"))
    new_df = pairs(
        (1, "same", "theirs"), (2, "changed", "theirs"), (4, "new", "theirs")
    )
    assert collect_tuples(
        merge_snapshots(old_df, new_df, ["id"], tracked=["a"], defaults={"b": ""})
    ) == [
        (1, "same", "mine", "unchanged"),
        (2, "changed", None, "updated"),
        (3, "gone", "mine", "removed"),
        (4, "new", "", "added"),
    ]
