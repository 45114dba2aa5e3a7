import bisect
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gamesift.functions.numbers import parse_number
from gamesift.operators.frames import create_literal_df
from gamesift.operators.quality import checks, profiles, rulebook, validation
from gamesift.operators.quality.digests import PREFIX_LENGTH, digest_values
from gamesift.operators.quality.values import count_values
from gamesift.plans.expected import load_expected_sql
from gamesift.plans.quality import jobs
from gamesift.plans.quality.queries import profile_columns_approx
from gamesift.sources.exports import read_export
from gamesift.sources.inputs import Inputs
from tests.builders import at, evaluate, event, collect_tuples, values
from tests.compare import (
    assert_estimates_close,
    assert_rows_equal,
    collect_dicts,
    run_sql,
)

# Case name -> (check, valid values, invalid values). The malformed values are synthetic.
CHECKS = {
    "stickers": (
        rulebook.PACKED_FIELDS["received_stickers_list"],
        ['["slot_1: 8, 2, True"]', '["slot_1: 18, 0, regular, False"]', "[]"],
        [
            '["slot_1: 0, 2, True"]',
            '["slot_1: 8, -1, True"]',
            '["slot1: 8, 2, True"]',
            '["slot_1: 8, 2, True",]',
            "{}",
        ],
    ),
    "integers of any size": (
        rulebook.JSON_PAYLOADS["click_on_screen"],
        [json.dumps([{"tap_count": 10**25}])],
        ['[{"tap_count": 100.0}]', '[{"tap_count": 1e2}]'],
    ),
    "least items": (
        checks.json_array(checks.json_number, min_items=1),
        ["[1]"],
        ["[]"],
    ),
    "any json": (checks.valid_json, ["1", "{}"], ["{", "{} {}"]),
    "loose set": (
        checks.loosely_one_of([1, True, "Gold"]),
        ["1.0", " 1", "TRUE", "Gold"],
        ["2", "false", "gold", ""],
    ),
    "written null": (
        checks.or_null_string(checks.after(parse_number, checks.between(1, 5))),
        ["None", "null", " ", "5.0"],
        ["0", "nil"],
    ),
    "number or name": (
        checks.either(
            checks.after(parse_number, F.isnotnull), checks.one_of(["credits"])
        ),
        ["7", "credits"],
        ["gems"],
    ),
    "start": (checks.prefix_match("a+|b"), ["aax", "b"], ["xa", "xb"]),
    "hex": (checks.full_match(checks.SHORT_HEX), ["00fF"], ["abc", "a" * 11]),
    "fraction": (
        checks.fraction(checks.between(1, 5), checks.between(5, 9)),
        ["1/5", "05/9"],
        ["0/5", "1/10", "1.0/5"],
    ),
    "progress": (
        checks.progress_fraction,
        [f"{10**50}/{10**50}"],
        [f"{10**50 + 1}/{10**50}"],
    ),
}


@pytest.mark.parametrize("name", CHECKS)
def test_check_accepts_valid_and_rejects_invalid_values(spark, name):
    check, valid_values, invalid_values = CHECKS[name]
    results = [
        bool(result) for result in evaluate(spark, check, valid_values + invalid_values)
    ]
    assert results == [True] * len(valid_values) + [False] * len(invalid_values)


def test_exact_profile_supports_arbitrary_schema(spark):
    rows = [(2**60, True, None), (2**60 + 1, True, None), (1, None, None)]
    df = create_literal_df(spark, rows, "`long.id` bigint, flag boolean, unused double")
    profile_df = profiles.compute_exact_profile(
        count_values(df, df.columns).materialized()
    )
    assert collect_tuples(
        profile_df,
        "column_name",
        "null_count",
        "distinct_count",
        "is_unique",
        "min_length",
        "median_value",
    ) == [
        ("flag", 1, 1, False, 4, None),
        ("long.id", 0, 3, True, None, 2**60),
        ("unused", 3, 0, True, None, None),
    ]


def test_each_rule_kind_is_learned_and_applied(spark):
    schema = "colour string, time double, code string, size int, note string"
    baseline_rows = [("red", 1.7e12 + n, f"a-{n}", n, "!" * (n + 1)) for n in range(20)]
    candidate_rows = [
        ("red", 1.8e12, "b-c-d", 19, "?"),
        ("Red", 1.7e9, "a--1", 20, ""),
        (None,) * 5,
    ]
    baseline, candidate = (
        create_literal_df(spark, rows, schema)
        for rows in (baseline_rows, candidate_rows)
    )
    baseline, candidate = (
        digest_values(df, df.columns) for df in (baseline, candidate)
    )
    rules = validation.learn_rules(baseline)
    report_df = validation.validate(
        candidate, rules, validation.learned_value_sets(baseline, rules), {}, {}
    )
    assert collect_tuples(
        report_df, "column_name", "rule_kind", "valid_count", "invalid_examples"
    ) == [
        ("code", "pattern", 2, ["a--1"]),
        ("colour", "value_set", 2, ["Red"]),
        ("note", "length", 2, [""]),
        ("size", "range", 2, ["20"]),
        ("time", "timestamp", 2, ["1700000000"]),
    ]


def test_profile_job_writes_fixed_set_values(make_inputs, warehouse):
    events = [
        event(f"user{n}", "merge", at("2026-01-01"), chapter=float(n % 2))
        for n in range(21)
    ]
    jobs.profile_table(
        make_inputs(game_events=events), warehouse, columns=["chapter", "distinct_id"]
    )
    assert collect_tuples(warehouse["fixed_set_values"].read()) == [
        ("chapter", "0", 11),
        ("chapter", "1", 10),
    ]


def test_release_validation_writes_every_report(spark, odd_dir, warehouse):
    jobs.validate_release(Inputs(spark, odd_dir), warehouse, 0.377, 0.378)
    for table, query_name in {
        "unseen_values": "new_value_drift",
        "column_changes": "column_changes",
    }.items():
        assert_rows_equal(
            collect_dicts(warehouse[table].read()),
            run_sql(load_expected_sql(query_name), odd_dir),
        )
    report_df = warehouse["validation_report"].read()
    failures_df = warehouse["validation_failures"].read()
    invalid_counts = [count for count in values(report_df, "invalid_count") if count]
    assert collect_tuples(failures_df, "is_total", "invalid_count") == [
        *((False, count) for count in invalid_counts),
        (True, sum(invalid_counts)),
    ]
    assert collect_tuples(
        warehouse["applied_rules"].read(), "column_name", "rule_kind"
    ) == collect_tuples(report_df, "column_name", "rule_kind")


def test_version_passes_its_own_stored_rules(spark, odd_dir, warehouse):
    inputs = Inputs(spark, odd_dir)
    jobs.learn_rules(inputs, warehouse, 0.378)
    jobs.validate_release(
        inputs,
        warehouse,
        0.377,
        0.378,
        exclude=["chapter"],
        use_stored_rules=True,
        explicit={},
    )
    assert values(warehouse["validation_report"].read(), "invalid_count") == [0] * 45


def test_release_validation_uses_stored_digests_without_baseline_events(
    make_inputs, warehouse
):
    def make_payload(count: object) -> str:
        return json.dumps([{"padding": "x" * PREFIX_LENGTH, "tap_count": count}])

    def make_release_inputs(version: float, tap_counts: list, **fields):
        common = {"version_float": version, **fields}
        events = [
            event(
                "a", "tap", at("2026-01-01"), click_on_screen=make_payload(n), **common
            )
            for n in tap_counts
        ]
        return make_inputs(game_events=events)

    jobs.learn_rules(
        make_release_inputs(1.0, range(100, 200), race_snapshot=make_payload("gone")),
        warehouse,
        1.0,
    )
    baseline_df = (
        warehouse["baseline_values"].read().where("column_name = 'click_on_screen'")
    )
    assert values(baseline_df, "text") == [make_payload(0)[:PREFIX_LENGTH]] * 100

    new_inputs = make_release_inputs(
        2.0, [*range(100, 230), *"gfedcbaaa"], tbt_snapshot=make_payload("new")
    )
    jobs.validate_release(new_inputs, warehouse, 1.0, 2.0, use_stored_rules=True)
    unseen = sorted(map(make_payload, [*range(200, 230), *"abcdefg"]))
    report_dfs = (
        warehouse[name].read() for name in ("validation_report", "unseen_values")
    )
    (validation_row,), (drift_row,) = (
        collect_dicts(df.where("column_name = 'click_on_screen'")) for df in report_dfs
    )
    assert (validation_row["invalid_count"], validation_row["invalid_examples"]) == (
        9,
        unseen[:5],
    )
    assert (
        drift_row["unseen_count"],
        drift_row["old_distinct"],
        drift_row["unseen_values"],
    ) == (37, 100, unseen[:20])
    assert collect_tuples(
        warehouse["column_changes"].read(), "column_name", "change", "examples"
    ) == [
        ("race_snapshot", "vanished", [make_payload("gone")]),
        ("tbt_snapshot", "appeared", [make_payload("new")]),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_small_hash_samples_match_sql_and_are_fully_exported(
    spark, odd_dir, warehouse, file_format
):
    inputs = Inputs(spark, odd_dir)
    modes = ("plain", "keep_purchases")
    report = jobs.export_samples(
        inputs,
        warehouse,
        [0.377, 0.378],
        target=90,
        modes=modes,
        file_format=file_format,
    )
    samples_df = warehouse["version_samples"].read()
    expected = run_sql(
        load_expected_sql("export_version_samples").replace("10000", "90"), odd_dir
    )
    assert_rows_equal(collect_dicts(samples_df.select(*expected[0])), expected)
    plain_df = samples_df.where("sample_mode = 'plain'").drop("sample_mode")
    exported_df = read_export(
        spark, report["exports"]["plain"], plain_df.schema, file_format
    )
    assert set(inputs.events.columns) < set(exported_df.columns)
    assert collect_tuples(exported_df, *plain_df.columns) == collect_tuples(plain_df)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approximate_profile_is_close_to_exact_profile(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT version, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
               count(DISTINCT value) AS distinct_count, list(number ORDER BY number) FILTER (number NOT NULL) AS numbers
        FROM ({load_expected_sql("event_cells")}) WHERE version IS NOT NULL GROUP BY ALL"""
    exact = {
        (row["version"], row["column_name"]): row for row in run_sql(sql, data_dir)
    }
    approx = {
        (float(row["app_version"]), row["column_name"]): row
        for row in collect_dicts(profile_columns_approx(spark, data_dir))
    }
    assert_estimates_close(
        {key: row["approx_distinct"] for key, row in approx.items()},
        {key: row["distinct_count"] for key, row in exact.items()},
    )
    for key, row in approx.items():
        assert (row["row_count"], row["null_count"]) == (
            exact[key]["row_count"],
            exact[key]["null_count"],
        )
        numbers = exact[key]["numbers"]
        median = row["approx_median"]
        assert (median in numbers) if numbers else (median is None)
        if numbers:
            min_rank = bisect.bisect_left(numbers, median) + 1
            max_rank = bisect.bisect_right(numbers, median)
            tolerance = 0.01 * len(numbers) + 1
            assert min_rank - tolerance <= len(numbers) / 2 <= max_rank + tolerance


def test_high_cardinality_values_are_counted_in_chunks_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        "gamesift.operators.quality.values.CHUNK_BYTES", 1, raising=False
    )
    monkeypatch.setattr(
        "gamesift.operators.quality.values.CELLS_PER_TASK", 5000, raising=False
    )
    edge_case_expr = "double(get(array('0.0', '-0.0', 'NaN'), int(id % 4))) AS odd"
    df = spark.range(0, 24_000, 1, 1).selectExpr(
        "double(id) AS time", edge_case_expr, "string(id % 2) AS side"
    )
    counts = (
        count_values(df, df.columns)
        .frame.withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in counts).values()) <= 5000
    time_counts = sorted(
        (row.number, row.occurrences) for row in counts if row.column_name == "time"
    )
    assert time_counts == [(time, 1) for time in range(24_000)]
    others = [
        (row.text or str(row.number), row.occurrences)
        for row in counts
        if row.column_name in ("odd", "side")
    ]
    assert sorted(others) == [
        ("0", 12_000),
        ("0.0", 12_000),
        ("1", 12_000),
        ("nan", 6000),
    ]
