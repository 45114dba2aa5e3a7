import csv
import io
import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from gamesift.functions import json_values, numbers, times
from gamesift.functions.csv_records import csv_fields
from gamesift.functions.text import fits, is_blank, trimmed
from tests.builders import evaluate


def test_trimming_strips_line_breaks_but_not_non_breaking_spaces(spark):
    assert evaluate(spark, trimmed, [" \t a b\r\n", "\xa0a", None]) == [
        "a b",
        "\xa0a",
        None,
    ]
    assert evaluate(spark, is_blank, [None, " \n", "\xa0"]) == [True, True, False]


def test_regex_full_match_does_not_ignore_trailing_newline(spark):
    assert evaluate(spark, lambda text: fits(text, "a|b"), ["a", "a\n", "ab"]) == [
        True,
        False,
        False,
    ]


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = {" 5 ": 5.0, "-.5": -0.5, "+1.": 1.0, "2E-3": 0.002}
    invalid = ["", "NaN", "Infinity", "1d", "0x10", "1,5", "1e999", "١", None]
    assert evaluate(spark, numbers.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_doubles_round_half_away_from_zero(spark):
    cases = {
        0.5: 1,
        2.5: 3,
        -0.5: -1,
        -2.5: -3,
        0.49999999999999994: 0,
        2.0**53: 2**53,
        1e30: None,
    }
    assert evaluate(spark, numbers.to_integer, cases, "double") == list(cases.values())


def test_numbers_are_formatted_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    cases = [5.0, 0.378, -1e-7, 1.76e12, 12345678.9, 1e21, -1.5e16]
    cases += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-6, 9), 5) for _ in range(200)
    ]
    expected = [format(Decimal(repr(case + 0.0)).normalize(), "f") for case in cases]
    assert evaluate(spark, numbers.number_text, cases, "double") == expected


def test_divide_and_round_avoids_double_rounding(spark):
    amounts = [
        Decimal(text)
        for text in (
            "0.000150",
            "0.000149",
            "-0.000150",
            "1.000049",
            "123456789.123450",
        )
    ]
    expected = [
        float((amount / 3).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for amount in amounts
    ]
    assert (
        evaluate(
            spark,
            lambda x: numbers.divide_and_round(x, F.lit(3), 4),
            amounts,
            "decimal(38,6)",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("week_start", "expected"), [("sunday", [11, 18, 18]), ("monday", [12, 12, 19])]
)
def test_weeks_start_on_configured_day(spark, week_start, expected):
    days = [date(2026, 1, day) for day in (17, 18, 19)]
    starts = evaluate(
        spark, lambda day: times.period_start(day, "week", week_start), days, "date"
    )
    assert [start.day for start in starts] == expected


def test_invalid_or_incomplete_dates_parse_to_null(spark):
    assert evaluate(
        spark, times.parse_day, ["2024-02-29", "2026-02-29", "2026-1-2", "2026"]
    ) == [
        date(2024, 2, 29),
        *[None] * 3,
    ]
    assert evaluate(
        spark,
        times.parse_written_day,
        ["January 2, 2026", "February 30, 2026", "Jan 2, 2026", ""],
    ) == [
        date(2026, 1, 2),
        *[None] * 3,
    ]


def test_iso_timestamps_default_to_utc_without_offset(spark):
    texts = [
        "2026-01-02 10:00:00",
        "2026-01-02T10:00:00Z",
        "2026-01-02T11:30:00+0130",
        "2026-01-02T09:00:00.0-01:00",
    ]
    assert (
        evaluate(spark, times.parse_iso_time, texts) == [datetime(2026, 1, 2, 10)] * 4
    )


@pytest.mark.parametrize(
    "bounds",
    [
        (date(2026, 1, 2), date(2026, 1, 1)),
        ("2026-01-01", "2026-01-02"),
        (None, date.max),
    ],
)
def test_invalid_date_range_is_rejected(bounds):
    with pytest.raises(ValueError):
        times.inclusive_date_range(*bounds)


def test_parse_json_strictly_validates_entire_input(spark):
    valid = ['{"a":[1,2]}', " [ ] \n", "null", '{"a":1,"a":2}']
    # Intentionally malformed JSON.
    invalid = [
        '{"a":1} x',
        '{"a":1}{}',
        "1,2",
        "[1]]",
        "[1,]",
        "{'a':1}",
        "[NaN]",
        "[01]",
        '{"a":',
        "",
        None,
    ]
    parsed = evaluate(
        spark, lambda text: F.to_json(json_values.parse_json(text)), valid + invalid
    )
    assert [json.loads(text) for text in parsed[: len(valid)]] == [
        json.loads(text) for text in valid
    ]
    assert parsed[len(valid) :] == [None] * len(invalid)


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (json_values.as_string, [None, None, None, "7", None, None]),
        (json_values.as_integer, [7, None, None, None, None, None]),
        (json_values.as_id, [7, 7, None, None, None, None]),
        (json_values.as_number, [7, 7, 7.5, None, None, None]),
        (json_values.as_boolean, [None, None, None, None, True, None]),
    ],
)
def test_json_type_mismatch_returns_null(spark, convert, expected):
    texts = ["7", "7.0", "7.5", '"7"', "true", "null"]
    assert (
        evaluate(spark, lambda text: convert(json_values.parse_json(text)), texts)
        == expected
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\n😀', k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"x",' * 50_000, ""])
    lines = []
    for record in records:
        csv.writer(buffer := io.StringIO()).writerow(record)
        lines.append(buffer.getvalue())
    assert evaluate(spark, csv_fields, lines) == records
    assert evaluate(spark, csv_fields, ['a,"open', '"a"b,c', "a\nb"]) == [None] * 3


def test_multiply_money_is_exact_before_rounding(spark):
    factors = [
        ("0.5", "0.000001"),
        ("-0.5", "0.000001"),
        ("1.0", "0.00000049999999999999999999"),
        ("1.0E15", "+25e-22"),
        ("1200.0", ".50"),
        ("0.0", "-3."),
        ("0.30000000000000004", "1.23456789012345678"),
        ("4.99", "1e-300"),
    ]
    with localcontext(prec=99, rounding=ROUND_HALF_UP):
        expected = [
            float(round(Decimal(left) * Decimal(right), 6)) for left, right in factors
        ]
    pairs = [*factors, ("1", None)]
    products = evaluate(
        spark,
        lambda pair: numbers.multiply_money(pair[0], pair[1]),
        pairs,
        "array<string>",
    )
    assert products == [*expected, None]
