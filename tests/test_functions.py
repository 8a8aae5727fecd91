"""Tests for value and document parsing. Many inputs are synthetic and deliberately malformed."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, transform, try_element_at, when

from tabloom.functions import csv_text, json_text, numbers, text, times
from tabloom.session import create_literal_df, settings
from tests.support import plain
from tests.support.checks import rows_of


def evaluate(spark, function, inputs):
    input_df = create_literal_df(spark, [(value,) for value in inputs], "cell string")
    return [value for (value,) in rows_of(input_df.select(function(F.col("cell"))))]


def check(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def generate_random_strings(tokens, max_tokens, count=4000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_null_markers_require_exact_match(spark):
    cases = {"NA": None, "": None, None: None, "na": "na", " NA": " NA", "007": "007"}
    check(spark, text.null_if_missing, cases)


def test_strip_text_removes_only_unicode_whitespace(spark):
    padded = [f"{chr(code)}a b{chr(code)}" for code in [*range(0x3100), 0xFEFF]]
    assert evaluate(spark, text.strip_text, [*padded, None]) == [
        *map(str.strip, padded),
        "",
    ]


def test_matches_label_is_consistent_with_normalize_label(spark):
    labels = ["\t In\n", "IN\xa0", "inside", "i n", "ın", "İn", None]
    normalized = evaluate(spark, text.normalize_label, labels)
    assert normalized == [(label or "").strip().lower() for label in labels]
    actual = evaluate(spark, lambda col: text.matches_label(col, "in"), labels)
    assert actual == [label == "in" for label in normalized]


def test_number_parsing_matches_python_reference(spark):
    inputs = generate_random_strings(
        [*"0123456789", *"+-..eE \tFd,_\n", "000000", "NaN", "２"], 6
    )
    inputs += [
        "84F",
        "Infinity",
        "0x1A",
        "9" * 17,
        "9" * 18,
        "1" + "0" * 18,
        "0" * 30 + "1",
    ]
    check(
        spark,
        numbers.try_number,
        {"9" * 18: 1e18, f"-.0{'9' * 40}e19": -1e18, "1e18": None},
    )
    check(spark, numbers.try_number, {value: plain.number(value) for value in inputs})


def test_parse_decimal_rounds_source_digits_half_up(spark):
    cases = {
        "29.5": Decimal("29.5"),
        " +2.1e1\t": Decimal(21),
        "-0.00000000005": Decimal("-1e-10"),
        "123456789012345678.00000000005": Decimal("123456789012345678.0000000001"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "71F": None,
    }
    check(spark, lambda col: numbers.parse_decimal(col, numbers.try_number(col)), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_formatted_in_plain_notation(spark, ansi):
    cases = {
        "100": "100",
        "0": "0",
        "-3.250": "-3.25",
        "1e-10": "0.0000000001",
        None: None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, numbers.plain_decimal_text, cases)


def test_timestamp_parsing_matches_python_reference(spark):
    rng = random.Random(1)
    fields = [
        "0",
        "1",
        "02",
        "9",
        "12",
        "13",
        "23",
        "24",
        "29",
        "31",
        "59",
        "60",
        "001",
    ]
    inputs = [
        "{}-{}-{year} {}:{}{end}".format(
            *rng.choices(fields, k=4),
            year=rng.choice(["2024", "2023", "0001", "0000", "9999", "24"]),
            end=rng.choice(["", "", "", ":11", " ", "\n"]),
        )
        for _ in range(4000)
    ]
    inputs += ["10-03-2024 02:30", "2024-03-10 02:30", "", None]
    check(
        spark,
        times.try_timestamp,
        {value: plain.parse_timestamp(value) for value in inputs},
    )


def test_date_formatting_ignores_time_zone(spark):
    cases = {"8-2-2018 0:05": "2018-02-08", "08-12-2018 23:59": "2018-12-08"}
    check(spark, lambda col: times.format_iso_date(times.try_timestamp(col)), cases)


def test_dates_must_be_valid_and_zero_padded(spark):
    invalid_dates = ["2023-02-29", "2024-2-9", "2024-02-09 10:00", "2024", "0000-01-01"]
    check(
        spark,
        times.try_date,
        {"2024-02-29": dt.date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


@pytest.mark.parametrize(
    ("function", "sound", "value", "bad"),
    [
        (numbers.strict_number, "1e2", 100.0, "29d"),
        (
            times.strict_timestamp,
            "8-2-2018 9:05",
            dt.datetime(2018, 2, 8, 9, 5),
            "31-2-2018 9:30",
        ),
        (times.parse_date, "2018-02-08", dt.date(2018, 2, 8), "08-02-2018"),
    ],
)
def test_strict_parsers_reject_invalid_but_allow_missing_values(
    spark, function, sound, value, bad
):
    check(spark, function, {sound: value, "NA": None, None: None})
    with pytest.raises(PySparkException, match=bad):
        evaluate(spark, function, [bad])


def test_lookback_cutoff_is_relative_to_given_date_or_today():
    assert times.lookback_cutoff(dt.date(2024, 3, 2)) == dt.date(2024, 2, 28)
    assert dt.date.today() <= times.lookback_cutoff(days=0) <= dt.date.today()
    with pytest.raises(ValueError):
        times.lookback_cutoff(days=-1)


def test_csv_parsing_matches_python_reference(spark):
    def parse_csv(body):
        records = csv_text.split_csv_records(body)
        last_record = try_element_at(records, lit(-1))
        is_complete = last_record.isNull() | csv_text.is_csv_record(last_record)
        return when(is_complete, transform(records, csv_text.csv_cells))

    bodies = generate_random_strings(
        [*'a ,,""\n\r\\', "\r\n", '"b"', '""', "\N{BOM}", "\N{GRINNING FACE}"], 10
    )
    check(spark, parse_csv, {body: plain.parse_csv(body) for body in bodies})


def test_json_validation_matches_python_reference(spark):
    tokens = [
        *'[]{}:,"\\ -.e',
        "0",
        "1",
        '"a"',
        '""',
        '"k":',
        "true",
        "null",
        "[1]",
        "{}",
        '{"k":',
    ]
    inputs = generate_random_strings(tokens, 5, count=20_000)
    expected = {
        value: plain.parse_json(value) is not plain.MALFORMED for value in inputs
    }
    check(spark, lambda col: json_text.parse_json_root(col)["valid"], expected)


def test_json_scalars_preserve_source_text(spark):
    cases = {literal: literal for literal in ("1.50", "-0", "1E+2", "true")}
    cases |= {'"=a="': "=a=", "null": None}
    check(
        spark,
        lambda col: json_text.scalar_text(json_text.parse_json_root(col)["node"]),
        cases,
    )


def test_large_json_is_not_truncated(spark):
    body = '["' + '\\"' * 200_000 + '"' + ",null" * 200_000 + ",1]"

    def count_elements(col):
        return size(json_text.json_elements(json_text.parse_json_root(col)["node"]))

    assert evaluate(spark, count_elements, [body]) == [200_002]
