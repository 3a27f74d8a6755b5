"""Tests for string and wall-clock timestamp column expressions."""

import sys
from datetime import date, datetime

from tests.support import evaluate_column_function
from wardtally.functions.text import digit_shape, is_full_match, strip
from wardtally.functions.times import (
    clock_seconds,
    strict_date,
    strict_time,
    time_bucket,
)


def test_strip_trims_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    assert set(
        evaluate_column_function(spark, strip, [f"{c} f v{c}" for c in whitespace])
    ) == {"f v"}
    assert evaluate_column_function(spark, strip, ["\u200bx\ufeff", " "]) == [
        "\u200bx\ufeff",
        "",
    ]


def test_full_match_requires_entire_string(spark):
    matches = evaluate_column_function(
        spark, lambda text: is_full_match(text, "a|b"), ["a", "ab", "a\n", "xb"]
    )
    assert matches == [True, False, False, False]


def test_digit_shape_replaces_digit_runs_with_placeholder(spark):
    assert evaluate_column_function(spark, digit_shape, ["<0.52", "1,4.2", "٤x"]) == [
        "<#.#",
        "#,#.#",
        "٤x",
    ]


def test_strict_date_parses_only_valid_iso_dates(spark):
    inputs = [
        "2152-02-29",
        "2150-02-29",
        "2150-2-3",
        "2150-02-03 ",
        "2150",
        "0000-01-01",
    ]
    assert evaluate_column_function(spark, strict_date, inputs) == [
        date(2152, 2, 29),
        *[None] * 5,
    ]


def test_strict_time_parses_timestamp_in_dst_gap(spark):
    inputs = [
        "2150-03-08 02:30:00",
        "2150-03-08 24:00:00",
        "2150-03-08T02:30:00",
        "2150-03-08",
    ]
    assert evaluate_column_function(spark, strict_time, inputs) == [
        datetime(2150, 3, 8, 2, 30),
        *[None] * 3,
    ]


def test_epoch_seconds_and_buckets_use_wall_clock_time(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500), datetime(2150, 3, 8, 3, 0)]
    expected_seconds = [
        int((ts - datetime(1970, 1, 1)).total_seconds() // 1) for ts in timestamps
    ]
    assert (
        evaluate_column_function(spark, clock_seconds, timestamps, "timestamp_ntz")
        == expected_seconds
    )
    buckets = evaluate_column_function(
        spark, lambda ts: time_bucket(ts, 30), timestamps, "timestamp_ntz"
    )
    assert buckets == [seconds // 1800 for seconds in expected_seconds]
