"""Tests for CSV line parsing, using Python's CSV reader as the reference implementation."""

import csv
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import evaluate_column_function
from wardtally.functions.csv_cells import csv_fields, missing_as_null


def parse_with_python_csv(line):
    return next(csv.reader([line]))


def test_matches_python_csv_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a," ', repeat=n)
    ]
    assert evaluate_column_function(spark, csv_fields, lines) == [
        parse_with_python_csv(line) for line in lines
    ]


CSV_FRAGMENTS = st.sampled_from(
    [",", '"', '""', "\\", "\u2028", "\x85", "$1"]
) | st.text(st.characters(codec="utf-8", exclude_characters="\r\n\0"), max_size=3)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(CSV_FRAGMENTS, max_size=12).map("".join), min_size=20, max_size=40
    )
)
def test_matches_python_csv_on_arbitrary_text(spark, lines):
    assert evaluate_column_function(spark, csv_fields, lines) == [
        parse_with_python_csv(line) for line in lines
    ]


def test_parses_very_long_quoted_field(spark):
    text = 'say "a, b" ' * 100_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert evaluate_column_function(spark, csv_fields, [line]) == [["1", text, "2"]]


def test_distinguishes_missing_from_empty_fields(spark):
    assert evaluate_column_function(spark, csv_fields, ["", "a", "a,", ","]) == [
        [],
        ["a"],
        ["a", ""],
        ["", ""],
    ]


def test_null_markers_require_exact_match(spark):
    null_markers = ["", "NA", "n/a", "<NA>", None]
    non_null_values = [" NA", "na", "Null", "0", " "]
    assert (
        evaluate_column_function(spark, missing_as_null, null_markers + non_null_values)
        == [None] * len(null_markers) + non_null_values
    )
