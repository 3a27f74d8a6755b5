"""Validation rules for the three feeds. All lines are synthetic, and many are invalid."""

import pytest

from tests.support import assert_rows_equal, create_df, to_line_rows
from wardtally.operators.validation import refused, valid
from wardtally.plans.feeds import DIAGNOSES, LOOKUP, PATIENTS
from wardtally.sources.schemas import LINES_SCHEMA
from wardtally.sources.text_files import mark_headers

INVALID_INT_MESSAGE = "invalid literal for int() with base 10: "

# Maps each input line to its cleaned values (tuple) or its rejection reason (str).
CASES = {
    PATIENTS: {
        "": "Expected 6 columns, got 0",
        "1,M,30,2100,x": "Expected 6 columns, got 5",
        '1,M,30,2100,"x,': "Expected 6 columns, got 5",
        ",M,30,2100,x,": "Invalid subject_id",
        " 1,M,30,2100,x,": "Invalid subject_id",
        "1a,Q,999,2100,x,": "Invalid subject_id",
        "1,q,999,2100,x,": "Invalid gender: Q",
        "1,ß,30,2100,x,": "Invalid gender: SS",
        "1,,30,2100,x,": "Invalid gender: ",
        "1,M, abc,2100,x,": f"{INVALID_INT_MESSAGE}' abc'",
        "1,M,,2100,x,": f"{INVALID_INT_MESSAGE}''",
        "1,M,21.0,2100,x,": f"{INVALID_INT_MESSAGE}'21.0'",
        "1,M,1_0,2100,x,": f"{INVALID_INT_MESSAGE}'1_0'",
        "1,M,-1,2100,x,": "Invalid age: -1",
        "1,M,+0121,2100,x,": "Invalid age: 121",
        f"1,M,{'9' * 40},2100,x,": f"Invalid age: {'9' * 40}",
        "1,\xa0f\t, 30 ,2100,x,  ": ("1", "F", 30, ""),
        "007,M,+030,2100,x,not a date": ("007", "M", 30, "not a date"),
        "1,M,-0,,,": ("1", "M", 0, ""),
        '1,M,120,2100,"a, b",2101-01-01,extra': ("1", "M", 120, "2101-01-01"),
    },
    DIAGNOSES: {
        "1,2,3,A01": "Expected 5 columns, got 4",
        "x,2,3,,8": "Invalid subject_id",
        "1,2,3,,8": "Missing icd_code",
        "1,2,3,A01, 9": "Invalid icd_version:  9",
        "1,2,3,A01,09": "Invalid icd_version: 09",
        "1,2,3, ,9": ("1", "", "9"),
        '01,,, a01 ,"10",extra': ("01", "a01", "10"),
    },
    LOOKUP: {
        "A01,9": "Expected 3 columns, got 2",
        ",8,": "Missing icd_code",
        "A01,8,": "Invalid icd_version: 8",
        'A01,9,""': "Missing long_title",
        "A01,9, ": ("A01", "9", ""),
        'A01,9,"T, ""u"" v"': ("A01", "9", 'T, "u" v'),
        "A01,10,cut, short": ("A01", "10", "cut"),
    },
}


@pytest.mark.parametrize("feed", CASES, ids=lambda feed: feed.name)
def test_each_line_is_valid_or_rejected_with_first_error(spark, feed):
    lines = to_line_rows({"delivery.csv": ["header", *CASES[feed]]})
    validated_df = feed.judge(mark_headers(create_df(spark, lines, LINES_SCHEMA)))
    outcomes = [(row, CASES[feed][row[2]]) for row in lines[1:]]
    dead_letters = [
        (*row, reason) for row, reason in outcomes if isinstance(reason, str)
    ]
    valid_records = [
        row[:2] + values for row, values in outcomes if isinstance(values, tuple)
    ]
    assert_rows_equal(refused(validated_df), dead_letters)
    assert_rows_equal(valid(validated_df), valid_records)
