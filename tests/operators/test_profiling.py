"""Profiling supports tables with arbitrary column names and types."""

import math

import pytest

from tests.support import assert_rows_equal, create_df
from wardtally.operators import integrity


@pytest.fixture
def tables(spark):
    rows = [
        ("x", 1.5, True),
        ("x", 1.5, True),
        ("", math.nan, None),
        (None, -2.0, False),
    ]
    df = create_df(spark, rows, "a string, b double, c boolean").toDF(
        "a.b", "it`s {}", "value"
    )
    return {"odd names": df}


def test_finds_inclusion_dependencies_across_more_than_64_columns(spark):
    wide = spark.range(10).selectExpr(*(f"id + {100 * n} AS c{n}" for n in range(70)))
    narrow = spark.range(10).selectExpr(
        "6301 + id AS nine_of_ten", "6900 + id % 5 AS half"
    )
    assert_rows_equal(
        integrity.find_inclusion_dependencies(
            {"wide": wide, "narrow": narrow}, "bigint", 0.9
        ),
        [
            ("narrow", "nine_of_ten", "wide", "c63", 10, 10, 9, 0.9, True),
            ("wide", "c63", "narrow", "nine_of_ten", 10, 10, 9, 0.9, True),
            ("narrow", "half", "wide", "c69", 5, 10, 5, 1.0, True),
        ],
    )
