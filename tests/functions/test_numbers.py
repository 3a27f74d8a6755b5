"""Tests for strict numeric parsing and exact rounding."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, evaluate_column_function, create_df
from wardtally.functions.numbers import (
    finite_number,
    identifier,
    percent,
    plain_integer,
    ratio_to_tenths,
)

NON_NUMERIC_VALUES = [
    "",
    ".",
    "-",
    "NaN",
    "Infinity",
    "1e999",
    "-1e999",
    "4.1d",
    "4f",
    "0x1p3",
    "1,2",
]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            finite_number,
            {"5.": 5.0, ".5": 0.5, "+4": 4.0, "-1.5E-1": -0.15, "1e-999": 0.0},
        ),
        (finite_number, dict.fromkeys([None, "4\n", *NON_NUMERIC_VALUES])),
        (identifier, {"007": 7, str(2**63 - 1): 2**63 - 1, "0" * 30: 0}),
        (identifier, dict.fromkeys([str(2**63), "+7", " 7", "7.0", "٧", ""])),
        (plain_integer, {"+0121": "121", "-007": "-7", "000": "0", "9" * 30: "9" * 30}),
    ],
)
def test_parsing(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == list(cases.values())


def test_ratio_rounds_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(130)
        for denominator in (1, 3, 4, 7, 20, 100)
    ]
    pairs.append((61_750_000_000_000_001, 10**15))
    ratios_df = create_df(spark, pairs, "part long, whole long").withColumn(
        "ratio", ratio_to_tenths(F.col("part"), F.col("whole"))
    )
    assert_rows_equal(
        ratios_df, [(*pair, float(round(Fraction(*pair), 1))) for pair in pairs]
    )


def test_zero_divided_by_zero_returns_zero(spark):
    zero = F.col("id")
    ratios_df = spark.range(1).select(ratio_to_tenths(zero, zero), percent(zero, zero))
    assert_rows_equal(ratios_df, [(0.0, 0.0)])
