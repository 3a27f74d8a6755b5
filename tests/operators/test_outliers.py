"""Test three-sigma outlier detection and sigma clipping against exact arithmetic."""

import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import assert_rows_equal, create_df
from wardtally.operators.outliers import moments, outliers, sigma_clip

# The minimum and maximum are exactly three standard deviations from the mean.
BOUNDARY_VALUES = [1.0, *[4.0] * 17, 7.0]


def reference_sigma_clip(values):
    remaining, iterations = [Fraction(value) for value in values], 0
    while len(remaining) > 1:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    stddev = statistics.stdev(remaining) if len(remaining) > 1 else None
    mean, min_value, max_value = map(
        float, (statistics.mean(remaining), min(remaining), max(remaining))
    )
    return len(remaining), iterations, mean, stddev, min_value, max_value


@pytest.mark.usefixtures("at_any_size")
def test_sigma_clip_iterates_until_convergence(spark):
    rng = random.Random(3)
    groups = {
        "layers": [
            *(round(rng.gauss(4, 1), 1) for _ in range(300)),
            12.0,
            -90.0,
            1e4,
            1e15,
        ],
        "far from zero": [1e8 + n for n in [*range(40), 500]],
        "only one value stays": [*[0.1] * 3000, *(1000.0 + n for n in range(25))],
        None: [rng.expovariate(1) for _ in range(200)],
        "on the limit": BOUNDARY_VALUES,
        "constant": [0.1] * 3,
        "single": [5.0],
    }
    rows = [
        (key, *value_count)
        for key, x in groups.items()
        for value_count in Counter(x).items()
    ]
    weighted_df = create_df(spark, rows, "key string, value double, weight long")
    assert_rows_equal(
        sigma_clip(weighted_df, ["key"]),
        [(key, *reference_sigma_clip(x)) for key, x in groups.items()],
    )


def test_only_values_strictly_beyond_threshold_are_outliers(spark):
    groups = {
        "on the limit": BOUNDARY_VALUES,
        "beyond": [*BOUNDARY_VALUES, 4.0],
        "constant": [0.1] * 30,
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    values = create_df(spark, rows, "key string, value double")
    result_df = outliers(values.join(values.groupBy("key").agg(*moments()), "key"))
    assert_rows_equal(
        result_df["key", "value", "side"],
        [("beyond", 1.0, "low"), ("beyond", 7.0, "high")],
    )
