"""Test descriptive, correlation and two-sample statistics against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from wardtally.operators import comparison, distribution

RNG = np.random.default_rng(0)
SAMPLES = {
    "long tails": RNG.standard_t(2, 600).round(2),
    "many ties": RNG.poisson(3, 257).astype(float),
    "far from zero": RNG.normal(1e9, 1, 64).round(),
    "constant": np.full(33, 0.1),
    "two": np.array([1.0, 5.0]),
}
GROUP_KEYS = ["sample"]


def create_weighted_df(spark, samples, keys=GROUP_KEYS):
    rows = [
        (name, x) for name, values in samples.items() for x in [*values, None, math.nan]
    ]
    return distribution.weighted_values(
        create_df(spark, rows, "sample string, x double"), keys, "x"
    )


@pytest.mark.usefixtures("at_any_size")
def test_describe(spark):
    cumulative_df = distribution.add_cumulative_weights(
        create_weighted_df(spark, {**SAMPLES, "one": [2.0], "none": []}), GROUP_KEYS
    )
    expected = [
        (
            name,
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in SAMPLES.items()
    ]
    summary_df = distribution.describe(cumulative_df, GROUP_KEYS)
    assert_rows_equal(summary_df, [*expected, ("one", 1, 2.0, None, *[2.0] * 5)])
    assert summary_df.where("sample = 'constant'").first()[2:4] == (0.1, 0.0)


@pytest.mark.usefixtures("at_any_size")
def test_letter_values(spark):
    expected = []
    for name, x in SAMPLES.items():
        for level in range(1, max(1, int(math.log2(len(x))) - 3) + 1):
            tail = 0.5 ** (level + 1)
            low, high, median = np.quantile(x, [tail, 1 - tail, 0.5])
            tail_count = int(((x < low) | (x > high)).sum())
            expected.append((name, level, len(x), tail, low, high, median, tail_count))
    cumulative_df = distribution.add_cumulative_weights(
        create_weighted_df(spark, SAMPLES), GROUP_KEYS
    )
    assert_rows_equal(distribution.letter_values(cumulative_df, GROUP_KEYS), expected)


def test_box_plot(spark):
    samples = {**SAMPLES, "whisker inside the box": np.array([0.0, 0.0, 0.0, 100.0])}
    expected = []
    for name, x in samples.items():
        q1, median, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        inliers = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        whiskers = min(q1, inliers.min()), max(q3, inliers.max())
        expected.append(
            (name, len(x), q1, median, q3, *whiskers, len(x) - len(inliers))
        )
    assert_rows_equal(
        distribution.box_plot(create_weighted_df(spark, samples), GROUP_KEYS), expected
    )


@pytest.mark.parametrize("name", ["long tails", "constant", "two"])
def test_histogram(spark, name):
    x = SAMPLES[name]
    counts, edges = np.histogram(x, 15)
    bins = distribution.histogram(create_weighted_df(spark, {name: x}, keys=[]), 15)
    assert_rows_equal(
        bins, [(i, *edges[i : i + 2], int(counts[i]), x.mean()) for i in range(15)]
    )


def test_integer_on_bin_edge_falls_into_upper_bin(spark):
    bins = distribution.histogram(
        create_weighted_df(spark, {"ages": map(float, range(106))}, keys=[]), 15
    )
    assert_rows_equal(bins.select("bin", "n"), [*((i, 7) for i in range(14)), (14, 8)])


def test_density_curve(spark):
    x = SAMPLES["many ties"]
    grid = np.linspace(x.min(), x.max(), 50)
    bandwidth = x.std(ddof=1) * len(x) ** -0.2
    kernels = np.exp(-(((grid[:, None] - x) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    curve = distribution.density_curve(
        create_weighted_df(spark, {"x": x}, keys=[]), points=50, bins=5
    )
    assert_rows_equal(
        curve, zip(range(50), grid, density, density * len(x) * np.ptp(x) / 5)
    )


def test_density_curve_is_empty_for_constant_values(spark):
    assert not collect_sorted_rows(
        distribution.density_curve(
            create_weighted_df(spark, {"x": [1.0, 1.0]}, []), 50, 5
        )
    )


@pytest.mark.usefixtures("at_any_size")
def test_correlate(spark):
    x = RNG.integers(0, 40, 300)
    points = pd.DataFrame({"x": x, "y": x**2 // 100 + RNG.integers(0, 9, 300)})
    rows = [
        ("rising", *point, weight) for point, weight in points.value_counts().items()
    ]
    rows += [
        ("level", 1, 7, 2),
        ("level", 3, 7, 1),
        ("upright", 1, 2, 1),
        ("upright", 1, 3, 1),
    ]
    weighted_df = create_df(spark, rows, "sample string, x long, y long, weight long")
    pearson, spearman = (df.corr().x.y for df in (points, points.rank()))
    assert_rows_equal(
        comparison.correlate(weighted_df, GROUP_KEYS),
        [
            ("rising", 300, pearson, spearman, *np.polyfit(points.x, points.y, 1)),
            ("level", 3, None, None, 0.0, 7.0),
            ("upright", 2, None, None, None, None),
        ],
    )


@pytest.mark.usefixtures("at_any_size")
def test_ks_distance_and_probability_of_superiority(spark):
    a = RNG.integers(5, 60, 200)
    b = RNG.integers(0, 50, 150)
    rows = [
        ("both", value, (a == value).sum(), (b == value).sum()) for value in range(60)
    ]
    samples = create_df(
        spark, [*rows, ("one", 1, 3, 0)], "sample string, value int, a long, b long"
    )
    distance = max(
        abs((a <= value).mean() - (b <= value).mean()) for value in range(60)
    )
    probability = (np.sign(a[:, None] - b).mean() + 1) / 2
    assert_rows_equal(
        comparison.ks_distance(samples, GROUP_KEYS), [("both", 200, 150, distance)]
    )
    assert_rows_equal(
        comparison.probability_of_superiority(samples, GROUP_KEYS),
        [("both", probability)],
    )
