"""Approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import create_data_dir, collect_sorted_rows, run_duckdb_sql
from wardtally.plans.lab_distributions import approx_lab_quantiles
from wardtally.plans.profiles import (
    WATCHED_COLUMNS,
    approx_distinct_profile,
    approx_dominant_values,
)
from wardtally.statements import load_statement


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create data with cardinality far above sketch capacity and two values near the threshold."""
    rng = np.random.default_rng(6)
    subjects = rng.permutation(
        [*[1] * 1500, *[2] * 749, *[3] * 40_000, *range(10, 107_761)]
    )
    results = [
        {
            "labevent_id": n,
            "subject_id": subject,
            "itemid": n % 2,
            "valuenum": str(value),
        }
        for n, (subject, value) in enumerate(
            zip(subjects, rng.lognormal(size=len(subjects)))
        )
    ]
    return create_data_dir(tmp_path_factory.mktemp("crowded"), labevents=results)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_column_values(data_dir, table, column):
    return (
        pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[0]
        .drop_null()
        .to_pylist()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(approx_distinct_profile(spark, data_dir))
    assert len(estimates) == 47
    for table, column, non_null, estimate in estimates:
        values = read_column_values(data_dir, table, column)
        exact = len(set(values))
        assert estimate <= non_null == len(values)
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_reports_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    reported = defaultdict(dict)
    for table, column, value, count, non_null in collect_sorted_rows(
        approx_dominant_values(spark, data_dir)
    ):
        reported[table, column, non_null][value] = count
    for table, columns in WATCHED_COLUMNS.items():
        for column in columns:
            exact = Counter(map(str, read_column_values(data_dir, table, column)))
            total_count = exact.total()
            actual = reported.pop((table, column, total_count), {})
            assert {
                value for value, n in exact.items() if n >= 0.01 * total_count
            } <= set(actual)
            assert all(exact[value] >= 0.008 * total_count for value in actual)
            assert all(
                abs(n - exact[value]) <= 0.001 * total_count
                for value, n in actual.items()
            )
    assert not reported


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT itemid, list(value ORDER BY value) FROM ({load_statement('numeric_lab_results')})"
    exact = dict(run_duckdb_sql(data_dir, f"{sql} GROUP BY itemid")[1])
    actual = defaultdict(dict)
    for itemid, percent, result_count, value in collect_sorted_rows(
        approx_lab_quantiles(spark, data_dir)
    ):
        min_rank = bisect_left(exact[itemid], value) + 1
        max_rank = bisect_right(exact[itemid], value)
        tolerance = 0.001 * result_count + 1
        assert result_count == len(exact[itemid]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= percent * result_count / 100 <= max_rank + tolerance
        )
        actual[itemid][percent] = value
    for itemid in exact:
        quantiles = [actual[itemid][percent] for percent in (1, 25, 50, 75, 99)]
        assert quantiles == sorted(quantiles)
