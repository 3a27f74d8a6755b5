"""Check each query that has a reference SQL statement against that statement's DuckDB result."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_physical_plan
from wardtally.catalog import get_commands
from wardtally.session import clone_session
from wardtally.statements import has_statement

COMMANDS_WITH_SQL = {
    name: func for name, func in get_commands().items() if has_statement(name)
}
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


def compare(spark, data_dir, name):
    result_df = COMMANDS_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result_df, name, data_dir)
    return result_df


def submit_selected_queries(request, pool, spark, data_dir):
    """Run the selected tests' queries concurrently, as small queries are mostly wait time."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    return {name: pool.submit(compare, spark, data_dir, name) for name in names}


@pytest.fixture(scope="module")
def pool():
    thread_pool = ThreadPoolExecutor(max_workers=5)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark, pool):
    return submit_selected_queries(
        request, pool, spark, request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def comparisons_as_if_large(request, spark, pool, awkward_dir):
    return submit_selected_queries(
        request, pool, clone_session(spark, LARGE_DATA_CONF), awkward_dir
    )


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_query_matches_reference_sql_without_unscalable_operators(comparisons, name):
    assert not re.search(
        UNSCALABLE_OPERATORS, get_physical_plan(comparisons[name].result())
    )


def test_only_approximations_models_and_csv_load_lack_reference_sql():
    assert set(get_commands()) - set(COMMANDS_WITH_SQL) == {
        "approx_distinct_profile",
        "approx_dominant_values",
        "approx_lab_quantiles",
        "lab_results_load",
        "lab_value_imputation",
        "mortality_risk_model",
        "patient_segments",
        "specimen_anomaly_scores",
    }
