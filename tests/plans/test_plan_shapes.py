"""Physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.support import get_physical_plan
from wardtally.plans import (
    admissions,
    diagnoses,
    feeds,
    lab_results,
    patients,
    profiles,
    quality,
)
from wardtally.sources.schemas import STORED_TABLES


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda feed: feed.name)
def test_validation_uses_whole_stage_codegen(spark, sample_dir, feed):
    nodes = (
        get_physical_plan(feed.judged(spark, sample_dir))
        .split("\n\n")[0]
        .splitlines()[1:]
    )
    assert all("* " in node or "Scan parquet" in node for node in nodes)


@pytest.mark.parametrize(
    "query",
    [
        profiles.table_dictionary,
        profiles.approx_distinct_profile,
        quality.candidate_key_check,
    ],
)
def test_each_table_is_scanned_once(spark, sample_dir, query):
    assert get_plan_operators(query(spark, sample_dir)).count("Scan") == len(
        STORED_TABLES
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(patients.deaths_by_month(spark, sample_dir))
    assert (
        "PushedFilters: [IsNotNull(dod)]" in plan
        and "ReadSchema: struct<dod:date>" in plan
    )


def test_lab_label_join_avoids_shuffle_and_prunes_comments(spark, sample_dir):
    labelled_df = lab_results.numeric_lab_results(spark, sample_dir)
    assert "Exchange" not in get_plan_operators(labelled_df)
    assert "comments" not in get_physical_plan(labelled_df)


def test_filter_on_parsed_value_does_not_repeat_parsing(spark, sample_dir):
    assert (
        get_physical_plan(lab_results.numeric_lab_results(spark, sample_dir)).count(
            "RLIKE"
        )
        == 1
    )


def test_top_n_limits_are_applied_before_shuffle(spark, sample_dir):
    overall_df = diagnoses.top_diagnoses_with_titles(spark, sample_dir)
    per_group_df = diagnoses.top_diagnoses_by_group(spark, sample_dir)
    assert "TakeOrderedAndProject" in get_plan_operators(overall_df)
    assert get_plan_operators(per_group_df).count("WindowGroupLimit") == 2


def test_service_lookup_scans_lab_results_once(spark, sample_dir):
    plan = get_physical_plan(admissions.lab_results_by_service(spark, sample_dir))
    assert len(re.findall(r"ReadSchema: .*valuenum", plan)) == 1
