"""Key integrity checks compare full values, regardless of the execution path."""

import random
from collections import defaultdict

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    session_settings,
)
from wardtally import settings
from wardtally.operators import integrity
from wardtally.operators.integrity import key_summary

NOTES_SCHEMA = "id long, code string, one string, other string"


@pytest.mark.parametrize("key", [["id"], ["id", "code"], ["code", "id"]])
def test_rows_are_shuffled_once(spark, key):
    notes = create_df(spark, [(n, "x", "a", None) for n in range(20)], NOTES_SCHEMA)
    assert get_physical_plan(key_summary(notes, key)).count("hashpartitioning") == 1


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("key", [["id", "code"], ["code", "id"]])
def test_counts_match_brute_force(spark, key):
    rng = random.Random(4)
    ids = [None, -(2**63), 2**63 - 1, -1, 1, *[0] * 20, *range(5000, 90_000, 1500)]
    values = [(None, None), (None, "a"), ("a", None), ("a", ""), ("A", ""), ("a ", "")]
    rows = [
        (rng.choice(ids), rng.choice([None, "", "x", "X"]), *rng.choice(values))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[None if None in row[:2] else row[:2]].append(row)
    null_key_rows = len(groups.pop(None))
    duplicate_keys = sum(len(group) > 1 for group in groups.values())
    conflicting_keys = sum(len(set(group)) > 1 for group in groups.values())
    assert_rows_equal(
        key_summary(create_df(spark, rows, NOTES_SCHEMA), key),
        [(null_key_rows, len(groups), duplicate_keys, conflicting_keys, False)],
    )


def test_handles_empty_input_key_only_schema_and_map_columns(spark):
    assert_rows_equal(
        key_summary(create_df(spark, [], NOTES_SCHEMA), ["id"]), [(0, 0, 0, 0, True)]
    )
    tagged = spark.range(3).selectExpr("id % 2 AS id", "map('n', id) AS tags")
    assert_rows_equal(key_summary(tagged.select("id"), ["id"]), [(0, 2, 1, 0, False)])
    assert_rows_equal(key_summary(tagged, ["id"]), [(0, 2, 1, 1, False)])


def test_hot_and_null_keys_are_excluded_from_range_shuffle(spark, monkeypatch):
    rows = [
        (key, "x", str(n), None)
        for n in range(500)
        for key in (7, None, (n + 1) * 5000)
    ]
    original_by_extremes = integrity._by_extremes
    shuffled_row_counts = []

    def spy_by_extremes(df, key):
        shuffled_row_counts.append(df.count())
        return original_by_extremes(df, key)

    monkeypatch.setattr(integrity, "_by_extremes", spy_by_extremes)
    with session_settings(spark, {settings.HOT_GROUP_ROWS: "100"}):
        assert_rows_equal(
            key_summary(create_df(spark, rows, NOTES_SCHEMA), ["id"]),
            [(500, 501, 1, 1, False)],
        )
    assert shuffled_row_counts == [500]
