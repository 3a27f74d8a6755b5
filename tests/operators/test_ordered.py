"""Window results are the same whether or not groups are split across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    collect_sorted_rows,
    session_settings,
)
from wardtally import settings
from wardtally.operators.ordered import (
    GroupTotal,
    PreviousNonNull,
    RunningTotal,
    add_window_measures,
)
from wardtally.operators.ranking import max_row_per_key, top_rows, top_rows_per_group


@pytest.mark.usefixtures("at_any_size")
def test_window_measures_match_sequential_computation(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for key, size in {
        "hot": 300,
        None: 120,
        "warm": 21,
        "small": 5,
        "single": 1,
    }.items():
        amounts = [rng.randrange(9) for _ in range(size)]
        last_note = None
        for position, amount in enumerate(amounts):
            note = str(position) if rng.random() < 0.03 else None
            rows.append((key, position or None, amount, note))
            expected.append(
                (*rows[-1], sum(amounts[: position + 1]), sum(amounts), last_note)
            )
            last_note = note or last_note

    result_df = add_window_measures(
        create_df(spark, rows, "key string, place int, amount int, note string"),
        ["key"],
        ["place"],
        so_far=RunningTotal(F.col("amount")),
        total=GroupTotal(F.col("amount")),
        last_note=PreviousNonNull(F.col("note")),
    )
    assert_rows_equal(result_df, expected)


def test_group_of_identical_rows_is_split_across_partitions(spark):
    duplicates_df = spark.range(0, 32_000, numPartitions=16).selectExpr(
        "id * 0 AS key", "id * 0 AS place"
    )
    with session_settings(spark, {settings.HOT_GROUP_ROWS: "1000"}):
        numbered_df = add_window_measures(
            duplicates_df, ["key"], ["place"], number=RunningTotal(F.lit(1))
        )
        assert get_max_partition_fraction(numbered_df.where("number > 0")) <= 1 / 8
        assert {number for _, _, number in collect_sorted_rows(numbered_df)} == set(
            range(1, 32_001)
        )


def test_rankings_respect_all_sort_columns(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        ("b", 1, None),
        ("b", 1, "w"),
    ]
    scores = create_df(spark, rows, "key string, score int, name string")
    order_by = [F.desc("score"), "name"]
    assert_rows_equal(top_rows(scores, order_by, 2), [(*rows[0], 1), (*rows[1], 2)])
    assert_rows_equal(
        top_rows_per_group(scores, ["key"], order_by, 1), [(*rows[0], 1), (*rows[3], 1)]
    )
    assert_rows_equal(max_row_per_key(scores, ["key"], ["score"]), [rows[1], rows[4]])
