"""Join operators match a plain Spark join and avoid partition skew from hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)
from wardtally import settings
from wardtally.operators.hot_keys import find_hot_keys
from wardtally.operators.joins import Lookup, lookup_join, many_to_many_join

# Disable adaptive execution so partition sizes reflect the operator's own row distribution.
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    settings.BROADCAST_BYTES: "0",
    settings.HOT_GROUP_ROWS: "1000",
}


@pytest.fixture
def facts(spark):
    keys = [*[1] * 60, *[None] * 60, *[99] * 60, *range(2, 40)]
    return create_df(spark, enumerate(keys), "fact int, key int")


@pytest.fixture
def half_on_one_key(spark):
    return spark.range(0, 64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, facts, how):
    rows = [
        (1, "hot"),
        (1, "twice"),
        (None, "never"),
        *((key, "plain") for key in range(5, 60)),
    ]
    lookup_df = create_df(spark, rows, "key int, name string")
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["key"], how),
        collect_sorted_rows(facts.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("at_any_size")
def test_many_to_many_join_matches_plain_join(spark, facts):
    keys = [*[1] * 30, *[2] * 30, *[None] * 30, 99, 3]
    right_df = create_df(spark, enumerate(keys), "other int, key int")
    assert_rows_equal(
        many_to_many_join(facts, right_df, ["key"]),
        collect_sorted_rows(facts.join(right_df, "key")),
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts):
    lookup_df = spark.range(100).selectExpr(
        "int(id) AS key", "repeat('x', 1000) AS text"
    )
    lookup = Lookup(lookup_df, ["key"])
    assert 100_000 < lookup.size_bytes < 110_000
    for threshold, is_broadcast in [("110000", True), ("100000", False)]:
        with session_settings(
            spark, {**SHUFFLE_JOIN_CONF, settings.BROADCAST_BYTES: threshold}
        ):
            assert (
                "BroadcastHashJoin" in get_physical_plan(lookup.join_to(facts))
            ) == is_broadcast


def test_lookup_rejects_nested_columns_of_unknown_size(spark):
    with pytest.raises(TypeError, match="nested"):
        Lookup(spark.range(1).withColumn("list", F.array("id")), ["id"])


def test_duplicate_rows_are_distributed_across_partitions(spark, half_on_one_key):
    lookup_df = spark.range(64_000).toDF("key")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        assert get_max_partition_fraction(half_on_one_key.join(lookup_df, "key")) > 0.5
        assert (
            get_max_partition_fraction(lookup_join(half_on_one_key, lookup_df, ["key"]))
            < 0.12
        )
        assert (
            get_max_partition_fraction(
                many_to_many_join(lookup_df, half_on_one_key, ["key"])
            )
            < 0.12
        )


def test_only_keys_above_row_threshold_are_hot(spark, half_on_one_key):
    assert find_hot_keys(half_on_one_key, ["key"]) is None
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        hot_df, non_hot_df = find_hot_keys(half_on_one_key, ["key"]).split(
            half_on_one_key
        )
        assert collect_sorted_rows(hot_df.groupBy("key").count()) == [(0, 32_000)]
        assert non_hot_df.count() == 32_000


def test_number_of_detected_hot_keys_is_not_capped(spark, as_if_large):
    df = spark.range(12_000 * 21).selectExpr("id % 12000 AS key")
    _, non_hot_df = find_hot_keys(df, ["key"]).split(df)
    assert non_hot_df.isEmpty()
