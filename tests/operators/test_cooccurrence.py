"""Test item co-occurrence statistics against brute-force pair enumeration."""

import random
from collections import defaultdict
from itertools import combinations
from statistics import correlation

import pytest

from tests.support import assert_rows_equal, create_df
from wardtally.operators import cooccurrence
from wardtally.operators.cooccurrence import (
    build_baskets,
    build_max_value_baskets,
    pair_correlations,
    pair_counts,
)
from wardtally.operators.hot_keys import find_hot_keys

CONSTANT_ITEM, FAR_ITEM = 0, 1


def make_baskets():
    rng = random.Random(4)

    def generate_value(item):
        return {CONSTANT_ITEM: 0.1, FAR_ITEM: 1e6 + rng.random()}.get(
            item, rng.gauss(0, 1)
        )

    sizes = [40, 30, 30, 12, *(rng.randrange(1, 6) for _ in range(200))]
    return [
        {item: generate_value(item) for item in rng.sample(range(-5, n + 10), n)}
        for n in sizes
    ]


def find_frequent_pairs(baskets, min_support):
    points_by_pair = defaultdict(list)
    for basket in baskets:
        for a, b in combinations(sorted(basket), 2):
            points_by_pair[a, b].append((basket[a], basket[b]))
    return {
        pair: points
        for pair, points in points_by_pair.items()
        if len(points) >= min_support
    }


def create_basket_entries_df(spark, baskets):
    """Create a DataFrame of basket entries, adding exact and lower-valued duplicates."""
    rows = [
        (basket_id, *entry)
        for basket_id, basket in enumerate(baskets)
        for entry in basket.items()
    ]
    lower_value_rows = [
        (basket_id, item, value - 1) for basket_id, item, value in rows[::4]
    ]
    return create_df(
        spark,
        rows + rows[::3] + lower_value_rows,
        "number int, item long, value double",
    )


@pytest.fixture(params=["whole", "in small steps"])
def any_step_size(request, monkeypatch):
    if request.param != "whole":
        monkeypatch.setattr(cooccurrence, "BLOCK_ENTRIES", 50)
        monkeypatch.setattr(cooccurrence, "STEP_PRODUCTS", 20)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("min_shared", [1, 3, 8])
def test_pair_counts(spark, min_shared):
    baskets = make_baskets()
    frequent_pairs = find_frequent_pairs(baskets, min_shared)
    expected = [(*pair, len(points)) for pair, points in frequent_pairs.items()]
    baskets_df = build_baskets(create_basket_entries_df(spark, baskets), "number")
    assert_rows_equal(pair_counts(baskets_df, min_shared), expected)


@pytest.mark.usefixtures("at_any_size", "any_step_size")
def test_pair_correlations(spark):
    baskets = make_baskets()
    expected = [
        (
            *pair,
            len(points),
            None if CONSTANT_ITEM in pair else correlation(*zip(*points)),
        )
        for pair, points in find_frequent_pairs(baskets, 6).items()
    ]
    entries_df = create_basket_entries_df(spark, baskets)
    baskets_df = build_max_value_baskets(
        entries_df, "number", find_hot_keys(entries_df, ["number"])
    )
    assert_rows_equal(pair_correlations(baskets_df, 6), expected)


def test_large_basket_does_not_materialize_all_pairs(spark):
    large_basket = spark.range(100_000).selectExpr("0 AS number", "id AS item")
    small_basket = create_df(spark, [(1, 5), (1, 6), (1, -1)], "number int, item long")
    assert_rows_equal(
        pair_counts(build_baskets(large_basket.union(small_basket), "number"), 2),
        [(5, 6, 2)],
    )
