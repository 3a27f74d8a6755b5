"""Source mixing meets each source's target with unbiased, deterministic sampling."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    collect_sorted_rows,
)
from wardtally.llm.mixing import mix_sources, plan_mix, compute_source_targets
from wardtally.llm.queries import source_mix


def words(count):
    return "w " * count


def compute_expected_targets(sizes, weights, total):
    """Iteratively cap sources at their upsampling limit and redistribute the remaining budget."""
    capped = set()
    while True:
        remaining = total - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_limit = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_limit:
            return targets
        capped |= over_limit


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        rate = rows[0].target / (rows[0].source_size or 1)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1.01
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [
        (1, words(900), "B"),
        (2, words(10), "a"),
        (3, words(80), "é"),
        (4, words(10), None),
    ]
    plan = plan_mix(documents(spark, rows), (1, 2, 3))
    assert_rows_equal(
        plan.select("source", "target"),
        [("B", 700.0), ("a", 30.0), ("é", 240.0), (None, 30.0)],
    )
    assert_rows_equal(plan.where("doc_id > 1").select("copies").distinct(), [(3,)])


def test_applies_named_weights_with_reduced_budget(spark):
    rows = [
        (n, words(10), source) for n, source in enumerate(["a", "b", "c", None] * 10)
    ]
    plan = plan_mix(documents(spark, rows), {"a": 3, None: 1, "absent": 5}, budget=0.5)
    totals = plan.groupBy("source", "target").sum("taken")
    assert_rows_equal(
        totals, [("a", 150.0, 150), (None, 50.0, 50), ("b", 0.0, 0), ("c", 0.0, 0)]
    )


def test_mix_avoids_skew_and_is_independent_of_input_partitioning(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (n, words(rng.randint(0, 60)), "hot" if n % 4 else f"s{n % 5}")
        for n in range(2000)
    ]
    plan = plan_mix(documents(spark, rows), (1, 2, 3))
    assert_near_targets(plan.collect())
    assert get_max_partition_fraction(plan) < 0.25
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_mix(documents(spark, rows[::-1], 7), (1, 2, 3))
    )


def test_high_cardinality_sources_are_distributed_with_deterministic_targets(
    spark, as_if_large
):
    rng = random.Random(1)
    names = [*(f"host{n:04d}" for n in range(3000)), None]
    sizes = {name: int(rng.paretovariate(0.7)) - 1 for name in names}
    sources = create_df(spark, sizes.items(), "source string, source_size bigint")
    targets = compute_source_targets(sources, (1, 2, 3))

    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    expected = compute_expected_targets(sizes, weights, sum(sizes.values()))
    assert_rows_equal(targets.select("source", "target"), expected.items())
    assert get_max_partition_fraction(targets.where("target >= 0")) < 0.25
    assert collect_sorted_rows(targets) == collect_sorted_rows(
        compute_source_targets(sources.repartition(3), (1, 2, 3))
    )


def test_caps_weighted_sources_when_budget_exceeds_capacity(spark):
    sources = create_df(
        spark, [("a", 10), ("b", 0), ("c", 500)], "source string, source_size long"
    )
    targets = compute_source_targets(sources, {"a": 0.1, "b": 0.9}).select(
        "source", "target"
    )
    assert_rows_equal(targets, [("a", 30.0), ("b", 0.0), ("c", 0.0)])
    assert_rows_equal(
        compute_source_targets(sources, [0]).select("target").distinct(), [(0.0,)]
    )


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": float("nan")}, [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        compute_source_targets(
            create_df(spark, [], "source string, source_size long"), weights
        )


def test_random_offset_makes_sampling_unbiased(spark):
    rows = [(n, words(1 + n % 2), f"s{n // 2}") for n in range(2000)]
    plans = [
        plan_mix(documents(spark, rows), [1], budget=0.3, seed=seed) for seed in (0, 1)
    ]
    for _, mean in collect_sorted_rows(plans[0].groupBy("size").avg("copies")):
        assert mean == pytest.approx(0.3, abs=0.05)
    assert collect_sorted_rows(plans[0]) != collect_sorted_rows(plans[1])


def test_mix_matches_planned_copies_for_edge_case_rows(spark):
    rows = [
        (*row, "rare" if row[0] in (7, 8, None) else None) for row in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (30, None, "wordless")]))
    plan = plan_mix(docs, (1, 2, 3)).collect()
    mix = mix_sources(docs, (1, 2, 3))
    assert_near_targets(plan)
    assert mix.dtypes == docs.dtypes
    counts = Counter(doc_id for (doc_id,) in collect_sorted_rows(mix.select("doc_id")))
    assert counts == Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (counts[7], counts[8], counts[None], counts[30]) == (6, 6, 3, 0)
    assert_native_plan(mix)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(mix_sources(documents(spark, []), (1, 2, 3)), [])


def test_sample_meets_source_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    sizes = {row.source: row.source_size for row in plan}
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    targets = compute_expected_targets(sizes, weights, sum(sizes.values()))
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert_near_targets(plan)
