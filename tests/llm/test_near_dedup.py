"""Near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal
from wardtally.llm import near_dedup
from wardtally.llm.corpus import row_hash
from wardtally.llm.minhash import MinHash, compute_shingle_sets
from wardtally.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from wardtally.llm.queries import near_duplicate_groups


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@pytest.fixture
def pairs_tried(monkeypatch):
    counts = []
    original_method = near_dedup._EdgeSearch._alike

    def record_pair_count(search, pairs):
        counts.append(pairs.count())
        return original_method(search, pairs)

    monkeypatch.setattr(near_dedup._EdgeSearch, "_alike", record_pair_count)
    return counts


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé É\t\n\x0b\x1c\u00a0", max_size=40), min_size=2, max_size=4)
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(texts), 5)
    ]
    unhashed = [get_shingles(text) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(hashed[0] & hashed[1]) == len(unhashed[0] & unhashed[1])


def test_signature_match_counts_follow_binomial_distribution(spark, tmp_path):
    # Each pair has 60 of its 80 shingles in common.
    rows = [
        (2 * n + k, make_numbered_words(f"p{n}w", 10 * k, 74 + 10 * k))
        for n in range(300)
        for k in (0, 1)
    ]
    docs = documents(spark, rows).select("*", row_hash())
    sketches = MinHash().sketch(docs, f"{tmp_path}/sketches").toArrow()
    signatures = np.array(sketches.sort_by("doc_id")["signature"].to_pylist())
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(96, abs=1)
    assert match_counts.std() == pytest.approx(24**0.5, rel=0.15)
    assert match_counts.min() >= MinHash().least_agreement


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        *[(1, make_numbered_words("a", 0, 74)), (2, make_numbered_words("A", 10, 84))],
        *[(3, make_numbered_words("b", 0, 74)), (4, make_numbered_words("b", 10, 85))],
        *[(30 - n, make_numbered_words("c", 8 * n, 8 * n + 100)) for n in range(12)],
        *[
            (40, "Too few  words"),
            (41, "too few\nwords"),
            (42, "too few"),
            (43, "É"),
            (44, "é"),
        ],
    ]
    groups = find_near_duplicates(documents(spark, rows)).drop("row_hash")
    assert_rows_equal(groups, brute_force_near_duplicates(rows))
    assert_rows_equal(
        groups.where("kept").select("doc_id"), zip([1, 3, 4, 19, 40, 42, 43, 44])
    )


def test_finds_all_edges_in_oversized_buckets(spark, monkeypatch, pairs_tried):
    """With one hash per band and poor pivots, most edges must come from tiled comparisons."""
    rng = random.Random(1)
    base_words = generate_text(1, 90).split()
    rows = []
    for doc_id in range(120):
        words = list(base_words)
        for index in rng.sample(range(90), 4 if doc_id < 40 else rng.randint(1, 3)):
            words[index] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    monkeypatch.setattr(near_dedup, "_CROWDED", 1)
    groups = find_near_duplicates(
        documents(spark, rows), MinHash(bands=16, rows=1), tile=32
    )
    assert_rows_equal(groups.drop("row_hash"), brute_force_near_duplicates(rows))
    assert len(pairs_tried) > 1, "a second round of pivots was expected"


def test_large_group_and_shared_passage_avoid_all_pairs_comparison(
    spark, as_if_large, pairs_tried
):
    page = generate_text(1, 150)
    passage = generate_text(2, 60)
    rows = [(n, f"{page} visitor {n}") for n in range(300)]
    rows += [(300 + n, f"{passage} {generate_text(1000 + n, 30)}") for n in range(300)]
    rows += [(600 + n, generate_text(3, 50)) for n in range(300)]
    groups = find_near_duplicates(documents(spark, rows))
    expected = [(n, 0 if n < 300 else min(n, 600)) for n in range(900)]
    assert_rows_equal(groups.select("doc_id", "component_id"), expected)
    assert sum(pairs_tried) < 8 * len(rows)


def test_groups_templated_pages_without_tiled_comparison(spark, monkeypatch):
    """Pages with few unique words are near-duplicates; the rest fall just below the threshold."""
    template = make_numbered_words("t", 0, 100)
    rows = [
        (n, f"{template} {make_numbered_words(f'own{n}-', 0, 31 - n // 8)}")
        for n in range(200)
    ]
    monkeypatch.delattr(near_dedup._EdgeSearch, "_links_in_tiles")
    groups = find_near_duplicates(documents(spark, rows), tile=4)
    assert_rows_equal(groups.drop("row_hash"), brute_force_near_duplicates(rows))


def test_deduplicates_edge_case_rows(spark):
    extra_rows = [
        (20, EDGE_CASE_ROWS[5][1] + " and more"),
        (21, generate_text(80, 30)),
        (22, generate_text(9, 30)),
    ]
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), {*EDGE_CASE_ROWS, extra_rows[2]}
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), "near_duplicate_groups", sample_dir
    )
