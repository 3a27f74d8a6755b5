"""Tests that exact deduplication keeps one row per group of duplicate texts."""

import hashlib

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    session_settings,
)
from wardtally.llm import exact_dedup
from wardtally.llm.batches import map_to_table
from wardtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from wardtally.llm.queries import exact_duplicate_groups

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def test_normalizes_only_ascii_whitespace(spark):
    rows = [
        (5, "a b"),
        (3, "a \t\r\n b"),
        (9, "a\x0bb"),
        (1, "a b "),
        (2, "A b"),
        (4, "a\u00a0b"),
    ]
    groups_df = find_exact_duplicates(documents(spark, rows))
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (1, 2, 4)]
    assert_rows_equal(
        groups_df.select(*RESULT_COLUMNS),
        [(3, 3, 3, True), (5, 3, 3, False), (9, 3, 3, False), *singletons],
    )
    assert_rows_equal(
        groups_df.where("doc_id = 3").select("text_sha256"),
        [[hashlib.sha256(b"a b").hexdigest()]],
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[5][1]
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text + " "),
        (21, long_text + "\n"),
        (22, generate_text(9, 30)),
    ]
    assert_rows_equal(
        find_exact_duplicates(with_conflicting_columns(documents(spark, rows))).select(
            *RESULT_COLUMNS
        ),
        [
            *[(1, 1, 2, True), (2, 1, 2, False)],
            *[(7, 7, 2, True), (7, 7, 2, False)],
            *[(20, 20, 2, True), (21, 20, 2, False)],
            *[(22, 22, 2, True), (None, 22, 2, False)],
            *[(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, 8, 8, -(2**62))],
        ],
    )


def test_skewed_group_is_split_across_slices_and_merged(spark, monkeypatch):
    hot_key_rows = [(n, "the same") for n in range(10, 1010)] + [
        (10, "the same")
    ] * 1000
    other_rows = [(2000 + n, f"text {n // 2}") for n in range(400)]
    staged_dfs = []

    def map_to_table_spy(*args):
        staged_dfs.append(map_to_table(*args))
        return staged_dfs[0]

    monkeypatch.setattr(exact_dedup, "map_to_table", map_to_table_spy)
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        actual = collect_sorted_rows(
            find_exact_duplicates(
                documents(spark, hot_key_rows + other_rows, 8)
            ).select(*RESULT_COLUMNS)
        )

    expected = [
        (doc_id, 10, 2000, index == 0) for index, (doc_id, _) in enumerate(hot_key_rows)
    ]
    expected += [
        (doc_id, doc_id // 2 * 2, 2, doc_id % 2 == 0) for doc_id, _ in other_rows
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(staged_dfs[0].groupBy("slice").count())
        )
        < 600
    )


def test_deduplication_preserves_all_columns(spark, at_any_size):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9, "one"), (4, "one")])
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        (doc_id, text, "copies") for doc_id, text in EDGE_CASE_ROWS if doc_id != 2
    }
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "copies"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_exact_duplicates(documents(spark, [])), [])


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        exact_duplicate_groups(spark, sample_dir), "exact_duplicate_groups", sample_dir
    )
