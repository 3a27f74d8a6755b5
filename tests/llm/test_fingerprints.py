"""Merkle root hashes detect text changes, and mismatched subtrees locate the edits."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from wardtally.llm.fingerprints import (
    Edit,
    MerkleTreeBuilder,
    compare_versions,
    fingerprint_documents,
    locate_edits,
)

TEXT_FRAGMENTS = ["A. ", "B! ", "c", "😀", "\n", "\n\n", ".", " "]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


def tree(text):
    return MerkleTreeBuilder().tree(text)


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_applying_edits_reconstructs_new_text(old, new):
    edits = locate_edits(tree(old), tree(new))
    rebuilt = old
    for edit in reversed(edits):
        rebuilt = (
            rebuilt[: edit.start]
            + new[edit.new_start : edit.new_end]
            + rebuilt[edit.end :]
        )
    assert rebuilt == new
    assert (tree(old).digest == tree(new).digest) == (old == new) == (not edits)
    assert tree(old).length == len(old)


def test_locates_edits_at_sentence_granularity():
    old = "One. Two.\nThree. Four.\n\nFive.\nSix."
    new = "Zero.\nOne. Two.\nThree. 4.\n\nSix."
    expected = [Edit(0, 0, 0, 6), Edit(17, 30, 23, 27)]
    assert locate_edits(tree(old), tree(new)) == expected


def test_insertion_changes_only_one_section_digest():
    text = generate_text(1, 20_000)
    old = tree(text)
    new = tree("A new first paragraph.\n" + text)
    assert len(old.parts) > 20
    assert (
        len({part.digest for part in new.parts} - {part.digest for part in old.parts})
        == 1
    )


def test_fingerprints_edge_case_rows(spark):
    fingerprints = fingerprint_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (doc_id, tree(text or "").digest.hex()) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(fingerprints.select("doc_id", "fingerprint"), expected)
    assert len({root for _, root in expected}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )


def test_compare_versions_preserves_other_columns(spark):
    long_text = generate_text(1, 40_000)
    pairs = [
        (None, ""),
        ("Aa. Bb. ", "Aa. Cc. "),
        ("Aa. Bb. ", "Aa. Cc. "),
        ("x", None),
    ]
    df = create_df(spark, [*pairs, (long_text, long_text)], "old string, new string")
    compared = compare_versions(with_conflicting_columns(df), "old", ["new"])
    is_unchanged = F.col("old") == F.col("new.fingerprint")
    assert_rows_equal(
        compared.select(is_unchanged, "new.likeness", F.size("new.edits"), "digest"),
        [
            *[(True, 1.0, 0, "digest"), (False, 0.5, 1, "digest")] * 2,
            (False, 0.0, 1, "digest"),
        ],
    )


def test_compare_versions_accepts_persisted_tree(spark, tmp_path):
    docs = documents(spark, [(1, "Aa. Bb.\nCc."), (2, "")])
    fingerprint_documents(docs).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t").withColumn("new", F.lit("Aa. Xx.\nCc."))
    edits = compare_versions(df, "tree", ["new"]).select(
        "doc_id", F.inline("new.edits")
    )
    assert collect_sorted_rows(edits) == [(1, 4, 8, 4, 8), (2, 0, 0, 0, 11)]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(fingerprint_documents(documents(spark, [])), [])
    assert_rows_equal(compare_versions(documents(spark, []), "text", ["source"]), [])
