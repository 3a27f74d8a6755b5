"""Each pipeline stage processes the output of the previous stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from wardtally.llm.tokenization import tokenizer_path
from wardtally.workspace import stage

HIGH_QUALITY_DOCS = [
    (100 + n, generate_text(100 + n, 1 + n**2 // 20), f"source {n % 2}")
    for n in range(100)
]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(n, 60).upper().replace(" ", "!! "), f"source {n % 2}")
    for n in range(40)
]
EXACT_DUPLICATE = (300, HIGH_QUALITY_DOCS[90][1].replace(" ", "  ", 3), "source 0")
NEAR_DUPLICATE = (301, HIGH_QUALITY_DOCS[91][1] + " and so on", None)


def write_corpus(spark, corpus_dir, rows):
    labels = [(row[0], 1) for row in HIGH_QUALITY_DOCS] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:30]
    ]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            *EDGE_CASE_ROWS,
            *HIGH_QUALITY_DOCS,
            *LOW_QUALITY_DOCS,
            EXACT_DUPLICATE,
            NEAR_DUPLICATE,
        ],
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    counts_by_stage, input_dtypes = {}, docs.dtypes
    for name, transform in filters:
        docs = stage(transform(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))
        )

    assert counts_by_stage["quality"] == Counter(
        row[0]
        for row in [
            *EDGE_CASE_ROWS[3:],
            *HIGH_QUALITY_DOCS,
            EXACT_DUPLICATE,
            NEAR_DUPLICATE,
        ]
    )
    assert counts_by_stage["exact_dedup"] == counts_by_stage["quality"] - Counter(
        [7, 300]
    )
    assert counts_by_stage["near_dedup"] == counts_by_stage["exact_dedup"] - Counter(
        [301]
    )
    assert set(counts_by_stage["mixing"]) <= set(counts_by_stage["near_dedup"])
    # These sources have 8,000 words each and targets of 1/6 and 1/3 of the 56,000-word budget.
    assert {counts_by_stage["mixing"][row[0]] for row in HIGH_QUALITY_DOCS[0::2]} == {
        1,
        2,
    }
    assert {counts_by_stage["mixing"][row[0]] for row in HIGH_QUALITY_DOCS[1::2]} == {
        2,
        3,
    }

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    token_counts = Counter()
    for doc_id, text in collect_sorted_rows(docs.select("doc_id", "text")):
        token_counts[doc_id] += (
            len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        )
    pieces = pack(spark, docs, corpus_dir).selectExpr("inline(pieces)")
    assert_rows_equal(pieces.groupBy("doc_id").sum("length"), token_counts.items())


@pytest.mark.parametrize(
    "rows",
    [[], [*HIGH_QUALITY_DOCS[::2], *LOW_QUALITY_DOCS, EXACT_DUPLICATE]],
    ids=["empty", "one source"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    sequences = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    packed_doc_ids = sequences.selectExpr("explode(doc_ids)").distinct()
    assert_rows_equal(
        packed_doc_ids, [row[:1] for row in rows if row in HIGH_QUALITY_DOCS]
    )
