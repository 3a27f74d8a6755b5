"""Sort-based exact deduplication on full document text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.llm.batches import map_to_table
from wardtally.llm.corpus import select_id_and_text, row_hash, apply_copy_counts
from wardtally.workspace import scratch_folder

# Length of the text prefix in the range partitioning key. The digest replaces the remaining bytes,
# which keeps the sample small while still distinguishing texts with a long common prefix.
_RANGE_PREFIX_BYTES = 32

_SORTED_ROWS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("row_hash", pa.int64()),
        ("digest", pa.binary()),
        ("slice", pa.int32()),
        ("run", pa.int64()),
        ("opens_run", pa.bool_()),
        ("edge", pa.binary()),
    ]
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after :func:`normalise_whitespace`.

    Texts are range partitioned on sampled boundaries, and Spark's external sort makes duplicates
    adjacent, smallest ID first. A single pass then compares adjacent texts byte for byte. The ID is
    part of the partition key, so a very large group spans several partitions and is merged by
    comparing the texts at partition boundaries. Equality never relies on a digest alone.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest ID in its group),
    ``group_size``, ``kept``, the ``text_sha256`` of the normalised text, and ``row_hash``.

    Null text is treated as empty, and texts of any length are compared in full. Exactly one row per
    group is kept, even if the smallest ID is duplicated. A null ID is kept only if the group has no
    non-null ID. Empty input produces no rows, and other columns are ignored.
    """
    path = f"{scratch_folder(docs.sparkSession)}/sorted"
    rows = map_to_table(
        _sort_by_content(docs), _mark_duplicate_runs, _SORTED_ROWS_SCHEMA, path
    )
    runs = rows.groupBy("slice", "run").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Each partition has at most two boundary runs.
    boundary_texts = (
        rows.where("edge IS NOT NULL").select("slice", "run", "edge").distinct()
    )
    text_window = Window.partitionBy("edge")
    group_stats = F.struct(
        F.min("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("size"),
        F.min("slice").over(text_window).alias("first_slice"),
    )
    boundary_runs = runs.join(boundary_texts, ["slice", "run"])
    merged_runs = boundary_runs.select("slice", "run", group_stats.alias("whole"))
    return (
        rows.join(runs, ["slice", "run"])
        .join(F.broadcast(merged_runs), ["slice", "run"], "left")
        .selectExpr(
            "doc_id",
            "coalesce(whole.keep_id, keep_id) AS keep_id",
            "coalesce(whole.size, group_size) AS group_size",
            "opens_run AND slice = coalesce(whole.first_slice, slice) AS kept",
            "lower(hex(digest)) AS text_sha256",
            "row_hash",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return apply_copy_counts(docs, find_exact_duplicates(docs), F.count_if("kept"))


def _sort_by_content(docs: DataFrame) -> DataFrame:
    rows = select_id_and_text(docs).select(
        "doc_id",
        row_hash(),
        normalise_whitespace(F.col("text")).cast("binary").alias("content"),
        # Salt with the source partition ID so that a heavily duplicated row can span partitions.
        F.spark_partition_id().alias("origin"),
    )
    rows = rows.withColumns(
        {
            "head": F.substring("content", 1, _RANGE_PREFIX_BYTES),
            "digest": F.unhex(F.sha2("content", 256)),
        }
    )
    id_order = F.asc_nulls_last("doc_id"), "row_hash"
    return (
        rows.repartitionByRange("head", "digest", *id_order, "origin")
        .sortWithinPartitions("head", "digest", "content", *id_order)
        .select("doc_id", "row_hash", "digest", "content")
    )


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of equal texts in a sorted partition, retaining only its first and last text."""
    non_empty = (batch for batch in batches if batch.num_rows)
    batch, previous_text, run_count = next(non_empty, None), None, 0
    while batch is not None:
        texts = batch["content"]
        next_batch = next(non_empty, None)
        is_run_start = np.empty(len(texts), bool)
        is_run_start[0] = texts[0].as_py() != previous_text
        is_run_start[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_ids = run_count + np.cumsum(is_run_start)

        boundary_texts = [None] * len(texts)
        if previous_text is None:
            boundary_texts[0] = texts[0].as_py()
        if next_batch is None:
            boundary_texts[-1] = texts[-1].as_py()
        partition_ids = np.full(len(texts), TaskContext.get().partitionId(), np.int32)
        passthrough = batch["doc_id"], batch["row_hash"], batch["digest"]
        yield pa.record_batch(
            [*passthrough, partition_ids, run_ids, is_run_start, boundary_texts],
            _SORTED_ROWS_SCHEMA,
        )
        batch, previous_text, run_count = next_batch, texts[-1].as_py(), run_ids[-1]
