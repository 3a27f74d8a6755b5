"""Corpus table readers and shared helpers for document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally import settings
from wardtally.operators.frames import estimated_bytes
from wardtally.operators.joins import Lookup
from wardtally.sources.tables import read_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality bigint"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read texts with their language and source from ``documents.parquet``."""
    return _repartition_if_small(
        read_parquet(spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels.parquet``: ``quality`` labels (1 = good, 0 = bad) for a subset of documents."""
    return read_parquet(spark, f"{data_dir}/labels.parquet", LABELS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages and their URLs from ``pages.parquet``."""
    return read_parquet(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)


def _repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small single-file table, which would otherwise be processed by one task."""
    spark = df.sparkSession
    if (
        estimated_bytes(df) <= settings.max_split_bytes(spark)
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(settings.cores(spark), partition_key)
    return df


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null) to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_hash(*extra_cols: str) -> Column:
    """Hash a row. With the ID, this identifies distinct rows even if IDs are duplicated or null."""
    return F.xxhash64(
        F.col("doc_id").cast("bigint"), text_or_empty(), *extra_cols
    ).alias("row_hash")


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Emit each row ``num_copies`` times. A count of zero drops the row."""
    copy_indices = F.when(num_copies > 0, F.sequence(F.lit(1), num_copies))
    return df.withColumn("_turn", F.explode(copy_indices)).drop("_turn")


def apply_copy_counts(
    docs: DataFrame,
    decisions: DataFrame,
    num_copies: Column,
    identity_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop, keep or replicate documents according to ``decisions``, preserving all columns.

    ``decisions`` has one row per row of ``docs``, with ``doc_id`` and a :func:`row_hash` that
    includes ``identity_cols``. ``num_copies`` aggregates the decisions for a row and its duplicates
    into their total output count. Texts are shuffled only if the decisions that require a change
    are too large to broadcast.
    """
    join_keys = ["id", "row_hash"]
    id_or_zero = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id")
    counts = decisions.groupBy(id_or_zero, "row_hash")
    counts = counts.agg(
        F.count("*").alias("rows"), num_copies.cast("bigint").alias("copies")
    )
    changes = Lookup(counts.where("rows > 1 OR copies != 1"), join_keys)

    keyed = docs.select(
        F.struct("*").alias("doc"), id_or_zero, row_hash(*identity_cols)
    )
    joined = changes.join_to(keyed, may_be_skewed=False).fillna(
        {"rows": 1, "copies": 1}
    )
    if not changes.rows.where("rows > 1").isEmpty():
        joined = joined.where("rows = 1").union(
            joined.where("rows > 1").dropDuplicates(join_keys)
        )
    return replicate_rows(joined, F.col("copies")).select("doc.*")
