"""Queries that run each operator with production parameters on a corpus directory's full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.llm.corpus import read_documents, read_labels, read_pages
from wardtally.llm.exact_dedup import find_exact_duplicates
from wardtally.llm.licenses import scan_licenses
from wardtally.llm.mixing import plan_mix
from wardtally.llm.near_dedup import find_near_duplicates
from wardtally.llm.packing import pack_documents, explode_pieces
from wardtally.llm.quality import score_quality
from wardtally.llm.token_store import read_token_store, write_token_store
from wardtally.llm.tokenization import tokenizer_path
from wardtally.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from wardtally.workspace import scratch_folder

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as range-coded token ids, then read back one summary row for each."""
    store_path = f"{output_dir or scratch_folder(spark)}/token_store"
    docs = read_documents(spark, data_dir)
    write_token_store(docs, store_path, tokenizer_path(STORE_TOKENIZER), STORE_END_ID)
    stored_df = read_token_store(spark, store_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    docs = read_documents(spark, data_dir)
    pieces = explode_pieces(
        pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_hash")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its connected component at similarity >= 75%."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("row_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of high quality."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    return score_quality(docs, labels).drop("row_hash")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in a data mix with source weights cycling 1, 2, 3."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).drop("row_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return apply_url_rules(
        read_pages(spark, data_dir), create_rules_df(spark, URL_RULES)
    )
