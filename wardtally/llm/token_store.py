"""Write a corpus as compressed token ids and read it back.

A store's ``blocks`` directory contains Parquet files with one :mod:`range_coder` block per row.
Parquet is only the container: it lets Spark commit the files anywhere and read them in splits.

    shard           the corpus partition; documents are sorted by ``doc_id`` within and across shards
    shard_offset    the number of tokens in the shard's preceding blocks
    n_tokens        the number of tokens in this block
    doc_ids         the documents in this block; a document never spans blocks
    lengths         the number of tokens in each document
    payload         the encoded token ids

The ``index`` directory is written last and records each shard's start offset and token count.
Checksums verify the integrity of each block; the index detects missing blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardtally.llm.batches import lengths_to_offsets, map_to_table
from wardtally.llm.corpus import select_id_and_text
from wardtally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from wardtally.llm.tokenization import ID_TYPE, broadcast_encoder
from wardtally.operators.joins import lookup_join
from wardtally.sources.tables import read_parquet

BLOCK_TOKENS = 1 << 21

_BLOCKS_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("shard_offset", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)
_DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_CORRUPTION_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("problem", pa.string()),
    ]
)
_INDEX_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
# Limit row groups to a few blocks to bound reader and writer memory. Payloads are already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Documents are range-partitioned into shards, and each task encodes its shard into blocks of about
    ``block_tokens`` tokens. Blocks are independent: each can be read and verified on its own, and
    losing one does not affect the others.

    A null or empty text is stored as just ``end_id``, and an oversized text enlarges its block. Null
    ``doc_id`` values sort first; rows with a duplicate ``doc_id`` are all stored, ordered by text
    hash. Empty input produces an empty store, and other columns are ignored. The output directory
    must not already exist.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    end_token = np.array([end_id], ID_TYPE)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for documents in _group_into_blocks(
            encoder.value.documents(batches), block_tokens
        ):
            ids = np.concatenate(
                [part for _, tokens in documents for part in (tokens, end_token)]
            )
            doc_ids, lengths = zip(
                *((doc_id, len(tokens) + 1) for doc_id, tokens in documents)
            )
            row = shard, offset, len(ids), doc_ids, lengths, encode_block(ids)
            yield pa.record_batch([[value] for value in row], _BLOCKS_SCHEMA)
            offset += len(ids)

    # Including the source partition id lets a heavily duplicated row be split across shards.
    sort_keys = F.col("doc_id"), F.xxhash64("text"), F.col("origin")
    input_df = select_id_and_text(docs).withColumn("origin", F.spark_partition_id())
    shards = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = map_to_table(
        shards, encode_shard, _BLOCKS_SCHEMA, f"{path}/blocks", **_PARQUET_OPTIONS
    )

    # This unpartitioned window holds only one row per shard, i.e. per task of the job above.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_tokens = F.sum("n_tokens")
    start = F.zeroifnull(F.sum(num_tokens).over(preceding_shards)).alias("shard_start")
    blocks.groupBy("shard").agg(start, num_tokens.alias("shard_tokens")).write.parquet(
        f"{path}/index"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers. A missing or duplicate block, or a checksum mismatch, raises an error.
    """
    if mismatch := _find_index_mismatches(spark, path).first():
        raise CorruptBlockError(mismatch.problem)
    index_df = read_parquet(spark, f"{path}/index", _INDEX_SCHEMA).drop("shard_tokens")
    joined_df = lookup_join(
        read_blocks(spark, path), index_df, ["shard"], may_be_skewed=False
    )
    return joined_df.mapInArrow(_decode_batches, from_arrow_schema(_DOCUMENTS_SCHEMA))


def find_corruption(spark: SparkSession, path: str) -> DataFrame:
    """Decode the entire store and return one row per integrity error, or no rows if it is valid.

    Each row has the ``shard``, the affected ``n_tokens`` and the ``problem``. For a corrupt block,
    ``doc_ids`` lists the documents to re-encode; for a missing block they are unknown, so it is null.
    """
    corrupt_df = read_blocks(spark, path).mapInArrow(
        _find_corrupt_blocks, from_arrow_schema(_CORRUPTION_SCHEMA)
    )
    return corrupt_df.unionByName(
        _find_index_mismatches(spark, path), allowMissingColumns=True
    )


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's encoded blocks, e.g. to measure its size or select blocks to decode."""
    return read_parquet(spark, f"{path}/blocks", from_arrow_schema(_BLOCKS_SCHEMA))


def _find_index_mismatches(spark: SparkSession, path: str) -> DataFrame:
    counts_df = (
        read_blocks(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    )
    shards = (
        read_parquet(spark, f"{path}/index", _INDEX_SCHEMA)
        .join(counts_df, "shard", "full")
        .fillna(0)
    )
    return shards.where("held != shard_tokens").selectExpr(
        "shard",
        "abs(shard_tokens - held) AS n_tokens",
        "printf('Shard %d holds %d ids instead of %d', shard, held, shard_tokens) AS problem",
    )


def _group_into_blocks(
    documents: Iterable[tuple], block_tokens: int
) -> Iterator[list[tuple]]:
    block, num_tokens = [], 0
    for doc_id, ids in documents:
        block.append((doc_id, ids))
        num_tokens += len(ids) + 1
        if num_tokens >= block_tokens:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _decode_block_ids(block: dict) -> np.ndarray:
    ids = decode_block(block["payload"])
    if sum(block["lengths"]) != len(ids):
        raise CorruptBlockError("The documents' lengths do not add up to the block's")
    return ids


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        lengths = np.array(block["lengths"])
        offsets = lengths_to_offsets(lengths)
        starts = block["shard_start"] + block["shard_offset"] + offsets[:-1]
        token_bytes = [
            ids.tobytes() for ids in np.split(_decode_block_ids(block), offsets[1:-1])
        ]
        yield pa.record_batch(
            [block["doc_ids"], starts, lengths, token_bytes], _DOCUMENTS_SCHEMA
        )


def _find_corrupt_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        try:
            _decode_block_ids(block)
        except CorruptBlockError as error:
            yield pa.RecordBatch.from_pylist(
                [{**block, "problem": str(error)}], _CORRUPTION_SCHEMA
            )
