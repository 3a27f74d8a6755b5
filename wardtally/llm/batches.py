"""Utilities for processing Arrow text batches in bounded-size chunks within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wardtally.operators.frames import rebind_to_session
from wardtally.session import clone_session
from wardtally.sources.tables import read_parquet

# Spark's default limit is 64 MB, and both the JVM and the worker hold several copies of a batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_to_table(
    rows: DataFrame, kernel: Kernel, schema: pa.Schema, path: str, **options: str
) -> DataFrame:
    """Apply a kernel to text rows in small batches, write the result to Parquet and read it back.

    ``options`` are passed to the Parquet writer. The caller's session is not modified.
    """

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        # The worker is reused by later jobs, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    spark = rows.sparkSession
    spark_schema = from_arrow_schema(schema)
    rows = rebind_to_session(clone_session(spark, _SMALL_BATCH_CONF), rows)
    rows.mapInArrow(run_and_release, spark_schema).write.options(**options).parquet(
        path
    )
    return read_parquet(spark, path, spark_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with roughly ``chunk_bytes`` of text each."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            chunk_starts = find_run_starts(
                (np.cumsum(sizes) - sizes) // chunk_bytes
            ).tolist()
            for start, end in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets that delimit each text.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    # Leading or trailing whitespace produces an empty token.
    empty = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return hashes[
        np.delete(encoded.indices.to_numpy(), empty)
    ], offsets - empty.searchsorted(offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their list offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
