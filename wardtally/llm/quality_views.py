"""Fixed-width content and metadata feature vectors for the document quality classifiers."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.batches import (
    split_batches,
    map_to_table,
    flatten_text_bytes,
    find_run_starts,
    hash_words,
)
from wardtally.llm.corpus import row_hash, text_or_empty

VIEWS = ("content", "metadata")
# Each feature is quantized to one byte; this value represents 1.0.
FEATURE_SCALE = 255

_CHUNK_BYTES = 2 << 20
_WORD_BUCKETS = 512
_FIELD_BUCKETS = 64
_CHARACTER_CLASSES = [
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,;:'\"()-",
        "!#$%&*+/<=>?@[\\]^_`{|}~",
    )
]

_FEATURES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("row_hash", pa.int64()),
        ("has_words", pa.bool_()),
        *((view, pa.binary()) for view in VIEWS),
    ]
)


def extract_document_features(
    docs: DataFrame, fields: Sequence[str], path: str
) -> DataFrame:
    """Write each row's ``doc_id``, ``row_hash``, ``has_words`` and two feature views to ``path``.

    ``content`` describes the text: hashed word frequencies, character frequencies and repetition.
    ``metadata`` holds what an index could provide without reading the page: the values of
    ``fields``, the raw and compressed sizes, the line count and the mean line length.
    """
    field_hashes = [
        F.xxhash64(F.lit(field), F.col(field).cast("string")) for field in fields
    ]
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        row_hash(*fields),
        text_or_empty().alias("text"),
        F.array(*field_hashes).cast("array<bigint>").alias("fields"),
    )
    return map_to_table(input_df, _extract_batch_features, _FEATURES_SCHEMA, path)


def to_feature_matrix(view: pa.Array) -> np.ndarray:
    """Convert a non-empty view to a matrix: one row per document, values 0 to ``FEATURE_SCALE``."""
    return flatten_text_bytes(view)[0].reshape(len(view), -1)


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for chunk in split_batches(batches, _CHUNK_BYTES):
        texts, word_hashes = (
            np.split(values, offsets[1:-1])
            for values, offsets in (
                flatten_text_bytes(chunk["text"]),
                hash_words(chunk["text"]),
            )
        )
        has_words = [len(hashes) > 0 for hashes in word_hashes]
        content = [
            _extract_content_features(text, hashes)
            for text, hashes in zip(texts, word_hashes)
        ]
        metadata = [
            _metadata(text, len(compressor.compress(text)), field_hashes)
            for text, field_hashes in zip(texts, chunk["fields"].to_pylist())
        ]
        columns = [chunk["doc_id"], chunk["row_hash"], has_words, content, metadata]
        yield pa.record_batch(columns, _FEATURES_SCHEMA)


def _extract_content_features(text: np.ndarray, word_hashes: np.ndarray) -> bytes:
    """Encode relative frequencies as square roots so that small values survive quantization."""
    char_freqs = np.bincount(np.minimum(text, 127), minlength=128) / max(len(text), 1)
    buckets = np.bincount(
        (word_hashes % _WORD_BUCKETS).astype(np.intp), minlength=_WORD_BUCKETS
    )
    bigrams = word_hashes[:-1] * np.uint64(31) + word_hashes[1:]
    repeats = [
        len(ngrams) - len(find_run_starts(np.sort(ngrams)))
        for ngrams in (word_hashes, bigrams)
    ]
    word_counts = np.concatenate([buckets, repeats, [max(buckets.max() - 1, 0)]])
    class_freqs = [char_freqs[char_class].sum() for char_class in _CHARACTER_CLASSES]
    features = np.concatenate(
        [[1], word_counts / max(len(word_hashes), 1), char_freqs, class_freqs]
    )
    return np.rint(FEATURE_SCALE * np.sqrt(features)).astype(np.uint8).tobytes()


def _metadata(text: np.ndarray, compressed_size: int, field_hashes: list[int]) -> bytes:
    """Encode the fields as hash buckets and each text metric as one-hot bins.

    The compression ratio depends on page size, so the two are also included as a feature cross.
    """
    size = max(len(text), 1)
    num_lines = 1 + np.count_nonzero(text == ord("\n"))
    size_bin = min(int(math.log2(size) / 2), 9)
    compression_bin = min(int(20 * compressed_size / size), 19)
    metrics = [
        (0, 1),
        (math.log2(size), 20),
        (math.log2(num_lines), 12),
        (2 * math.log2(max(size / num_lines, 1)), 28),
        (40 * compressed_size / size, 40),
        (20 * size_bin + compression_bin, 200),
    ]
    features = bytearray(_FIELD_BUCKETS)
    for value in field_hashes:
        features[value % _FIELD_BUCKETS] = FEATURE_SCALE
    for value, num_bins in metrics:
        features += bytes(num_bins)
        features[min(int(value), num_bins - 1) - num_bins] = FEATURE_SCALE
    return bytes(features)
