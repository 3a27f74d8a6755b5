"""Shingle sets of texts and their MinHash signatures."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    map_to_table,
    find_run_starts,
    hash_words,
)

_CHUNK_BYTES = 2 << 20
_SHINGLES_PER_BATCH = 512
# Maximum probability that the signature filter rejects a pair at the similarity threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7

Numbers = TypeVar("Numbers", Column, np.ndarray)

_SKETCHES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("row_hash", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_digest", pa.binary()),
        ("signature", pa.list_(pa.int32())),
    ]
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A signature holds the minima of ``bands * rows`` hash functions. With the defaults, the
    probability that two texts share no band is 5e-6 at 75% similarity and 5e-8 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    seed: int = 0

    @property
    def length(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions, which similar texts almost always reach."""
        n, p = self.length, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(
            cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE for cdf in itertools.accumulate(pmf)
        )

    def is_alike(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether ``100 * overlap >= percent * union``, given the sum of the two set sizes."""
        return overlap * (100 + self.percent) >= size_sum * self.percent

    def buckets(self) -> Column:
        """Return an array column with the LSH bucket for each band of ``signature``."""
        band_exprs = (
            f"xxhash64({band}, slice(signature, {band * self.rows + 1}, {self.rows}))"
            for band in range(self.bands)
        )
        return F.expr(f"array({', '.join(band_exprs)})")

    def sketch(
        self, df: DataFrame, path: str, with_shingles: bool = False
    ) -> DataFrame:
        """Write each row's ``doc_id``, ``row_hash`` and the sketch of its ``text`` to ``path``.

        A sketch consists of ``n_shingles``, a 128-bit ``set_digest`` and the ``signature``. If
        ``with_shingles`` is set, it also includes the full set of ``shingles`` as 64-bit hashes.
        """
        shingle_fields = [("shingles", pa.list_(pa.int64()))] if with_shingles else []
        schema = pa.schema([*_SKETCHES_SCHEMA, *shingle_fields])

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hash_functions = _HashFunctions(self.length, self.seed)
            for chunk in split_batches(batches, _CHUNK_BYTES):
                shingle_sets = compute_shingle_sets(chunk["text"], self.shingle_words)
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                signatures = np.concatenate(
                    [hash_functions.minima(shingles) for shingles in shingle_sets]
                )
                columns = [
                    chunk["doc_id"],
                    chunk["row_hash"],
                    sizes,
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                    to_list_array(
                        signatures, np.arange(len(shingle_sets) + 1) * self.length
                    ),
                ]
                if with_shingles:
                    columns.append(
                        to_list_array(
                            np.concatenate(shingle_sets).view(np.int64),
                            lengths_to_offsets(sizes),
                        )
                    )
                yield pa.record_batch(columns, schema)

        return map_to_table(df, sketch_batches, schema, path)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text shorter than ``width`` yields one shingle of all its words. A text without words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    lengths = np.diff(offsets)
    remaining_words = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    hashes = word_hashes.copy()
    for shift in range(1, width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes[:-shift] += word_hashes[shift:] * (remaining_words[:-shift] > shift)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [doc_hashes[find_run_starts(doc_hashes)] for doc_hashes in sorted_hashes]


class _HashFunctions:
    """Universal multiply-add-shift hash functions over the upper 32 bits of shingle hashes."""

    def __init__(self, count: int, seed: int) -> None:
        coefficients = [
            xxhash.xxh3_64_intdigest(b"%d" % i, seed) for i in range(2 * count)
        ]
        factors, self._addends = np.array(coefficients, np.uint64).reshape(2, count, 1)
        self._factors = factors | np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low 32 bits of each minimum as its fingerprint; the high bits decide the order."""
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashes = self._factors * keys[start : start + _SHINGLES_PER_BATCH]
            hashes += self._addends
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes.astype(np.int32)
