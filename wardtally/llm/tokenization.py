"""Tokenize text in Spark tasks using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from wardtally.llm.batches import (
    lengths_to_offsets,
    split_batches,
    expand_ranges,
    flatten_text_bytes,
)
from wardtally.sources.filesystem import Location

# Token ids are stored and checksummed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 64
_WORDS_PER_LOOKUP = 1 << 16

# With these normalizers and pre-tokenizers, a token never spans a word and the whitespace, period
# or comma after it, and the following text is tokenized independently of the preceding text.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of the named vocabulary file. The directory defaults to $TOKENIZER_DIR."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an :class:`Encoder` to the executors. Its size is that of the vocabulary file.

    A path without a scheme refers to a local file on the submitting machine.
    """
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(
        _PickleByValue(Encoder(Location(spark, uri).read_text()))
    )


class _PickleByValue:
    """Serializes the wrapped object with its class definition, which a plain broadcast omits."""

    def __init__(self, obj: object) -> None:
        self._held = obj

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._held),)


class Encoder:
    """Produces the same ids as running ``tokenizers`` on whole texts, without special tokens.

    Most words in a corpus are repeats. If the tokenizer encodes each word independently, the ids of
    about ``remembered_words`` words are cached and only cache misses are passed to the library.
    Otherwise, texts are tokenized whole.
    """

    def __init__(self, config_json: str, remembered_words: int = 600_000) -> None:
        self._definition = config_json
        self._remembered_words = remembered_words
        self._tokenizer: Tokenizer | None = None
        self.is_wordwise = _supports_word_level_encoding(json.loads(config_json))
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token ids of its ``text``, in input order."""
        for chunk in split_batches(batches, _CHUNK_BYTES):
            ids, offsets = self.encode(chunk["text"])
            yield from zip(chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        if not self.is_wordwise:
            parts = [
                np.array(encoding.ids, ID_TYPE) for encoding in self._ask_library(texts)
            ]
            return np.concatenate(parts), lengths_to_offsets(
                np.array([len(part) for part in parts])
            )
        words, text_offsets = _split_into_words(texts)
        indices, new_words = self._number(words)
        new_ids, new_offsets = self._encode_words(new_words)
        all_ids = np.concatenate([self._ids, new_ids])
        all_offsets = np.concatenate([self._bounds, new_offsets[1:] + len(self._ids)])

        # Common words tend to appear first, so fill the cache in order and never evict.
        if remaining_capacity := self._remembered_words - len(self._words):
            self._words = pa.concat_arrays(
                [self._words, new_words[:remaining_capacity]]
            )
            self._bounds = all_offsets[: len(self._words) + 1]
            self._ids = all_ids[: self._bounds[-1]]

        lengths = np.diff(all_offsets).astype(np.int32)
        chunks = np.split(
            indices, range(_WORDS_PER_LOOKUP, len(indices), _WORDS_PER_LOOKUP)
        )
        ids = [
            all_ids[expand_ranges(all_offsets[chunk], lengths[chunk])]
            for chunk in chunks
        ]
        return np.concatenate(ids), lengths_to_offsets(lengths[indices])[text_offsets]

    def _number(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each word's index and the uncached words, which are indexed after cached ones."""
        encoded = words.dictionary_encode()
        # This argument order builds the hash table on the batch's words, not the larger cache.
        matches = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        indices = np.full(len(encoded.dictionary), -1, np.int32)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        return indices[encoded.indices.to_numpy()], encoded.dictionary.take(
            cache_misses
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches to amortize call overhead, mapping tokens to words by offset."""
        data, byte_offsets = flatten_text_bytes(words)
        is_batch_start = ~_safe_split_mask(data)[byte_offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())

        ids = array("q")
        token_offsets = array("q")
        counts = []
        for encoding in self._ask_library(
            _split_at_offsets(data, byte_offsets[is_batch_start])
        ):
            ids.fromlist(encoding.ids)
            token_offsets.extend(map(itemgetter(0), encoding.offsets))
            counts.append(len(encoding))
        batch_starts = char_offsets[is_batch_start][:-1]
        batch_ends = char_offsets[is_batch_start][1:]
        token_positions = np.minimum(
            np.repeat(batch_starts, counts) + token_offsets,
            np.repeat(batch_ends - 1, counts),
        )
        return np.array(ids, ID_TYPE), token_positions.searchsorted(char_offsets)

    def _ask_library(self, texts: pa.Array) -> Iterator[Encoding]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )


def _supports_word_level_encoding(config: dict) -> bool:
    steps = [*_steps(config.get("normalizer")), *_steps(config.get("pre_tokenizer"))]
    added = config.get("added_tokens", [])
    return (
        all(_matches_any(step, _WORD_LEVEL_STEPS + _WORD_SPLITTERS) for step in steps)
        and any(_matches_any(step, _WORD_SPLITTERS) for step in steps)
        and not any(
            t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" \n.,")
            for t in added
        )
        and not config["model"].get("dropout")
    )


def _steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return step.get("normalizers", []) + step.get("pretokenizers", [])
    return [step] if step else []


def _matches_any(step: dict, specs: list[dict]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and the index of each text's first word."""
    data, text_offsets = flatten_text_bytes(texts)
    split_mask = _safe_split_mask(data)
    split_mask[text_offsets] = True
    word_offsets = np.flatnonzero(split_mask)
    return _split_at_offsets(data, word_offsets), word_offsets.searchsorted(
        text_offsets
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries that no token can span. Both ends are false."""
    split_mask = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Mark boundaries that follow a character whose UTF-8 encoding rules out whitespace.
    after_non_space = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    after_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_non_space[2:] |= (data[:-3] == 0xE0) | (data[:-3] >= 0xE4)
    after_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    split_mask[1:-1] = after_non_space & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    split_mask[1:-1] |= after_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return split_mask


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
