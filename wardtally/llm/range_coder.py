"""A context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep, so each step takes only a few vectorized operations. The lanes share one
adaptive model, which is reset for every block and updated only from steps already coded. The decoder
can therefore rebuild the same model, so it is never stored. Only integer arithmetic is used.

Block layout (little-endian):

    "CMRC" | id count u32 | alphabet size u32 | CRC-32 of the ids u32
    | words per lane, u16 each | the lanes' words, u32 each | CRC-32 of all preceding bytes u32
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from wardtally.llm.batches import lengths_to_offsets, find_run_starts
from wardtally.llm.tokenization import ID_TYPE

MAX_ALPHABET = 1 << 20

_MAGIC = b"CMRC"
_HEADER = "<4sIII"

_LANE_LENGTH = 512
# Steps after which the counts for all three context orders are recomputed.
_MODEL_UPDATE_STEPS = frozenset({1, 4, 16, 64, 192})
_ORDER_0_MASS = 1 << 20
_ORDER_2_BITS = 18
_CONFIDENCE_LEVELS = 8
_NUM_STATES = 2 * _CONFIDENCE_LEVELS**2
_MAX_WEIGHT = 1 << 29

_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.uint64(2**64 - 1)


class CorruptBlockError(ValueError):
    """A block's bytes or its decoded ids do not match their checksum."""


def encode_block(ids: np.ndarray) -> bytes:
    """Encode one or more ids, each less than ``MAX_ALPHABET``, as a self-contained block."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    alphabet_size = int(ids.max()) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"The id {alphabet_size - 1} is not under {MAX_ALPHABET}")
    num_lanes, num_steps = _get_lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )

    model = _ContextMixingModel(alphabet_size, num_lanes, num_steps)
    encoder = _RangeEncoder(num_lanes)
    for row in grid:
        step_ids = row.astype(np.int64)
        model.predict()
        encoder.encode(*model.interval(step_ids), model.total)
        model.learn(step_ids)
    word_counts, words = encoder.finish()

    header = struct.pack(_HEADER, _MAGIC, len(ids), alphabet_size, zlib.crc32(ids))
    body = b"".join([header, word_counts.astype("<u2"), words.astype("<u4")])
    return body + _checksum(body)


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` on a checksum mismatch."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or _checksum(body) != checksum:
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, num_ids, alphabet_size, ids_checksum = struct.unpack_from(_HEADER, body)
    num_lanes, num_steps = _get_lane_shape(num_ids)
    word_counts = np.frombuffer(body, "<u2", num_lanes, struct.calcsize(_HEADER))
    words = np.frombuffer(
        body, "<u4", offset=struct.calcsize(_HEADER) + word_counts.nbytes
    )

    model = _ContextMixingModel(alphabet_size, num_lanes, num_steps)
    decoder = _RangeDecoder(word_counts, words)
    for _ in range(num_steps):
        model.predict()
        step_ids = model.id_at(decoder.position(model.total))
        decoder.advance(*model.interval(step_ids))
        model.learn(step_ids)

    ids = model.coded().T.astype(ID_TYPE, order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _LANE_LENGTH)
    return num_lanes, -(-num_ids // num_lanes)


class _ContextMixingModel:
    """Mixes three predictions of each lane's next id into one distribution.

    Order 0 assigns each id a frequency based on its count so far. Orders 1 and 2 each predict the
    id that most often followed the lane's last one or two ids, with a confidence level. The mixer
    adds a weight to the frequency of each predicted id. Weights are updated at every step from past
    prediction accuracy, tracked per state: the two confidence levels and whether the orders agree.
    """

    def __init__(self, alphabet_size: int, num_lanes: int, num_steps: int) -> None:
        self._alphabet = alphabet_size
        # Two rows of zero padding provide the context for the first step.
        self._history = np.zeros((num_steps + 2, num_lanes), np.int32)
        self._steps = 0
        self._contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        # Per-state counts of which prediction was correct: neither, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((_NUM_STATES, 4), np.int64)
        self._recount()

    def coded(self) -> np.ndarray:
        """Return the ids coded so far, one row per step."""
        return self._history[2 : self._steps + 2]

    def predict(self) -> None:
        """Compute the next step's distribution and set ``total`` to the sum of its frequencies."""
        entries_1, entries_2 = (
            table.take(ctx) for table, ctx in zip(self._tables, self._contexts)
        )
        self._ids_1, self._ids_2 = (entries_1 >> 3).astype(np.int64), (
            entries_2 >> 3
        ).astype(np.int64)
        self._states = ((entries_1 & 7) << 4 | (entries_2 & 7) << 1).astype(np.int64)
        self._states += self._ids_1 == self._ids_2

        neither, only_1, only_2, both = self._outcomes.T
        mass = len(self._id_by_slot)
        state_weights = (
            mass * (2 * np.stack([only_1, only_2]) + both) // (2 * neither + 2)
        )
        self._weights_1, self._weights_2 = (
            weights.take(self._states)
            for weights in np.minimum(state_weights, _MAX_WEIGHT)
        )
        self.total = self._weights_1 + self._weights_2 + mass

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per lane, the cumulative frequency of all smaller ids and this id's frequency."""
        start = self._starts.take(ids)
        size = self._frequencies.take(ids)
        for predicted_ids, weight in (self._ids_1, self._weights_1), (
            self._ids_2,
            self._weights_2,
        ):
            start += weight * (predicted_ids < ids)
            size += weight * (predicted_ids == ids)
        return start, size

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        """Return, per lane, the id whose interval contains the given position."""
        in_order = self._ids_1 <= self._ids_2
        slots = positions.copy()
        for predicted_ids, weight, preceding_weight in (
            (self._ids_1, self._weights_1, self._weights_2 * ~in_order),
            (self._ids_2, self._weights_2, self._weights_1 * in_order),
        ):
            offsets = positions - self._starts.take(predicted_ids) - preceding_weight
            slots -= np.minimum(np.maximum(offsets, 0), weight)
        return self._id_by_slot.take(slots).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the ids observed at this step."""
        outcomes = (ids == self._ids_1).view(np.uint8) + 2 * (ids == self._ids_2).view(
            np.uint8
        )
        outcome_counts = np.bincount(
            self._states << 2 | outcomes, minlength=self._outcomes.size
        )
        self._outcomes += outcome_counts.reshape(self._outcomes.shape)
        self._contexts = ids, _hash_bigram_contexts(self._contexts[0], ids)
        self._history[self._steps + 2] = ids
        self._steps += 1
        if self._steps in _MODEL_UPDATE_STEPS:
            self._recount()

    def _recount(self) -> None:
        prev2_ids, prev_ids, ids = (
            self._history[row : row + self._steps].ravel().astype(np.int64)
            for row in range(3)
        )
        counts = np.bincount(ids, minlength=self._alphabet)
        # While the sample is small, reserve much of the probability mass for unseen ids.
        self._frequencies = 1 + counts * _ORDER_0_MASS // max(
            len(ids), self._alphabet // 4, 1
        )
        self._starts = lengths_to_offsets(self._frequencies)
        all_ids = np.arange(self._alphabet, dtype=np.min_scalar_type(self._alphabet))
        self._id_by_slot = np.repeat(all_ids, self._frequencies)
        self._tables = (
            _find_most_frequent_next_ids(prev_ids, ids, self._alphabet),
            _find_most_frequent_next_ids(
                _hash_bigram_contexts(prev2_ids, prev_ids), ids, 1 << _ORDER_2_BITS
            ),
        )


def _hash_bigram_contexts(prev2_ids: np.ndarray, prev_ids: np.ndarray) -> np.ndarray:
    return (prev2_ids * 0x9E3779B1 + prev_ids * 0x85EBCA77) >> 14 & (
        (1 << _ORDER_2_BITS) - 1
    )


def _find_most_frequent_next_ids(
    contexts: np.ndarray, ids: np.ndarray, size: int
) -> np.ndarray:
    """Map each context to its most frequent next id plus 3 low confidence bits, or 0 if unseen."""
    table = np.zeros(size, np.int32)
    if len(ids):
        pairs = np.sort(contexts << 20 | ids)
        pair_starts = find_run_starts(pairs)
        counts = np.diff(pair_starts, append=len(pairs))
        pairs = pairs[pair_starts]
        context_starts = find_run_starts(pairs >> 20)
        best = np.maximum.reduceat(
            counts << 20 | pairs & (MAX_ALPHABET - 1), context_starts
        )
        context_counts = np.diff(pair_starts[context_starts], append=len(ids))
        confidence = 1 + (_CONFIDENCE_LEVELS - 1) * (best >> 20) // (context_counts + 3)
        table[pairs[context_starts] >> 20] = (
            best & (MAX_ALPHABET - 1)
        ) << 3 | confidence
    return table


class _RangeEncoder:
    """One 64-bit range encoder per lane, emitting a 32-bit word when its range drops below 2**32."""

    def __init__(self, num_lanes: int) -> None:
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._carries = np.zeros(num_lanes, bool)
        self._emitted: list[tuple[np.ndarray, np.ndarray]] = []

    def encode(self, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
        """Narrow each lane's range to the interval ``[start, start + size)`` out of ``total``."""
        unit = self._range // total.view(np.uint64)
        increment = unit * start.view(np.uint64)
        self._low += increment
        self._carries |= self._low < increment
        self._range = unit * size.view(np.uint64)
        self._emit(np.flatnonzero(self._range < _WORD))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the per-lane word counts and all words in lane order."""
        for _ in range(2):
            self._emit(np.arange(len(self._low)))
        word_counts = np.bincount(np.concatenate([lanes for lanes, _ in self._emitted]))
        write_offsets = lengths_to_offsets(word_counts)
        words = np.zeros(write_offsets[-1], np.uint64)
        for lanes, emitted in self._emitted:
            words[write_offsets[lanes]] = emitted
            write_offsets[lanes] += 1
        while len(carry_indices := np.flatnonzero(words >= _WORD)):
            words[carry_indices] -= _WORD
            words[carry_indices - 1] += np.uint64(1)
        return word_counts, words

    def _emit(self, lanes: np.ndarray) -> None:
        """Emit a word for each given lane, storing any carry into earlier words in its 33rd bit."""
        low = self._low[lanes]
        self._emitted.append(
            (lanes, (low >> _WORD_BITS) + self._carries[lanes] * _WORD)
        )
        self._carries[lanes] = False
        self._low[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _RangeDecoder:
    """Decodes :class:`_RangeEncoder` output, tracking each lane's offset within its range."""

    def __init__(self, word_counts: np.ndarray, words: np.ndarray) -> None:
        self._words = words.astype(np.uint64)
        lane_starts = lengths_to_offsets(word_counts.astype(np.int64))[:-1]
        self._distance = (
            self._words[lane_starts] << _WORD_BITS | self._words[lane_starts + 1]
        )
        self._places = lane_starts + 2
        self._range = np.full(len(lane_starts), _FULL_RANGE)

    def position(self, total: np.ndarray) -> np.ndarray:
        """Return, per lane, the position in ``[0, total)`` that identifies the next interval."""
        self._unit = self._range // total.view(np.uint64)
        return (self._distance // self._unit).view(np.int64)

    def advance(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's range to the interval containing its :meth:`position`."""
        self._distance -= self._unit * start.view(np.uint64)
        self._range = self._unit * size.view(np.uint64)
        lanes = np.flatnonzero(self._range < _WORD)
        read_offsets = self._places[lanes]
        self._distance[lanes] = (
            self._distance[lanes] << _WORD_BITS | self._words[read_offsets]
        )
        self._range[lanes] <<= _WORD_BITS
        self._places[lanes] = read_offsets + 1
