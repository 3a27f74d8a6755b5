"""Pack tokenized documents into training sequences, online and with bounded memory."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.batches import map_to_table
from wardtally.llm.corpus import select_id_and_text
from wardtally.llm.tokenization import ID_TYPE, broadcast_encoder
from wardtally.workspace import scratch_folder

# Number of partitions whose remaining open windows are merged by one task.
_PARTITIONS_PER_MERGE = 8
_WINDOWS_PER_BATCH = 512
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}
# A sequence id holds the emitting task's id in its high bits and a counter in this many low bits.
_COUNTER_BITS = 32

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOWS_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
        ("is_open", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing windows of ``length`` tokens, with at most ``open_windows`` open per task.

    A document that fits in a window is split only to avoid more than ``slack`` tokens of padding.
    With ``slack=length`` it is never split.
    """

    length: int = 1024
    open_windows: int = 128
    slack: int = 16

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.slack < 0:
            raise ValueError(f"{self} cannot hold a token")


class Piece(NamedTuple):
    """A span of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence being packed, where ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(min(self.room, len(piece.ids)))
        # Copy the ids, since a view would keep the entire source batch in memory.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class BestFitPacker:
    """Bounded-space best-fit bin packing. Open windows are sorted fullest first."""

    def __init__(self, config: PackingConfig) -> None:
        self._packing = config
        self.open: list[Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces in input order, yielding windows as they are closed."""
        for piece in pieces:
            while len(piece.ids) >= self._packing.length:
                full_window = Window(self._packing.length)
                piece = full_window.fill(piece)
                yield full_window
            if len(piece.ids):
                yield from self._place(piece)

    def drain(self) -> Iterator[Window]:
        """Flush all open windows, filling the fullest with pieces from the emptiest."""
        while self.open:
            fullest = self.open.pop(0)
            while self.open and fullest.room > self._packing.slack:
                emptiest = self.open[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += len(piece.ids)
                remainder = fullest.fill(piece)
                if len(remainder.ids):
                    emptiest.fill(remainder)
                elif not emptiest.pieces:
                    self.open.pop()
            yield fullest

    def _place(self, piece: Piece) -> Iterator[Window]:
        if len(self.open) == self._packing.open_windows and self.open[-1].room < len(
            piece.ids
        ):
            fullest = self.open.pop(0)
            if fullest.room > self._packing.slack:
                piece = fullest.fill(piece)
            yield fullest
        best_idx = bisect.bisect_left(
            self.open, len(piece.ids), key=_get_remaining_capacity
        )
        window = (
            self.open.pop(best_idx)
            if best_idx < len(self.open)
            else Window(self._packing.length)
        )
        window.fill(piece)
        if window.room:
            bisect.insort(self.open, window, key=_get_remaining_capacity)
        else:
            yield window


def _get_remaining_capacity(window: Window) -> int:
    return window.room


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack the token ids into sequences.

    Each partition is packed independently in a streaming pass. A piece goes into the best-fitting
    open window. If none fits and the open window limit is reached, the fullest is emitted. Only
    windows still open at the end are shuffled, to be merged with those of other partitions. No text
    is shuffled, memory is bounded, and at most one sequence per eight partitions has more padding
    than the slack.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, ``padding``, the padded
    ``ids`` as little-endian unsigned 32-bit integers, its ``pieces`` and their ``doc_ids``. A
    sequence is padded to the window length unless its token count is a power of two.

    A null or empty text yields only the EOS token, and a long text spans as many windows as needed.
    Every row is packed, even if its ``doc_id`` is null or duplicated. Ties between windows go to the
    oldest. Empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer)
    eos = np.array([eos_id], ID_TYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(config)
        pieces = (
            Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, eos]))
            for doc_id, ids in encoder.value.documents(batches)
        )
        sequence_ids = _generate_sequence_ids(2 * TaskContext.get().partitionId())
        yield from _windows_to_batches(packer.pack(pieces), sequence_ids, is_open=False)
        yield from _windows_to_batches(packer.open, sequence_ids, is_open=True)

    def merge_open_windows(key: tuple, open_windows: pa.Table) -> pa.Table:
        packer = BestFitPacker(config)
        pieces = sorted(
            _iter_pieces(open_windows.sort_by("sequence_id")), key=lambda p: -len(p.ids)
        )
        windows = [*packer.pack(pieces), *packer.drain()]
        sequence_ids = _generate_sequence_ids(2 * key[0].as_py() + 1)
        return pa.Table.from_batches(
            _windows_to_batches(windows, sequence_ids, is_open=False), _WINDOWS_SCHEMA
        )

    path = f"{scratch_folder(spark)}/windows"
    windows = map_to_table(
        select_id_and_text(docs),
        pack_partition,
        _WINDOWS_SCHEMA,
        path,
        **_ROW_GROUP_OPTIONS,
    )

    merge_group = F.expr(
        f"shiftright(sequence_id, {_COUNTER_BITS + 1}) div {_PARTITIONS_PER_MERGE}"
    )
    open_windows = windows.where("is_open").withColumn("group", merge_group)
    merged = open_windows.groupBy("group").applyInArrow(
        merge_open_windows, windows.schema
    )
    return _pad_windows(
        windows.where("NOT is_open").union(merged), config.length, pad_id
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``ids`` sliced to that piece."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    id_bytes = ID_TYPE.itemsize
    return pieces.withColumn(
        "ids", F.expr(f"substr(ids, offset * {id_bytes} + 1, length * {id_bytes})")
    )


def _pad_windows(windows: DataFrame, length: int, pad_id: int) -> DataFrame:
    pad_length = F.expr(f"if(bit_count(n_tokens) = 1, 0, {length} - n_tokens)")
    pad_bytes = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        pad_length.alias("padding"),
        F.concat("ids", pad_bytes).alias("ids"),
        "pieces",
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _generate_sequence_ids(task_id: int) -> Iterator[int]:
    return iter(range(task_id << _COUNTER_BITS, (task_id + 1) << _COUNTER_BITS))


def _windows_to_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], is_open: bool
) -> Iterator[pa.RecordBatch]:
    rows = (_window_to_row(window, next(sequence_ids), is_open) for window in windows)
    while batch_rows := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), _WINDOWS_SCHEMA)


def _window_to_row(window: Window, sequence_id: int, is_open: bool) -> tuple:
    pieces, n_tokens = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    return (
        sequence_id,
        n_tokens,
        b"".join(piece.ids for piece in window.pieces),
        pieces,
        is_open,
    )


def _iter_pieces(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.to_pylist():
        ids = np.frombuffer(window["ids"], ID_TYPE)
        for piece in window["pieces"]:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids)
