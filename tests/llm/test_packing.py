"""Sequence packing includes every token exactly once and keeps padding low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from wardtally.llm.corpus import read_documents
from wardtally.llm.packing import BestFitPacker, PackingConfig, Piece, pack_documents
from wardtally.llm.queries import packed_pieces
from wardtally.llm.tokenization import tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def make_pieces(lengths):
    return [
        Piece(n, 0, length, np.zeros(length, "<u4")) for n, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(PackingConfig(length=10, open_windows=2, slack=10))
    assert get_piece_lengths(packer.pack(make_pieces([5, 7, 2, 6, 4]))) == [
        [7, 2],
        [6, 4],
    ]
    assert get_piece_lengths(packer.open) == [[5]]


def test_splits_piece_only_when_padding_would_exceed_slack():
    packer = BestFitPacker(PackingConfig(length=10, open_windows=1, slack=1))
    assert get_piece_lengths(packer.pack(make_pieces([9, 7, 25]))) == [
        [9],
        [10],
        [10],
        [7, 3],
    ]
    assert get_piece_lengths(packer.open) == [[2]]


def test_breaks_ties_by_oldest_window():
    packer = BestFitPacker(PackingConfig(length=10, open_windows=3))
    (closed_window,) = packer.pack(make_pieces([6, 6, 4]))
    assert [piece.doc_id for piece in closed_window.pieces] == [0, 2]


@pytest.mark.parametrize("seed", range(5))
def test_open_windows_and_padding_stay_bounded(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 150) for _ in range(400)]
    packer, windows = (
        BestFitPacker(PackingConfig(length=64, open_windows=5, slack=2)),
        [],
    )
    for piece in make_pieces(lengths):
        windows += packer.pack([piece])
        assert len(packer.open) <= 5
    token_counts = [
        sum(piece_lengths)
        for piece_lengths in get_piece_lengths([*windows, *packer.drain()])
    ]
    assert sum(token_counts) == sum(lengths)
    assert all(62 <= count <= 64 for count in token_counts[:-1])


def test_packs_edge_case_rows_without_token_loss(spark, vocabulary, ids_of):
    rows = [*EDGE_CASE_ROWS, *((100 + n, generate_text(n, n)) for n in range(60))]
    docs = with_conflicting_columns(documents(spark, rows, partitions=10))
    sequences = pack_documents(
        docs, vocabulary, 0, PackingConfig(100, 4, 3), pad_id=7
    ).collect()

    packed_tokens = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_ids = ids[offset : offset + piece.length]
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *indexed_token)
                for indexed_token in enumerate(piece_ids, piece.start)
            )
            offset += piece.length
        assert sequence.n_tokens == offset and ids[offset:] == [7] * sequence.padding
        assert len(ids) == (offset if offset.bit_count() == 1 else 100)
        assert sequence.doc_ids == [piece.doc_id for piece in sequence.pieces]

    tokenized_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 97 for sequence in sequences) <= 2


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert_rows_equal(pack_documents(documents(spark, []), vocabulary, 0), [])


def test_sample_pieces_cover_documents_without_gaps_or_overlaps(
    spark, sample_dir, ids_of
):
    texts = dict(
        collect_sorted_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    )
    pieces_by_doc = defaultdict(list)
    sequence_ids = set()
    total_tokens = 0
    for piece in packed_pieces(spark, sample_dir).collect():
        pieces_by_doc[piece.doc_id].append(piece)
        sequence_ids.add(piece.sequence_id)
    for doc_id, text in texts.items():
        ids, offset = np.array(ids_of(text), "<u4"), 0
        for piece in sorted(pieces_by_doc[doc_id]):
            assert (piece.start, piece.doc_tokens) == (offset, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == len(ids)
        total_tokens += offset
    assert total_tokens > 0.99 * 1024 * len(sequence_ids)
