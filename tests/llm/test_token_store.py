"""Range-coded blocks and token stores round-trip token IDs losslessly or raise an error."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows, session_settings
from wardtally.llm.corpus import read_documents
from wardtally.llm.queries import stored_token_ids
from wardtally.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from wardtally.llm.token_store import (
    find_corruption,
    read_blocks,
    read_token_store,
    write_token_store,
)
from wardtally.llm.tokenization import tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def stored_form(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)

    def tokenize_to_bytes(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 2], "<u4").tobytes()

    return tokenize_to_bytes


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=12, deadline=None)
@given(
    st.integers(1, 3000),
    st.sampled_from([1, 2, 300, 70_000, MAX_ALPHABET]),
    st.integers(0, 99),
)
def test_any_block_round_trips(length, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    bits_per_id((alphabet_size - 1 - rng.zipf(1.2, length)) % alphabet_size)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.choice(np.arange(16) * 3000, 200_000)) < 4.4
    # In a cycle, each ID is determined by the previous one; order 0 alone would need 8 bits.
    assert bits_per_id(np.tile(rng.permutation(251), 800)) < 0.5
    # Half of these IDs are predictable only from the previous two; order 1 would need 4 bits.
    zero_interleaved_ids = np.column_stack(
        [1 + rng.permutation(251), np.zeros(251, int)]
    ).ravel()
    assert bits_per_id(np.tile(zero_interleaved_ids, 400)) < 0.6


def test_block_encoding_is_stateless_and_deterministic():
    ids = np.arange(2000) % 37
    first_block = encode_block(ids)
    encode_block(ids[::-1])
    assert encode_block(ids) == first_block


def test_decode_rejects_corrupt_blocks():
    block = encode_block(np.arange(40) % 7)
    # These blocks are corrupted on purpose.
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    wrong_ids_checksum = bit_flipped[12][:-4] + zlib.crc32(
        bit_flipped[12][:-4]
    ).to_bytes(4, "little")
    for corrupt_block in [*bit_flipped, block[:-1], b"", wrong_ids_checksum]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_encode_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="not under"):
        encode_block(np.array([MAX_ALPHABET]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, stored_form
):
    rows = [*EDGE_CASE_ROWS, *((100 + n, generate_text(n, 5 * n)) for n in range(20))]
    docs = with_conflicting_columns(documents(spark, rows))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(docs, f"{tmp_path}/store", vocabulary, 2, block_tokens=300)
    stored = (
        read_token_store(spark, f"{tmp_path}/store")
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )

    assert stored["doc_id"] == [None, *sorted(i for i, _ in rows if i is not None)]
    assert stored["n_tokens"] == [len(ids) // 4 for ids in stored["ids"]]
    assert stored["start"] == np.cumsum([0, *stored["n_tokens"][:-1]]).tolist()
    expected = [(doc_id, stored_form(text)) for doc_id, text in rows]
    assert sorted(zip(stored["doc_id"], stored["ids"]), key=repr) == sorted(
        expected, key=repr
    )
    blocks = read_blocks(spark, f"{tmp_path}/store")
    assert 1 < blocks.select("shard").distinct().count() < blocks.count()


def make_store_with_blocks(spark, base_dir, blocks):
    """Write a store from the given blocks and the valid store's index, and return its path."""
    blocks.write.parquet(f"{base_dir}/bad/blocks")
    spark.read.parquet(f"{base_dir}/good/index").write.parquet(f"{base_dir}/bad/index")
    return f"{base_dir}/bad"


def test_reading_corrupt_store_raises_checksum_error(spark, tmp_path, vocabulary):
    write_token_store(
        documents(spark, [(1, generate_text(1, 50))]), f"{tmp_path}/good", vocabulary, 2
    )
    assert_rows_equal(find_corruption(spark, f"{tmp_path}/good"), [])
    # Truncate the payload to simulate corruption.
    truncated_blocks = read_blocks(spark, f"{tmp_path}/good").withColumn(
        "payload", F.substring("payload", 1, 40)
    )
    corrupt_path = make_store_with_blocks(spark, tmp_path, truncated_blocks)
    with pytest.raises(Exception, match="do not match their checksum"):
        read_token_store(spark, corrupt_path).collect()
    assert_rows_equal(
        find_corruption(spark, corrupt_path).select("doc_ids", "problem"),
        [([1], "The block's bytes do not match their checksum")],
    )


@pytest.mark.parametrize("lost", ["array_contains(doc_ids, 39)", "shard = 0"])
def test_detects_missing_block_or_shard(spark, tmp_path, vocabulary, lost):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(40)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(docs, f"{tmp_path}/good", vocabulary, 2, block_tokens=1)
    blocks = read_blocks(spark, f"{tmp_path}/good")
    corrupt_path = make_store_with_blocks(spark, tmp_path, blocks.where(f"NOT {lost}"))
    with pytest.raises(CorruptBlockError, match="instead of"):
        read_token_store(spark, corrupt_path)
    missing_token_counts = collect_sorted_rows(
        blocks.where(lost).groupBy("shard").sum("n_tokens")
    )
    assert_rows_equal(
        find_corruption(spark, corrupt_path).select("shard", "n_tokens"),
        missing_token_counts,
    )


def test_empty_input_writes_empty_store(spark, tmp_path, vocabulary):
    write_token_store(documents(spark, []), f"{tmp_path}/store", vocabulary, 2)
    assert_rows_equal(read_token_store(spark, f"{tmp_path}/store"), [])


def test_sample_matches_reference_tokenizer(spark, sample_dir, stored_form):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_sorted_rows(read_documents(spark, sample_dir).select("doc_id", "text"))
    ):
        ids = stored_form(text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows_equal(stored_token_ids(spark, sample_dir), expected)
