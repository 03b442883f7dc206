"""Test that token files round-trip losslessly. Block corruption is simulated."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.range_coder import (
    ID_LIMIT,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from stockwright.llm.token_files import read_token_files, write_token_files
from stockwright.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests import support
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    expected_token_bytes,
)


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@given(st.lists(st.integers(0, 3) | st.integers(0, 5000), max_size=60))
@settings(deadline=None, database=None)
def test_token_ids_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, int))).tolist() == ids


def test_random_ids_from_largest_vocabulary_have_low_encoding_overhead():
    assert bits_per_id(np.random.default_rng(0).integers(ID_LIMIT, size=200_000)) < 24.5


def test_order_zero_model_compresses_close_to_entropy():
    probabilities = 1 / np.arange(1, 1001) / (1 / np.arange(1, 1001)).sum()
    ids = np.random.default_rng(1).choice(1000, 200_000, p=probabilities)
    assert bits_per_id(ids) < -(probabilities * np.log2(probabilities)).sum() + 0.25


@pytest.mark.parametrize("order", [1, 2])
def test_ids_determined_by_context_add_few_bits(order):
    context_ids = np.random.default_rng(2).integers(64, size=(100_000, order))
    dependent_ids = 37 * context_ids.sum(axis=1, keepdims=True) % 64
    ids = (np.hstack([context_ids, dependent_ids]) + 64 * np.arange(order + 1)).ravel()
    order_zero_entropy = np.log2(64 * (order + 1))
    assert bits_per_id(ids) < order_zero_entropy * order / (order + 1) + 0.5


def test_detects_corruption_anywhere_in_block():
    block = encode_block(np.arange(50))
    bit_flipped = (
        block[:n] + bytes([block[n] ^ 4]) + block[n + 1 :] for n in range(len(block))
    )
    for corrupted in (*bit_flipped, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="must be below"):
        encode_block(np.array([ID_LIMIT]))


def test_documents_round_trip_in_doc_id_order_across_files_and_blocks(spark, tmp_path):
    rng, output_dir = Random(4), tmp_path / "tokens"
    rows = EDGE_CASE_DOCS + [
        (n, generate_text(rng, 80)) for n in rng.sample(range(10, 9999), 200)
    ]
    encoder = TextEncoder(get_tokenizer_path(BYTE_BPE), end_id=0)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows), str(output_dir), encoder, block_tokens=1000
        )
    tokens_df = read_token_files(spark, str(output_dir))

    expected = [
        (doc_id, expected_token_bytes(BYTE_BPE, text, 0)) for doc_id, text in rows
    ]
    support.assert_same_rows(tokens_df.select("doc_id", "ids"), expected)
    sorted_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    end_offsets = [row.start + row.n_tokens for row in sorted_rows]
    assert [row.start for row in sorted_rows] == [0, *end_offsets[:-1]]

    file_blocks = [
        pq.read_table(file)["block"].to_pylist()
        for file in sorted(output_dir.glob("part-*"))
    ]
    assert len(file_blocks) > 1 and max(map(len, file_blocks)) > 1
    decoded = b"".join(
        decode_block(block).tobytes() for blocks in file_blocks for block in blocks
    )
    assert decoded == b"".join(row.ids for row in sorted_rows)
