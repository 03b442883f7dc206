"""Test sequence packing against a chunk-by-chunk reference and by round-tripping token IDs."""

import heapq
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    plan_packs,
)
from stockwright.llm.tokenizing import TextEncoder, get_tokenizer_path
from stockwright.session import checkpoint, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    WORD_BPE,
    make_documents_df,
    generate_text,
    expected_token_bytes,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shortest_pack_first(lengths: list[int], capacity: int) -> list[int]:
    packs = []
    for length in sorted(lengths, reverse=True):
        fits = packs and packs[0] + length <= capacity
        heapq.heappush(packs, length + (heapq.heappop(packs) if fits else 0))
    return sorted(packs)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
@settings(deadline=None, database=None)
def test_plan_matches_shortest_pack_first_reference(histogram):
    pack_sizes = Counter()
    for length, _, num_chunks, first_pack, offset, per_pack in plan_packs(
        histogram, 32
    ):
        for i in range(num_chunks):
            assert (
                pack_sizes[first_pack + i // per_pack] == offset + i % per_pack * length
            )
            pack_sizes[first_pack + i // per_pack] += length
    assert sorted(pack_sizes) == list(range(len(pack_sizes)))
    assert sorted(pack_sizes.values()) == shortest_pack_first(
        list(Counter(histogram).elements()), 32
    )


def test_plan_stays_small_for_billions_of_chunks():
    histogram = {length: 10**10 // (length + 100) for length in range(1, 4097)}
    assert len(list(plan_packs(histogram, 4096))) < 100_000


def test_rejects_chunk_longer_than_sequence_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        list(plan_packs({9: 1}, 8))


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng, capacity = Random(3), 96
    rows = EDGE_CASE_DOCS + [
        (100 + n, generate_text(rng, rng.randrange(60))) for n in range(300)
    ]
    encoder = TextEncoder(get_tokenizer_path(WORD_BPE), end_id=2)
    packed_df = checkpoint(
        pack(
            chunk_documents(make_documents_df(spark, rows), encoder, capacity), capacity
        )
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 0, capacity).collect()
    }

    actual, end_offsets = [], defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(ids)))

    encoded = [
        (doc_id, expected_token_bytes(WORD_BPE, text, 2)) for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(
        (
            doc_id,
            byte_offset // 4,
            len(ids) // 4,
            ids[byte_offset : byte_offset + 4 * capacity],
        )
        for doc_id, ids in encoded
        for byte_offset in range(0, len(ids), 4 * capacity)
    )
    assert max(end_offsets.values()) <= capacity
    assert sum(end_offsets.values()) > 0.99 * capacity * len(sequences)


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    token, pad = (n.to_bytes(4, "little") for n in (1, 300))
    schema = "sequence_id long, offset long, length long, ids binary"
    packed_df = create_small_dataframe(
        spark, [(0, 0, 3, token * 3), (1, 0, 4, token * 4)], schema
    )
    padded_df = assemble_sequences(packed_df, pad_id=300, capacity=8).select(
        "sequence_id", "ids"
    )
    assert_same_rows(padded_df, [(0, token * 3 + pad * 5), (1, token * 4)])


def test_equal_length_chunks_are_packed_in_doc_id_order(spark):
    ids_df = with_conflicting_columns(spark.range(1000, numPartitions=3).toDF("doc_id"))
    chunks_df = ids_df.drop("start", "length").selectExpr(
        "*", "0 AS start", "10 AS length"
    )
    assert_same_rows(
        pack(chunks_df, 32).select("doc_id", "sequence_id", "offset", "rank"),
        [(n, n // 3, n % 3 * 10, "rank") for n in range(1000)],
    )
