"""Test SimHash against a reference that hashes every shingle and compares all pairs."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from stockwright.llm import simhash
from stockwright.session import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    make_documents_df,
    ascii_lower,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, settings, collect_tuples

UINT64_MASK = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> n & 1 for h in hashes) > len(hashes)) << n for n in range(64))
    )


def connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> set[frozenset]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(7)
    texts = [LONG_TEXT + " more", "SAID twice\nover and over"]
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    return EDGE_CASE_DOCS + list(
        zip(rng.sample(range(10, 999), len(texts)), texts, strict=True)
    )


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, fp in fingerprints if fp in group and n is not None),
                default=None,
            ),
        )
        for group in group_by_hamming_distance({value for _, value in fingerprints}, 3)
        for doc_id, value in fingerprints
        if value in group
    ]


def test_fingerprints_and_components_match_reference(spark, rows, expected):
    assert (
        len({value for _, value, _ in expected})
        > len({group for *_, group in expected}) + 20
    )
    groups_df = simhash.near_duplicate_groups(make_documents_df(spark, rows))
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"), expected
    )


def test_keeps_one_complete_row_per_group(spark, rows, expected):
    docs = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    # Two unrelated texts share doc_id 8, so it is the component ID of two groups.
    assert Counter(collect_tuples(deduped_df.select("doc_id"))) == Counter(
        [*{row[2:] for row in expected}, (8,)]
    )
    assert deduped_df.dtypes == docs.dtypes


@pytest.mark.parametrize(
    "distance, tile_rows", [(0, 512), (1, 2), (3, 512), (3, 4), (6, 4)]
)
def test_edges_preserve_connectivity_in_skewed_buckets(spark, distance, tile_rows):
    rng, fingerprints = Random(distance), set()
    for n in range(350):
        # A third of the base fingerprints share their upper 32 bits, which skews the buckets.
        base = rng.getrandbits(32 if n % 3 == 0 else 64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance + n % 2))
        fingerprints |= {to_signed_int64(base), to_signed_int64(base ^ flip_mask)}
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = collect_tuples(
            simhash.build_similarity_edges(
                fingerprints_df, simhash.SegmentRing(distance), tile_rows
            )
        )
    assert connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_dense_group_yields_far_fewer_edges_than_matching_pairs(spark):
    fingerprints_df = spark.range(1024).toDF("fingerprint")
    assert (
        simhash.build_similarity_edges(fingerprints_df, simhash.SegmentRing(3)).count()
        < 1024 * (10 + 45 + 120) / 2 / 4
    )


def test_distance_budget_pruning_depends_on_start_segment():
    three_bit_diffs_in_third_segment = np.full(2, 0b111 << 32, np.uint64)
    unpruned = simhash.SegmentRing(3).within_budgets(
        np.array([0, 3]), three_bit_diffs_in_third_segment
    )
    assert unpruned.tolist() == [1]
