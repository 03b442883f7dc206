"""Tests for exact vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from stockwright.llm.mtree import MTree, build_pages
from stockwright.llm.vector_search import build_index, quantize, search
from stockwright.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

RNG = np.random.default_rng(9)
CENTRES = RNG.normal(size=(40, 16))
CENTRES = (1000 * CENTRES / np.linalg.norm(CENTRES, axis=1, keepdims=True)).astype(
    np.int64
)
VECTOR_DISTRIBUTIONS = {
    "clustered": CENTRES.repeat(50, axis=0) + RNG.integers(-20, 20, (2000, 16)),
    "mixed_lengths": RNG.integers(-99, 99, (2000, 8)) * RNG.integers(0, 99, (2000, 1)),
    "many_ties": RNG.integers(-1, 2, (2000, 3)),
    "all_equal": np.full((2000, 4), 7),
    "all_zero": np.zeros((2000, 4), np.int64),
    "huge_and_close": 2**29 + RNG.integers(-2, 3, (2000, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_mtree_returns_top_k_inner_products_with_ties_broken_by_lowest_id(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    ids = np.random.default_rng(0).permutation(2000)
    tree = MTree(build_pages(ids, vectors, entries=16))
    assert max(len(page.targets) for page in tree.pages) <= 16
    for query in [*vectors[::100], -vectors[0], 0 * vectors[0]]:
        top_indices = np.lexsort((ids, -(vectors @ query)))[:10]
        result_ids, scores = tree.search(query, 10)
        assert result_ids.tolist() == ids[top_indices].tolist()
        assert scores.tolist() == (vectors[top_indices] @ query).tolist()


def test_mtree_prunes_most_inner_products_for_clustered_vectors():
    tree = MTree(
        build_pages(np.arange(2000), VECTOR_DISTRIBUTIONS["clustered"], entries=64)
    )
    for query in VECTOR_DISTRIBUTIONS["clustered"][::100]:
        tree.search(query, 10)
    assert tree.products < 20 * 2000 / 4


def test_search_across_shards_and_blocks_excludes_invalid_vectors(spark):
    valid = dict(
        enumerate(np.random.default_rng(1).normal(size=(400, 6)).round(1).tolist())
    )
    valid |= dict.fromkeys(range(400, 600), valid[0]) | {
        600: [],
        610: [-0.0001],
        620: [1.0] * 9,
    }
    invalid = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (None, [9.0]),
        *zip(range(700, 760, 10), invalid),
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    )

    quantized = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in valid.items()
    }
    expected = []
    for query_id in (n for n in quantized if n % 10 == 0):
        scores = {
            n: sum(map(int.__mul__, quantized[query_id], quantized[n]))
            for n in quantized
            if n != query_id
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]

    vectors_df = with_conflicting_columns(
        quantize(with_conflicting_columns(embeddings_df))
    )
    index_df = build_index(vectors_df, shard_components=1500, page_entries=8)
    assert index_df.select("shard").distinct().count() > 3
    assert_same_rows(
        search(index_df, vectors_df.where("vec_id % 10 = 0"), 5, block_queries=25),
        expected,
    )


def test_search_returns_all_neighbours_when_fewer_than_k_exist(spark):
    vectors_df = create_small_dataframe(
        spark, [(0, [2]), (1, [-3])], "vec_id long, vector array<long>"
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, 10), [(0, 1, 1, -6), (1, 1, 0, -6)]
    )
