"""Exact top-k inner product search, using one M-tree per shard of vectors.

The index is a DataFrame with one row per page, so it can be persisted and reused. Vectors are
hash-partitioned into shards by id, which also avoids skew from many identical vectors. Each task
searches one shard for one block of queries, so nothing is broadcast and both sides can be any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.mtree import PAGE_ENTRIES, MTree, Page, build_pages
from stockwright.operators.joins import top_n_per_key
from stockwright.session import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
    add_package_to_worker_path,
)

SHARD_COMPONENTS = 1 << 20
QUERIES_PER_BLOCK = 1024

_MAX_TASKS = 200_000
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_PAGE_SCHEMA = (
    "shard long, page long, is_leaf boolean, targets array<long>, vectors array<long>, "
    "radii array<double>, parent_distances array<double>"
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize `embeddings` (vec_id, embedding) to (vec_id, vector) using floor(scale * x).

    A row is dropped if its id or embedding is null, a component is null or non-finite, or the norm
    is so large that a score could overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    return (
        embeddings.where(
            F.isnotnull("vec_id") & (squared_norm_bound < _MAX_SQUARED_NORM)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )


def build_index(
    vectors: DataFrame,
    shard_components: int = SHARD_COMPONENTS,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Build and checkpoint the index pages for `vectors` (vec_id, vector) in size-bounded shards."""
    add_package_to_worker_path(vectors.sparkSession)
    checkpointed, num_components = checkpoint_and_measure(
        vectors.select("vec_id", "vector"),
        F.count(F.lit(1)) * F.max(F.size("vector") + 1),
    )

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        pages = build_pages(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), page_entries
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": key[0].as_py(),
                    "page": page_id,
                    **vars(page),
                    "vectors": page.vectors.ravel(),
                }
                for page_id, page in enumerate(pages)
            ]
        )

    sharded = checkpointed.withColumn(
        "shard", _hash_partition_id(math.ceil(num_components / shard_components))
    )
    return checkpoint(sharded.groupBy("shard").applyInArrow(build_shard, _PAGE_SCHEMA))


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Find the top `k` vectors by inner product for each row of `queries` (vec_id, vector).

    Returns query_id, rank, vec_id and score, excluding self-matches and breaking ties by the smaller
    vec_id. A query gets fewer than `k` rows if the index has too few vectors. When dimensions
    differ, the shorter vector is zero-padded.
    """
    add_package_to_worker_path(index.sparkSession)
    queries, num_queries = checkpoint_and_count(queries.select("vec_id", "vector"))
    num_blocks = math.ceil(num_queries / block_queries)
    (max_shard_id,) = index.agg(F.zeroifnull(F.max("shard"))).first()

    def search_shard(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(pages) and len(query_block):
            tree = MTree(
                [_row_to_page(row) for row in pages.sort_by("page").to_struct_array()]
            )
            vectors = _to_matrix(query_block["vector"], tree.pages[0].vectors.shape[1])
            for query_id, vector in zip(
                query_block["vec_id"].to_numpy(), vectors, strict=True
            ):
                ids, scores = tree.search(vector, k + 1)
                results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    # Set the partition count explicitly: task cost scales with pages times queries, not input bytes.
    num_partitions = min((max_shard_id + 1) * max(num_blocks, 1), _MAX_TASKS)
    grouped_pages, grouped_queries = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (
            index.withColumn("block", _explode_range(num_blocks - 1)),
            queries.withColumn("shard", _explode_range(max_shard_id)).withColumn(
                "block", _hash_partition_id(num_blocks)
            ),
        )
    )
    candidates = grouped_pages.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_key(
        candidates.where("vec_id != query_id"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_partitions, 1)))


def _explode_range(max_value: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(max_value, 0)).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width` (default: the longest vector)."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :width]


def _row_to_page(row: pa.StructScalar) -> Page:
    targets, vectors, radii, parent_distances = (
        row[name].values.to_numpy()
        for name in ("targets", "vectors", "radii", "parent_distances")
    )
    vectors = vectors.reshape(len(targets), len(vectors) // len(targets))
    return Page(row["is_leaf"].as_py(), targets, vectors, radii, parent_distances)
