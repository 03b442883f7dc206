"""Write a corpus as compressed token ids ordered by doc_id, and read it back.

Ids are stored in blocks of whole documents, compressed by `range_coder`; each block can be decoded
and verified independently. Parquet is only a container, with one row per block and its document
index, so that Spark's commit protocol handles task failures on any storage Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    from_bytes,
    iter_text_batches,
    sanitize_text,
)
from stockwright.llm.prefix_sums import with_prefix_sums
from stockwright.llm.range_coder import decode_block, encode_block
from stockwright.llm.tokenizing import TextEncoder
from stockwright.operators.joins import broadcast_if_small
from stockwright.session import add_package_to_worker_path

BLOCK_TOKENS = 3_000_000

# `part` is the file's partition id, and `first_token` is the block's token offset in that file.
_BLOCK_SCHEMA = (
    "part long, first_token long, tokens long, doc_ids array<long>, lengths array<long>, "
    "block binary"
)
# Blocks are large and already compressed, so each row group holds only a few of them.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Tokenize `docs` (doc_id, text) and write blocks of about `block_tokens` to a new `folder`.

    Null or empty text produces only the end id. Documents are never split, so a long one produces
    an oversized block. Null doc_ids sort first; rows with the same doc_id are all written, ordered
    by text hash. Empty input produces a folder with no blocks.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        first_token = 0
        for block_batches in _iter_token_blocks(
            batches, broadcast_encoder.value, block_tokens
        ):
            doc_ids, lengths, ids = zip(*block_batches, strict=True)
            num_tokens = sum(map(len, ids))
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "first_token": [first_token],
                    "tokens": [num_tokens],
                    "doc_ids": _to_single_list_array(pa.concat_arrays(doc_ids)),
                    "lengths": _to_single_list_array(pa.array(np.concatenate(lengths))),
                    "block": [encode_block(np.concatenate(ids))],
                }
            )
            first_token += num_tokens

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .orderBy("doc_id", F.xxhash64("text"))
        .select("doc_id", sanitize_text("text").alias("text"))
        .mapInArrow(encode_partition, _BLOCK_SCHEMA)
        .write.options(**_PARQUET_OPTIONS)
        .parquet(folder)
    )


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, block_tokens: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize the batches and yield a list of (doc_ids, lengths, token ids) for each block."""
    pending, num_tokens = [], 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(
            batch["text"], 2 * min(BATCH_BYTES, block_tokens)
        ):
            ids, offsets = encoder.encode(texts)
            pending.append(
                (batch["doc_id"].slice(row_offset, len(texts)), np.diff(offsets), ids)
            )
            row_offset = row_offset + len(texts)
            num_tokens = num_tokens + len(ids)
            if num_tokens >= block_tokens:
                yield pending
                pending, num_tokens = [], 0
    if pending:
        yield pending


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: doc_id, `start` (global token offset), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    add_package_to_worker_path(spark)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(folder)
    partition_sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    partition_offsets = with_prefix_sums(
        partition_sizes, [], ["part"], part_start=F.col("tokens")
    ).drop("tokens")
    return (
        blocks.join(broadcast_if_small(partition_offsets), "part")
        .selectExpr("part_start + first_token AS start", "doc_ids", "lengths", "block")
        .mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": from_bytes(
                        decode_block(block.as_py()), offsets, pa.binary()
                    ),
                }
            )
