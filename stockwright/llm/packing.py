"""Pack tokenized documents into fixed-length sequences with shortest-pack-first histogram packing.

Planning uses the length histogram, whose size depends only on the sequence length. Packs with the
same pattern are processed together, and each chunk is assigned a position by its rank among chunks
of equal length (Krell et al., "Efficient sequence packing without cross-contamination", 2021).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.prefix_sums import with_prefix_sums
from stockwright.llm.tokenizing import ID_TYPE, TextEncoder, with_token_ids
from stockwright.session import checkpoint, create_small_dataframe

SEQUENCE_LENGTH = 4096
BROADCAST_PLACEMENTS = 1_000_000


class Placement(NamedTuple):
    """Maps a rank range of equal-length chunks to consecutive sequences, `depth` per sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    depth: int


class _PackPattern(NamedTuple):
    """Consecutive sequences with the same chunk lengths, each holding `used` tokens."""

    used: int
    first_sequence: int
    packs: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield placements by descending length, assigning each chunk to the shortest pack if it fits.

    Each length splits at most one pattern and creates at most two, so there are at most three
    patterns per length, regardless of the counts.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    patterns: list[_PackPattern] = []
    next_seq_id = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0].used + length <= capacity:
                used, first_seq_id, packs = heapq.heappop(patterns)
                if packs > remaining:
                    heapq.heappush(
                        patterns,
                        _PackPattern(used, first_seq_id + remaining, packs - remaining),
                    )
                packs, depth = min(packs, remaining), 1
            else:
                # Only a new pack has room, so fill it with as many chunks of this length as fit.
                depth = min(capacity // length, remaining)
                used = 0
                first_seq_id = next_seq_id
                packs = remaining // depth
                next_seq_id += packs
            yield Placement(length, rank, packs * depth, first_seq_id, used, depth)
            heapq.heappush(
                patterns, _PackPattern(used + depth * length, first_seq_id, packs)
            )
            rank += packs * depth


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and split them into chunks at multiples of `capacity` tokens.

    Returns doc_id, start, length, doc_tokens and the chunk's `ids` as 32-bit integers. A null or
    empty text yields one chunk containing only the end token. Each row is processed independently,
    including duplicates and rows with a null id.
    """
    id_bytes = ID_TYPE.itemsize
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    return (
        with_token_ids(docs.select("doc_id", "text"), encoder)
        .withColumn("doc_tokens", (F.length("ids") / id_bytes).cast("long"))
        .withColumn(
            "start", F.explode(F.expr(f"sequence(0L, doc_tokens - 1, {capacity})"))
        )
        .select(
            "doc_id",
            "start",
            length.alias("length"),
            "doc_tokens",
            F.substring("ids", F.col("start") * id_bytes + 1, length * id_bytes).alias(
                "ids"
            ),
        )
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk (doc_id, start, length) a `sequence_id` and an `offset` in that sequence.

    Sequence ids start at 0, and the chunks in a sequence are contiguous from offset 0. Chunks of
    equal length are ranked by doc_id and start, so results are deterministic. Duplicate chunks each
    get their own position. Other columns are passed through. Empty input returns no rows.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in ("sequence_id", "offset")
    ]
    checkpointed = checkpoint(chunks.select(F.struct("*").alias("piece"), "length"))
    placements = list(
        plan_packs(dict(checkpointed.groupBy("length").count().collect()), capacity)
    )
    plan = create_small_dataframe(
        chunks.sparkSession,
        placements,
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    if len(placements) <= BROADCAST_PLACEMENTS:
        plan = F.broadcast(plan)

    return (
        with_prefix_sums(
            checkpointed, ["length"], ["piece.doc_id", "piece.start"], rank=F.lit(1)
        )
        .join(plan, "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .where("nth >= 0 AND nth < pieces")
        .select(
            *(F.col("piece")[name].alias(name) for name in passthrough_cols),
            F.expr("first_sequence + nth DIV depth").alias("sequence_id"),
            F.expr("first_offset + nth % depth * length").alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its token `ids`, unpadded `length` and chunk `offsets`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )
