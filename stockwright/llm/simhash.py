"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

A fingerprint is a ring of d + 1 segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of n segments has at most n * d / (d + 1) differing bits,
i.e. fewer than n. Chains of length 1 and 2 generate candidates: the first segment matches and the
second differs in at most one bit. Longer chains prune them before the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import concat_ranges, slice_by_size, starts_run
from stockwright.llm.text import lower_ascii, null_to_empty, words
from stockwright.operators.components import connected_components, find_local_roots
from stockwright.operators.joins import broadcast_if_small, join_summary
from stockwright.session import checkpoint, add_package_to_worker_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_ROWS = 512

_FINGERPRINT_BITS = 64
_PAIR_BATCH_SIZE = 1 << 20


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return doc_id, XXH64 `text_hash` and `fingerprint` for each row of `docs` (doc_id, text).

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    A-Z is lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null
    text or text with no words has fingerprint zero.
    """
    word_count = F.size("words")
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("at") + n) for n in range(shingle_words))
    )
    starts = F.sequence(F.lit(0), F.greatest(word_count - shingle_words, F.lit(0)))
    shingle_hashes = (
        docs.select(
            F.spark_partition_id().alias("part"),
            "doc_id",
            _text_hash(),
            words(lower_ascii("text")).alias("words"),
        )
        .withColumn("at", F.explode(starts))
        .withColumn("hash", F.when(word_count > 0, F.xxhash64(shingle)).otherwise(0))
    )
    # Duplicate rows in a partition are aggregated together, so the shuffle is order-independent.
    # Each sum packs the counts for two bit positions, one in each half of a long.
    bit_counts = shingle_hashes.groupBy("part", "doc_id", "text_hash").agg(
        F.count_if(F.col("at") == 0).alias("repeats"),
        F.count(F.lit(1)).alias("shingles"),
        *(F.expr(f"sum(hash >> {n} & {1 << 32 | 1}) AS votes{n}") for n in range(32)),
    )
    bits = (
        f"bigint(2 * (votes{n % 32} >> {n & 32} & {(1 << 32) - 1}) > shingles) << {n}"
        for n in range(_FINGERPRINT_BITS)
    )
    fingerprints = bit_counts.selectExpr(
        "doc_id", "text_hash", "repeats", f"{' | '.join(bits)} fingerprint"
    )
    return fingerprints.withColumn(
        "repeats", F.expr("explode(sequence(1, repeats))")
    ).drop("repeats")


def _text_hash() -> Column:
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


@dataclass(frozen=True)
class SegmentRing:
    """Fingerprint segment layout for a maximum Hamming distance of `distance`."""

    distance: int

    @property
    def segments(self) -> int:
        return max(self.distance + 1, 2)

    def bits(self, segment: int) -> range:
        """Return the bit positions of a segment. The segment index wraps around the ring."""
        segment %= self.segments
        return range(
            _FINGERPRINT_BITS * segment // self.segments,
            _FINGERPRINT_BITS * (segment + 1) // self.segments,
        )

    def chains(self, length: int) -> np.ndarray:
        """Return the bitmask of the chain of `length` segments from each starting segment."""
        masks = [
            sum(
                1 << bit
                for segment in range(start, start + length)
                for bit in self.bits(segment)
            )
            for start in range(self.segments)
        ]
        return np.array(masks, np.uint64)

    def within_budgets(
        self, start_segments: np.ndarray, diff_bits: np.ndarray
    ) -> np.ndarray:
        """Return indices of pairs within the limit of each longer chain, up to the full ring."""
        candidates = np.arange(len(start_segments))
        for length in range(min(3, self.segments), self.segments + 1):
            distances = np.bitwise_count(
                diff_bits[candidates] & self.chains(length)[start_segments[candidates]]
            )
            candidates = candidates[
                distances <= length * self.distance // self.segments
            ]
        return candidates


def build_similarity_edges(
    distinct_fingerprints: DataFrame, ring: SegmentRing, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build `fingerprint` edges (a, b) with the same components as the full similarity graph.

    For each starting segment, a fingerprint is bucketed by its first two segments (build side). It
    probes that bucket and those obtained by clearing one bit of the second segment (probe side,
    `is_visitor`). Tasks compare the two sides and return only a spanning forest of the matches.
    """
    add_package_to_worker_path(distinct_fingerprints.sparkSession)
    masks = F.lit(ring.chains(2).view(np.int64).tolist())
    build_side = distinct_fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("first", "mask")
    ).selectExpr("fingerprint", "first", "fingerprint & mask AS bucket")
    entries = build_side.withColumn("is_visitor", F.lit(False)).unionByName(
        _explode_probe_buckets(build_side, ring).withColumn("is_visitor", F.lit(True))
    )
    tile_keys = ["first", "bucket", "tile"]
    return (
        _with_tiles(entries, build_side, ring, tile_rows)
        .repartition(*tile_keys)
        .sortWithinPartitions("bucket", "first", "tile", "is_visitor", "fingerprint")
        .select(
            *(
                F.col(name).cast("long")
                for name in (*tile_keys, "is_visitor", "fingerprint")
            )
        )
        .mapInArrow(lambda batches: _find_tile_edges(batches, ring), "a long, b long")
    )


def _explode_probe_buckets(df: DataFrame, ring: SegmentRing) -> DataFrame:
    """Explode each row into one row per `bucket` that it probes."""
    bit_masks = np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)
    second_segment_masks = (
        [0, *bit_masks.view(np.int64)[ring.bits(start + 1)]]
        for start in range(ring.segments)
    )
    probe_masks = F.array(*(F.lit(np.array(masks)) for masks in second_segment_masks))
    return (
        df.withColumn("cleared", F.explode(F.get(probe_masks, "first")))
        .where("bucket & cleared = cleared")
        .withColumn("bucket", F.expr("bucket ^ cleared"))
        .drop("cleared")
    )


def _with_tiles(
    entries: DataFrame, build_side: DataFrame, ring: SegmentRing, tile_rows: int
) -> DataFrame:
    """Split skewed buckets into grids so that each probe/build pair is in exactly one `tile`."""
    skewed_buckets = (
        build_side.groupBy("first", "bucket")
        .agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("parts"))
        .where("parts > 1")
    )
    grids = (
        _explode_probe_buckets(skewed_buckets.withColumn("home", F.col("bucket")), ring)
        .groupBy("first", "bucket")
        .agg(
            F.expr("max(if(home = bucket, parts, 1)) AS host_parts"),
            F.expr("max(parts) AS visitor_parts"),
        )
    )
    return (
        entries.join(broadcast_if_small(grids), ["first", "bucket"], "left")
        .fillna(1, ["host_parts", "visitor_parts"])
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), if(is_visitor, visitor_parts, host_parts)) AS own",
            "explode(sequence(0, if(is_visitor, host_parts, visitor_parts) - 1)) AS other",
        )
        .withColumn(
            "tile",
            F.expr(
                "if(is_visitor, own * host_parts + other, other * host_parts + own)"
            ),
        )
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted entries on tile boundaries, yielding (entries, tile start offsets)."""
    pending = np.zeros((5, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        starts = np.flatnonzero(reduce(np.logical_or, map(starts_run, entries[:3])))
        if len(starts) > 1:
            yield entries[:, : starts[-1]], starts[:-1]
        pending = entries[:, starts[-1] :]
    if pending.size:
        yield pending, np.zeros(1, np.intp)


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    for (start_segments, _, _, is_probe, fingerprints), starts in _rebatch_by_tile(
        batches
    ):
        probe_rows = np.flatnonzero(is_probe)
        tile_idx = np.searchsorted(starts, probe_rows, side="right") - 1
        build_counts = np.add.reduceat(1 - is_probe, starts)[tile_idx]
        for chunk in slice_by_size(build_counts, _PAIR_BATCH_SIZE):
            probe_idx = np.repeat(probe_rows[chunk], build_counts[chunk])
            pairs = fingerprints[
                np.stack(
                    [
                        probe_idx,
                        concat_ranges(starts[tile_idx[chunk]], build_counts[chunk]),
                    ]
                )
            ]
            diff_bits = (pairs[0] ^ pairs[1]).view(np.uint64)
            matches = pairs[
                :, ring.within_budgets(start_segments[probe_idx], diff_bits)
            ]
            nodes, (a, b) = np.unique(matches, return_inverse=True)
            roots = nodes[find_local_roots(a, b, len(nodes))]
            yield pa.record_batch(
                {"a": nodes[roots != nodes], "b": roots[roots != nodes]}
            )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the output of `compute_fingerprints` plus `component_id`, `group_size` and `kept`.

    Fingerprints are deduplicated, then linked if their Hamming distance is at most `max_distance`.
    Each connected component is identified by its smallest doc_id, and that document is kept. Texts
    with no words are matched like any other. Duplicate rows get the same result. A null doc_id is
    kept and used as the component id only if the group has no non-null id.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    doc_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_key).alias("keeper"), F.count(F.lit(1)).alias("copies")
        )
    )
    edges = build_similarity_edges(
        distinct_fingerprints.select("fingerprint"),
        SegmentRing(max_distance),
        tile_rows,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    assignments = checkpoint(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    groups = assignments.groupBy("component").agg(
        F.min("keeper").alias("keeper"), F.sum("copies").alias("group_size")
    )
    group_lookup = join_summary(
        assignments.select("fingerprint", "component"), groups, "component"
    )
    return join_summary(fingerprints, group_lookup, "fingerprint").select(
        *fingerprints.columns,
        F.col("keeper.doc_id").alias("component_id"),
        "group_size",
        (doc_key == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, with all its columns.

    Unless the list of duplicates is very large, the texts are only filtered and never shuffled.
    """
    doc_key = F.struct("doc_id", "text_hash").alias("identity")
    duplicates = checkpoint(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .where("group_size > 1")
        .groupBy(doc_key, "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    keyed_docs = docs.select(F.struct("*"), F.struct("doc_id", _text_hash())).toDF(
        "doc", "identity"
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicates.select("identity")), "identity", "anti"
    )
    repeated_keys = duplicates.where("kept").select("identity")
    if not repeated_keys.isEmpty():
        deduplicated = keyed_docs.join(
            broadcast_if_small(repeated_keys), "identity"
        ).dropDuplicates(["identity"])
        unique_docs = unique_docs.unionByName(deduplicated)
    return unique_docs.select("doc.*")
