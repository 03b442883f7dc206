"""Near-duplicate detection for catalogue item names.

Every join here has an explicit strategy hint. Spark estimates trigram and bucket table sizes from
the compressed catalogue, even after a checkpoint, and would broadcast tables 100 times that size.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import forms, text
from stockwright.functions.evaluation import evaluate_once
from stockwright.functions.quantities import ceil_div
from stockwright.operators.joins import join_summary, union_all
from stockwright.partitioning import repartition_by_row_count
from stockwright.session import checkpoint, checkpoint_and_count, checkpoint_and_measure
from stockwright.sources.layout import ITEM_ID_COL

HASHES_PER_BAND = 8
MISS_RATE = 0.003
MAX_BUCKET_SIZE = 64
ITEMS_PER_TILE = 64
BITMAP_WORDS = 4


def find_similar_names(
    items: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return item pairs whose names have a trigram Jaccard similarity of at least `threshold`.

    Names are deduplicated first. MinHash LSH generates candidate pairs, which are then verified
    exactly, so there are no false positives. The false negative rate is MISS_RATE at the
    threshold, far lower for more similar pairs, and zero for identical trigram sets.
    """
    if not Fraction(1, 2) <= threshold < 1:
        raise ValueError("the threshold must be at least 1/2 and below 1")
    item_names = items.select(
        ITEM_ID_COL, text.normalize_name(forms.present("stock_item_name")).alias("text")
    ).where(F.length("text") >= 3)
    names = checkpoint(
        item_names.groupBy("text").agg(
            F.min(ITEM_ID_COL).alias("name"), F.count("*").alias("items")
        )
    )
    similar_pairs = _verified(
        _generate_candidate_pairs(names, threshold, max_bucket), names, threshold
    )
    exact_duplicates = names.where(F.col("items") > 1).selectExpr(
        "name AS name_a", "name AS name_b", "1.0D AS similarity"
    )
    return _expand_to_item_pairs(
        union_all([similar_pairs, exact_duplicates]), names, item_names
    )


def _expand_to_item_pairs(
    name_pairs: DataFrame, names: DataFrame, item_names: DataFrame
) -> DataFrame:
    """Expand name pairs to item pairs, salting frequent names to spread them across tasks."""
    num_salts = ceil_div(F.col("items"), F.lit(ITEMS_PER_TILE))
    salt = F.pmod(F.xxhash64(ITEM_ID_COL), num_salts)
    salted_items = join_summary(item_names, names.hint("merge"), "text").select(
        "name", ITEM_ID_COL, salt
    )
    name_salts = names.select(
        "name", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    # An explicit count stops AQE from coalescing partitions that are small only before the join.
    num_partitions = int(
        name_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        name_pairs.join(name_salts.toDF("name_a", "tile_a"), "name_a")
        .join(name_salts.toDF("name_b", "tile_b"), "name_b")
        .repartition(num_partitions, "name_a", "tile_a")
        .join(
            salted_items.toDF("name_a", "a", "tile_a").hint("merge"),
            ["name_a", "tile_a"],
        )
        .repartition(num_partitions, "name_b", "tile_b")
        .join(
            salted_items.toDF("name_b", "b", "tile_b").hint("shuffle_hash"),
            ["name_b", "tile_b"],
        )
        .where((F.col("name_a") != F.col("name_b")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b"), F.greatest("a", "b"), "similarity")
        .toDF("item_a", "item_b", "similarity")
    )


def _compute_band_keys(trigram_hashes: Column, threshold: Fraction) -> Column:
    """Compute one bucket key per MinHash band, with enough bands to meet MISS_RATE at `threshold`."""
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log(1 - float(threshold) ** HASHES_PER_BAND)
    )
    odd_multipliers = (
        np.random.default_rng(0).integers(2**63, size=(num_bands, HASHES_PER_BAND)) | 1
    )

    @F.arrow_udf("array<bigint>")
    def band_keys(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        offsets = hash_lists.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((len(starts), num_bands), dtype=np.int64)
        for band, multipliers in enumerate(odd_multipliers):
            for multiplier in multipliers:
                keys[:, band] += np.minimum.reduceat(hashes * multiplier, starts)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), num_bands).cast(
            pa.list_(pa.int64())
        )

    return band_keys(trigram_hashes)


def _build_bitmap(trigram_hashes: Column) -> Column:
    """Build a bitmap of BITMAP_WORDS 64-bit words in which each trigram hash sets one bit."""

    @F.arrow_udf("array<bigint>")
    def bitmap(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(hash_lists)), np.diff(hash_lists.offsets.to_numpy())
        )
        words = np.zeros(len(hash_lists) * BITMAP_WORDS, dtype=np.int64)
        word_indices = row_indices * BITMAP_WORDS + (hashes >> 6) % BITMAP_WORDS
        np.bitwise_or.at(words, word_indices, 1 << (hashes & 63))
        return pa.FixedSizeListArray.from_arrays(words, BITMAP_WORDS).cast(
            pa.list_(pa.int64())
        )

    return bitmap(trigram_hashes)


def _may_reach_threshold(a: Column, b: Column, threshold: Fraction) -> Column:
    """Check whether two name signatures could meet the threshold, with no false negatives.

    The Hamming distance between the bitmaps is a lower bound on the number of unshared trigrams.
    """
    hamming_distance = sum(
        F.bit_count(a["bitmap"][n].bitwiseXOR(b["bitmap"][n]))
        for n in range(BITMAP_WORDS)
    )
    min_unshared = F.greatest(hamming_distance, F.abs(a["size"] - b["size"]))
    max_unshared_ratio = (1 - threshold) / (1 + threshold)
    return (
        min_unshared * max_unshared_ratio.denominator
        <= (a["size"] + b["size"]) * max_unshared_ratio.numerator
    )


def _generate_candidate_pairs(
    names: DataFrame, threshold: Fraction, max_bucket: int
) -> DataFrame:
    """Pair names that share an LSH bucket, prefix-filtering buckets larger than `max_bucket`.

    Random collisions grow superlinearly with catalogue size, so they are pruned in the task that
    generates them, before any pairs are shuffled.
    """
    collisions, collision_count = checkpoint_and_count(
        _find_bucket_collisions(names, threshold)
    )
    smaller = F.col("smaller")
    larger = F.col("larger")
    small_buckets = collisions.where(F.col("count") <= max_bucket).select(
        "bucket", "outline"
    )
    small_buckets = repartition_by_row_count(small_buckets, collision_count, "bucket")
    pairs = (
        small_buckets.toDF("bucket", "smaller")
        .join(small_buckets.toDF("bucket", "larger").hint("merge"), "bucket")
        .select(smaller, larger)
    )
    large_buckets, trigram_count = checkpoint_and_measure(
        collisions.where(F.col("count") > max_bucket).drop("count"),
        F.sum("outline.size"),
    )
    if trigram_count:
        pairs = pairs.unionByName(
            _apply_prefix_filter(large_buckets, trigram_count, names, threshold)
        )
    name_ids = smaller["name"], larger["name"]
    return (
        pairs.where(
            _may_reach_threshold(smaller, larger, threshold) & (smaller < larger)
        )
        .select(
            F.least(*name_ids).alias("name_a"), F.greatest(*name_ids).alias("name_b")
        )
        .distinct()
    )


def _find_bucket_collisions(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `bucket`, its `count` and the signature (`outline`) per name in a shared bucket."""
    names = names.withColumn(
        "pieces", evaluate_once(text.extract_trigrams(F.col("text")))
    )
    trigram_hashes = F.transform("pieces", lambda trigram: F.xxhash64(trigram))
    trigram_count = F.size("pieces").cast("bigint")
    signature = F.struct(
        trigram_count.alias("size"),
        "name",
        _build_bitmap(trigram_hashes).alias("bitmap"),
    )
    sketches, band_key_count = checkpoint_and_measure(
        names.select(
            "name",
            signature.alias("outline"),
            _compute_band_keys(trigram_hashes, threshold).alias("keys"),
        ),
        F.sum(F.size("keys")),
    )
    bucket_assignments = sketches.select("name", F.explode("keys").alias("bucket"))
    shared_buckets = (
        repartition_by_row_count(bucket_assignments, band_key_count, "bucket")
        .groupBy("bucket")
        .count()
        .where(F.col("count") > 1)
    )
    return (
        join_summary(bucket_assignments, shared_buckets.hint("shuffle_hash"), "bucket")
        .join(sketches.select("name", "outline").hint("shuffle_hash"), "name")
        .select("bucket", "count", "outline")
    )


def _apply_prefix_filter(
    large_buckets: DataFrame, trigram_count: int, names: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs in large buckets that pass the prefix filter, with no false negatives.

    With trigrams sorted by ascending frequency, two sets with an overlap of k share one outside the
    last k - 1 of each (Xiao et al., "Efficient similarity joins for near duplicate detection").
    """
    large_buckets = large_buckets.withColumn("name", F.col("outline.name")).hint(
        "shuffle_hash"
    )
    trigrams = (
        names.join(large_buckets, "name", "semi")
        .select(
            "name", evaluate_once(text.extract_trigrams(F.col("text"))).alias("pieces")
        )
        .select(
            "name", F.size("pieces").alias("size"), F.explode("pieces").alias("piece")
        )
    )
    with_frequency = join_summary(
        trigrams, trigrams.groupBy("piece").count().hint("shuffle_hash"), "piece"
    )
    rank = F.row_number().over(Window.partitionBy("name").orderBy("count", "piece"))

    def is_in_prefix(overlap_ratio: Fraction) -> Column:
        min_overlap = ceil_div(
            F.col("size") * overlap_ratio.numerator, F.lit(overlap_ratio.denominator)
        )
        return F.col("rank") <= F.col("size") - min_overlap + 1

    ranked_trigrams = repartition_by_row_count(
        with_frequency, trigram_count, "name"
    ).withColumn("rank", rank)
    ranked_trigrams = checkpoint(ranked_trigrams.where(is_in_prefix(threshold)))

    def build_prefixes(overlap_ratio: Fraction, side: str) -> DataFrame:
        prefixes = ranked_trigrams.where(is_in_prefix(overlap_ratio)).join(
            large_buckets, "name"
        )
        prefixes = prefixes.select("bucket", "piece", F.col("outline").alias(side))
        return repartition_by_row_count(
            prefixes, math.ceil(2 * (1 - threshold) * trigram_count), "bucket", "piece"
        )

    return (
        build_prefixes(2 * threshold / (1 + threshold), "smaller")
        .join(build_prefixes(threshold, "larger").hint("merge"), ["bucket", "piece"])
        .select("smaller", "larger")
    )


def _verified(
    candidates: DataFrame, names: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, shuffling text instead of larger trigram arrays."""
    texts = names.select("name", "text").hint("merge")
    size_a, size_b = (F.size(side).cast("bigint") for side in ("of_a", "of_b"))
    intersection_size = F.col("shared").cast("bigint")
    union_size = size_a + size_b - intersection_size
    return (
        candidates.join(texts.toDF("name_a", "text_a"), "name_a")
        .join(texts.toDF("name_b", "text_b"), "name_b")
        .withColumn("of_a", evaluate_once(text.extract_trigrams(F.col("text_a"))))
        .withColumn("of_b", evaluate_once(text.extract_trigrams(F.col("text_b"))))
        .withColumn("shared", evaluate_once(F.size(F.array_intersect("of_a", "of_b"))))
        .where(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "name_a", "name_b", (intersection_size / union_size).alias("similarity")
        )
    )
