"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter encodes the member keys. The second encodes the first filter's false positives
within the universe, the third encodes the members that pass the second, and so on until no false
positives remain (Larisch et al., "CRLite", 2017). For any key in the universe, the first filter
that rejects it determines membership.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.session import checkpoint_and_count

# Filters are sent to every executor with the query plan. This cap fits about 10 million members.
MAX_FILTER_BITS = 1 << 28
_LATER_LEVEL_FPP = 1 / 256


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit `words`, with `hashes` hash functions derived from `seed`."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    @classmethod
    def of(cls, keys_df: DataFrame, count: int, fpp: float, seed: int) -> BloomFilter:
        """Build a filter from the `count` values in the `key` column.

        The size is capped at MAX_FILTER_BITS. A capped filter exceeds the target false positive
        probability `fpp`, which adds levels to the cascade.
        """
        num_bits = min(count * -math.log2(fpp) / math.log(2), MAX_FILTER_BITS)
        num_words = math.ceil(num_bits / 64)
        num_hashes = max(1, round(num_bits / count * math.log(2)))
        words_by_index = dict(
            keys_df.select(
                F.explode(
                    _get_bit_positions(F.col("key"), num_words, num_hashes, seed)
                ).alias("place")
            )
            .groupBy(F.shiftright("place", 6))
            .agg(F.expr("bit_or(shiftleft(1L, place % 64))"))
            .collect()
        )
        return cls(
            tuple(words_by_index.get(i, 0) for i in range(num_words)), num_hashes, seed
        )

    def may_hold(self, key: Column) -> Column:
        """Check whether the filter might contain `key`, with no false negatives."""
        # A single string literal is cheap to send to the JVM and is constant-folded into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        return F.forall(
            _get_bit_positions(key, len(self.words), self.hashes, self.seed),
            lambda bit_pos: F.getbit(
                F.get(words, F.shiftright(bit_pos, 6)), bit_pos % 64
            )
            == 1,
        )


def _get_bit_positions(
    key: Column, num_words: int, num_hashes: int, seed: int
) -> Column:
    hash_values = (F.xxhash64(F.lit(seed), F.lit(i), key) for i in range(num_hashes))
    return F.array(
        *(F.pmod(value, F.lit(64 * num_words)).cast("int") for value in hash_values)
    )


@dataclass(frozen=True)
class BloomCascade:
    """Ordered Bloom filters, with size linear in the member count and logarithmic in the universe."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build a cascade that tests whether a `key` from `universe_df` is in `members_df`.

        Duplicate keys are allowed and nulls are ignored. The full universe is only counted and
        filtered: the first filter is sized to yield about as many false positives as there are
        members.
        """
        encoded_df, count = checkpoint_and_count(
            members_df.select("key").dropna().distinct()
        )
        if not count:
            return cls(())
        if 4 * count > MAX_FILTER_BITS:
            raise ValueError(f"{count} keys do not fit a filter; split the list")
        universe_df = universe_df.select("key").dropna()
        fpp = min(_LATER_LEVEL_FPP, count / max(universe_df.count(), 1))
        levels = [BloomFilter.of(encoded_df, count, fpp, seed=0)]
        matches_df = universe_df.where(levels[0].may_hold(F.col("key"))).distinct()
        false_positives_df, count = checkpoint_and_count(
            matches_df.subtract(encoded_df)
        )
        while count:
            levels.append(
                BloomFilter.of(
                    false_positives_df, count, _LATER_LEVEL_FPP, seed=len(levels)
                )
            )
            matches_df = encoded_df.where(levels[-1].may_hold(F.col("key")))
            encoded_df, (false_positives_df, count) = (
                false_positives_df,
                checkpoint_and_count(matches_df),
            )
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Check whether `key` is a member. Exact for keys in the universe, and false for null."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return key.isNotNull() & is_member
