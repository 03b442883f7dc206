"""Mix data sources according to target weights, with word-level precision.

Each source gets a word budget, and its documents are repeated for as many full epochs as fit. For
the final partial epoch, they are sorted by hash and cut off where the cumulative size reaches the
budget. The plan has one cutoff row per source, so texts are mixed without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.prefix_sums import with_prefix_sums
from stockwright.llm.text import truncate_words, has_word, null_to_empty, words
from stockwright.operators.joins import broadcast_if_small
from stockwright.session import checkpoint


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    ranked = with_prefix_sums(
        sources, [], [F.isnull("source"), "source"], rank=F.lit(1)
    )
    weight = F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """Result of `plan_mix`: document `sizes`, and one cutoff row per source in `cuts`."""

    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken and source for each document.

        `taken` is the number of words sampled from the document across all epochs.
        """
        last_epoch_words = (
            F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.least("size", "cut_words"))
            .otherwise(0)
        )
        sampled_words = F.col("epochs") * F.col("size") + last_epoch_words
        return self.sizes.join(self.cuts, "group").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "group.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus, emitting each planned document once per epoch that includes it.

        In the last epoch, the document at the cutoff is truncated, and its `n_chars` is updated if
        that column exists. Documents with no words contribute nothing and are dropped.
        """
        in_last_epoch = F.expr("key < cut_key OR key = cut_key AND cut_words > 0")
        num_copies = F.col("epochs") + F.when(in_last_epoch, 1).otherwise(0)
        repeated = (
            docs.where(has_word("text"))
            .select(
                F.struct("*").alias("doc"),
                _null_safe_source_key(),
                _random_key(self.seed),
            )
            .join(self.cuts, "group")
            .where(num_copies > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), num_copies)))
        )
        is_at_cutoff = F.expr("epoch > epochs AND key = cut_key")
        truncated_text = truncate_words("doc.text", F.col("cut_words"))
        cutoff_overrides = {"text": truncated_text, "n_chars": F.length(truncated_text)}

        def build_output_column(name: str) -> Column:
            value = F.col("doc")[name]
            if name in cutoff_overrides:
                override = cutoff_overrides[name].try_cast(docs.schema[name].dataType)
                value = F.when(is_at_cutoff, override).otherwise(value)
            return value.alias(name)

        return repeated.select(*map(build_output_column, docs.columns))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan how much to sample from `docs` (doc_id, text, source) given `weights` (source, weight).

    The total budget, `share` times the corpus word count, is split across sources by weight. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources by weight. Each source contributes its target rounded to a whole word.

    Null is treated as a regular source, sources without a positive weight contribute nothing, and
    a null text has zero words. Rows with the same id and text are treated identically: if the
    cutoff falls on them, each contributes the same number of words, and the source falls short of
    its budget by less than one word per row.
    """
    word_count = F.size(words("text")).cast("long").alias("size")
    sizes = checkpoint(
        docs.select("doc_id", _null_safe_source_key(), _random_key(seed), word_count)
    )
    budgets = broadcast_if_small(
        _compute_targets(sizes, weights, share, max_epochs)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget DIV greatest(source_size, 1)"))
        .withColumn("rest", F.expr("budget - epochs * source_size"))
    )
    sizes_by_key = sizes.groupBy("group", "key").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies")
    )
    cutoffs = (
        with_prefix_sums(sizes_by_key, ["group"], ["key"], earlier=F.col("size"))
        .join(budgets, "group")
        .where("earlier <= rest AND rest < earlier + size")
        .selectExpr(
            "group", "key AS cut_key", "(rest - earlier) DIV copies AS cut_words"
        )
    )
    return MixPlan(
        sizes, broadcast_if_small(budgets.join(cutoffs, "group", "left")), seed
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("group")


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", null_to_empty("text")).alias("key")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, min(cap, weight * scale), by water-filling.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one
    are capped yields a candidate scale for the rest. The largest candidate is the shared scale.
    """
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    cumulative_caps = with_prefix_sums(
        sources.where("weight > 0"),
        [],
        [F.col("cap") / F.col("weight"), "group"],
        capped_words=F.col("cap"),
        capped_weight=F.col("weight"),
    )
    candidate_scale = F.try_divide(
        share * total_words - F.col("capped_words"),
        total_weight - F.col("capped_weight"),
    )
    (scale,) = cumulative_caps.agg(F.zeroifnull(F.max(candidate_scale))).first()
    target = F.least(F.col("cap").cast("double"), F.col("weight") * scale)
    return sources.select("group", "source_size", target.alias("target"))
