"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockwright.llm.batches import sanitize_text
from stockwright.llm.text import null_to_empty
from stockwright.operators.joins import broadcast_if_small
from stockwright.session import checkpoint, create_small_dataframe


@dataclass(frozen=True)
class SampleSize:
    """Per-label limits on the number of sampled texts and their total size in bytes."""

    rows: int
    bytes: int


@dataclass(frozen=True)
class Sample:
    """Untruncated sampled texts, their labels, and the corpus's distinct text count per label."""

    texts: pa.StringArray
    labels: list
    population: dict

    def odds_correction(self) -> float:
        """Return the offset that converts sample log odds (label 1 vs. 0) to corpus log odds."""
        counts = Counter(self.labels)
        if not (counts[0] and counts[1]):
            return 0.0
        return math.log(self.population[1] / counts[1]) - math.log(
            self.population[0] / counts[0]
        )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleSize
) -> Sample:
    """Collect a sample of `docs` (doc_id, text), stratified by `labels` (doc_id, label).

    Texts are deduplicated and those with the smallest hashes are selected, so the sample does not
    depend on partitioning. If a label exceeds the byte limit, its longest texts are dropped, but
    at least one is kept. Rows with a null id or label are ignored; null text is treated as empty.
    Only hashes and the sampled texts are shuffled.
    """
    text = null_to_empty("text")
    key = F.xxhash64(text).alias("key")
    examples = checkpoint(
        docs.select("doc_id", key, F.octet_length(text).alias("bytes"))
        .distinct()
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .select("label", "key", "bytes")
        .distinct()
    )
    population = broadcast_if_small(examples.groupBy("label").count())
    # Hashes are uniformly distributed, so this keeps about twice the rows needed per label.
    is_candidate = F.col("key") / 2.0**64 + 0.5 <= (2 * limits.rows + 64) / F.col(
        "count"
    )
    candidates = (
        examples.join(population, "label")
        .where(is_candidate)
        .select("label", "key", "bytes")
    )
    schema = f"label {examples.schema['label'].dataType.simpleString()}, key long"
    sampled_keys = create_small_dataframe(
        docs.sparkSession, _take_within_limits(limits, candidates.collect()), schema
    )
    sample = (
        docs.select(key, "text")
        .join(F.broadcast(sampled_keys), "key")
        .groupBy("label", "key")
        .agg(sanitize_text(F.min("text")).alias("text"))
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    return Sample(
        sample["text"].combine_chunks().cast(pa.string()),
        sample["label"].to_pylist(),
        dict(population.collect()),
    )


def _take_within_limits(
    limits: SampleSize, candidates: list[Row]
) -> Iterator[tuple[object, int]]:
    """Yield (label, key) for the candidates (label, key, bytes) that fit the per-label limits."""
    for label, label_rows in groupby(sorted(candidates), attrgetter("label")):
        total_bytes = 0
        for length, key in sorted(
            (row.bytes, row.key) for row in islice(label_rows, limits.rows)
        ):
            total_bytes += length
            if total_bytes <= limits.bytes or total_bytes == length:
                yield label, key
