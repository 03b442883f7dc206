"""A fastText-style quality classifier using supervised subword embeddings.

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. Each text is
represented by its mean embedding and classified by a softmax layer (Joulin et al., "Bag of tricks
for efficient text classification", 2017). Case and punctuation are preserved because they help
identify low-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockwright.llm.batches import (
    EncodedWords,
    map_texts,
    get_parent_indices,
    sigmoid,
    to_code_points,
)
from stockwright.llm.sampling import SampleSize, collect_labelled_sample

TRAINING_SAMPLE = SampleSize(rows=1500, bytes=8 << 20)
BUCKET_BITS = 19
EMBEDDING_DIM = 8
CHAR_NGRAM_SIZES = (2, 3, 4)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# All repeated-word bigrams share this bucket, so repetition is detected even for unseen words.
_REPEAT_BUCKET = 0


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 29) * _HASH_MULTIPLIER >> 64 - BUCKET_BITS).astype(
        np.intp
    )


class _Features:
    """Hashed features for a batch of texts.

    Each word contributes three equally weighted components: its unigram, the bigram it ends, and
    the mean of its character n-grams.
    """

    def __init__(self, texts: pa.StringArray):
        self.words = words = EncodedWords.of(texts)
        code_points, offsets = to_code_points(
            pc.binary_join_element_wise(" ", words.vocabulary, " ", "")
        )
        code_points = code_points.astype(np.uint64)
        word_ids = get_parent_indices(offsets)

        ngrams = []
        ngram_word_ids = []
        rolling_hashes = code_points
        for n in range(2, max(CHAR_NGRAM_SIZES) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + code_points[n - 1 :]
            )
            if n in CHAR_NGRAM_SIZES:
                in_same_word = word_ids[: len(rolling_hashes)] == word_ids[n - 1 :]
                ngrams.append(_hash_to_bucket(rolling_hashes[in_same_word]))
                ngram_word_ids.append(word_ids[n - 1 :][in_same_word])
        self._grams = np.concatenate(ngrams)
        self._gram_words = np.concatenate(ngram_word_ids)
        self._grams_per_word = self._per_word(None)

        char_positions = np.arange(len(code_points)) - offsets[word_ids]
        powers = np.cumprod(
            np.full(char_positions.max(initial=0) + 1, _HASH_MULTIPLIER)
        )
        word_hashes = np.add.reduceat(
            code_points * powers[char_positions], offsets[:-1]
        )
        self._singles = _hash_to_bucket(word_hashes)

        current = word_hashes[words.codes]
        previous = np.roll(current, 1)
        previous[words.bounds[:-1][words.counts > 0]] = 0
        self._pairs = np.where(
            previous == current, _REPEAT_BUCKET, _hash_to_bucket(3 * previous + current)
        )

    def _per_word(self, ngram_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(self._gram_words, ngram_values, len(self.words.vocabulary))

    def means(self, table: np.ndarray) -> np.ndarray:
        """Average the per-bucket values in `table` for each text. Texts with no words get 0."""
        word_sums = (
            table[self._singles]
            + self._per_word(table[self._grams]) / self._grams_per_word
        )
        token_sums = word_sums[self.words.codes] + table[self._pairs]
        counts = self.words.counts
        return np.bincount(
            get_parent_indices(self.words.bounds), token_sums, len(counts)
        ) / (3 * counts).clip(1)

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of a single-text batch and their mean-pooling weights."""
        word_counts = np.bincount(self.words.codes, minlength=len(self._singles))
        ngram_weights = (word_counts / self._grams_per_word)[self._gram_words]
        all_buckets = np.concatenate([self._singles, self._grams, self._pairs])
        buckets, inverse = np.unique(all_buckets, return_inverse=True)
        weights = np.bincount(
            inverse,
            np.concatenate([word_counts, ngram_weights, np.ones(len(self._pairs))]),
        )
        return buckets.astype(np.int32), (
            weights / max(3 * len(self._pairs), 1)
        ).astype(np.float32)


@dataclass
class QualityModel:
    """Per-bucket embeddings, plus the softmax weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _margins(self) -> np.ndarray:
        # The output layer is linear, so it can be applied to each embedding before mean pooling.
        return self.embeddings @ (self.output[1] - self.output[0])

    def scores(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Return the probability of label 1 for each text."""
        return pa.array(
            sigmoid(_Features(texts).means(self._margins) + np.diff(self.bias))
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: SampleSize = TRAINING_SAMPLE,
    steps: int = 15_000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train by stochastic gradient descent on `docs` (doc_id, text) and `labels` (doc_id, label).

    `sample_size` limits the training sample. Each step uses one example, and `learning_rate` decays
    linearly to zero. Labels other than 0 and 1 are ignored. With no examples, every score is 0.5.
    """
    sample = collect_labelled_sample(docs, labels.where("label IN (0, 1)"), sample_size)
    bags = [_Features(sample.texts.slice(i, 1)).bag() for i in range(len(sample.texts))]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.standard_normal((2, EMBEDDING_DIM), np.float32)
    bias = np.zeros(2, np.float32)
    for step, example_index in enumerate(
        rng.integers(len(bags), size=steps) if bags else ()
    ):
        buckets, bucket_weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = bucket_weights @ vectors
        logits = output_weights @ mean_embedding + bias
        grad = np.exp(logits - np.logaddexp(*logits))
        grad[int(sample.labels[example_index])] -= 1
        grad *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(bucket_weights, grad @ output_weights)
        output_weights -= np.outer(grad, mean_embedding)
        bias -= grad
    bias[1] += sample.odds_correction()
    return QualityModel(embeddings, output_weights, bias)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 computed from the full `text`, without a shuffle.

    A text that is null or has no words has a zero mean embedding, so only the biases set its score.
    """
    return docs.withColumn(
        "score", map_texts(docs.sparkSession, model.scores, "double")
    )
