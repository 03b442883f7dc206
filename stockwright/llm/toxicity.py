"""Score texts for toxicity after deobfuscating them.

A few words can make a text toxic regardless of its length, so the classifier is a list of rules.
Each rule flags a stem (a whole word or a prefix) once it reaches a density threshold. Rules are
learned by sequential covering: each step picks the rule that best identifies the toxic examples not
yet covered, until the gain is no longer significant. There is no built-in word list: the rules come
from the labels alone, so the approach is language-agnostic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockwright.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    map_texts,
    get_parent_indices,
    concat_ranges,
    release_memory,
    slice_by_size,
    sigmoid,
    iter_text_batches,
)
from stockwright.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from stockwright.llm.sampling import SampleSize, collect_labelled_sample

TRAINING_SAMPLE = SampleSize(rows=2500, bytes=10 << 20)
THRESHOLD = 0.5
STEM_LENGTHS = range(3, 11)
# A stem's density in a text is occurrences / (word count + PRIOR_WORDS). Each rule uses one of
# these levels as its threshold; the first only requires the stem to be present.
DENSITY_LEVELS = (0, 0.001, 0.002, 0.004, 0.007, 0.012)
PRIOR_WORDS = 150
# Minimum ratio of true positives to false positives for a rule.
MIN_ODDS = 3

_WORD_BATCH_SIZE = 30_000


def _extract_stems(
    vocabulary: pa.StringArray,
) -> Iterator[tuple[np.ndarray, pa.StringArray]]:
    """Yield (word indices, stems) for all alphabetic tokens. Whole-token stems end in "$".

    The stems take many times the memory of the vocabulary, so they are yielded one length at a time.
    """
    token_lists = pc.split_pattern_regex(vocabulary, r"[^\pL\pM]+")
    word_idx = token_lists.value_parent_indices().to_numpy()
    tokens = token_lists.values
    lengths = pc.utf8_length(tokens).to_numpy()
    yield word_idx[lengths > 0], pc.binary_join_element_wise(
        tokens.filter(lengths > 0), "$", ""
    )
    for length in STEM_LENGTHS:
        is_long_enough = lengths >= length
        yield word_idx[is_long_enough], pc.utf8_slice_codeunits(
            tokens.filter(is_long_enough), 0, length
        )


def _find_stem_occurrences(
    words: EncodedWords, stems: pa.StringArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, stem index and density level of each matching (text, stem) pair."""
    matches = []
    for word_idx, extracted_stems in _extract_stems(words.vocabulary):
        stem_idx = pc.index_in(extracted_stems, stems).fill_null(-1).to_numpy()
        matches.append((word_idx[stem_idx >= 0], stem_idx[stem_idx >= 0]))
    word_idx, stem_idx = map(np.concatenate, zip(*matches, strict=True))
    stem_idx = stem_idx[np.argsort(word_idx, kind="stable")]
    stems_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))
    offsets = lengths_to_offsets(stems_per_word)

    def find_in_batch(batch: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        start = words.bounds[batch.start]
        stop = words.bounds[batch.stop]
        positions = start + np.flatnonzero(stems_per_word[words.codes[start:stop]])
        codes = words.codes[positions]
        text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
        matched_stems = stem_idx[concat_ranges(offsets[codes], stems_per_word[codes])]
        pairs, counts = np.unique(
            np.repeat(text_idx, stems_per_word[codes]) << 32 | matched_stems,
            return_counts=True,
        )
        text_idx = (pairs >> 32).astype(np.int32)
        levels = (
            np.searchsorted(
                DENSITY_LEVELS, counts / (words.counts[text_idx] + PRIOR_WORDS)
            )
            - 1
        )
        return text_idx, pairs.astype(np.int32), levels.astype(np.int8)

    batches = [*slice_by_size(words.counts, _WORD_BATCH_SIZE)] or [slice(0, 0)]
    return tuple(map(np.concatenate, zip(*map(find_in_batch, batches), strict=True)))


@dataclass(frozen=True)
class Rules:
    """Toxicity rules, each with a stem, a minimum density level and a toxicity probability.

    `base_rate` is the probability for a text that matches no rule.
    """

    stems: pa.StringArray
    levels: np.ndarray
    probabilities: np.ndarray
    base_rate: float

    def scores(self, words: EncodedWords) -> np.ndarray:
        """Score each text as the noisy-OR of the base rate and its matching rules."""
        text_idx, stem_idx, levels = _find_stem_occurrences(words, self.stems)
        log_prob_clean = np.log1p(-self.probabilities[stem_idx]) * (
            levels >= self.levels[stem_idx]
        )
        return 1 - (1 - self.base_rate) * np.exp(
            np.bincount(text_idx, log_prob_clean, len(words.counts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier that deobfuscates texts and scores them with the learned rules."""

    deobfuscator: Deobfuscator
    rules: Rules

    def scores(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Return the probability that each text is toxic."""
        return pa.array(self.rules.scores(self.deobfuscator.restore_words(texts)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = TRAINING_SAMPLE
) -> ToxicityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, label), where label 1 is toxic.

    The language model is fitted on all texts, and the rules on a sample capped at `sample_size`.
    Labels other than 0 and 1 are ignored. With no toxic examples, every text scores 0.
    """
    deobfuscator = fit_deobfuscator(docs)
    sample = collect_labelled_sample(docs, labels.where("label IN (0, 1)"), sample_size)
    deobfuscated = map(deobfuscator.restore_words, iter_text_batches(sample.texts))
    rules = learn_rules(
        list(deobfuscated), np.array(sample.labels, int), sample.odds_correction()
    )
    release_memory()
    return ToxicityModel(deobfuscator, rules)


def learn_rules(
    batches: list[EncodedWords], labels: np.ndarray, odds_correction: float = 0
) -> Rules:
    """Learn rules from labelled texts by sequential covering.

    A toxic term may appear in the sample only alongside others. So once the uncovered texts yield
    no further rule, fall back to rules that are significant on the full sample and have no false
    positives among the uncovered texts.
    """
    if not labels.any():
        return Rules(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0), 0.0)
    weights = _compute_near_duplicate_weights(batches, labels)
    stems, text_idx, stem_idx, levels = _select_candidate_stems(
        batches, labels, weights
    )
    stem_strings = np.array(stems.to_pylist(), str)
    shape = (2, len(stems), len(DENSITY_LEVELS))
    flat_idx = (
        np.ravel_multi_index((labels[text_idx], stem_idx, levels), shape)
        if len(stems)
        else stem_idx
    )

    def evaluate_candidates(
        num_comparisons: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return weighted clean and toxic match counts and log-likelihood gain per stem and level.

        The gain is zeroed unless the rule meets MIN_ODDS and is still significant after a
        multiple-testing correction for `num_comparisons`.
        """
        counts = np.bincount(flat_idx, weights[text_idx], np.prod(shape)).reshape(shape)
        clean, toxic = np.cumsum(counts[..., ::-1], axis=2)[..., ::-1]
        gain = _log_likelihood_gain(clean, toxic, *np.bincount(labels, weights))
        is_precise = toxic * np.exp(odds_correction) >= MIN_ODDS * clean
        return (
            clean,
            toxic,
            gain * (is_precise & (gain > np.log(max(num_comparisons, 20)))),
        )

    clean, toxic, overall_gain = evaluate_candidates(
        sum(len(words.vocabulary) for words in batches)
    )
    selected_rules = []
    is_eligible = np.ones(len(stems), bool)
    while True:
        uncovered_clean, _, gain = evaluate_candidates(len(stems))
        if not gain[is_eligible].any():
            gain = overall_gain * (uncovered_clean == 0)
        if not gain[is_eligible].any():
            break
        best_idx, min_level = np.unravel_index(
            (gain * is_eligible[:, None]).argmax(), gain.shape
        )
        selected_rules.append((best_idx, min_level))
        is_eligible &= ~(
            np.char.startswith(stem_strings, stem_strings[best_idx])
            | np.char.startswith(stem_strings[best_idx], stem_strings)
        )
        weights[text_idx[(stem_idx == best_idx) & (levels >= min_level)]] = 0

    def estimate_probability(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return sigmoid(np.log((toxic + 0.1) / (clean + 0.1)) + odds_correction)

    rule_idx = tuple(np.array(selected_rules, int).reshape(-1, 2).T)
    base_rate = float(estimate_probability(*np.bincount(labels, weights)))
    return Rules(
        stems.take(rule_idx[0]),
        rule_idx[1],
        estimate_probability(clean[rule_idx], toxic[rule_idx]),
        base_rate,
    )


def _log_likelihood_gain(
    clean: np.ndarray, toxic: np.ndarray, total_clean: float, total_toxic: float
) -> np.ndarray:
    """Return the log-likelihood gain from splitting the texts by whether they match a rule."""

    def log_likelihood(*counts: np.ndarray) -> np.ndarray:
        counts = np.clip(counts, 1e-12, None)
        return (counts * np.log(counts / counts.sum(axis=0))).sum(axis=0)

    split_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        total_clean - clean, total_toxic - toxic
    )
    return (split_log_likelihood - log_likelihood(total_clean, total_toxic)).round(6)


def _compute_near_duplicate_weights(
    batches: list[EncodedWords], labels: np.ndarray
) -> np.ndarray:
    """Compute sample weights so that near-duplicates with the same label count as one text.

    Otherwise all of their words would appear to predict that label. Near-duplicates are detected
    with a MinHash over four-word shingles.
    """
    batch_minhashes = []
    for words in batches:
        hashes = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False))[
            words.codes
        ]
        text_idx = get_parent_indices(words.bounds)
        minhashes = np.full(len(words.counts), 2**64 - 1, np.uint64)
        for shift in (1, 2):
            next_hashes = np.roll(hashes, -shift) * (
                np.roll(text_idx, -shift) == text_idx
            )
            hashes = pd.util.hash_array(3 * hashes + next_hashes)
        np.minimum.at(minhashes, text_idx, hashes)
        batch_minhashes.append(minhashes)
    keys = np.concatenate(batch_minhashes) ^ labels.astype(np.uint64)
    _, group_idx, group_sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / group_sizes[group_idx]


def _find_frequent_stems(
    batches: list[EncodedWords], labels: np.ndarray
) -> pa.StringArray:
    """Return the stems that occur more than twice in toxic texts, a small fraction of all stems."""
    vocabularies, batch_counts, offset = [], [], 0
    for words in batches:
        is_toxic = np.repeat(labels[offset : offset + len(words.counts)], words.counts)
        counts = np.bincount(words.codes, is_toxic, len(words.vocabulary))
        vocabularies.append(words.vocabulary.filter(counts > 0))
        batch_counts.append(counts[counts > 0])
        offset += len(words.counts)

    vocabulary, counts = _sum_counts_by_text(
        pa.concat_arrays(vocabularies), np.concatenate(batch_counts)
    )
    frequent_stems = []
    for word_idx, extracted_stems in _extract_stems(vocabulary):
        release_memory()
        stems, totals = _sum_counts_by_text(extracted_stems, counts[word_idx])
        frequent_stems.append(stems.filter(totals > 2))
    return pa.concat_arrays(frequent_stems)


def _sum_counts_by_text(
    texts: pa.StringArray, counts: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the distinct texts and the sum of `counts` for each."""
    encoded = texts.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), counts)


def _select_candidate_stems(
    batches: list[EncodedWords], labels: np.ndarray, weights: np.ndarray
) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the stems with a much higher density in toxic texts, and their occurrences.

    Occurrences have the same format as in `_find_stem_occurrences`. Stems are sorted longest first,
    so the most specific one is selected when several match the same texts.
    """
    stems = _find_frequent_stems(batches, labels)
    stems = stems.take(pc.array_sort_indices(pc.utf8_length(stems), order="descending"))
    normalized_weights = weights / np.bincount(labels, weights)[labels]

    def iter_occurrences(
        target_stems: pa.StringArray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        offset = 0
        for words in batches:
            release_memory()
            text_idx, stem_idx, levels = _find_stem_occurrences(words, target_stems)
            yield text_idx + offset, stem_idx, levels
            offset += len(words.counts)

    density = np.zeros((2, len(stems)))
    toxic_counts = np.zeros(len(stems))
    for text_idx, stem_idx, levels in iter_occurrences(stems):
        np.add.at(
            density,
            (labels[text_idx], stem_idx),
            normalized_weights[text_idx] * 2.0**levels,
        )
        toxic_counts += np.bincount(stem_idx, labels[text_idx], len(stems))

    # Recomputing occurrences for the few candidates uses far less memory than caching them all.
    stems = stems.filter((density[1] > MIN_ODDS * density[0]) & (toxic_counts > 2))
    return stems, *map(np.concatenate, zip(*iter_occurrences(stems), strict=True))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed over the full `text` without a shuffle.

    Null and empty texts match no rule, so they score the base rate.
    """
    return docs.withColumn(
        "score", map_texts(docs.sparkSession, model.scores, "double")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below `threshold`, preserving all columns."""
    return docs.where(map_texts(docs.sparkSession, model.scores, "double") < threshold)
