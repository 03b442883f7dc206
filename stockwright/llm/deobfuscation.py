"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each character of an input word can be kept, replaced with a lookalike letter, or deleted. These
candidates form a lattice, and Viterbi decoding finds the path that minimizes the channel cost plus
the cost under a character n-gram language model trained on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    map_code_points,
    from_code_points,
    is_letter,
    map_texts,
    get_parent_indices,
    concat_ranges,
    release_memory,
    slice_by_size,
    starts_run,
    iter_text_batches,
    to_code_points,
    sanitize_text,
)
from stockwright.session import add_package_to_worker_path

# Candidate letters for each leetspeak digit or symbol.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
}
MASK, MASKED = "*", "aeiou"
SEPARATORS = " .-_*/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel cost of each edit, in nats. Keeping an ordinary letter costs 0.
LOOKALIKE_COST = 2.0
DOUBLED_COST = 4.0
ELONGATION_COST = 0.5
SEPARATOR_COST = 1.0
# Penalty for keeping a lookalike or separator inside a word, or for keeping an elongated letter.
ODD_SPELLING_COST = 5.0

NGRAM_ORDER = 4
# Symbol 0 is the word boundary, 1 to 26 are a-z, and all other letters are hashed into the rest.
ALPHABET_SIZE = 48
_NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)

_END_OF_WORD = "\n"
_EPSILON = -1
# Long words are decoded in windows of this many characters. Each window overlaps its neighbours by
# a margin within which paths converge, so window boundaries do not affect the result.
_WINDOW = 96
_MARGIN = 32
_BATCH_CHARS = 100_000


def _encode_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % (ALPHABET_SIZE - 27) if is_letter(character) else 0


def _encode_words(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets for the lowercased words, each with an end-of-word marker.

    Runs of the same letter are truncated to three, since longer runs are not valid spelling.
    """
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(pc.utf8_lower(words), _END_OF_WORD, "")
    )
    is_repeat = ~starts_run(code_points)
    excess_indices = np.flatnonzero(
        is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2)
    )
    excess_indices = excess_indices[
        map_code_points(code_points[excess_indices], is_letter, bool)
    ]
    return np.delete(code_points, excess_indices), offsets - np.searchsorted(
        excess_indices, offsets
    )


def _any_in_word(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(mask, offsets[:-1])


def _find_repeats(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for repeats of the previous character, and for those in runs of 3 or more."""
    is_repeat = ~starts_run(code_points) & (code_points != ord(_END_OF_WORD))
    return is_repeat, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))


def count_ngrams(texts: pa.StringArray, counts: np.ndarray) -> None:
    """Count the character n-grams of unobfuscated words in `texts`, updating `counts` in place."""
    words = EncodedWords.of(texts)
    code_points, offsets = _encode_words(words.vocabulary)
    symbols = map_code_points(code_points, _encode_symbol, np.int32)
    is_alpha = symbols > 0
    follows_non_letter = is_alpha & np.roll(
        ~is_alpha & (code_points != ord(_END_OF_WORD)), 1
    )
    is_clean = ~_any_in_word(
        follows_non_letter | is_alpha & _find_repeats(code_points)[1], offsets
    )
    word_counts = np.bincount(words.codes, minlength=len(is_clean)) * is_clean

    ngram_ids = symbols.copy()
    is_contiguous = np.ones(len(code_points), bool)
    for lag in range(1, NGRAM_ORDER):
        is_contiguous &= np.roll(is_alpha, lag)
        ngram_ids += np.roll(symbols, lag) * is_contiguous * ALPHABET_SIZE**lag
    weights = np.repeat(word_counts, np.diff(offsets)) * (ngram_ids > 0)
    np.add.at(counts, ngram_ids, weights)


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | context) from n-gram counts with interpolated Witten-Bell smoothing."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / ALPHABET_SIZE
    )
    num_types = (counts > 0).sum(axis=-1, keepdims=True).clip(1).astype(counts.dtype)
    probs = num_types * lower_order_probs + counts
    probs /= counts.sum(axis=-1, keepdims=True) + num_types
    return probs


def _merge_spaced_letters(words: EncodedWords) -> EncodedWords:
    """Merge each run of three or more single-character tokens into one word, keeping the spaces."""
    is_single_char = pc.match_substring_regex(
        words.vocabulary, r"^[(\"']?[\pL\pN@$!|+]\pP*$"
    )
    positions = np.flatnonzero(
        is_single_char.to_numpy(zero_copy_only=False)[words.codes]
    )
    text_ids = np.searchsorted(words.bounds, positions, side="right")
    run_offsets = np.flatnonzero(
        starts_run(positions - np.arange(len(positions))) | starts_run(text_ids)
    )
    lengths = np.diff(run_offsets, append=len(positions))
    starts = positions[run_offsets[lengths >= 3]]
    lengths = lengths[lengths >= 3]

    run_tokens = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    merged_words = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), run_tokens), " "
    )
    codes = words.codes.copy()
    keep_mask = np.ones(len(words.codes), bool)
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    keep_mask[concat_ranges(starts + 1, lengths - 1)] = False
    return EncodedWords(
        pa.concat_arrays([words.vocabulary, merged_words]), codes, words.bounds
    ).where(keep_mask)


@dataclass(frozen=True)
class _Lattice:
    """Candidate arcs for each input character.

    Attributes:
        arcs: Offsets of each character's arcs in `writes` and `costs`.
        writes: Output code point of each arc, or `_EPSILON` for a deletion.
        costs: Channel cost of each arc.
    """

    arcs: np.ndarray
    writes: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, offsets: np.ndarray) -> _Lattice:
        """Build the lattice. Words with no letters, such as numbers, only get identity arcs."""
        is_alpha = map_code_points(code_points, is_letter, bool)
        word_has_letter = np.repeat(_any_in_word(is_alpha, offsets), np.diff(offsets))
        is_lookalike = word_has_letter & map_code_points(
            code_points, LOOKALIKES.__contains__, bool
        )
        is_word_char = is_alpha | is_lookalike
        is_interior = np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
        is_separator = is_interior & map_code_points(
            code_points, SEPARATORS.__contains__, bool
        )
        is_repeat, is_elongated = _find_repeats(code_points)
        is_punctuation = (code_points == ord("!")) & ~np.roll(is_alpha, -1)
        is_punctuation |= (code_points == ord("(")) & ~np.roll(is_alpha, 1)
        is_odd_spelling = is_lookalike & ~is_punctuation | is_alpha & is_elongated
        is_odd_spelling |= is_separator & (code_points != ord(" "))

        edits = [
            (np.flatnonzero(is_word_char & is_elongated), _EPSILON, ELONGATION_COST),
            (
                np.flatnonzero(is_word_char & is_repeat & ~is_elongated),
                _EPSILON,
                DOUBLED_COST,
            ),
            (np.flatnonzero(is_separator), _EPSILON, SEPARATOR_COST),
        ]
        candidate_positions = np.flatnonzero(is_lookalike | is_separator)
        for char, letters in {**LOOKALIKES, MASK: MASKED}.items():
            positions = candidate_positions[
                code_points[candidate_positions] == ord(char)
            ]
            edits += [(positions, ord(letter), LOOKALIKE_COST) for letter in letters]

        arc_counts = np.ones(len(code_points), np.int64)
        for positions, _, _ in edits:
            arc_counts[positions] += 1
        arcs = lengths_to_offsets(arc_counts)
        outputs = np.repeat(code_points, arc_counts)
        costs = np.repeat(is_odd_spelling * ODD_SPELLING_COST, arc_counts)
        for positions, output, cost in edits:
            arc_counts[positions] -= 1
            (
                outputs[arcs[positions] + arc_counts[positions]],
                costs[arcs[positions] + arc_counts[positions]],
            ) = (output, cost)
        return cls(arcs, outputs, costs)


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy-channel decoder backed by a character n-gram language model.

    `costs` holds each symbol's negative log probability, in nats, given the previous
    NGRAM_ORDER - 1 symbols.
    """

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Deobfuscator:
        """Build the model from the counts accumulated by `count_ngrams`."""
        costs = _smooth_witten_bell(
            np.asarray(counts, np.float32).reshape((ALPHABET_SIZE,) * NGRAM_ORDER)
        ).ravel()
        # A probability floor keeps out-of-vocabulary words possible regardless of corpus size.
        costs += 1e-5
        np.negative(np.log(costs, out=costs), out=costs)
        costs[0] = 0
        return cls(costs)

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the most likely deobfuscated texts, lowercased and with one space between words."""
        return self.restore_words(texts).joined()

    def restore_words(self, texts: pa.StringArray) -> EncodedWords:
        """Return the result of `restore` as encoded words, decoding each distinct word once."""
        words = _merge_spaced_letters(EncodedWords.of(texts))
        batches = iter_text_batches(words.vocabulary, _BATCH_CHARS * 4)
        restored = pa.chunked_array(
            map(self._decode, batches), pa.string()
        ).combine_chunks()
        return EncodedWords(restored, words.codes, words.bounds)

    def _decode(self, words: pa.StringArray) -> pa.StringArray:
        code_points, offsets = _encode_words(words)
        lattice = _Lattice.of(code_points, offsets)
        is_ambiguous = _any_in_word(np.diff(lattice.arcs) > 1, offsets)
        window_offsets = lengths_to_offsets(
            is_ambiguous * -(-np.diff(offsets) // _WINDOW)
        )
        word_ids = get_parent_indices(window_offsets)
        starts = (
            offsets[word_ids]
            + (np.arange(len(word_ids)) - window_offsets[word_ids]) * _WINDOW
        )
        padded_starts = np.maximum(starts - _MARGIN, offsets[word_ids])
        lengths = (
            np.minimum(starts + _WINDOW + _MARGIN, offsets[word_ids + 1])
            - padded_starts
        )

        symbols = map_code_points(lattice.writes.clip(0), _encode_symbol, np.int64)
        decoded = code_points.copy()
        for batch in slice_by_size(lengths, _BATCH_CHARS):
            for window_ids, positions, arc_ids in self._viterbi(
                lattice, symbols, padded_starts[batch], lengths[batch]
            ):
                in_window_core = (positions - starts[batch][window_ids]) // _WINDOW == 0
                decoded[positions[in_window_core]] = lattice.writes[
                    arc_ids[in_window_core]
                ]
        return from_code_points(
            decoded, offsets, (decoded != _EPSILON) & (decoded != ord(_END_OF_WORD))
        )

    def _viterbi(
        self,
        lattice: _Lattice,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (window ids, character positions, arc ids) along the best paths, last step first.

        All windows are decoded in lockstep, one character per step. Only the lowest-cost path is
        kept for each (window, context) state.
        """
        window_ids = np.arange(len(starts))
        contexts = np.zeros_like(window_ids)
        path_costs = np.zeros(len(window_ids))
        active_paths, backpointers = window_ids, []
        while len(active_paths):
            positions = starts[window_ids[active_paths]] + len(backpointers)
            arc_counts = lattice.arcs[positions + 1] - lattice.arcs[positions]
            parents = np.repeat(active_paths, arc_counts)
            arc_ids = concat_ranges(lattice.arcs[positions], arc_counts)

            has_output = lattice.writes[arc_ids] != _EPSILON
            prev_contexts = contexts[parents]
            ngram_ids = prev_contexts * ALPHABET_SIZE + symbols[arc_ids]
            window_ids = window_ids[parents]
            path_costs = (
                path_costs[parents]
                + lattice.costs[arc_ids]
                + self.costs[ngram_ids] * has_output
            )
            is_active = lengths[window_ids] > len(backpointers) + 1
            contexts = (
                np.where(
                    has_output,
                    ngram_ids % _NUM_CONTEXTS * (symbols[arc_ids] > 0),
                    prev_contexts,
                )
                * is_active
            )

            best = _argmin_by_state(window_ids * _NUM_CONTEXTS + contexts, path_costs)
            window_ids = window_ids[best]
            contexts = contexts[best]
            path_costs = path_costs[best]
            is_active = is_active[best]
            backpointers.append(
                (window_ids, parents[best], arc_ids[best], np.flatnonzero(~is_active))
            )
            active_paths = np.flatnonzero(is_active)

        best_paths = active_paths
        for step, (window_ids, parents, arc_ids, finished_paths) in reversed(
            list(enumerate(backpointers))
        ):
            best_paths = np.concatenate([best_paths, finished_paths])
            yield window_ids[best_paths], starts[
                window_ids[best_paths]
            ] + step, arc_ids[best_paths]
            best_paths = parents[best_paths]


def _argmin_by_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each state, breaking ties by first occurrence."""
    order = np.argsort(states, kind="stable")
    group_starts = np.flatnonzero(starts_run(states[order]))
    min_costs = np.minimum.reduceat(costs[order], group_starts)
    order = order[
        costs[order] == np.repeat(min_costs, np.diff(group_starts, append=len(order)))
    ]
    return order[starts_run(states[order])]


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the language model on the entire `text` column.

    At most ALPHABET_SIZE ** NGRAM_ORDER counts are collected to the driver.
    """
    add_package_to_worker_path(docs.sparkSession)
    ngram_table = (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(_count_partition_ngrams, "gram long, uses long")
        .groupBy("gram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.float32)
    counts[ngram_table["gram"].to_numpy()] = ngram_table["uses"].to_numpy()
    return Deobfuscator.from_counts(counts)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for batch in batches:
        for texts in iter_text_batches(batch["text"]):
            count_ngrams(texts, counts)
            release_memory()
    ngram_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngram_ids, "uses": counts[ngram_ids]})


def with_restored_text(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Add a `restored` column with the full deobfuscated `text`. Nulls become empty strings."""
    return docs.withColumn(
        "restored", map_texts(docs.sparkSession, deobfuscator.restore, "string")
    )
