"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training text,
using a suffix automaton with one transition per byte. The cost of encoding a phrase is the
logarithm of the training text's length. The language with the lowest total cost is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.batches import (
    map_code_points,
    from_code_points,
    is_letter,
    map_texts,
    to_bytes,
    to_code_points,
)
from stockwright.llm.sampling import SampleSize, collect_labelled_sample

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleSize(rows=200, bytes=128 << 10)
# Segment length for vectorized parsing. It does not affect the resulting phrases.
SEGMENT_BYTES = 1000


def normalize_letters(texts: pa.StringArray) -> pa.StringArray:
    """Reduce each text to lowercase runs of letters, with a space before and after each run."""

    def normalize_char(char: str) -> int:
        return ord(char.lower()[0] if is_letter(char) else " ")

    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(" ", texts, " ", "")
    )
    code_points = map_code_points(code_points, normalize_char, np.int32)
    keep_mask = code_points != ord(" ")
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[offsets[:-1]] = True
    return from_code_points(code_points, offsets, keep_mask)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that accepts the substrings of a text, stored as `edges` (source, byte, target)."""

    length: int
    edges: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton online (Blumer et al., 1985), with fewer than two states per byte."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_len, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_len.append(max_len[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_len[target] > max_len[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_link.append(suffix_link[target])
                max_len.append(max_len[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = (
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        )
        return cls(len(text), np.fromiter(edges, (np.int32, 3)).T.copy())

    def phrase_starts(
        self, data: np.ndarray, segment_bytes: int = SEGMENT_BYTES
    ) -> np.ndarray:
        """Return a mask of the bytes in `data` that start a phrase in the greedy parse.

        A byte missing from the automaton's text forms its own phrase. All segments are first
        parsed in parallel, assuming that each starts a new phrase. The correct parse then continues
        across each boundary until both parses start a phrase at the same byte, after which they
        are identical.
        """
        table, byte_to_col, dead_entry = self._moves()
        symbols = np.pad(byte_to_col[data], (0, -len(data) % segment_bytes))
        starts = np.empty(len(symbols), bool)
        entries = np.full(len(symbols) // segment_bytes, dead_entry, np.int32)
        for step in range(min(segment_bytes, len(data))):
            entries = table.take((entries >> 1) + symbols[step::segment_bytes])
            starts[step::segment_bytes] = entries & 1

        table_view, symbols_view, starts_view = map(
            memoryview, (table, symbols, starts)
        )
        boundaries = range(segment_bytes, len(data), segment_bytes)
        pos = 0
        for boundary, entry in zip(boundaries, entries[:-1].tolist(), strict=True):
            if boundary <= pos:
                continue
            for pos in range(boundary, len(data)):
                entry = table_view[(entry >> 1) + symbols_view[pos]]
                if entry & 1 and starts_view[pos]:
                    break
                starts_view[pos] = entry & 1
        return starts[: len(data)]

    def _moves(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the transition table, the byte-to-column mapping and the dead state's entry.

        Each entry is twice the next state's table offset, plus one if a new phrase starts.
        """
        source, byte, target = self.edges
        is_used = np.bincount(byte, minlength=256) > 0
        byte_to_col = (np.cumsum(is_used) * is_used).astype(np.int16)
        width = int(is_used.sum()) + 1
        dead_state = int(target.max(initial=0)) + 1
        restart_states = np.full(width, dead_state, np.int32)
        restart_states[byte_to_col[byte[source == 0]]] = target[source == 0]
        table = np.tile(2 * width * restart_states + 1, dead_state + 1)
        table[source * width + byte_to_col[byte]] = 2 * width * target
        return table, byte_to_col, 2 * width * dead_state


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and its `score` for each text."""
        langs = [*self.automata, UNDETERMINED]
        best = 0
        score = 0.0
        if self.automata:
            costs = self._costs(texts)
            best = costs.argmin(axis=0)
            score = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(langs).take(np.where(has_letter, best, len(langs) - 1)),
                score * has_letter,
            ],
            ["lang_pred", "score"],
        )

    def _costs(self, texts: pa.StringArray) -> np.ndarray:
        """Return the phrase count per language and text, weighted by the cost per phrase."""
        # No automaton contains a newline, so it ends the last phrase and forms a phrase of its own.
        data, offsets = to_bytes(
            pc.binary_join_element_wise(normalize_letters(texts), "\n", "")
        )
        phrase_counts = [
            np.add.reduceat(automaton.phrase_starts(data), offsets[:-1], dtype=np.int32)
            - 1
            for automaton in self.automata.values()
        ]
        bits_per_phrase = np.log2(
            [2 + automaton.length for automaton in self.automata.values()]
        )
        return (
            np.array(phrase_counts)
            * (bits_per_phrase / bits_per_phrase.mean())[:, None]
        )


def fit_languages(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = TRAINING_SAMPLE
) -> LanguageModel:
    """Train a language identification model on `docs` (doc_id, text) and `labels` (doc_id, label).

    `sample_size` limits the training text per language, and therefore the model size, which is
    under 40 bytes per byte of text. Languages whose texts contain no letters are skipped.
    """
    sample = collect_labelled_sample(
        docs.where(F.col("text").rlike(r"\p{L}")), labels, sample_size
    )
    texts = normalize_letters(sample.texts)
    langs = np.array(sample.labels, str)
    return LanguageModel(
        {
            str(lang): SuffixAutomaton.of(
                to_bytes(texts.filter(langs == lang))[0].tobytes()
            )
            for lang in np.unique(langs)
        }
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns computed from the full `text`, without a shuffle.

    The score is the predicted language's softmax probability, based on the phrase counts. Ties are
    broken by language name. The prediction is "und" with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """
    prediction = map_texts(
        docs.sparkSession, model.predict, "lang_pred string, score double"
    )
    return docs.withColumn("score", prediction).withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")}
    )
