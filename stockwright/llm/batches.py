"""Vectorized helpers that process text batches as flat arrays, avoiding per-word Python loops.

Variable-length lists are stored as a flat array of values plus an array of `offsets`: list i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.text import null_to_empty
from stockwright.session import add_package_to_worker_path

BATCH_BYTES = 2 << 20


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise Arrow and NumPy each retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Arrow by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    spark: SparkSession,
    batch_fn: Callable[[pa.StringArray], pa.Array],
    return_type: str,
) -> Column:
    """Apply `batch_fn` to the `text` column as an Arrow UDF, in batches of a few megabytes.

    `batch_fn` is usually a method of a bounded-size model. It is broadcast, so each Python
    worker loads it once and reuses it across tasks.
    """
    add_package_to_worker_path(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_batches(batch):
                yield broadcast_fn.value(texts)
                release_memory()

    return map_batches(sanitize_text("text"))


def iter_text_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive batches of at most `limit` bytes plus one text. Texts are never split."""
    for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
        yield texts[batch_slice].cast(pa.string())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total at most `limit`, excluding their last element."""
    starts = np.flatnonzero(starts_run(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def starts_run(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    start_byte = np.frombuffer(offsets_buffer, np.int32, 1, 4 * texts.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_byte), offsets


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from `data` and `offsets` without copying `data`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat array of code points and their offsets."""
    joined = to_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(
    code_points: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.StringArray:
    """Build strings from lists of code points, keeping only those where `mask` is true."""
    byte_widths = (
        np.uint8(1)
        + (code_points > 0x7F)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    ) * mask
    data = (
        code_points[mask]
        .astype("<i4", copy=False)
        .tobytes()
        .decode("utf-32-le")
        .encode()
    )
    return from_bytes(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(byte_widths)[offsets],
        pa.string(),
    )


def map_code_points(
    code_points: np.ndarray, char_fn: Callable[[str], object], dtype: type
) -> np.ndarray:
    """Map `char_fn` over the code points, calling it once per distinct character."""
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_code_points.max(initial=0) + 1, dtype)
    lookup[unique_code_points] = [
        char_fn(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup[code_points]


def is_letter(character: str) -> bool:
    """Check whether the character is a Unicode letter or combining mark."""
    return category(character)[0] in "LM"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a text batch, so each distinct word is processed only once.

    `codes` are indices into `vocabulary`, and `bounds` holds each text's offsets into `codes`.
    """

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the non-empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
        return words.where(pc.binary_length(tokens.values).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> EncodedWords:
        """Keep only the words where `mask` is true."""
        return EncodedWords(
            self.vocabulary, self.codes[mask], lengths_to_offsets(mask)[self.bounds]
        )

    def joined(self) -> pa.StringArray:
        """Join each text's words with single spaces."""
        word_lists = pa.ListArray.from_arrays(
            self.bounds, self.vocabulary.take(self.codes)
        )
        return pc.binary_join(word_lists, " ")
