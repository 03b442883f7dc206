"""Cached tokenization with a `tokenizers` file, several times faster than encoding whole texts.

A BPE tokenizer never merges across word boundaries, and most words recur. Texts are therefore split
at those boundaries, each distinct chunk is encoded once, and the token ids are reassembled.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from stockwright.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    map_texts,
    concat_ranges,
    iter_text_batches,
    to_bytes,
)

ID_TYPE = np.dtype("<u4")
MEMORY_BYTES = 64 << 20

_BYTES_PER_CALL = 4 << 10
_PUNCTUATION = b".,"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PROBE_TEXT = " It's 12.5, isn't it?..\nYes,  twice.\n\n\tÉté à  Köln \r\nend. a,b\nc "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as `encode(text, add_special_tokens=False)` does, and appends `end_id`.

    Literal special tokens in the input, such as `<|endoftext|>`, are encoded as ordinary text.
    Only the process that creates the encoder reads the file. Each worker caches token ids by chunk
    and evicts the newer, typically rarer, half of the cache when it exceeds MEMORY_BYTES.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._chunks = pa.array([], pa.string())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        ids, offsets = self._by_chunks(texts) if self._may_cut else self._whole(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_to_binary(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        return from_bytes(*self.encode(texts), pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _may_cut(self) -> bool:
        """Whether the tokenizer is byte-level and chunking preserves its output on probe texts."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [_PROBE_TEXT, _LATIN_LETTERS, *(f"a \n {t}, b{t} c" for t in added_tokens)]
        )
        return "ByteLevel" in repr(self._tokenizer.pre_tokenizer) and np.array_equal(
            self._by_chunks(probes)[0], self._whole(probes)[0]
        )

    @cached_property
    def _plain_words(self) -> _LatinWordEncoder:
        return _LatinWordEncoder(self._tokenizer)

    def _whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, ID_TYPE)], []
        for batch in iter_text_batches(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def _by_chunks(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        chunk_offsets = _cuts(data, text_offsets)
        dict_encoded = from_bytes(data, chunk_offsets, pa.string()).dictionary_encode()
        cache_idx = self._remember(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._bounds[cache_idx]
        lengths = (self._bounds[cache_idx + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _remember(self, chunks: pa.StringArray) -> np.ndarray:
        """Return the cache index of each chunk, encoding and caching any misses."""
        if self._chunks.nbytes + self._ids.nbytes + self._bounds.nbytes > MEMORY_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._bounds = self._chunks[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]

        # Look up cached chunks in the batch so the hash table is built on the smaller side.
        batch_idx = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[batch_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        is_latin_word = _LatinWordEncoder.accepts(chunks.take(misses))
        latin_idx = misses[is_latin_word]
        other_idx = misses[~is_latin_word]
        cache_idx[np.concatenate([latin_idx, other_idx])] = len(
            self._chunks
        ) + np.arange(len(misses))
        cached_chunks = [self._chunks]
        ids = [self._ids]
        offsets = [self._bounds]
        for indices, encode in (
            (latin_idx, self._plain_words.encode),
            (other_idx, self._whole),
        ):
            cached_chunks.append(chunks.take(indices))
            new_ids, new_offsets = encode(cached_chunks[-1])
            offsets.append(new_offsets[1:] + sum(map(len, ids)))
            ids.append(new_ids)
        self._chunks = pa.concat_arrays(cached_chunks)
        self._ids, self._bounds = np.concatenate(ids), np.concatenate(offsets)
        return cache_idx

    def __setstate__(self, state: dict) -> None:
        # Spark gives a task one core, so the library must not start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.__dict__.update(state)


class _LatinWordEncoder:
    """Fast path for chunks that are a single word of Latin letters, at under half the usual cost.

    For these words, normalization and pre-tokenization reduce to a per-character mapping. It is
    precomputed once, and batches of translated words are passed directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize_char(char: str) -> str:
            normalized = (
                tokenizer.normalizer.normalize_str(char)
                if tokenizer.normalizer
                else char
            )
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )

        self._spelling = [
            pre_tokenize_char(c) if c != "\n" else c for c in map(chr, range(256))
        ]
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix or ""
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [
            len(t.removesuffix(suffix)) for t in vocabulary
        ]

    @staticmethod
    def accepts(chunks: pa.StringArray) -> np.ndarray:
        is_word = pc.match_substring_regex(chunks, f"^ ?[{_LATIN_LETTERS}]+$")
        return is_word.to_numpy(zero_copy_only=False)

    def encode(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, lengths = [np.zeros(0, ID_TYPE)], []
        for batch in iter_text_batches(chunks, _BYTES_PER_CALL):
            lines = "\n".join(batch.to_pylist()).translate(self._spelling)
            id_arrays.append(
                np.array(self._model.encode_batch_fast([lines])[0].ids, ID_TYPE)
            )
            lengths += map(len, lines.split("\n"))
        ids = np.concatenate(id_arrays)
        return ids, np.searchsorted(
            lengths_to_offsets(self._widths[ids]),
            lengths_to_offsets(np.array(lengths, int)),
        )


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets. A space joins the next word; a newline before one is its own chunk."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[_STARTS_WORD[data[separators + 1]]]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True

    for punct_byte in _PUNCTUATION:
        prev_idx = np.flatnonzero(data[1:] == punct_byte)
        is_boundary[prev_idx[_IS_ALPHANUMERIC[data[prev_idx]]] + 1] = True
    return np.flatnonzero(is_boundary)


def with_token_ids(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add `ids`: the token ids of `text` and the end id, as little-endian unsigned 32-bit integers.

    Null text is treated as empty and produces only the end id.
    """
    return docs.withColumn(
        "ids", map_texts(docs.sparkSession, encoder.encode_to_binary, "binary")
    )
