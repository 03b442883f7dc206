"""Adaptive context-mixing range coder for self-contained, checksummed blocks of token ids.

The probability of an id mixes three predictions: its frequency so far (order 0), the likely
successor of the previous id (order 1), and the likely successor of the previous two (order 2).
Mixing weights are learned from each predictor's hit rate at the same confidence levels. The model
is reset for every block and never stored; the decoder rebuilds it from the decoded ids.

Arithmetic coding is serial, so a block is split into lanes that each have their own coder and
share the model. Each step codes the next id of every lane with a few vectorized operations.

Block layout (little-endian): the header, the number of 32-bit words in each lane as 16-bit
integers, the words lane by lane, and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from stockwright.llm.batches import lengths_to_offsets

MAGIC = b"CMR1"
ID_LIMIT = 1 << 20
IDS_PER_LANE = 768

# Header fields: magic bytes, id count, maximum id, and CRC-32 of the ids as 32-bit integers.
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")

_WORD_BITS = 32
_WORD_MODULUS = 1 << _WORD_BITS
_WEIGHT_BITS = 8
_PAIR_BITS = 18
_PAIR_MULTIPLIER = 40_503
# A prediction is packed as id * 4 + confidence, where confidence is 0 to 3.
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = 3
_NUM_CONTEXTS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _Model:
    """Model shared by all lanes. Per step: `predict`, `locate` (decoding), `interval`, `learn`."""

    def __init__(self, history: np.ndarray, max_id: int):
        """`history` has one row per step, which must hold that step's ids before `learn` runs."""
        self._history = history
        self._outcomes = np.zeros(history.shape, np.uint8)
        self._step = self._counted = 0
        self._previous = self._pair = np.zeros(history.shape[1], np.intp)

        self._id_bits = max_id.bit_length() + 4
        self.total_bits = self._id_bits + _WEIGHT_BITS
        self._id_counts = np.zeros(max_id + 1, np.int64)
        self._after_id = np.zeros(max_id + 1, np.uint32)
        self._after_pair = np.zeros(1 << _PAIR_BITS, np.uint32)
        # Hit counts per mixing context: neither prediction, order 1 only, order 2 only, both.
        self._outcome_counts = np.tile([6, 1, 1, 0], (_NUM_CONTEXTS, 1))
        self._refresh()

    def _refresh(self) -> None:
        """Count the steps since the last refresh and recompute integer frequencies and weights."""
        new_steps = slice(self._counted, self._step)
        self._counted = self._step
        self._id_counts += np.bincount(
            self._history[new_steps].ravel(), minlength=len(self._id_counts)
        )
        outcomes = np.bincount(
            self._outcomes[new_steps].ravel(), minlength=4 * _NUM_CONTEXTS
        )
        self._outcome_counts += outcomes.reshape(_NUM_CONTEXTS, 4)

        remaining_mass = (1 << self._id_bits) - len(self._id_counts)
        widths = 1 + self._id_counts * remaining_mass // max(self._id_counts.sum(), 1)
        self._widths = widths.astype(np.uint32)
        self._starts = lengths_to_offsets(widths).astype(np.uint32)
        self._id_at = None

        _, hits1, hits2, hits_both = self._outcome_counts.T
        scale = 1 << _WEIGHT_BITS
        totals = self._outcome_counts.sum(axis=1)
        weight1 = hits1 * (scale - 1) // totals
        weight2 = (hits2 + hits_both) * (scale - 1) // totals
        weights = [
            scale - weight1 - weight2,
            weight1 << self._id_bits,
            weight2 << self._id_bits,
        ]
        self._weights = np.array(weights, np.uint32)

    def predict(self) -> None:
        """Look up each lane's two predictions and the mixing weights for their confidences."""
        entry1 = self._entry1 = self._after_id.take(self._previous)
        entry2 = self._entry2 = self._after_pair.take(self._pair)
        self._guess1, self._guess2 = (
            entry1 >> _CONFIDENCE_BITS,
            entry2 >> _CONFIDENCE_BITS,
        )
        self._sure1, self._sure2 = (
            entry1.astype(np.uint8) & _MAX_CONFIDENCE,
            entry2.astype(np.uint8) & _MAX_CONFIDENCE,
        )
        self._situation = (
            self._sure1 * 8 + self._sure2 * 2 + (self._guess1 == self._guess2)
        )
        self._scale, self._mass1, self._mass2 = self._weights.take(
            self._situation, axis=1
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._widths), dtype=np.uint32), self._widths
            )
        # Subtracting the order-1 and order-2 mass below a point reduces this to an order-0 lookup.
        second_is_lower = self._guess2 < self._guess1
        start1 = (
            self._scale * self._starts.take(self._guess1)
            + self._mass2 * second_is_lower
        )
        start2 = (
            self._scale * self._starts.take(self._guess2)
            + self._mass1 * ~second_is_lower
        )
        mass_below = np.minimum(np.maximum(points, start1) - start1, self._mass1)
        mass_below += np.minimum(np.maximum(points, start2) - start2, self._mass2)
        return self._id_at.take(
            ((points - mass_below) / self._scale).astype(np.intp), mode="clip"
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, out of 2 ** total_bits."""
        self._hit1, self._hit2 = self._guess1 == ids, self._guess2 == ids
        self._current = ids.astype(np.intp)
        start = self._scale * self._starts.take(self._current)
        start += self._mass1 * (self._guess1 < ids) + self._mass2 * (self._guess2 < ids)
        width = self._scale * self._widths.take(self._current)
        width += self._mass1 * self._hit1 + self._mass2 * self._hit2
        return start, width

    def learn(self, ids: np.ndarray) -> None:
        """Update the predictions. If lanes share a context, only the last lane's update is kept."""
        new_entry = ids << _CONFIDENCE_BITS
        self._after_id[self._previous] = _update_prediction(
            self._entry1, self._sure1, self._hit1, new_entry
        )
        self._after_pair[self._pair] = _update_prediction(
            self._entry2, self._sure2, self._hit2, new_entry
        )
        self._pair = (self._previous * _PAIR_MULTIPLIER + self._current) & (
            1 << _PAIR_BITS
        ) - 1
        self._previous = self._current
        self._outcomes[self._step] = (self._situation * 2 + self._hit2) * 2 + self._hit1
        self._step += 1
        if 2 * self._step >= 3 * self._counted:
            self._refresh()


def _update_prediction(
    entry: np.ndarray, confidence: np.ndarray, hit: np.ndarray, new_entry: np.ndarray
) -> np.ndarray:
    """Raise confidence on a hit and lower it on a miss; a miss at zero replaces the entry."""
    adjusted = entry + (hit & (confidence < _MAX_CONFIDENCE)) - ~hit
    return new_entry + (adjusted - new_entry) * (hit | (confidence > 0))


def _get_block_shape(num_ids: int) -> tuple[int, int]:
    """Return (steps, lanes) for a block of `num_ids` ids. Trailing lanes are zero-padded."""
    lanes = max(1, -(-num_ids // IDS_PER_LANE))
    return -(-num_ids // lanes), lanes


def encode_block(ids: np.ndarray) -> bytes:
    """Encode any number of token ids, each below ID_LIMIT, into a block."""
    ids = np.ascontiguousarray(ids, "<u4")
    max_id = int(ids.max(initial=0))
    if max_id >= ID_LIMIT:
        raise ValueError(f"token ids must be below {ID_LIMIT}")
    steps, lanes = _get_block_shape(len(ids))
    history = np.pad(ids, (0, steps * lanes - len(ids))).reshape(lanes, steps).T.copy()
    model = _Model(history, max_id)

    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    # The upper 32 bits of each entry hold the carry to propagate to the previous word.
    words, carry = np.zeros((steps + 2, lanes), np.uint64), np.zeros(lanes, np.uint64)
    word_counts = np.zeros(lanes, np.intp)

    def renormalize(ready_lanes: np.ndarray) -> None:
        old_low = low[ready_lanes]
        write_pos = word_counts[ready_lanes]
        words.put(
            write_pos * lanes + ready_lanes,
            old_low >> _WORD_BITS | carry[ready_lanes] << _WORD_BITS,
        )
        low[ready_lanes], word_counts[ready_lanes], carry[ready_lanes] = (
            old_low << _WORD_BITS,
            write_pos + 1,
            0,
        )
        span[ready_lanes] <<= _WORD_BITS

    for step_ids in history:
        model.predict()
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        span >>= model.total_bits
        increment = span * start
        low += increment
        carry += low < increment
        span *= width
        renormalize(np.flatnonzero(span < _WORD_MODULUS))
    for _ in range(2):
        renormalize(np.arange(lanes))

    words = words[: word_counts.max()]
    for pos in range(len(words) - 1, 0, -1):
        words[pos - 1] += words[pos] >> _WORD_BITS
    stream = words.astype("<u4").T[np.arange(len(words)) < word_counts[:, None]]
    header = _HEADER.pack(MAGIC, len(ids), max_id, zlib.crc32(ids))
    body = header + word_counts.astype("<u2").tobytes() + stream.tobytes()
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raise CorruptBlockError if its bytes or ids fail their checksum."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if not body.startswith(MAGIC) or trailer != _TRAILER.pack(zlib.crc32(body)):
        raise CorruptBlockError("the bytes of the block do not match their checksum")
    _, num_ids, max_id, checksum = _HEADER.unpack_from(body)
    steps, lanes = _get_block_shape(num_ids)
    history = np.zeros((steps, lanes), np.uint32)
    model = _Model(history, max_id)

    words = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * lanes).copy()
    read_pos = (
        lengths_to_offsets(np.frombuffer(body, "<u2", lanes, _HEADER.size))[:-1] + 1
    )
    code = words[read_pos - 1].astype(np.uint64) << _WORD_BITS | words[read_pos]
    span = np.full(lanes, 2**64 - 1, np.uint64)

    for step_ids in history:
        model.predict()
        span >>= model.total_bits
        step_ids[:] = model.locate((code // span).astype(np.uint32))
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        code -= span * start
        span *= width
        ready_lanes = np.flatnonzero(span < _WORD_MODULUS)
        read_pos[ready_lanes] = next_pos = read_pos[ready_lanes] + 1
        code[ready_lanes] = code[ready_lanes] << _WORD_BITS | words[next_pos]
        span[ready_lanes] <<= _WORD_BITS

    ids = np.ascontiguousarray(history.T, "<u4").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids
