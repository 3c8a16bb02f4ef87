"""An adaptive context-mixing range coder for one block of token ids.

Each id is encoded using a linear mixture of three models: the frequencies of all ids so far
(order 0), the id predicted from the previous id (order 1), and the id predicted from the previous
two (order 2). Mixing weights track each model's hit rate at the same confidence level. The model
is reset for every block, so blocks can be decoded independently.

Arithmetic coding is sequential, so a block is split into contiguous segments called *lanes*. Each
lane has its own coder, all lanes share the model, and a vectorized step codes one id per lane.

Block layout (little-endian): the header; the code word count of each lane (16 bits); the code
words (32 bits) in lane order; and a CRC-32 of all preceding bytes.
"""

import math
import struct
import zlib
from dataclasses import dataclass

import numpy as np

# Header fields: magic number, id count, vocabulary size and CRC-32 of the ids.
_HEADER_FORMAT = "<4sIII"
_MAGIC = b"TID1"

# Each lane adds ten bytes of overhead and each step adds latency, so small blocks use shorter lanes.
_MAX_LANE_IDS = 512
_LANES_PER_STEP = 8

# Order-0 frequencies sum to 2**20 and mixing weights to 2**10, so probabilities have 30 bits.
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_ORDER2_BITS = 18

# A lane's 64-bit range is renormalized by shifting out a word whenever it falls below 2**32.
_WORD_MODULUS = 2**32
_FULL_RANGE = 2**64 - 1

MAX_VOCABULARY = 2 ** (_FREQUENCY_BITS - 1)

_MAX_CONFIDENCE = 3


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress a non-empty array of token ids in the range [0, `vocabulary_size`)."""
    if not (
        len(ids) and 0 <= ids.min() and ids.max() < vocabulary_size <= MAX_VOCABULARY
    ):
        raise ValueError(
            f"a block holds ids of a vocabulary of up to {MAX_VOCABULARY} tokens"
        )
    n_lanes, n_steps = _block_shape(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids
    model = _ContextModel(vocabulary_size, n_lanes)
    encoders = _LaneEncoders(n_lanes)
    for step_ids in _blocked_transpose(padded.reshape(n_lanes, n_steps)):
        mixture = model.predict()
        encoders.narrow(*mixture.interval(step_ids))
        model.learn(step_ids)

    word_counts, words = encoders.finish()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), vocabulary_size, _checksum(ids)
    )
    body = header + word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, verifying the checksums of both the bytes and the ids."""
    body = block[:-4]
    if not body.startswith(_MAGIC) or struct.pack("<I", zlib.crc32(body)) != block[-4:]:
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, n_ids, vocabulary_size, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    n_lanes, n_steps = _block_shape(n_ids)
    word_counts = np.frombuffer(body, "<u2", n_lanes, struct.calcsize(_HEADER_FORMAT))
    words = np.frombuffer(
        body, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + word_counts.nbytes
    )

    model = _ContextModel(vocabulary_size, n_lanes)
    decoders = _LaneDecoders(word_counts, words)
    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        mixture = model.predict()
        step_ids[:] = mixture.id_at(decoders.targets())
        decoders.narrow(*mixture.interval(step_ids))
        model.learn(step_ids)

    ids = _blocked_transpose(decoded).ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError(
            "the decoded ids of a token block do not match their checksum"
        )
    return ids


def _block_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = math.ceil(
        n_ids / min(math.isqrt(n_ids // _LANES_PER_STEP) + 64, _MAX_LANE_IDS)
    )
    return n_lanes, math.ceil(n_ids / n_lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 64):
        result[:, start : start + 64] = matrix[start : start + 64].T
    return result


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


class _FrequencyTable:
    """Order-0 model: counts scaled to a fixed total, with a non-zero frequency for every id."""

    def __init__(self, counts: np.ndarray):
        total = 2**_FREQUENCY_BITS
        smoothed = 16 * counts + 1
        self.sizes = (1 + smoothed * (total - len(counts)) // smoothed.sum()).astype(
            np.int32
        )
        self.sizes[counts.argmax()] += total - self.sizes.sum()
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.intervals = np.empty(
            len(counts), [("start", np.int32), ("size", np.int32)]
        )
        self.intervals["start"], self.intervals["size"] = self.starts, self.sizes
        self._owners = None

    def owner_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative frequency interval contains each point."""
        if self._owners is None:
            ids = np.arange(len(self.sizes), dtype=np.min_scalar_type(len(self.sizes)))
            self._owners = np.repeat(ids, self.sizes)
        return self._owners.take(points)


@dataclass
class _MixtureDistribution:
    """Per-lane distribution: weighted order-0 frequencies plus extra mass on two predicted ids.

    An id's interval starts with the order-1 mass, then the order-2 mass, if those models predict it.
    """

    frequencies: _FrequencyTable
    weight0: np.ndarray
    expected1: np.ndarray
    mass1: np.ndarray
    expected2: np.ndarray
    mass2: np.ndarray

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's probability interval."""
        order0 = self.frequencies.intervals.take(ids)
        start = self.weight0 * order0["start"]
        size = self.weight0 * order0["size"]
        for expected, mass in (
            (self.expected1, self.mass1),
            (self.expected2, self.mass2),
        ):
            start += mass * (expected < ids)
            size += mass * (expected == ids)
        return start.astype(np.uint64), size.astype(np.uint64)

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each target by subtracting the extra mass below it."""
        second_is_lower = self.expected2 < self.expected1
        start1 = self._order0_start(self.expected1) + self.mass2 * second_is_lower
        start2 = self._order0_start(self.expected2) + self.mass1 * ~second_is_lower
        mass_below1 = np.minimum(np.maximum(targets, start1) - start1, self.mass1)
        mass_below2 = np.minimum(np.maximum(targets, start2) - start2, self.mass2)
        # Float64 division is faster than integer division and floors correctly for 30-bit values.
        points = ((targets - mass_below1 - mass_below2) / self.weight0).astype(np.intp)
        return self.frequencies.owner_of(points)

    def _order0_start(self, ids: np.ndarray) -> np.ndarray:
        return self.weight0 * self.frequencies.starts.take(ids)


class _SuccessorTable:
    """Predicted next id and confidence per context. An id is only replaced at zero confidence."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def consult(self, contexts: np.ndarray) -> None:
        """Look up the given contexts and set `expected` and `confidence`."""
        self._contexts = contexts
        entries = self._entries.take(contexts)
        self.expected, self.confidence = entries >> 2, entries & 3

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the contexts from the last lookup. Return 1 for each hit and 0 for each miss."""
        hits = (self.expected == ids).astype(np.int32)
        expected = self.expected + (ids - self.expected) * (self.confidence == 0)
        confidence = np.minimum(
            np.maximum(self.confidence + 2 * hits - 1, 0), _MAX_CONFIDENCE
        )
        self._entries[self._contexts] = 4 * expected + confidence
        return hits


class _ContextModel:
    """Adaptive model shared by a block's lanes. The encoder and decoder update it identically."""

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._last = self._before_last = np.zeros(n_lanes, np.intp)
        self._order1 = _SuccessorTable(vocabulary_size)
        self._order2 = _SuccessorTable(2**_ORDER2_BITS)
        self._id_counts = np.zeros(vocabulary_size, np.int64)
        # For each mixer context (both confidences and whether the predictions agree), count how
        # often neither model, only order 1, only order 2 or both were correct.
        self._outcome_counts = np.tile([8, 1, 1, 0], (32, 1))
        self._steps = 0
        self._new_ids = []
        self._new_outcomes = []

    def predict(self) -> _MixtureDistribution:
        """Return the distribution of each lane's next id."""
        if 2 * len(self._new_ids) >= self._steps:
            self._refresh()
        order1, order2 = self._order1, self._order2
        order1.consult(self._last)
        order2.consult(
            (self._before_last * 0x9E3779B1 >> 13 ^ self._last) & 2**_ORDER2_BITS - 1
        )
        predictions_agree = order1.expected == order2.expected
        self._situations = (
            8 * order1.confidence + 2 * order2.confidence + predictions_agree
        )
        weights = self._weights.take(self._situations)
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & 2**_WEIGHT_BITS - 1
        weight0 = 2**_WEIGHT_BITS - weight1 - weight2
        mass1 = weight1 << _FREQUENCY_BITS
        mass2 = weight2 << _FREQUENCY_BITS
        return _MixtureDistribution(
            self._frequencies, weight0, order1.expected, mass1, order2.expected, mass2
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with observed ids. Counts are applied whenever their total doubles."""
        outcomes = self._order1.learn(ids) + 2 * self._order2.learn(ids)
        self._before_last, self._last = self._last, ids.astype(np.intp)
        self._new_ids.append(ids)
        self._new_outcomes.append(4 * self._situations + outcomes)
        self._steps += 1

    def _refresh(self) -> None:
        for counts, pending in (
            (self._id_counts, self._new_ids),
            (self._outcome_counts.reshape(-1), self._new_outcomes),
        ):
            for start in range(0, len(pending), 32):
                counts += np.bincount(
                    np.concatenate(pending[start : start + 32]), None, len(counts)
                )
            pending.clear()
        self._frequencies = _FrequencyTable(self._id_counts)
        counts, total_weight = self._outcome_counts, 2**_WEIGHT_BITS
        weight1, weight2 = (
            (hits * (total_weight - 1) // counts.sum(axis=1)).astype(np.int32)
            for hits in (counts[:, 1], counts[:, 2] + counts[:, 3])
        )
        self._weights = weight1 << _WEIGHT_BITS | weight2


class _LaneEncoders:
    """One range encoder per lane. Carries are stored with the next word and propagated at the end."""

    def __init__(self, n_lanes: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, _FULL_RANGE, np.uint64)
        self._carry = np.zeros(n_lanes, bool)
        self._emitted = []

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Encode one interval per lane."""
        unit = self._range >> _PROBABILITY_BITS
        low = self._low + unit * start
        self._carry |= low < self._low
        self._low, self._range = low, unit * size
        self._emit(np.flatnonzero(self._range < _WORD_MODULUS))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoders and return the per-lane word counts and all words in lane order."""
        n_lanes = len(self._low)
        for _ in range(2):
            self._emit(np.arange(n_lanes))
        lanes, words, carries = map(np.concatenate, zip(*self._emitted))
        order = np.argsort(lanes.astype(np.min_scalar_type(n_lanes)), kind="stable")
        words = words[order]
        carry_indices = np.flatnonzero(carries[order]) - 1
        while len(carry_indices):
            words[carry_indices] = (words[carry_indices] + 1) % _WORD_MODULUS
            carry_indices = carry_indices[words[carry_indices] == 0] - 1
        return np.bincount(lanes), words

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._emitted.append((lanes, low >> 32, self._carry[lanes]))
        self._low[lanes] = low << 32
        self._range[lanes] <<= 32
        self._carry[lanes] = False


class _LaneDecoders:
    """One range decoder per lane. Each tracks its code's offset from the range's lower bound."""

    def __init__(self, word_counts: np.ndarray, words: np.ndarray):
        self._words = words.astype(np.uint64)
        lane_starts = np.cumsum(word_counts, dtype=np.int64) - word_counts
        self._above_low = self._words[lane_starts] << 32 | self._words[lane_starts + 1]
        self._next = lane_starts + 2
        self._range = np.full(len(lane_starts), _FULL_RANGE, np.uint64)

    def targets(self) -> np.ndarray:
        """Return a point within each lane's next encoded interval."""
        return (self._above_low // (self._range >> _PROBABILITY_BITS)).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Consume one interval per lane."""
        unit = self._range >> _PROBABILITY_BITS
        self._above_low -= unit * start
        self._range = unit * size
        lanes = np.flatnonzero(self._range < _WORD_MODULUS)
        self._above_low[lanes] = (
            self._above_low[lanes] << 32 | self._words[self._next[lanes]]
        )
        self._range[lanes] <<= 32
        self._next[lanes] += 1
