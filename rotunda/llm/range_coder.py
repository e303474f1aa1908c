"""An adaptive context-mixing range coder for a single block of token IDs.

Three models predict each ID: order 0 uses the frequencies of all IDs seen so far, while orders 1 and 2
predict the majority successor of the previous one or two IDs. Predictions are mixed linearly,
with weights learned for each confidence state of the two contexts.

A block is split into lanes of consecutive IDs. Each lane has its own coder, but all lanes advance in
lockstep and share one model, so each step takes a few vectorized operations. Integer-only arithmetic
makes decoding deterministic across machines. The block layout is little-endian::

    magic "RCM1" | CRC-32 of the remaining bytes | CRC-32 of the IDs | number of IDs | max ID + 1
    length of each lane in words (16 bits each) | lane words (32 bits each)
"""

import struct
import zlib

import numpy as np

MAGIC = b"RCM1"
LANE_LENGTH = 512
ID_BITS = 19

_FRAME, _HEADER = "<4sI", "<III"
_FRAME_BYTES = struct.calcsize(_FRAME)
_HEADER_BYTES = struct.calcsize(_HEADER)
_COUNT_BITS = 20
_WEIGHT_BITS = 10
_PAIR_BITS = 18
_TRUST_BITS = 3
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS
_ID_MASK = 2**ID_BITS - 1
_MOST_TRUST = 2**_TRUST_BITS - 1
_WORD_MASK = 2**32 - 1
_STATES = 2 ** (2 * _TRUST_BITS + 1)
_STEPS_PER_WEIGHT_UPDATE = 16


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextModel:
    """Predicts the next ID for a context by streaming majority vote and tracks the prediction's confidence."""

    def __init__(self, num_slots: int):
        # Each entry packs step, confidence and ID, from most to least significant bits.
        self._entries = np.zeros(num_slots, np.int32)

    def predict(self, slots: np.ndarray) -> None:
        self._slots = slots
        entries = self._entries.take(slots)
        self.guess = entries & _ID_MASK
        self.trust = (entries >> ID_BITS) & _MOST_TRUST

    def learn(self, ids: np.ndarray, step: int) -> np.ndarray:
        """Update with ``ids`` and return a mask of correct predictions. Lanes sharing a slot keep the largest entry."""
        is_correct = ids == self.guess
        zero_confidence = self.trust == 0
        confidence = (
            self.trust
            + (is_correct & (self.trust < _MOST_TRUST))
            - ~(is_correct | zero_confidence)
        )
        prediction = self.guess + (ids - self.guess) * zero_confidence
        np.maximum.at(
            self._entries,
            self._slots,
            ((confidence + (step << _TRUST_BITS)) << ID_BITS) | prediction,
        )
        return is_correct


class _MixtureModel:
    """The mixture distribution over each lane's next ID, as integer frequencies out of ``2 ** _TOTAL_BITS``."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._order1 = _ContextModel(alphabet_size)
        self._order2 = _ContextModel(2**_PAIR_BITS)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._outcomes = np.zeros(3 * _STATES, np.int64)
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._step = 0
        self._scale_counts()
        self._weigh()
        self._predict()

    def _scale_counts(self) -> None:
        smoothed = 64 * self._counts + 1
        self._widths = (
            1 + smoothed * (2**_COUNT_BITS - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._id_at = None

    def _weigh(self) -> None:
        """Recompute per-state mixing weights from how often each order was the highest to predict correctly."""
        smoothed = self._outcomes.reshape(3, _STATES) + np.array([[4], [1], [1]])
        weights = (
            1 + smoothed * (2**_WEIGHT_BITS - 3) // smoothed.sum(axis=0)
        ).astype(np.int32)
        self._weights = weights[0], weights[1] << _COUNT_BITS, weights[2] << _COUNT_BITS

    def _predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict((self._before_last * 0x2F0B5 + self._last) & (2**_PAIR_BITS - 1))
        self._state = (
            (((order1.trust << _TRUST_BITS) | order2.trust) << 1)
            | (order1.guess == order2.guess)
        ).astype(np.int64)
        self._scale, self._mass1, self._mass2 = (
            weights.take(self._state) for weights in self._weights
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each ID's cumulative frequency interval."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        index = ids.astype(np.int64)
        start = (
            self._scale * self._starts.take(index)
            + self._mass1 * (ids > pred1)
            + self._mass2 * (ids > pred2)
        )
        width = (
            self._scale * self._widths.take(index)
            + self._mass1 * (ids == pred1)
            + self._mass2 * (ids == pred2)
        )
        return start.astype(np.uint64), width.astype(np.uint64)

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the IDs whose intervals contain ``points``. Removing both predictions' masses leaves an order-0 lookup."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._scale * self._starts.take(pred1) + self._mass2 * (pred1 > pred2)
        start2 = self._scale * self._starts.take(pred2)
        points = np.minimum(points, np.maximum(start1, points - self._mass1))
        points = np.minimum(points, np.maximum(start2, points - self._mass2))
        if self._id_at is None:
            alphabet_size = len(self._widths)
            self._id_at = np.repeat(
                np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
                self._widths,
            )
        return self._id_at.take(
            points.view(np.uint32) // self._scale.view(np.uint32), mode="clip"
        ).astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's observed ID and predict the next one."""
        correct1 = self._order1.learn(ids, self._step)
        correct2 = self._order2.learn(ids, self._step)
        highest_correct_order = (correct1 | correct2).astype(np.int16) + correct2
        np.add.at(self._outcomes, highest_correct_order * _STATES + self._state, 1)
        self._before_last, self._last = self._last, ids.astype(np.int64)
        np.add.at(self._counts, self._last, 1)
        self._step += 1
        if self._step.bit_count() == 1:
            self._scale_counts()
        if (
            self._step < _STEPS_PER_WEIGHT_UPDATE
            or self._step % _STEPS_PER_WEIGHT_UPDATE == 0
        ):
            self._weigh()
        self._predict()


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for ``num_ids`` IDs."""
    num_lanes = max(-(-num_ids // LANE_LENGTH), 1)
    return num_lanes, -(-num_ids // num_lanes)


def _allocate_word_buffer(
    num_lanes: int, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word buffer and each lane's start offset. A step emits at most one word per lane."""
    return np.zeros(num_lanes * (num_steps + 2), np.uint32), np.arange(num_lanes) * (
        num_steps + 2
    )


def _used_word_mask(lengths: np.ndarray, num_steps: int) -> np.ndarray:
    return (np.arange(num_steps + 2) < lengths[:, None]).ravel()


def _propagate_carry(words: np.ndarray, positions: np.ndarray) -> None:
    """Increment the multi-word integer that ends just before each of ``positions``."""
    while len(positions):
        positions = positions - 1
        words[positions] += 1
        positions = positions[words[positions] == 0]


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<i4"))


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token IDs in ``[0, 2 ** ID_BITS)`` using a freshly initialized model."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > 2 ** ID_BITS or ids.min(initial=0) < 0:
        raise ValueError(f"Token ids must lie between 0 and {_ID_MASK}.")
    num_lanes, num_steps = _lane_shape(len(ids))
    ids_by_lane = np.pad(
        ids.astype(np.int32, copy=False), (0, num_lanes * num_steps - len(ids))
    ).reshape(num_lanes, num_steps)
    model = _MixtureModel(alphabet_size, num_lanes)
    words, lane_offsets = _allocate_word_buffer(num_lanes, num_steps)
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    cursors = lane_offsets.copy()
    for step_ids in np.ascontiguousarray(ids_by_lane.T):
        start, width = model.interval(step_ids)
        unit = span >> _TOTAL_BITS
        increment, span = unit * start, unit * width
        low += increment
        _propagate_carry(words, cursors[np.flatnonzero(low < increment)])
        renorm_lanes = np.flatnonzero(span <= _WORD_MASK)
        renorm_low = low[renorm_lanes]
        positions = cursors[renorm_lanes]
        words[positions], cursors[renorm_lanes] = renorm_low >> 32, positions + 1
        low[renorm_lanes] = renorm_low << 32
        span[renorm_lanes] <<= 32
        model.learn(step_ids)
    # Flush one last word that, with the decoder's implicit zero padding, falls inside the final interval.
    low += _WORD_MASK
    _propagate_carry(words, cursors[low < _WORD_MASK])
    words[cursors] = low >> 32
    lengths = cursors - lane_offsets + 1
    header = struct.pack(_HEADER, ids_checksum(ids), len(ids), alphabet_size)
    body = (
        header
        + lengths.astype("<u2").tobytes()
        + words[_used_word_mask(lengths, num_steps)].astype("<u4").tobytes()
    )
    return struct.pack(_FRAME, MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token IDs. Raises :class:`CorruptBlockError` if either checksum does not match."""
    body = memoryview(block)[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, block) != (
        MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum."
        )
    checksum, num_ids, alphabet_size = struct.unpack_from(_HEADER, body)
    num_lanes, num_steps = _lane_shape(num_ids)
    lengths = np.frombuffer(body, "<u2", num_lanes, _HEADER_BYTES)
    words, lane_offsets = _allocate_word_buffer(num_lanes, num_steps)
    words[_used_word_mask(lengths, num_steps)] = np.frombuffer(
        body, "<u4", offset=_HEADER_BYTES + lengths.nbytes
    )
    model = _MixtureModel(alphabet_size, num_lanes)
    code_offset = (words[lane_offsets].astype(np.uint64) << 32) | words[
        lane_offsets + 1
    ]
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    cursors = lane_offsets + 2
    ids_by_step = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        unit = span >> _TOTAL_BITS
        ids_by_step[step] = step_ids = model.find(
            (code_offset // unit).astype(np.int32)
        )
        start, width = model.interval(step_ids)
        code_offset -= unit * start
        span = unit * width
        renorm_lanes = np.flatnonzero(span <= _WORD_MASK)
        positions = cursors[renorm_lanes]
        code_offset[renorm_lanes], cursors[renorm_lanes] = (
            code_offset[renorm_lanes] << 32
        ) | words[positions], positions + 1
        span[renorm_lanes] <<= 32
        model.learn(step_ids)
    ids = ids_by_step.T.ravel()[:num_ids]
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError(
            "The decoded ids of a token block do not match their checksum."
        )
    return ids
