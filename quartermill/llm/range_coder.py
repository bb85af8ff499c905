"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes that are coded in parallel, one id per lane per step, and all lanes
update a shared model. The model is reset for each block and uses only integers, so any block
can be decoded independently on any machine.
"""

from __future__ import annotations

import numpy as np

from quartermill.llm.arrays import downcast_unsigned, lengths_to_offsets, ragged_range

# Prime, so lanes rarely align with a period of the text, which would stop them learning from each other.
IDS_PER_LANE = 509
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
MAX_VOCABULARY = 1 << _FREQUENCY_BITS - 1

# The coder's range stays between 2**30 and 2**62, and is renormalized one 32-bit word at a time.
_LOW_BITS, _WORD_BITS = 30, 32
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# Fibonacci hashing: 2**32 divided by the golden ratio spreads adjacent ids across the context table.
_HASH_MULTIPLIER = 2654435769
_NUM_MIXER_CONTEXTS = 32
# Weight of one occurrence of an id, relative to the pseudocount of 1 that every id starts with.
_COUNT_INCREMENT = 16


def _quantize_frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale each row of ``counts`` to positive integer frequencies that sum to at most ``2 ** bits``."""
    budget = (1 << bits) - counts.shape[-1]
    return 1 + _floor_divide(counts * budget, counts.sum(axis=-1, keepdims=True))


class _ContextMixingModel:
    """Models each lane's next-id distribution as a weighted sum of three predictors.

    Order 0 is the frequency of each id. Orders 1 and 2 each predict one id from the previous one or two, with
    a confidence from 0 to 3. Weights are learned per mixer context (``_moods``): the two confidences and
    whether the predictions agree. Frequencies and weights are refreshed whenever the step count doubles.
    """

    def __init__(self, vocabulary: int, num_lanes: int):
        self._vocabulary, self._steps = vocabulary, 0
        self._table = np.zeros(vocabulary + (1 << _CONTEXT_BITS), np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64) + [[0], [vocabulary]]
        self._counts = np.ones(vocabulary, np.int64)
        self._credits = np.ones(_NUM_MIXER_CONTEXTS * 3, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        self._frequencies = _quantize_frequencies(self._counts, _FREQUENCY_BITS)
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._weights = np.ascontiguousarray(
            _quantize_frequencies(
                self._credits.reshape(_NUM_MIXER_CONTEXTS, 3), _WEIGHT_BITS
            ).T
        )
        self._weights[1:] <<= _FREQUENCY_BITS
        self._id_at, self._new_ids, self._new_credits = None, [], []

    def predict(self) -> None:
        """Look up the predicted ids and mixing weights for the next step."""
        entries = self._table.take(self._contexts)
        self._guesses, self._confidences = entries >> 2, entries & 3
        self._moods = (
            self._confidences[0] * 8
            + self._confidences[1] * 2
            + (self._guesses[0] == self._guesses[1])
        )
        weights = self._weights.take(self._moods, axis=1)
        self._base, self._stakes = weights[0], weights[1:]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (cumulative frequency) and size of the coding interval for each lane's id."""
        mass_below = self._stakes * (self._guesses < ids)
        mass_at_id = self._stakes * (self._guesses == ids)
        starts = self._base * self._below.take(ids) + mass_below[0] + mass_below[1]
        return (
            starts,
            self._base * self._frequencies.take(ids) + mass_at_id[0] + mass_at_id[1],
        )

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracting the mass of the order-1 and order-2 predictions reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                downcast_unsigned(np.arange(self._vocabulary)), self._frequencies
            )
        offsets = targets - self._base * self._below.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        offsets[0] -= self._stakes[1] * ~in_order
        offsets[1] -= self._stakes[0] * in_order
        mass_below = np.minimum(offsets * (offsets > 0), self._stakes)
        return self._id_at.take(
            ((targets - mass_below[0] - mass_below[1]) / self._base).astype(np.int64)
        ).astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the observed ids. A wrong prediction loses confidence, or is replaced if already at 0."""
        hits = self._guesses == ids
        zero_confidence = self._confidences == 0
        confidence_deltas = (hits & (self._confidences < 3)).view(np.int8) - (
            ~(hits | zero_confidence)
        ).view(np.int8)
        entries = (
            (self._guesses + zero_confidence * (ids - self._guesses) << 2)
            + self._confidences
            + confidence_deltas
        )
        self._table[self._contexts.ravel()] = entries.ravel()
        bigram_hash = (self._contexts[0] * _HASH_MULTIPLIER >> 12) + ids
        self._contexts[0], self._contexts[1] = ids, self._vocabulary + (
            bigram_hash & (1 << _CONTEXT_BITS) - 1
        )
        self._new_ids.append(ids)
        self._new_credits.append(self._moods * 3 + (hits[0] | hits[1]) + hits[1])
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._counts += _COUNT_INCREMENT * np.bincount(
                np.concatenate(self._new_ids), minlength=self._vocabulary
            )
            self._credits += np.bincount(
                np.concatenate(self._new_credits), minlength=_NUM_MIXER_CONTEXTS * 3
            )
            self._refresh()


def _floor_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Compute exact floor division with 32-bit results. Float division plus a correction is faster than integer division."""
    quotients = (values / divisors).astype(np.int32)
    remainders = values - quotients * divisors
    return quotients + (remainders >= divisors) - (remainders < 0)


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_ids // IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Compress ids below ``vocabulary`` into a 16-bit word count per lane followed by the lanes' 32-bit words."""
    if vocabulary > MAX_VOCABULARY:
        raise ValueError(f"ids must be below {MAX_VOCABULARY}")
    num_lanes, num_steps = _lane_shape(len(ids))
    model = _ContextMixingModel(vocabulary, num_lanes)
    low, width = np.zeros(num_lanes, np.int64), np.full(
        num_lanes, 1 << _LOW_BITS + _WORD_BITS
    )
    words = np.empty(num_lanes * (num_steps + 2), np.int64)
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    cursors = lane_starts.copy()

    def shift_out(lanes: np.ndarray) -> None:
        lows = low.take(lanes)
        positions = cursors.take(lanes)
        words[positions], cursors[lanes] = lows >> _LOW_BITS, positions + 1
        low[lanes] = (lows & (1 << _LOW_BITS) - 1) << _WORD_BITS

    for step_ids in np.resize(ids, (num_lanes, num_steps)).T.astype(
        np.int32, order="C"
    ):
        model.predict()
        starts, sizes = model.interval(step_ids)
        scale = width >> _TOTAL_BITS
        low += scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        shift_out(renorm_lanes)
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    for _ in range(2):
        shift_out(np.arange(num_lanes))

    word_counts = cursors - lane_starts
    output_words = words[ragged_range(lane_starts, word_counts)]
    while (carries := output_words >> _WORD_BITS).any():
        output_words -= carries << _WORD_BITS
        output_words[:-1] += carries[1:]
    return word_counts.astype("<u2").tobytes() + output_words.astype("<u4").tobytes()


def decode_ids(encoded: bytes, num_ids: int, vocabulary: int) -> np.ndarray:
    """Decompress ``num_ids`` ids from the output of ``encode_ids``."""
    num_lanes, num_steps = _lane_shape(num_ids)
    model = _ContextMixingModel(vocabulary, num_lanes)
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).astype(np.int64)
    cursors = lengths_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1]
    # The decoder's 62-bit window ends mid-word, so each word it reads spans two stored words.
    alignment_shift = _WORD_BITS - _LOW_BITS
    realigned_words = words[:-1] << _LOW_BITS | words[1:] >> alignment_shift
    code = realigned_words[cursors]
    width = np.full(num_lanes, 1 << _LOW_BITS + _WORD_BITS)
    ids = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        model.predict()
        scale = width >> _TOTAL_BITS
        ids[step] = step_ids = model.locate(_floor_divide(code, scale))
        starts, sizes = model.interval(step_ids)
        code -= scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        cursors[renorm_lanes] = positions = cursors.take(renorm_lanes) + 1
        code[renorm_lanes] = (
            code.take(renorm_lanes) << _WORD_BITS
            | realigned_words.take(positions) & (1 << _WORD_BITS) - 1
        )
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(step_ids)
    return ids.T.ravel()[:num_ids]
