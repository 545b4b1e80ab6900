"""A bit-level text model based on logistic context mixing (Mahoney, 2005).

Each bit is predicted from five exact contexts: the previous one, two, three and four bytes, and the
current word prefix. A gate selects the weights that mix these predictions in the logistic domain,
based on the observation counts of the word and order-4 contexts. It backs off to order 3 if the
order-4 context is unseen. An adaptive probability map (APM) then refines the result. The weights
and the APM are trained online: they predict a batch and are then updated.

An *event* is a byte plus the history its contexts need, packed into 64 bits with that byte in the
least significant position. Identical events have the same code length, so counting, training and
scoring process each distinct event once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbside.llm.words import mix64

END_OF_TEXT = b"\n"
_SPACE = ord(" ")
_ORDER = 4
_MAX_CONTEXT_BYTES = 7
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The mixer inputs are the order-1 to order-4 contexts, the word context and a bias.
NUM_INPUTS = _ORDER + 2
_EVIDENCE_LEVELS = 8
NUM_GATES = 2 * _EVIDENCE_LEVELS**2
NUM_KNOTS = 25
MAP_CELLS = 256 * NUM_KNOTS
_LOGIT_LIMIT = 12.0
_PSEUDO_COUNT = 0.3
_EVENTS_PER_STEP = 2048
_STEPS_PER_LOOK_UP = 32

# Lookup tables by byte and bit position (MSB first): the bit, and its prefix with a leading 1.
_SHIFTS = np.arange(7, -1, -1)
_BIT = (np.arange(256)[:, None] >> _SHIFTS & 1).astype(np.float32)
_PREFIX = (np.arange(256)[:, None] | 256) >> _SHIFTS + 1


def extract_events(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of ``texts`` and the number of events per text.

    Each text is normalized to ASCII-lowercased words, each followed by a space, and terminated
    with ``END_OF_TEXT``.
    """
    normalized = [b" ".join([*text.lower().split(), END_OF_TEXT]) for text in texts]
    padding = b" " * _MAX_CONTEXT_BYTES
    data = b"".join(padding + text for text in normalized)
    windows = np.ndarray(len(data) - len(padding), ">u8", data, strides=1).astype(
        np.uint64
    )

    positions = np.arange(len(data), dtype=np.int32)
    last_space = np.maximum.accumulate(
        positions * (np.frombuffer(data, np.uint8) == _SPACE)
    )
    context_lengths = positions[len(padding) :] - last_space[len(padding) - 1 : -1]
    windows &= _LOW_BYTE_MASKS[1:].take(
        context_lengths.clip(_ORDER, _MAX_CONTEXT_BYTES)
    )

    sizes = np.array([*map(len, normalized)])
    run_lengths = np.column_stack([sizes, np.full_like(sizes, len(padding))]).ravel()[
        :-1
    ]
    return windows[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)], sizes


def extract_contexts(events: np.ndarray) -> np.ndarray:
    """Return one row of keys per context type: the context bytes, tagged to avoid collisions."""
    history = events >> 8
    word = history
    for lag in range(_ORDER, 0, -1):
        word = np.where(
            history >> 8 * (lag - 1) & 255 == _SPACE,
            history & _LOW_BYTE_MASKS[lag],
            word,
        )
    contexts = np.vstack([history & _LOW_BYTE_MASKS[1 : _ORDER + 1, None], word])
    return (contexts << 8 | np.arange(1, NUM_INPUTS, dtype=np.uint64)[:, None]).view(
        np.int64
    )


def extract_next_byte_counts(
    events: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return context, next byte and count arrays, with one entry per context of each event."""
    columns = np.broadcast_arrays(
        extract_contexts(events), (events & 255).view(np.int64), counts
    )
    return [column.ravel() for column in columns]


class ContextCounts:
    """Frequency table of (context, next byte) pairs. Counts of duplicate pairs are summed."""

    def __init__(
        self, contexts: np.ndarray, next_bytes: np.ndarray, counts: np.ndarray
    ):
        self._contexts, context_ids = np.unique(contexts, return_inverse=True)
        pairs = context_ids << 8 | next_bytes
        order = np.argsort(pairs)
        self._pairs = pairs[order]
        self._before = np.append(0, np.cumsum(counts[order]))

    def in_steps(
        self, events: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batch slices of ``events`` with their zero and one counts per context and bit."""
        for block in _batch_slices(len(events), batch_size * _STEPS_PER_LOOK_UP):
            bit_counts = self._bit_counts(events[block])
            for batch in _batch_slices(bit_counts.shape[1], batch_size):
                event_slice = slice(block.start + batch.start, block.start + batch.stop)
                yield event_slice, bit_counts[:, batch].reshape(len(bit_counts), -1, 2)

    def _bit_counts(self, events: np.ndarray) -> np.ndarray:
        contexts, inverse = np.unique(
            extract_contexts(events).ravel(), return_inverse=True
        )
        context_ids = _find_sorted_indices(self._contexts, contexts)[inverse].reshape(
            -1, len(events)
        )
        lookup_keys = context_ids << 8 | (events & 255).view(np.int64)
        pairs, inverse = np.unique(lookup_keys.ravel(), return_inverse=True)

        def count_prefix_matches(suffix_bits: int) -> np.ndarray:
            # Within a context, next bytes that share a bit prefix are contiguous.
            range_min = pairs >> suffix_bits << suffix_bits
            start, end = np.searchsorted(
                self._pairs, [range_min, range_min + (1 << suffix_bits)]
            )
            return self._before[end] - self._before[start]

        prefix_counts = np.column_stack(
            [count_prefix_matches(bits) for bits in range(8, -1, -1)]
        )
        totals = prefix_counts[:, :-1]
        matches = prefix_counts[:, 1:]
        ones = np.where(_BIT[pairs & 255], matches, totals - matches)
        bit_counts = np.stack([totals - ones, ones], axis=-1).astype(np.float32)
        return bit_counts.take(inverse.reshape(lookup_keys.shape), axis=0)


@dataclass
class Mixer:
    """Mixing weights per gate, and APM logit corrections per bit prefix and knot."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        uniform = [1 / (NUM_INPUTS - 1)] * (NUM_INPUTS - 1) + [0]
        return cls(
            np.tile(np.float32(uniform), (NUM_GATES, 1)),
            np.zeros(MAP_CELLS, np.float32),
        )

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        logits = np.einsum("ib,bi->b", inputs, self.weights.take(gates, axis=0))
        return logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT - 1e-3)

    def refine(
        self, logits: np.ndarray, cells: np.ndarray, fraction: np.ndarray
    ) -> np.ndarray:
        lower = self.corrections.take(cells)
        upper = self.corrections[1:].take(cells)
        return logits + lower + fraction * (upper - lower)

    def costs(self, table: ContextCounts, events: np.ndarray) -> np.ndarray:
        """Return the code length of each event's byte, in bits."""
        costs = np.empty(len(events), np.float32)
        for batch, bit_counts in table.in_steps(events, _EVENTS_PER_STEP):
            logits = self.mix(*_mixer_inputs(bit_counts))
            refined = self.refine(
                logits, *_interpolation_positions(events[batch], logits)
            ).reshape(-1, 8)
            odds_against = np.exp(refined * (1 - 2 * _BIT[events[batch] & 255]))
            costs[batch] = np.log(1 + odds_against).sum(axis=1) / np.log(2)
        return costs


class MixerTrainer:
    """Trains a ``Mixer`` online with Newton steps that shrink as curvature accumulates.

    The curvature measures each weight's precision, so it also weights the average across trainers.
    """

    def __init__(self) -> None:
        self.mixer = Mixer.untrained()
        self.weight_curvature = np.tile(np.eye(NUM_INPUTS) * 20, (NUM_GATES, 1, 1))
        self.map_curvature = np.full(MAP_CELLS, 20.0)

    def learn(
        self, table: ContextCounts, events: np.ndarray, counts: np.ndarray
    ) -> None:
        """Train on events already counted in ``table``, using leave-one-out bit counts.

        Events with the same history are processed together. In isolation, a frequent event would
        bias the model towards always predicting its byte.
        """
        order = np.lexsort([events, mix64(events >> 8)])
        events, counts = events[order], counts[order]
        for batch, bit_counts in table.in_steps(events, _EVENTS_PER_STEP // 2):
            bits = _BIT[events[batch] & 255].ravel()
            sample_weights = np.repeat(counts[batch], 8)
            inputs, gates = _mixer_inputs(
                bit_counts - np.column_stack([1 - bits, bits])
            )
            logits = self.mixer.mix(inputs, gates)
            cells, fraction = _interpolation_positions(events[batch], logits)
            refined = self.mixer.refine(logits, cells, fraction)
            self._move_weights(
                inputs, gates, *_gradient_and_curvature(logits, bits, sample_weights)
            )
            self._move_map(
                cells, fraction, *_gradient_and_curvature(refined, bits, sample_weights)
            )

    def _move_weights(self, inputs, gates, logit_gradient, curvature) -> None:
        order = np.argsort(gates.astype(np.uint8), kind="stable")
        gradient = np.zeros((NUM_GATES, NUM_INPUTS, 1))
        for rows in np.split(order, np.flatnonzero(np.diff(gates[order])) + 1):
            gate = gates[rows[0]]
            gate_inputs = inputs[:, rows].astype(float)
            self.weight_curvature[gate] += gate_inputs * curvature[rows] @ gate_inputs.T
            gradient[gate, :, 0] = gate_inputs @ logit_gradient[rows]
        self.mixer.weights += np.linalg.solve(self.weight_curvature, gradient)[:, :, 0]

    def _move_map(self, cells, fraction, logit_gradient, curvature) -> None:
        knot_cells = np.concatenate([cells, cells + 1])
        knot_weights = np.stack([1 - fraction, fraction])
        self.map_curvature += np.bincount(
            knot_cells, (knot_weights * curvature).ravel(), MAP_CELLS
        )
        gradient = np.bincount(
            knot_cells, (knot_weights * logit_gradient).ravel(), MAP_CELLS
        )
        self.mixer.corrections += gradient / self.map_curvature

    def summary(self) -> np.ndarray:
        """Return the state as a vector that can be summed across trainers for ``averaged``."""
        weighted = self.weight_curvature @ self.mixer.weights[:, :, None]
        corrections = self.map_curvature * self.mixer.corrections
        parts = [self.weight_curvature, weighted, self.map_curvature, corrections]
        return np.concatenate([part.ravel() for part in parts])

    @staticmethod
    def averaged(summed_state: np.ndarray) -> Mixer:
        offsets = np.cumsum(
            [NUM_GATES * NUM_INPUTS * NUM_INPUTS, NUM_GATES * NUM_INPUTS, MAP_CELLS]
        )
        curvature, weighted, map_curvature, corrections = np.split(
            summed_state, offsets
        )
        weights = np.linalg.solve(
            curvature.reshape(NUM_GATES, NUM_INPUTS, NUM_INPUTS),
            weighted.reshape(NUM_GATES, NUM_INPUTS, 1),
        )
        return Mixer(
            np.float32(weights[:, :, 0]), np.float32(corrections / map_curvature)
        )


class CodeLengthScorer:
    """Sums code lengths per text from the ``costs`` of sorted ``events``; caches recent lookups."""

    _MEMORY_BITS = 22

    def __init__(self, events: np.ndarray, costs: np.ndarray):
        self._listed = events
        self._listed_costs = np.append(costs, np.float32("nan"))
        self._events = np.zeros(1 << self._MEMORY_BITS, np.uint64)
        self._costs = np.full(len(self._events), self._look_up(self._events[:1])[0])

    def bits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's total bits for known events, byte count and unknown events."""
        events, sizes = extract_events(texts)
        slots = self._places(events)
        costs = self._costs.take(slots)
        cache_misses = np.flatnonzero(self._events.take(slots) != events)
        new_events, inverse = np.unique(events[cache_misses], return_inverse=True)
        new_costs = self._look_up(new_events)
        costs[cache_misses] = new_costs[inverse]
        slots = self._places(new_events)
        self._events[slots], self._costs[slots] = new_events, new_costs

        unknown = np.flatnonzero(np.isnan(costs))
        offsets = np.append(0, np.cumsum(sizes))
        costs[unknown] = 0
        unknown_events = pa.ListArray.from_arrays(
            unknown.searchsorted(offsets), events[unknown].view(np.int64)
        )
        return np.add.reduceat(costs, offsets[:-1], dtype=float), sizes, unknown_events

    def _look_up(self, events: np.ndarray) -> np.ndarray:
        """Return the cost of each event, or NaN if it is not in the lookup table."""
        return self._listed_costs[_find_sorted_indices(self._listed, events)]

    def _places(self, events: np.ndarray) -> np.ndarray:
        return (events * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._MEMORY_BITS).view(
            np.int64
        )


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def _mixer_inputs(bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs (each context's log odds of a 1, plus the bias) and gate for each bit."""
    zeros = bit_counts[..., 0] + _PSEUDO_COUNT
    ones = bit_counts[..., 1] + _PSEUDO_COUNT
    inputs = np.ones((NUM_INPUTS, bit_counts.shape[1]), np.float32)
    np.log(ones / zeros, out=inputs[:-1])
    evidence = np.log(zeros[-3:] + ones[-3:]) * 0.8 + 0.6
    order3_level, order4_level, word_level = evidence.astype(np.int64).clip(
        max=_EVIDENCE_LEVELS - 1
    )
    # An unseen context carries no information, so the gate backs off to the next lower order.
    ngram_level = np.where(
        bit_counts[-2, :, 0] + bit_counts[-2, :, 1] > 0,
        _EVIDENCE_LEVELS + order4_level,
        order3_level,
    )
    return inputs, ngram_level * _EVIDENCE_LEVELS + word_level


def _interpolation_positions(
    events: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prediction's lower APM cell and interpolation fraction towards the next cell."""
    position = (logits + _LOGIT_LIMIT) * ((NUM_KNOTS - 1) / (2 * _LOGIT_LIMIT))
    knot = np.floor(position)
    return (
        _PREFIX[events & 255].ravel() * NUM_KNOTS + knot.astype(np.int64),
        position - knot,
    )


def _gradient_and_curvature(logits, bits, weights) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and curvature of the weighted log-likelihood.

    The curvature is floored at the squared error to bound the step size.
    """
    probability = 1 / (1 + np.exp(-logits))
    error = bits - probability
    return weights * error, weights * np.maximum(
        probability * (1 - probability), error * error
    )


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))
