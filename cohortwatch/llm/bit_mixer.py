"""Vectorised logistic mixing of bit-level context models (based on Mahoney 2005).

Each byte is predicted as eight bits. For each bit, one predictor per order looks up how often 0 and 1 followed the
previous ``order`` bytes and the byte's preceding bits. Their log-odds are combined in a weighted sum, with a *gate*
selecting the weight set by the observation counts of the longest contexts. An adaptive probability map (APM) then
refines the sum. The weights and the APM are trained online with mini-batch gradient descent.

A *gram* is a byte and its preceding ``MAX_ORDER`` bytes, packed into one little-endian integer.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cohortwatch.llm.arrays import is_run_start, lengths_to_offsets

MAX_ORDER = 5
ORDERS = range(1, MAX_ORDER + 1)

# The alphabet size keeps one- and two-byte contexts low-cardinality. Longer contexts grow in number with the corpus.
SHORT_ORDERS, LONG_ORDERS = ORDERS[:2], ORDERS[2:]

COUNTS_PER_ORDER = 9
PRIOR_COUNT = np.float32(0.05)

NUM_INPUTS = len(ORDERS) + 1
CONFIDENCE_LEVELS = 8
NUM_GATES = CONFIDENCE_LEVELS**2
MAX_LOG_ODDS = 12
NUM_KNOTS = 2 * MAX_LOG_ODDS + 2

GRAMS_PER_STEP = 64
MIXER_LEARNING_RATE = 0.1
MAP_LEARNING_RATE = 0.05

# Each gate's mean gradient includes this many extra zero-gradient bits, which stabilises rarely used gates.
UPDATE_DAMPING = 8


class BitFeatures(NamedTuple):
    """Per-bit features, eight rows per gram: value, ``node`` (a 1, then the byte's preceding bits), inputs and gate."""

    value: np.ndarray
    node: np.ndarray
    inputs: np.ndarray
    gate: np.ndarray


def _encode_context_keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Pack the order, context and target byte into one integer key. Keys with the same context sort contiguously."""
    context = grams >> 8 * (MAX_ORDER - order) & (1 << 8 * order) - 1
    return order << 8 * (MAX_ORDER + 1) | context << 8 | grams >> 8 * MAX_ORDER


def _extract_bits_and_nodes(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prefixes = (byte.astype(np.int64)[:, None] | 256) >> np.arange(7, -1, -1)
    return prefixes & 1, prefixes >> 1


def build_count_table(
    grams: np.ndarray, frequencies: np.ndarray, orders: Sequence[int]
) -> np.ndarray:
    """Count (context, byte) pairs for ascending ``orders``, returning sorted keys and exclusive prefix sums.

    Keys encode the full context, so different contexts never collide.
    """
    keys, counts = [], []
    for order in orders:
        order_keys = _encode_context_keys(grams, order)
        sort_indices = np.argsort(order_keys)
        run_starts = np.flatnonzero(is_run_start(order_keys[sort_indices]))
        keys.append(order_keys[sort_indices[run_starts]])
        counts.append(np.add.reduceat(frequencies[sort_indices], run_starts))
    return np.stack(
        [
            np.concatenate([*keys, [np.iinfo(np.int64).max]]),
            lengths_to_offsets(np.concatenate(counts)),
        ]
    )


def lookup_gram_counts(
    table: np.ndarray, grams: np.ndarray, orders: Sequence[int]
) -> np.ndarray:
    """Per gram and order, count the context's next bytes that first differ from the target at each bit, or equal it."""
    keys, prefix_sums = table
    counts = np.empty((len(grams), len(orders), COUNTS_PER_ORDER), np.float32)
    for order_index, order in enumerate(orders):
        query_keys, inverse = np.unique(
            _encode_context_keys(grams, order), return_inverse=True
        )
        low, high = (
            prefix_sums[keys.searchsorted((query_keys & -256) + offset)]
            for offset in (0, 256)
        )
        mismatch_counts = []
        for bit in 1 << np.arange(7, -1, -1):
            middle = prefix_sums[keys.searchsorted(query_keys & -bit | bit)]
            is_one = query_keys & bit > 0
            mismatch_counts.append(np.where(is_one, middle - low, high - middle))
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        counts[:, order_index] = np.column_stack([*mismatch_counts, high - low])[
            inverse
        ]
    return counts


def compute_bit_features(
    table: np.ndarray,
    grams: np.ndarray,
    leave_out: bool = False,
    long_counts: np.ndarray | None = None,
) -> BitFeatures:
    """Compute each bit's mixer inputs and gate. ``leave_out`` uses leave-one-out counts for training bytes.

    If the table covers only ``SHORT_ORDERS``, pass ``long_counts`` from ``lookup_gram_counts`` for ``LONG_ORDERS``.
    """
    if long_counts is None:
        counts = lookup_gram_counts(table, grams, ORDERS)
    else:
        counts = np.hstack(
            [lookup_gram_counts(table, grams, SHORT_ORDERS), long_counts]
        )
    bits, nodes = _extract_bits_and_nodes(grams >> 8 * MAX_ORDER)
    signs = (2 * bits.ravel() - 1).astype(np.float32)
    inputs = np.ones((NUM_INPUTS, bits.size), np.float32)
    totals = {}
    for row, order, order_counts in zip(inputs, ORDERS, counts.swapaxes(0, 1)):
        hits = order_counts[:, :0:-1].cumsum(axis=1)[:, ::-1].ravel() - int(leave_out)
        misses = order_counts[:, :-1].ravel()
        row[:], totals[order] = (
            signs * np.log((hits + PRIOR_COUNT) / (misses + PRIOR_COUNT)),
            hits + misses,
        )
    longest_confidence, second_longest_confidence = (
        np.minimum(
            np.log2(3 * totals[order] + 1).astype(np.int64) // 2, CONFIDENCE_LEVELS - 1
        )
        for order in (MAX_ORDER, MAX_ORDER - 1)
    )
    return BitFeatures(
        bits.ravel(),
        nodes.ravel(),
        inputs.T,
        longest_confidence * CONFIDENCE_LEVELS + second_longest_confidence,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


class Mixer:
    """Gated logistic mixer whose weights and APM are views into a single ``parameters`` vector."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self._weights = parameters[: NUM_GATES * NUM_INPUTS].reshape(
            NUM_GATES, NUM_INPUTS
        )
        self._corrections = parameters[NUM_GATES * NUM_INPUTS :]

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer initialised to average the predictors' log-odds."""
        mixer = cls(np.zeros(NUM_GATES * NUM_INPUTS + 256 * NUM_KNOTS, np.float32))
        mixer._weights[:, : len(ORDERS)] = 1 / len(ORDERS)
        return mixer

    def _forward(self, features: BitFeatures) -> tuple[np.ndarray, ...]:
        """Return the mixed log-odds, refined log-odds, lower APM knot index and interpolation fraction."""
        logits = np.einsum(
            "ij,ij->i", self._weights.take(features.gate, axis=0), features.inputs
        )
        logits = logits.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        frac, knot = np.modf(logits + MAX_LOG_ODDS)
        knot = features.node * NUM_KNOTS + knot.astype(np.int64)
        return (
            logits,
            logits
            + (1 - frac) * self._corrections[knot]
            + frac * self._corrections[knot + 1],
            knot,
            frac,
        )

    def code_lengths(self, features: BitFeatures) -> np.ndarray:
        """Return each gram's code length in bits (its negative log2 probability)."""
        negative_margin = self._forward(features)[1] * (1 - 2 * features.value).astype(
            np.float32
        )
        return np.log1p(np.exp(negative_margin)).reshape(-1, 8).sum(
            axis=1, dtype=np.float64
        ) / np.log(2)

    def learn(self, features: BitFeatures, sample_weights: np.ndarray) -> np.ndarray:
        """Run one pass of mini-batch gradient descent with linear learning rate decay and ``sample_weights`` up to 1.

        Returns the total sample weight accumulated by each parameter.
        """
        usage = Mixer(np.zeros(len(self.parameters)))
        for start in range(0, len(sample_weights), GRAMS_PER_STEP):
            batch = BitFeatures(
                *(field[8 * start : 8 * (start + GRAMS_PER_STEP)] for field in features)
            )
            bit_weights = np.repeat(sample_weights[start : start + GRAMS_PER_STEP], 8)
            lr_scale = bit_weights * (1 - start / len(sample_weights))
            logits, refined_logits, knot, frac = self._forward(batch)
            gate_totals = np.bincount(batch.gate, bit_weights, NUM_GATES)
            error = (
                MIXER_LEARNING_RATE
                * lr_scale
                * (batch.value - _sigmoid(logits))
                / (gate_totals[batch.gate] + UPDATE_DAMPING)
            )
            self._weights += np.column_stack(
                [
                    np.bincount(batch.gate, error * row, NUM_GATES)
                    for row in batch.inputs.T
                ]
            )
            usage._weights += gate_totals[:, None]
            error = (
                MAP_LEARNING_RATE * lr_scale * (batch.value - _sigmoid(refined_logits))
            )
            for knots, interp_weights in ((knot, 1 - frac), (knot + 1, frac)):
                self._corrections += np.bincount(
                    knots, error * interp_weights, len(self._corrections)
                )
                usage._corrections += np.bincount(
                    knots, bit_weights * interp_weights, len(self._corrections)
                )
        return usage.parameters
