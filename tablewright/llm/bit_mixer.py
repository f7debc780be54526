"""NumPy implementation of logistic context mixing over byte n-grams.

An n-gram is a target byte and its preceding bytes, packed into a little-endian integer. The target byte is encoded
one bit at a time. For each bit, several predictors look up the zero and one counts of a hashed context. A mixer takes
a weighted sum of their log-odds, with weights gated by each predictor's observation count. An adaptive probability
map (APM) then calibrates the sum, conditioned on the byte's preceding bits. The mixer and APM are trained by online
gradient descent.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

GRAM_BYTES = 6
# Fibonacci hashing multiplier. It is odd, so distinct keys never collide.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each predictor's context, as backward offsets from the target byte: orders 0 to 5.
CONTEXTS = ((), (1,), (1, 2), (1, 2, 3), (1, 2, 3, 4), (1, 2, 3, 4, 5))

_CONTEXT_MASKS = np.array(
    [sum(0xFF << 8 * (GRAM_BYTES - 1 - lag) for lag in c) for c in CONTEXTS], np.uint64
)
_SMOOTHING = np.float32(0.4)
_EVIDENCE_LEVELS = 12
_KNOTS, _KNOT_RANGE = 25, 12.0
_LEARNING_RATE = 0.05

# Lookup tables by (byte, bit position): the bit, and a leading 1 followed by the preceding bits of the byte or nibble.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_PATHS = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)
_NIBBLE_PATHS = (_PATHS & np.tile([0, 1, 3, 7], 2)) + np.tile([1, 2, 4, 8], 2)
# For each nibble value: which of a bucket's 32 counters it increments.
_NIBBLE_BIT_COUNTS = np.eye(32)[2 * _NIBBLE_PATHS[:16, 4:] + _BITS[:16, 4:]].sum(axis=1)

Parameters = dict[str, np.ndarray]


def initial_parameters() -> Parameters:
    """Return uniform mixer weights and zero APM corrections."""
    return {
        "weights": np.full(
            len(CONTEXTS) * _EVIDENCE_LEVELS**2, 1 / len(CONTEXTS), np.float32
        ),
        "corrections": np.zeros(256 * _KNOTS, np.float32),
    }


class BitCounters:
    """Zero and one counts for a single context order, in a hash table sized to the observed contexts.

    The four bits of a nibble share a 16-slot bucket, so they need only one hash and have good cache locality. Keys are
    compared in full, so contexts never share a bucket and unseen contexts have zero counts.
    """

    def __init__(self, order: int, grams: np.ndarray, counts: np.ndarray):
        self._mask = _CONTEXT_MASKS[order]
        buckets, keys = pd.factorize(self._keys(grams))
        nibbles = np.stack(np.divmod(_target_bytes(grams), 16), axis=1).ravel()
        # Reserve an empty last bucket for unseen contexts, whose bucket index is -1.
        histogram = np.bincount(
            16 * buckets + nibbles, np.repeat(counts, 2), 16 * (len(keys) + 1)
        )
        self._slots = (
            (histogram.reshape(-1, 16) @ _NIBBLE_BIT_COUNTS)
            .astype(np.float32)
            .reshape(-1, 2)
        )
        self._runs = pd.Index(keys)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each (n-gram, bit position)."""
        buckets = self._runs.get_indexer(self._keys(grams)).reshape(-1, 2)
        return self._slots.take(
            np.repeat(16 * buckets, 4, axis=1) + _NIBBLE_PATHS[_target_bytes(grams)],
            axis=0,
        )

    def _keys(self, grams: np.ndarray) -> np.ndarray:
        targets = _target_bytes(grams)
        nibble_prefixes = np.stack(
            [np.ones_like(targets), 16 + (targets >> 4)], axis=1
        ).astype(np.uint64)
        return (
            (grams & self._mask)[:, None] * np.uint64(32) + nibble_prefixes
        ).ravel() * HASH_MULTIPLIER


def code_lengths(
    grams: np.ndarray, counters: Sequence[BitCounters], parameters: Parameters
) -> np.ndarray:
    """Return the code length in bits of each n-gram's target byte. `counters` has one entry per order."""
    prediction = _Prediction(grams, counters, parameters, counted=False)
    error_logits = np.where(prediction.bits, -prediction.refined, prediction.refined)
    return (np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))).sum(
        axis=1, dtype=np.float64
    ) / np.log(2)


class OnlineLearner:
    """Trains the mixer and APM with one AdaGrad update per mini-batch of n-grams."""

    def __init__(self, counters: Sequence[BitCounters]):
        self.parameters = initial_parameters()
        self.curvature = {
            name: np.zeros(len(values)) for name, values in self.parameters.items()
        }
        self._counters = counters

    def learn(self, grams: np.ndarray, counts: np.ndarray) -> None:
        prediction = _Prediction(grams, self._counters, self.parameters, counted=True)
        mixer_error, final_error = (
            (0.5 + 0.5 * np.tanh(0.5 * log_odds) - prediction.bits)
            * counts[:, None].astype(np.float32)
            for log_odds in (prediction.mixed, prediction.refined)
        )
        self._step("weights", prediction.gates, prediction.log_odds * mixer_error)
        knot_weights = np.stack([1 - prediction.past_knot, prediction.past_knot])
        self._step(
            "corrections",
            np.stack([prediction.knots, prediction.knots + 1]),
            knot_weights * final_error,
        )

    def _step(self, name: str, indices: np.ndarray, gradients: np.ndarray) -> None:
        gradient = np.bincount(
            indices.ravel(), gradients.ravel(), len(self.parameters[name])
        )
        self.curvature[name] += gradient * gradient
        self.parameters[name] -= (
            _LEARNING_RATE * gradient / np.sqrt(self.curvature[name] + 1)
        )


class _Prediction:
    """Forward pass from bit counts to calibrated log-odds, retaining the intermediate values needed for training."""

    def __init__(
        self,
        grams: np.ndarray,
        counters: Sequence[BitCounters],
        parameters: Parameters,
        counted: bool,
    ):
        self.bits = _BITS[_target_bytes(grams)]
        bit_counts = np.stack([predictor.find(grams) for predictor in counters])
        # Leave-one-out: exclude a counted n-gram's own occurrence so it is predicted like held-out text.
        zeros = bit_counts[..., 0] - counted * (1 - self.bits)
        ones = bit_counts[..., 1] - counted * self.bits
        self.log_odds = np.log((ones + _SMOOTHING) / (zeros + _SMOOTHING))

        # Select each predictor's weight by its own evidence level (log count) and that of the next higher order.
        evidence = (
            np.log2(zeros + ones + 1.5).astype(np.int16).clip(max=_EVIDENCE_LEVELS - 1)
        )
        gates = (
            np.arange(len(CONTEXTS), dtype=np.int16)[:, None, None] * _EVIDENCE_LEVELS
            + evidence
        )
        gates *= _EVIDENCE_LEVELS
        gates[:-1] += evidence[1:]
        self.gates = gates.astype(np.intp)
        self.mixed = (parameters["weights"].take(self.gates) * self.log_odds).sum(
            axis=0
        )

        position = (
            (self.mixed + _KNOT_RANGE) * ((_KNOTS - 1) / (2 * _KNOT_RANGE))
        ).clip(0, _KNOTS - 1.001)
        self.past_knot = position - np.floor(position)
        self.knots = _PATHS[_target_bytes(grams)] * _KNOTS + position.astype(np.intp)
        lower = parameters["corrections"].take(self.knots)
        upper = parameters["corrections"].take(self.knots + 1)
        self.refined = self.mixed + lower + self.past_knot * (upper - lower)


def _target_bytes(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(8 * (GRAM_BYTES - 1))).view(np.int64)
