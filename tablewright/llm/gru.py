"""A bidirectional GRU that classifies every position in a window of bytes.

Windows are the columns of a (time, batch) array, padded with `PAD`. Both directions are stacked along a leading axis
of length two and computed together. The batch is always the last axis, so that each gate is contiguous in memory.

Gates and candidate states use the softsign activation, x / (1 + |x|). It is similar in shape to tanh, which NumPy
computes several times more slowly on processors without AVX-512.
"""

import numpy as np

PAD = 256

Weights = dict[str, np.ndarray]


def initial_weights(
    num_classes: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Gate and candidate inputs are the hidden state, byte embedding and a bias term."""
    input_size = hidden_size + embedding_dim + 1
    weights = {
        "embedding": rng.normal(0, 0.5, (embedding_dim, PAD + 1)),
        "gates": rng.normal(0, input_size**-0.5, (2, 2 * hidden_size, input_size)),
        "candidate": rng.normal(0, input_size**-0.5, (2, hidden_size, input_size)),
        "output": rng.normal(
            0, (2 * hidden_size) ** -0.5, (2, num_classes, hidden_size)
        ),
        "output_bias": np.zeros((num_classes, 1)),
    }
    # Bias the update gates towards keeping the state, by varying amounts, so that it captures several time scales.
    weights["gates"][:, :hidden_size, -1] = -np.linspace(0, 3, hidden_size)
    return {name: value.astype(np.float32) for name, value in weights.items()}


def position_probabilities(
    weights: Weights, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return (time, class, batch) probabilities. `cache` collects each step's activations for backpropagation."""
    seq_len, batch_size = windows.shape
    _, num_classes, hidden_size = weights["output"].shape
    embeddings = weights["embedding"].take(windows, axis=1, mode="wrap")
    state = np.zeros((2, hidden_size, batch_size), weights["gates"].dtype)
    inputs = np.ones((2, weights["gates"].shape[2], batch_size), state.dtype)
    outputs = np.empty((seq_len, 2, num_classes, batch_size), state.dtype)
    for step in range(seq_len):
        inputs[:, :hidden_size] = state
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embeddings[:, step],
            embeddings[:, -1 - step],
        )
        gates = _gate_activation(weights["gates"] @ inputs)
        inputs[:, :hidden_size] *= gates[:, hidden_size:]
        candidate = _activation(weights["candidate"] @ inputs)
        if cache is not None:
            cache.append((state, inputs.copy(), gates, candidate))
        delta = candidate - state
        delta *= gates[:, :hidden_size]
        state = np.add(state, delta, out=delta)
        np.matmul(weights["output"], state, out=outputs[step])
    logits = outputs[:, 0] + outputs[::-1, 1]
    logits += weights["output_bias"]
    logits -= logits.max(axis=1, keepdims=True)
    probabilities = np.exp(logits, out=logits)
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    return probabilities


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the cross-entropy over all positions and backpropagate it through time. Windows are weighted equally."""
    cache = []
    probabilities = position_probabilities(weights, windows, cache)
    _, num_classes, hidden_size = weights["output"].shape
    valid_mask = windows != PAD
    loss_weights = (valid_mask / valid_mask.sum(axis=0) / len(labels)).astype(
        probabilities.dtype
    )[:, None]
    one_hot = np.arange(num_classes)[:, None] == labels
    loss = -float((np.log(probabilities + 1e-30) * one_hot * loss_weights).sum())

    d_logits = (probabilities - one_hot) * loss_weights
    d_outputs = np.stack([d_logits, d_logits[::-1]], axis=1)
    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    gradients["output_bias"] += d_logits.sum(axis=(0, 2))[:, None]
    d_state, d_embeddings = 0, []
    for (prev_state, inputs, gates, candidate), d_output in zip(
        reversed(cache), d_outputs[::-1]
    ):
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        delta = candidate - prev_state
        gradients["output"] += d_output @ (prev_state + update * delta).mT
        d_state = d_state + weights["output"].mT @ d_output
        d_candidate = d_state * update * _activation_derivative(candidate)
        gradients["candidate"] += d_candidate @ inputs.mT
        d_candidate_inputs = weights["candidate"].mT @ d_candidate
        d_gates = np.concatenate(
            [d_state * delta, d_candidate_inputs[:, :hidden_size] * prev_state], axis=1
        )
        d_gates *= 0.5 * _activation_derivative(2 * gates - 1)
        inputs[:, :hidden_size] = prev_state
        gradients["gates"] += d_gates @ inputs.mT
        d_gate_inputs = weights["gates"].mT @ d_gates
        d_state = (
            d_state * (1 - update)
            + d_candidate_inputs[:, :hidden_size] * reset
            + d_gate_inputs[:, :hidden_size]
        )
        d_embeddings.append(
            d_candidate_inputs[:, hidden_size:-1] + d_gate_inputs[:, hidden_size:-1]
        )

    input_ids = np.stack([windows[::-1], windows], axis=1).ravel()
    for row, values in zip(
        gradients["embedding"], np.moveaxis(np.array(d_embeddings), 2, 0)
    ):
        row += np.bincount(input_ids, values.ravel(), PAD + 1)
    return loss, gradients


def train(
    weights: Weights,
    windows: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    batch_size: int,
    rng: np.random.Generator,
) -> Weights:
    """Train with Adam on random mini-batches. A quarter of the windows are truncated to simulate short texts."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    seq_len = len(windows)
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        lengths = np.where(
            rng.random(batch_size) < 0.25,
            rng.integers(1, seq_len + 1, batch_size),
            seq_len,
        )
        batch_windows = np.where(
            np.arange(seq_len)[:, None] < lengths, windows[:, batch_indices], PAD
        )
        learning_rate = (
            0.03 * (1.05 - step / num_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in loss_and_gradients(
            weights, batch_windows, labels[batch_indices]
        )[1].items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _activation(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place, mapping values to (-1, 1)."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of `_activation` from its output."""
    return np.square(1 - np.abs(activations))


def _gate_activation(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place, rescaled to (0, 1)."""
    values = _activation(values)
    values += 1
    values *= 0.5
    return values
