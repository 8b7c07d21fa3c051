"""A small bidirectional LSTM in NumPy that scores each item of a sequence.

Sequences are passed concatenated, along with their lengths. They are batched by timestep, longest
first, so no padding is needed and a very long sequence adds cost only for its own items. Both
directions are vectorized along a leading axis of size two.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from marketlens.llm.batches import sizes_to_offsets

_DIRECTIONS = np.arange(2)[:, None]


class Weights(NamedTuple):
    """Parameters of the input layer, both LSTM directions and the output layer over all three."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, input_dim: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> Self:
        """Initialize with small random weights and zero biases."""

        def init_normal(*shape: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        return cls(
            init_normal(input_dim, embed_dim, fan_in=input_dim),
            np.zeros(embed_dim, np.float32),
            init_normal(
                2, embed_dim + hidden_dim, 4 * hidden_dim, fan_in=embed_dim + hidden_dim
            ),
            np.zeros((2, 1, 4 * hidden_dim), np.float32),
            init_normal(embed_dim + 2 * hidden_dim, fan_in=embed_dim + 2 * hidden_dim),
            np.zeros(1, np.float32),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _get_timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the forward and backward item indices of the active sequences at each timestep."""
    offsets = sizes_to_offsets(lengths)
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    steps = np.arange(offsets[-1]) - offsets[seq_ids]
    forward = np.lexsort((-lengths[seq_ids], steps))
    indices = np.stack([forward, (offsets[seq_ids + 1] - 1 - steps)[forward]])
    return [
        indices[:, start:stop]
        for start, stop in pairwise(sizes_to_offsets(np.bincount(steps)))
    ]


def embed(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Apply the input layer (linear + ReLU) to each item independently."""
    return np.maximum(features @ weights.embedding + weights.embedding_bias, 0)


def _compute_context_vectors(
    weights: Weights,
    embedded: np.ndarray,
    lengths: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Concatenate each item's embedding with its forward and backward hidden states."""
    hidden_dim = weights.gates.shape[2] // 4
    states = np.zeros((2, len(embedded), hidden_dim), embedded.dtype)
    state = cell = np.zeros((2, len(lengths), hidden_dim), embedded.dtype)
    for indices in _get_timestep_indices(lengths):
        n_active = indices.shape[1]
        combined = np.concatenate([embedded[indices], state[:, :n_active]], axis=2)
        preact = combined @ weights.gates + weights.gate_bias
        gates, candidate = _sigmoid(preact[..., hidden_dim:]), np.tanh(
            preact[..., :hidden_dim]
        )
        in_gate, forget_gate, out_gate = (
            gates[..., i * hidden_dim : (i + 1) * hidden_dim] for i in range(3)
        )
        prev_cell = cell[:, :n_active]
        cell = forget_gate * prev_cell + in_gate * candidate
        tanh_cell = np.tanh(cell)
        states[_DIRECTIONS, indices] = state = out_gate * tanh_cell
        if cache is not None:
            cache.append(
                (
                    indices,
                    combined,
                    candidate,
                    in_gate,
                    forget_gate,
                    out_gate,
                    prev_cell,
                    tanh_cell,
                )
            )
    return np.concatenate([embedded, *states], axis=1)


def compute_logits(
    weights: Weights, embedded: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the logit of each embedded item, using its full sequence as context."""
    return (
        _compute_context_vectors(weights, embedded, lengths) @ weights.output
        + weights.output_bias
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean logistic loss using backpropagation through time."""
    embedded, cache = embed(weights, features), []
    contexts = _compute_context_vectors(weights, embedded, lengths, cache)
    d_logits = (
        _sigmoid(contexts @ weights.output + weights.output_bias) - labels
    ) / len(labels)

    embed_dim = embedded.shape[1]
    hidden_dim = weights.gates.shape[2] // 4
    d_embedded, *d_states = np.split(
        np.outer(d_logits, weights.output), [embed_dim, embed_dim + hidden_dim], 1
    )
    d_states = np.stack(d_states)
    d_inputs = np.zeros((2, *embedded.shape), embedded.dtype)
    d_gates = np.zeros_like(weights.gates)
    d_gate_bias = np.zeros_like(weights.gate_bias)
    d_next_state, d_next_cell = np.zeros(
        (2, 2, len(lengths), hidden_dim), embedded.dtype
    )
    for (
        indices,
        combined,
        candidate,
        in_gate,
        forget_gate,
        out_gate,
        prev_cell,
        tanh_cell,
    ) in reversed(cache):
        n_active = indices.shape[1]
        d_state = d_states[_DIRECTIONS, indices] + d_next_state[:, :n_active]
        d_cell = d_state * out_gate * (1 - tanh_cell**2) + d_next_cell[:, :n_active]
        d_preact = np.concatenate(
            [
                d_cell * in_gate * (1 - candidate**2),
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * out_gate * (1 - out_gate),
            ],
            axis=2,
        )
        d_gates += combined.mT @ d_preact
        d_gate_bias += d_preact.sum(axis=1, keepdims=True)
        d_combined = d_preact @ weights.gates.mT
        d_inputs[_DIRECTIONS, indices] = d_combined[..., :embed_dim]
        d_next_state[:, :n_active], d_next_cell[:, :n_active] = (
            d_combined[..., embed_dim:],
            d_cell * forget_gate,
        )

    d_embedded = (d_embedded + d_inputs.sum(axis=0)) * (embedded > 0)
    return Weights(
        features.T @ d_embedded,
        d_embedded.sum(axis=0),
        d_gates,
        d_gate_bias,
        d_logits @ contexts,
        d_logits.sum(keepdims=True),
    )


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    steps: int,
    seed: int,
    embed_dim: int = 48,
    hidden_dim: int = 16,
    batch_size: int = 24,
    learning_rate: float = 0.02,
) -> Weights:
    """Train on per-sequence (features, labels) pairs using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = Weights.initial(examples[0][0].shape[1], embed_dim, hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        features, labels = zip(
            *(examples[i] for i in rng.choice(len(examples), batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        grads = compute_gradients(
            weights, np.concatenate(features), lengths, np.concatenate(labels)
        )
        lr = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-7)
    return weights
