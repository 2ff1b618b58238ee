"""A bidirectional GRU with attention pooling and an Adam optimiser, implemented in NumPy.

Arrays use a batch-last layout with the two directions stacked, so each time step of both
directions is a single matrix multiplication over contiguous rows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Intermediate values saved by the forward pass for backpropagation."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Gate matrix rows are ordered update, reset, candidate."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden_size, input_size),
        "recurrent": scaled_normal(2, 3 * hidden_size, hidden_size) / 2,
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": scaled_normal(2 * hidden_size),
        "output": scaled_normal(2 * hidden_size),
        "intercept": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Return one logit per sequence and the cache, for ``inputs`` of shape (time, batch, feature).

    Steps where ``mask`` is false leave the hidden state unchanged and get zero attention weight.
    Every sequence must have at least one unmasked step.
    """
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    stacked_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    steps = []
    for t in range(seq_len):
        input_proj = weights["input"] @ stacked_inputs[t].mT + weights["bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size] * stacked_mask[t]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        if training:
            steps.append((state, update, reset, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[t, :hidden_size], states[-1 - t, hidden_size:] = state

    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, states)
    logits = weights["output"] @ pooled + weights["intercept"]
    return logits, ForwardCache(stacked_inputs, steps, states, attention, pooled)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients by backpropagation through time."""
    hidden_size = weights["recurrent"].shape[-1]
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = cache.attention * np.einsum(
        "hb,thb->tb", d_pooled, cache.states - cache.pooled
    )
    d_states = cache.attention[:, None] * d_pooled
    d_states += d_scores[:, None] * weights["attention"][:, None]
    gradients = {
        "output": cache.pooled @ d_logits,
        "intercept": d_logits.sum(keepdims=True),
        "attention": np.einsum("tb,thb->h", d_scores, cache.states),
        **{
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        },
    }
    d_inputs, d_state = np.empty_like(cache.inputs), 0
    for t in reversed(range(len(cache.steps))):
        prev_state, update, reset, candidate_proj, candidate = cache.steps[t]
        d_state = d_state + np.stack(
            [d_states[t, :hidden_size], d_states[-1 - t, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ cache.inputs[t]
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["bias"] += d_input_proj.sum(axis=-1, keepdims=True)
        d_inputs[t] = d_input_proj.mT @ weights["input"]
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update to each weight that has a gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            m, v = self._moments.get(name, (0, 0))
            m = 0.9 * m + 0.1 * gradient
            v = 0.99 * v + 0.01 * gradient**2
            self._moments[name] = m, v
            self._weights[name] -= learning_rate * m / (np.sqrt(v) + 1e-8)
