"""Forward and backward passes of a bidirectional GRU with attention pooling.

A batch of windows has shape (step, feature, window), so each time step is a few dense matrix multiplications.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"ahead": 1, "back": -1}


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in `backward`."""

    inputs: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    gates: dict[str, list[tuple]]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    weights = {
        "query": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "bias": np.zeros(1, np.float32),
    }
    for name in _DIRECTIONS:
        weights[f"{name}_input"] = sample_normal(3 * n_hidden, n_inputs)
        weights[f"{name}_state"] = sample_normal(3 * n_hidden, n_hidden)
        weights[f"{name}_bias"] = np.zeros((3 * n_hidden, 1), np.float32)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Return one logit per window and the forward cache. `mask` has shape (step, window) and is false for padding."""
    n_steps, _, n_windows = inputs.shape
    n_hidden = len(weights["query"]) // 2
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    gates = {name: [] for name in _DIRECTIONS}
    for (name, direction), direction_states in zip(
        _DIRECTIONS.items(), np.split(states, 2, axis=1)
    ):
        state = np.zeros((n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps)[::direction]:
            input_proj = (
                weights[f"{name}_input"] @ inputs[step] + weights[f"{name}_bias"]
            )
            hidden_proj = weights[f"{name}_state"] @ state
            gate_values = sigmoid(
                input_proj[: 2 * n_hidden] + hidden_proj[: 2 * n_hidden]
            )
            reset = gate_values[:n_hidden]
            update = gate_values[n_hidden:] * mask[step]
            candidate = np.tanh(
                input_proj[2 * n_hidden :] + reset * hidden_proj[2 * n_hidden :]
            )
            gates[name].append(
                (step, state, reset, update, candidate, hidden_proj[2 * n_hidden :])
            )
            direction_states[step] = state = state + update * (candidate - state)
    scores = np.where(mask, weights["query"] @ states, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tfw->fw", attention, states)
    return weights["output"] @ pooled + weights["bias"], ForwardCache(
        inputs, states, attention, pooled, gates
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients with respect to the weights and the inputs."""
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("fw,tfw->tw", d_pooled, cache.states)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["query"][:, None]
    )
    d_inputs = np.zeros_like(cache.inputs)
    gradients = {
        "query": np.einsum("tw,tfw->f", d_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    for name, d_direction_states in zip(_DIRECTIONS, np.split(d_states, 2, axis=1)):
        n_steps, n_hidden, n_windows = d_direction_states.shape
        d_input_proj, d_hidden_proj = np.empty(
            (2, n_steps, 3 * n_hidden, n_windows), d_direction_states.dtype
        )
        prev_states = np.empty_like(d_direction_states)
        d_state = 0
        for step, prev_state, reset, update, candidate, hidden_proj in reversed(
            cache.gates[name]
        ):
            d_state = d_state + d_direction_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate])
            d_hidden_proj[step] = np.concatenate(
                [d_reset, d_update, d_candidate * reset]
            )
            prev_states[step] = prev_state
            d_state = (
                d_state * (1 - update)
                + weights[f"{name}_state"].T @ d_hidden_proj[step]
            )
        gradients[f"{name}_input"] = (d_input_proj @ cache.inputs.mT).sum(axis=0)
        gradients[f"{name}_state"] = (d_hidden_proj @ prev_states.mT).sum(axis=0)
        gradients[f"{name}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
        d_inputs += weights[f"{name}_input"].T @ d_input_proj
    return gradients, d_inputs


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-5
            self._weights[name] -= (
                learning_rates[name]
                * first_moment
                / (1 - 0.9**self._steps)
                / denominator
            )
