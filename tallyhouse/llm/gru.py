"""Forward and backward passes of a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(step, direction, unit, window), so one matrix multiplication advances both directions of all
windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * units, input_size),
        "recurrent": sample_normal(2, 3 * units, units) / 2,
        "bias": np.zeros((2, 3 * units, 1), np.float32),
        "key": sample_normal(units, 2 * units),
        "query": sample_normal(units),
        "output": sample_normal(2 * units),
        "offset": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def run(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Run the forward pass, returning one logit per window and a backward function.

    ``inputs`` has shape (step, input, window). The backward function takes the loss gradient with
    respect to the logits and returns the gradients with respect to the weights and the inputs.
    """
    num_steps, _, num_windows = inputs.shape
    units = weights["recurrent"].shape[-1]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    hidden = np.zeros((num_steps + 1, 2, units, num_windows), inputs.dtype)
    cache = []
    for step in range(num_steps):
        input_proj = weights["input"] @ bidirectional_inputs[step] + weights["bias"]
        hidden_proj = weights["recurrent"] @ hidden[step]
        gates = sigmoid(input_proj[:, units:] + hidden_proj[:, units:])
        reset, update = gates[:, :units], gates[:, units:]
        candidate = np.tanh(input_proj[:, :units] + reset * hidden_proj[:, :units])
        hidden[step + 1] = candidate + update * (hidden[step] - candidate)
        cache.append((reset, update, candidate, hidden_proj[:, :units]))

    states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ states)
    scores = weights["query"] @ keys
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = (attention * grad_logits)[:, None]
        grad_scores = grad_step_logits * (step_logits - pooled)[:, None]
        grad_key_proj = grad_scores * weights["query"][:, None] * (1 - keys**2)
        grad_states = (
            grad_step_logits * weights["output"][:, None]
            + weights["key"].T @ grad_key_proj
        )
        grad_output = np.stack(
            [grad_states[:, :units], grad_states[::-1, units:]], axis=1
        )

        grad_input_proj = np.empty((num_steps, 2, 3 * units, num_windows), inputs.dtype)
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_from_next_step = 0
        for step, (reset, update, candidate, hidden_proj) in reversed(
            list(enumerate(cache))
        ):
            grad_hidden = grad_output[step] + grad_from_next_step
            grad_candidate = grad_hidden * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_update = (
                grad_hidden * (hidden[step] - candidate) * update * (1 - update)
            )
            grad_input_proj[step] = np.concatenate(
                [grad_candidate, grad_reset, grad_update], axis=1
            )
            grad_hidden_proj[step] = np.concatenate(
                [grad_candidate * reset, grad_reset, grad_update], axis=1
            )
            grad_from_next_step = (
                grad_hidden * update
                + weights["recurrent"].swapaxes(1, 2) @ grad_hidden_proj[step]
            )

        gradients = {
            "input": (grad_input_proj @ bidirectional_inputs.swapaxes(2, 3)).sum(
                axis=0
            ),
            "recurrent": (grad_hidden_proj @ hidden[:-1].swapaxes(2, 3)).sum(axis=0),
            "bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "key": (grad_key_proj @ states.swapaxes(1, 2)).sum(axis=0),
            "query": (grad_scores * keys).sum(axis=(0, 2)),
            "output": (grad_step_logits * states).sum(axis=(0, 2)),
            "offset": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].swapaxes(1, 2) @ grad_input_proj
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]

    return pooled + weights["offset"], backward


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
