"""A bidirectional GRU that predicts class probabilities for every byte of a window.

The cell follows Cho et al. (2014), with softsign replacing tanh and the sigmoid: it has the same shape and
takes a fifth of the time in NumPy. Windows are the columns of a (position, window) array. Both directions
are computed together, so the hidden state has shape (direction, window, unit).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Right-pads short windows. This byte never occurs in UTF-8.
PADDING = 0xFF

_BYTES = 256


class Weights(NamedTuple):
    """GRU parameters. The first axis of ``inputs`` and ``recurrent`` is (update gate, reset gate, candidate)."""

    inputs: np.ndarray  # (3, direction and byte, unit)
    recurrent: np.ndarray  # (3, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def initial_weights(units: int, num_classes: int, rng: np.random.Generator) -> Weights:
    """Return small random weights, with the update gates biased towards zero so the hidden state persists."""
    shapes = (
        (3, 2 * _BYTES, units),
        (3, 2, units, units),
        (2, num_classes, units),
        (num_classes, 1),
    )
    weights = Weights(
        *(rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes)
    )
    weights.inputs[0] -= 1
    return weights


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=values)


def _symbols(windows: np.ndarray) -> np.ndarray:
    """Return the row index into ``Weights.inputs`` for each time step and direction."""
    return np.stack([windows, windows[::-1] + np.intp(_BYTES)], axis=1)


def _forward_steps(weights: Weights, windows: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (2, windows.shape[1], weights.inputs.shape[2]), weights.inputs.dtype
    )
    for symbols in _symbols(windows):
        input_proj = weights.inputs.take(symbols, axis=1, mode="clip")
        hidden_proj = state @ weights.recurrent
        input_proj[:2] += hidden_proj[:2]
        gates = _softsign(input_proj[:2])
        gates += 1
        gates *= 0.5
        input_proj[2] += gates[1] * hidden_proj[2]
        candidate = _softsign(input_proj[2])
        prev_state = state
        state = state + gates[0] * (candidate - state)
        yield _Step(prev_state, gates, hidden_proj[2], candidate, state)


def _softmax_outputs(weights: Weights, steps: Iterator[_Step]) -> np.ndarray:
    direction_logits = np.stack([weights.output @ step.after.mT for step in steps])
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return per-byte class probabilities with shape (position, class, window). Padding is masked to zero."""
    return (
        _softmax_outputs(weights, _forward_steps(weights, windows))
        * (windows != PADDING)[:, None]
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
    steps = list(_forward_steps(weights, windows))
    mask = windows != PADDING
    d_logits = _softmax_outputs(weights, iter(steps))
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= mask[:, None] / mask.sum()
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

    prev_state, gates, hidden_proj, candidate, state = map(np.stack, zip(*steps))
    update, reset = gates[:, 0], gates[:, 1]
    gate_derivs = 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
    candidate_deriv = update * (1 - np.abs(candidate)) ** 2
    update_deriv = (candidate - prev_state) * gate_derivs[:, 0]
    reset_deriv = candidate_deriv * hidden_proj * gate_derivs[:, 1]
    d_input_proj = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
    d_hidden_proj = np.stack(
        [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
    )

    d_state = d_direction_logits.mT @ weights.output
    d_prev_state = 0
    for t in reversed(range(len(steps))):
        d_state[t] += d_prev_state
        d_hidden_proj[t] *= d_state[t]
        d_prev_state = d_state[t] * (1 - update[t]) + (
            d_hidden_proj[t] @ weights.recurrent.mT
        ).sum(axis=0)
    d_input_proj *= d_state[:, None]

    symbols = _symbols(windows).ravel()
    grads_by_unit = d_input_proj.transpose(1, 4, 0, 2, 3)
    d_inputs = [
        [np.bincount(symbols, unit.ravel(), 2 * _BYTES) for unit in gate]
        for gate in grads_by_unit
    ]
    return Weights(
        np.array(d_inputs).mT,
        (prev_state[:, None].mT @ d_hidden_proj).sum(axis=0),
        (d_direction_logits @ state).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning rate linearly to zero over ``steps`` batches."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights,
            compute_gradients(weights, *next_batch()),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
