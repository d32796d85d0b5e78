"""The recurrent model's gradients and memory."""

from __future__ import annotations

import tracemalloc

import numpy as np

from loanlens.llm.recurrent_model import UNITS, Trainer, Weights, _gates, score


class _Watched(Trainer):
    """Keeps the gradient instead of moving the weights."""

    def _step(self, gradient, read, many):
        inputs = np.zeros_like(self.weights.inputs)
        inputs[read] = gradient.inputs
        self.gradient = [inputs, *gradient.arrays()[1:]]


def test_gradients_equal_finite_differences():
    random = np.random.default_rng(2)
    steps, lanes = 7, 5
    weights = Weights.initial(random.integers(1, 30, 61), seed=4)
    for array in weights.arrays():
        array += random.normal(0, 0.3, array.shape).astype(np.float32)
    words = random.integers(0, 61, (steps, lanes))
    fresh = np.zeros((steps, lanes), bool)
    fresh[0] = True
    trainer = _Watched(weights)
    trainer._window(words, fresh, np.zeros((lanes, UNITS), np.float32))

    def loss() -> float:
        return -score(weights, words.T.ravel(), np.full(lanes, steps)).sum()

    for array, slopes in zip(weights.arrays(), trainer.gradient):
        for place in np.argsort(-np.abs(slopes), axis=None)[:10:4]:
            at = np.unravel_index(place, array.shape)
            value, losses = array[at], []
            for step in (0.01, -0.01):
                array[at] = value + step
                losses.append(loss())
            array[at] = value
            assert np.isclose((losses[0] - losses[1]) / 0.02, slopes[at], rtol=0.03, atol=0.01)


def test_each_gate_is_one_stretch_of_memory():
    random = np.random.default_rng(3)
    weights = Weights.initial(np.ones(31), seed=5)
    words, state = random.integers(0, 31, 9), random.normal(0, 0.5, (UNITS, 9)).astype(np.float32)
    keep, reset, candidate, recalled, after = _gates(weights, words, state)
    given, carried = weights.inputs[words], state.T @ weights.state
    gates = 1 / (1 + np.exp(-given - carried))
    tried = np.tanh(given[:, 2 * UNITS:] + gates[:, UNITS:2 * UNITS] * carried[:, 2 * UNITS:])
    expected = (gates[:, :UNITS], gates[:, UNITS:2 * UNITS], tried, carried[:, 2 * UNITS:],
                gates[:, :UNITS] * state.T + (1 - gates[:, :UNITS]) * tried)
    for found, wanted in zip((keep, reset, candidate, recalled, after), expected):
        assert found.flags.c_contiguous
        assert np.allclose(found.T, wanted, atol=1e-5)


def test_a_very_long_text_needs_little_memory():
    weights = Weights.initial(np.ones(100))
    lengths = np.append(np.full(2000, 20), 200_000)
    words = np.zeros(lengths.sum(), np.int32)
    tracemalloc.start()
    score(weights, words, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
