"""A gated recurrent language model in numpy.

Words are numbered by frequency and dealt into classes of neighbouring
frequency: small ones for frequent words, which are looked at often, and large
ones for rare words. The model predicts the class of the next word, then the
word within its class. It names as many words as it is given counts for, up to
``WORDS``. All other words share one more class; how likely each of them is
within it is for the caller to say.

Texts run side by side in lanes, one after the other in each lane, so every
step is one matrix product for all lanes. The state starts at zero with every
text and is carried from window to window within it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASS_SIZES = np.repeat([32, 128, 256, 256], 32)
STARTS = np.append(0, np.cumsum(CLASS_SIZES))  # the first word of every class
WORDS = int(STARTS[-1])  # most words that a model names; these and the number after them fit in 16 bits
UNITS = 16
LANES, WINDOW = 1024, 16
ROWS_AT_ONCE = 2048  # few enough for the processor's cache
STEPS = 64  # a short stream gets fewer lanes, so that it still gives this many steps
SCORE_LANES = 512
SCORED_AT_ONCE = 32_768  # words
RATE = 0.05
LARGEST = np.float32(60)  # exp of it fits in 32 bits many times


@dataclass
class Weights:
    """``inputs``: a row of gate inputs per word; ``state``: from state to gates; then both outputs.

    The outputs' biases are the last row of ``classes`` and the last column of
    ``words``. The number after the last named word stands for all others.
    """

    inputs: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, seed: int = 0) -> Weights:
        """Small random weights; the biases start at the frequencies ``counts`` (one per word, then the rest)."""
        random = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return random.normal(0, 0.1, shape).astype(np.float32)

        named = len(counts) - 1
        firsts = STARTS[:np.searchsorted(STARTS, named)]
        by_word = counts[:named] + 1.0
        by_class = np.add.reduceat(by_word, firsts) if named else by_word
        within = by_word / np.repeat(by_class, np.diff(firsts, append=named))
        by_class = np.append(by_class, counts[named] + 1.0)
        # Within their class, words start at their frequencies in every context.
        words = np.zeros((named, UNITS + 1), np.float32)
        words[:, UNITS] = np.log(within)
        return cls(small(named + 1, 3 * UNITS), small(UNITS, 3 * UNITS),
                   np.vstack([small(UNITS, len(by_class)), np.log(by_class / by_class.sum()).astype(np.float32)]), words)

    @property
    def named(self) -> int:
        return len(self.words)

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.classes, self.words]

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.arrays()])

    def from_flat(self, values: np.ndarray) -> Weights:
        """Weights of the same shapes with the given values."""
        ends = np.cumsum([array.size for array in self.arrays()])[:-1]
        return Weights(*(part.reshape(array.shape).astype(np.float32)
                         for part, array in zip(np.split(values, ends), self.arrays())))


def _gates(weights: Weights, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step: keep gate, reset gate, candidate, the candidate's part from the state, and the new state.

    All of them have a row per unit and a column per lane, so each gate is one stretch of memory.
    """
    given, carried = weights.inputs.take(words, axis=0).T, weights.state.T @ state
    gates, recalled = carried[:2 * UNITS], carried[2 * UNITS:]
    gates += given[:2 * UNITS]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    keep, reset = gates[:UNITS], gates[UNITS:]
    candidate = reset * recalled
    candidate += given[2 * UNITS:]
    np.tanh(candidate, out=candidate)
    after = state - candidate
    after *= keep
    after += candidate
    return keep, reset, candidate, recalled, after


def _choose(values: np.ndarray, wanted: np.ndarray, slopes: bool, clip: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the wanted column of every row under a softmax, and a factor per row.

    ``values`` is overwritten: with ``slopes``, times the factor it is the
    derivative of minus the log probability. Leaving that to the caller's
    smaller arrays saves a pass over the largest one.
    """
    places = np.arange(0, values.size, values.shape[1]) + wanted
    flat = values.reshape(-1)
    if clip:
        np.clip(values, -LARGEST, LARGEST, out=values)
    found = flat.take(places)
    np.exp(values, out=values)
    total = values @ np.ones(values.shape[1], np.float32)
    found -= np.log(total)
    if slopes:
        flat[places] -= total
    return found, (1 / total)[:, None]


def _predict(weights: Weights, states: np.ndarray, words: np.ndarray,
             gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each word after its state; with ``gradient`` also how the states should change."""
    learn = gradient is not None
    # Rows of one class lie together; the class of all other words is the last.
    order = np.argsort(words.astype(np.uint16), kind="stable")
    words = words.take(order)
    biased = np.ones((len(words), UNITS + 1), np.float32)
    biased[:, :UNITS] = states.take(order, axis=0)
    firsts = np.minimum(STARTS[:weights.classes.shape[1]], weights.named)
    ends = np.searchsorted(words, firsts)
    wanted = np.repeat(np.arange(len(firsts)), np.diff(ends, append=len(words)))
    # The biases are log probabilities and states are between -1 and 1, so large values are rare.
    clip = max(float((np.abs(outputs) @ np.ones(UNITS + 1, np.float32)).max(initial=0))
               for outputs in (weights.classes.T, weights.words)) > LARGEST
    found = np.empty(len(words), np.float32)
    change = np.empty((len(words), UNITS), np.float32) if learn else None
    for start in range(0, len(words), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        values = biased[part] @ weights.classes
        found[part], factor = _choose(values, wanted[part], learn, clip)
        if learn:
            gradient.classes += (biased[part] * factor).T @ values
            change[part] = values @ weights.classes[:UNITS].T * factor
    firsts, ends = firsts.tolist(), ends.tolist()
    for first, last, start, end in zip(firsts, firsts[1:], ends, ends[1:]):
        if start < end:
            own, members = slice(start, end), slice(first, last)
            values = biased[own] @ weights.words[members].T
            likely, factor = _choose(values, words[own] - first, learn, clip)
            found[own] += likely
            if learn:
                gradient.words[members] = values.T @ (biased[own] * factor)
                change[own] += values @ weights.words[members, :UNITS] * factor
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return found.take(back), change.take(back, axis=0) if learn else None


def score(weights: Weights, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of whole texts, given as one array of words and the texts' lengths (at least 1)."""
    if not len(lengths):
        return np.empty(0)
    lanes = min(SCORE_LANES, len(lengths))
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    # Deal the texts out in turns, forwards and backwards, the longest first.
    turn = np.arange(len(order)) % (2 * lanes)
    lane = np.where(turn < lanes, turn, 2 * lanes - 1 - turn)
    totals = np.bincount(lane, lengths[order], lanes).astype(np.int64)
    rank = np.empty(lanes, np.int64)
    rank[np.argsort(-totals, kind="stable")] = np.arange(lanes)
    lane, totals = rank[lane], np.sort(totals)[::-1]
    by_lane = np.argsort(lane, kind="stable")
    own = order[by_lane]
    # One after the other in memory, so a lane that is longer than the others costs only its own length.
    lane_starts = np.cumsum(totals) - totals
    ends = np.cumsum(lengths[own])
    ordered = np.concatenate([words[starts[text]:starts[text] + lengths[text]] for text in own.tolist()])
    fresh = np.zeros(len(ordered), bool)
    fresh[ends - lengths[own]] = True
    result = np.empty(len(ordered), np.float32)
    state = np.zeros((UNITS, lanes), np.float32)
    states, places, waiting = [], [], 0
    longer = np.searchsorted(-totals, -np.arange(totals[0]), side="left").tolist()
    for step, lanes in enumerate(longer):  # the lanes that are longer than the step
        at = lane_starts[:lanes] + step
        state = state[:, :lanes]
        state[:, fresh[at]] = 0
        states.append(state)
        places.append(at)
        waiting += lanes
        if waiting >= SCORED_AT_ONCE or step + 1 == totals[0]:
            together = np.concatenate(places)
            result[together] = _predict(weights, np.concatenate(states, axis=1).T, ordered[together])[0]
            states, places, waiting = [], [], 0
        state = _gates(weights, ordered[at], state)[-1]
    sums = np.zeros(len(lengths))
    sums[own] = np.add.reduceat(result, ends - lengths[own], dtype=np.float64)
    return sums


def _move(arrays: np.ndarray, slopes: np.ndarray, means: np.ndarray, squares: np.ndarray, size: float) -> None:
    """An Adam step in place; ``slopes`` is overwritten."""
    for start in range(0, len(arrays), ROWS_AT_ONCE):
        array, slope, mean, square = (all_rows[start:start + ROWS_AT_ONCE] for all_rows in (arrays, slopes, means, squares))
        mean *= 0.9
        mean += np.float32(0.1) * slope
        slope *= slope
        slope *= 0.001
        square *= 0.999
        square += slope
        np.sqrt(square, out=slope)
        slope += 1e-6
        np.divide(mean, slope, out=slope)
        slope *= size
        array -= slope


class Trainer:
    """Truncated backpropagation over a stream of texts, with Adam steps."""

    def __init__(self, weights: Weights, rate: float = RATE):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(array) for array in weights.arrays()]
        self.square = [np.zeros_like(array) for array in weights.arrays()]

    def train(self, words: np.ndarray, lengths: np.ndarray) -> None:
        """Learn from texts given as for ``score``; each lane reads an equal stretch of the stream."""
        fresh = np.zeros(len(words), bool)
        fresh[np.cumsum(lengths) - lengths] = True
        lanes = max(1, min(LANES, len(words) // (WINDOW * STEPS)))
        steps = -(-len(words) // lanes)
        padding = steps * lanes - len(words)  # the last lane is filled up with the first words
        words, fresh = (np.concatenate([array, array[:padding]]).reshape(lanes, steps).T for array in (words, fresh))
        state = np.zeros((lanes, UNITS), np.float32)
        for first in range(0, steps, WINDOW):
            state = self._window(words[first:first + WINDOW], fresh[first:first + WINDOW], state)

    def _window(self, words: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> np.ndarray:
        weights, (steps, lanes) = self.weights, words.shape
        before, keep, reset, candidate, recalled = (np.empty((steps, UNITS, lanes), np.float32) for _ in range(5))
        state = state.T.copy()
        for step, (now, new) in enumerate(zip(words, fresh)):
            state[:, new] = 0
            before[step] = state
            keep[step], reset[step], candidate[step], recalled[step], state = _gates(weights, now, state)
        gradient = Weights(weights.inputs[:0], *(np.zeros_like(array) for array in weights.arrays()[1:]))
        flat = words.ravel()
        change = _predict(weights, before.transpose(0, 2, 1).reshape(-1, UNITS), flat, gradient)[1]
        change = change.reshape(steps, lanes, UNITS)
        # How the gates' inputs act on the state, for all steps at once; then back through the steps.
        on_candidate = (1 - keep) * (1 - candidate * candidate)
        on_keep = (before - candidate) * keep * (1 - keep)
        on_reset = recalled * reset * (1 - reset)
        slopes = np.empty((steps, 4 * UNITS, lanes), np.float32)  # candidate, keep, reset, recalled
        back = np.zeros_like(state)
        for step in range(steps - 1, -1, -1):
            towards, on_gates = slopes[step, :UNITS], slopes[step, UNITS:]
            np.multiply(back, on_candidate[step], out=towards)
            np.multiply(back, on_keep[step], out=on_gates[:UNITS])
            np.multiply(towards, on_reset[step], out=on_gates[UNITS:2 * UNITS])
            np.multiply(towards, reset[step], out=on_gates[2 * UNITS:])
            gradient.state += before[step] @ on_gates.T
            back *= keep[step]
            back += weights.state @ on_gates
            back += change[step].T
            back[:, fresh[step]] = 0
        read, row = np.unique(flat, return_inverse=True)
        gradient.inputs = np.empty((len(read), 3 * UNITS), np.float32)
        for unit in range(3 * UNITS):  # the candidate's come first in the slopes and last in the weights
            gradient.inputs[:, unit - UNITS] = np.bincount(row, slopes[:, unit].ravel())
        self._step(gradient, read, len(flat))
        return state.T

    def _step(self, gradient: Weights, read: np.ndarray, many: int) -> None:
        """Move all weights; of the inputs, whose gradient has only the rows of the words in ``read``, just those."""
        self.steps += 1
        size = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        whole = zip(self.weights.arrays(), gradient.arrays(), self.mean, self.square)
        inputs, slope, *moments = next(whole)
        rows = [array.take(read, axis=0) for array in (inputs, *moments)]
        _move(rows[0], slope / many, *rows[1:], size)
        for array, moved in zip((inputs, *moments), rows):
            array[read] = moved
        for array, slope, mean, square in whole:
            slope /= many
            _move(array, slope, mean, square, size)
