"""A small gated recurrent language model in numpy, with a class-factored softmax.

The probability of a token is that of its class times that of the token within the class. Only
``n_word_classes`` classes hold words that the network tells apart; for the others it gives the
probability of the class alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Network:
    """Weights: input gates per symbol, recurrent gates, class logits, and word logits per class.

    ``inputs`` (symbols, 3H), ``recurrent`` (H, 3H), ``classes`` (H + 1, classes), ``words``
    (word classes, H + 1, words per class). Gates stand in the order update, reset, candidate;
    the last row of the logits' weights is their bias.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    words: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.classes, self.words]

    def packed(self) -> np.ndarray:
        return np.concatenate([x.reshape(-1) for x in self.arrays()])

    def unpacked(self, values: np.ndarray) -> Network:
        """A network of this one's shape with other weights."""
        ends = np.cumsum([x.size for x in self.arrays()])[:-1]
        parts = np.split(values.astype(np.float32), ends)
        return Network(*(part.reshape(x.shape) for part, x in zip(parts, self.arrays())))


def new_network(symbols: int, hidden: int, classes: int, word_classes: int, width: int) -> Network:
    random = np.random.default_rng(7)
    draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return Network(
        draw(symbols, 3 * hidden), draw(hidden, 3 * hidden), draw(hidden + 1, classes), draw(word_classes, hidden + 1, width)
    )


def step(net: Network, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Read one symbol per lane; returns the new state and what the way back needs."""
    size = state.shape[1]
    own, past = net.inputs[symbols], state @ net.recurrent
    gates = np.tanh(0.5 * (own[:, : 2 * size] + past[:, : 2 * size])) * np.float32(0.5) + np.float32(0.5)
    update, reset = gates[:, :size], gates[:, size:]
    candidate = np.tanh(own[:, 2 * size :] + reset * past[:, 2 * size :])
    return candidate + update * (state - candidate), (state, update, reset, candidate, past[:, 2 * size :])


def step_back(net: Network, cache: tuple, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the slope of the new state: those of the old state, the input gates and ``recurrent``."""
    state, update, reset, candidate, past = cache
    to_candidate = slope * (1 - update) * (1 - candidate * candidate)
    to_update = slope * (state - candidate) * update * (1 - update)
    to_reset = to_candidate * past * reset * (1 - reset)
    own = np.concatenate([to_update, to_reset, to_candidate], 1)
    recurrent = np.concatenate([to_update, to_reset, to_candidate * reset], 1)
    return slope * update + recurrent @ net.recurrent.T, own, state.T @ recurrent


def _softmax(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each target, and the probabilities.

    States lie between -1 and 1, so logits stay far below where exp overflows.
    """
    chosen = logits[np.arange(len(target)), target]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    logits /= total[:, None]
    return chosen - np.log(total), logits


def outputs(
    net: Network, states: np.ndarray, classes: np.ndarray, words: np.ndarray, slopes: list[np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each target given the states before it, and the slope of the states.

    ``classes`` below the number of word classes need a word in ``words``. With ``slopes`` (one
    array for ``classes`` and one for ``words``) the weights' slopes are added to them.
    """
    states = np.concatenate([states, np.ones((len(states), 1), np.float32)], 1)
    chance, likely = _softmax(states @ net.classes, classes)
    back = np.empty(0)
    if slopes is not None:
        likely[np.arange(len(classes)), classes] -= 1
        slopes[0] += states.T @ likely
        back = likely @ net.classes.T
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(len(net.words) + 1))
    for i, weights in enumerate(net.words):
        mine = order[ends[i] : ends[i + 1]]
        if len(mine):
            inner, likely = _softmax(states[mine] @ weights, words[mine])
            chance[mine] += inner
            if slopes is not None:
                likely[np.arange(len(mine)), words[mine]] -= 1
                slopes[1][i] += states[mine].T @ likely
                back[mine] += likely @ weights.T
    return chance, back[:, :-1] if slopes is not None else back


def train(
    net: Network, sums: np.ndarray, lanes: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 0.1, window: int = 16
) -> None:
    """One pass over groups of lanes, by truncated backpropagation through time; changes ``net``.

    Each group holds ``inputs``, ``classes`` and ``words`` of shape (steps, lanes); class -1 marks
    steps after a lane's end. The state is carried from window to window, slopes are not. ``sums``
    holds the squares of all slopes so far (Adagrad).
    """
    size = net.recurrent.shape[0]
    for inputs, classes, words in lanes:
        state = np.zeros((inputs.shape[1], size), np.float32)
        for begin in range(0, len(inputs), window):
            part = slice(begin, begin + window)
            states, caches = [], []
            for symbols in inputs[part]:
                state, cache = step(net, state, symbols)
                states.append(state)
                caches.append(cache)
            wanted = classes[part].reshape(-1)
            live = np.flatnonzero(wanted >= 0)
            changes = [np.zeros_like(x) for x in net.arrays()]
            _, found = outputs(net, np.concatenate(states)[live], wanted[live], words[part].reshape(-1)[live], changes[2:])
            slopes = np.zeros((len(wanted), size), np.float32)
            slopes[live] = found
            slopes = slopes.reshape(len(caches), -1, size)
            later, own = np.zeros_like(state), []
            for cache, slope in zip(reversed(caches), slopes[::-1]):
                later, gates, recurrent = step_back(net, cache, later + slope)
                own.append(gates)
                changes[1] += recurrent
            symbols = inputs[part][::-1].reshape(-1)
            order = np.argsort(symbols, kind="stable")
            starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
            changes[0][symbols[order][starts]] = np.add.reduceat(np.concatenate(own)[order], starts)
            flat = np.concatenate([x.reshape(-1) for x in changes]) / max(1, len(live))
            sums += flat * flat
            flat *= rate / np.sqrt(sums + 1e-8)
            at = 0
            for array in net.arrays():
                array -= flat[at : at + array.size].reshape(array.shape)
                at += array.size
