"""A small gated recurrent network over words, in numpy, whose output is factored into classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STATES = 24
INNER = 32


#: Rows of states turned into chances at a time, few enough for a processor's cache.
_ROWS = 256


#: Logits beyond this are moved before their exponentials are taken, which could overflow.
_LARGE = 40


def _exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray | float]:
    """Exponentials of the logits of each row, in place. Returns each row's sum, by which they are
    still to be divided, and what was taken from its logits first."""
    top: np.ndarray | float = 0.0
    if x.size and max(x.max(), -x.min()) > _LARGE:
        top = x.max(1)
        x -= top[:, None]
    np.exp(x, out=x)
    return x @ np.ones(x.shape[1], x.dtype), top


def _runs(classes: np.ndarray, n: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order of rows by class; and where, in it, each of the first `n` classes that has rows begins and ends."""
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    ends = np.searchsorted(classes[order], np.arange(n + 1)).tolist()
    return order, [(k, ends[k], ends[k + 1]) for k in range(n) if ends[k + 1] > ends[k]]


@dataclass
class Network:
    """`given`: what a word adds to the gates; `gates`, `gate_bias`: what the state adds; `classes`,
    `class_bias`: the state's choice of a class; `inner`, `inner_bias`: of a word within a class."""

    given: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray

    @classmethod
    def new(cls, words: int, class_chance: np.ndarray, inner_chance: np.ndarray) -> Network:
        """Starts from the given shares of classes, and of words in each class that has its own."""
        random = np.random.default_rng(11)
        some = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        return cls(some(words, 3 * STATES), some(STATES, 3 * STATES), np.zeros(3 * STATES, np.float32), some(STATES, len(class_chance)), np.log(class_chance).astype(np.float32), some(len(inner_chance), STATES, INNER), np.log(inner_chance).astype(np.float32))

    def read(self, words: np.ndarray, state: np.ndarray, goes_on: np.ndarray | None = None, trace: list | None = None) -> np.ndarray:
        """The states after each step; `words` is steps x texts. Where `goes_on` is 0, the state
        starts anew. `trace` gets what the way back needs."""
        # Within a step, texts lie side by side, so that each gate is one block of memory.
        out = np.empty((len(words), STATES, words.shape[1]), np.float32)
        # A gate opens by 1 / (1 + exp(-x)), which is (1 + tanh(x / 2)) / 2; halves are taken once for all steps.
        half = np.repeat(np.array([0.5, 1], np.float32), [2 * STATES, STATES])
        gates, bias = (self.gates * half).T, self.gate_bias[2 * STATES :, None]
        given = self.given * half
        given[:, : 2 * STATES] += 0.5 * self.gate_bias[: 2 * STATES]
        state = np.ascontiguousarray(state.T, np.float32)
        for t, step in enumerate(words):
            if goes_on is not None:
                state = state * goes_on[t]
            own, read = gates @ state, np.ascontiguousarray(given.take(step, 0).T)
            open_, own_new = own[: 2 * STATES], own[2 * STATES :]
            open_ += read[: 2 * STATES]
            np.tanh(open_, out=open_)
            open_ *= 0.5
            open_ += 0.5
            own_new += bias
            keep, reset = open_[:STATES], open_[STATES:]
            new = reset * own_new
            new += read[2 * STATES :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((state, keep, reset, new, own_new))
            state = np.subtract(state, new, out=out[t])
            state *= keep
            state += new
        return np.ascontiguousarray(out.transpose(0, 2, 1))

    def log_chance(self, states: np.ndarray, classes: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each class, and of the word in it for classes of `inner`."""

        def chosen(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, choice: np.ndarray) -> np.ndarray:
            out = np.empty(len(choice), np.float32)
            for at in range(0, len(choice), _ROWS):
                logits = states[at : at + _ROWS] @ weights
                logits += bias
                picked = logits[np.arange(len(logits)), choice[at : at + _ROWS]]
                total, top = _exponentials(logits)
                out[at : at + _ROWS] = picked - top - np.log(total)
            return out

        out = chosen(states, self.classes, self.class_bias, classes)
        order, runs = _runs(classes, len(self.inner))
        if runs:
            order = order[: runs[-1][2]]
            states, inner = states.take(order, 0), inner[order]
            out[order] += np.concatenate([chosen(states[i:j], self.inner[k], self.inner_bias[k], inner[i:j]) for k, i, j in runs])
        return out

    @property
    def values(self) -> list[np.ndarray]:
        return [self.given, self.gates, self.gate_bias, self.classes, self.class_bias, self.inner, self.inner_bias]

    def slopes(self, words: np.ndarray, goes_on: np.ndarray, classes: np.ndarray, inner: np.ndarray, state: np.ndarray, counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
        """Slopes of the mean loss over one window, by truncated backpropagation; the last state.
        Words where `counts` is 0 have no part in the loss."""
        trace: list = []
        states = self.read(words, state, goes_on, trace)
        # Rows are put in order of their class, so that those of a class are one block.
        classes = classes.reshape(-1)
        order, runs = _runs(classes, len(self.inner))
        read, classes, inner = states.reshape(-1, STATES).take(order, 0), classes[order], inner.reshape(-1)[order]
        counts = np.ones(len(read), np.float32) if counts is None else counts.reshape(-1)[order]
        counts /= max(counts.sum(), 1)

        def errors(chances: np.ndarray, choice: np.ndarray, counts: np.ndarray) -> np.ndarray:
            """Turn logits into their slopes, in place, but for a factor of each row, which is returned:
            it is cheaper to apply to the narrow side of the products that follow."""
            total, _ = _exponentials(chances)
            chances.reshape(-1)[np.arange(0, chances.size, chances.shape[1]) + choice] -= total
            return (counts / total)[:, None]

        back, to_classes, to_class_bias = np.empty_like(read), np.zeros_like(self.classes), np.zeros_like(self.class_bias)
        for at in range(0, len(read), _ROWS):
            part = slice(at, at + _ROWS)
            error = read[part] @ self.classes
            error += self.class_bias
            share = errors(error, classes[part], counts[part])
            np.matmul(error, self.classes.T, out=back[part])
            back[part] *= share
            to_classes += (read[part] * share).T @ error
            to_class_bias += share[:, 0] @ error
        to_inner, to_inner_bias = np.zeros_like(self.inner), np.zeros_like(self.inner_bias)
        # Products are taken class by class, and all else for the rows of all classes at once.
        own = slice(0, runs[-1][2] if runs else 0)
        error, slope = np.empty((own.stop, INNER), np.float32), np.empty((own.stop, STATES), np.float32)
        for k, i, j in runs:
            np.matmul(read[i:j], self.inner[k], out=error[i:j])
            error[i:j] += self.inner_bias[k]
        share = errors(error, inner[own], counts[own])
        shared = read[own] * share
        for k, i, j in runs:
            np.matmul(error[i:j], self.inner[k].T, out=slope[i:j])
            np.matmul(shared[i:j].T, error[i:j], out=to_inner[k])
            np.matmul(share[i:j, 0], error[i:j], out=to_inner_bias[k])
        slope *= share
        back[own] += slope
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        back = back.take(place, 0).reshape(states.shape)

        # Slopes of what the state adds to the new one, of what opens both gates, and of what the word adds to the new one.
        steps, texts = words.shape
        parts, to_words = np.empty((4 * STATES, texts), np.float32), np.empty((3 * STATES, steps, texts), np.float32)
        to_own, to_keep, to_reset, to_new = parts.reshape(4, STATES, texts)
        by_state, by_word = parts[: 3 * STATES], parts[STATES:]
        later, every = np.zeros((STATES, texts), np.float32), np.ones(texts, np.float32)
        from_state = np.roll(self.gates, STATES, 1)
        to_gates, to_gate_bias = np.zeros_like(from_state), np.zeros_like(self.gate_bias)
        for t in range(steps - 1, -1, -1):
            before, keep, reset, new, own_new = trace[t]
            later += back[t].T
            kept = later * keep
            np.subtract(before, new, out=to_keep)
            to_keep *= kept
            to_keep *= 1 - keep
            np.subtract(later, kept, out=to_new)
            to_new *= 1 - new * new
            np.multiply(to_new, reset, out=to_own)
            np.multiply(to_own, own_new, out=to_reset)
            to_reset *= 1 - reset
            to_words[:, t] = by_word
            to_gates += before @ by_state.T
            to_gate_bias += by_state @ every
            later = from_state @ by_state
            later += kept
            later *= goes_on[t]
        to_given, flat = np.empty((3 * STATES, len(self.given)), np.float32), words.reshape(-1)
        for column, part in zip(to_given, to_words, strict=True):
            column[:] = np.bincount(flat, part.reshape(-1), len(column))
        return [to_given.T.copy(), np.roll(to_gates, -STATES, 1), np.roll(to_gate_bias, -STATES), to_classes, to_class_bias, to_inner, to_inner_bias], states[-1]

    def train(self, words: np.ndarray, classes: np.ndarray, inner: np.ndarray, begins: np.ndarray, done: float, until: float, window: int = 24) -> None:
        """Fit to one long row of words: what is read, what comes next, and where texts begin. This
        is the part of the whole training from `done` to `until`, in which steps get smaller.

        The row is cut into streams that are read side by side: more of them make a word cheaper, but
        fewer and larger steps. So a short row has few."""
        streams = min(256, len(words) // 2500 + 1)
        steps = -(-len(words) // streams)
        cut = lambda x: np.ascontiguousarray(np.pad(x, (0, steps * streams - len(x))).reshape(streams, steps).T)
        words, classes, inner, goes_on, counts = cut(words), cut(classes), cut(inner), 1 - cut(begins).astype(np.float32), cut(np.ones(len(words), np.float32))
        speed, size = [np.zeros_like(v) for v in self.values], [np.zeros_like(v) for v in self.values]
        state = np.zeros((streams, STATES), np.float32)
        for step, t in enumerate(range(0, steps, window), 1):
            part = slice(t, t + window)
            slopes, state = self.slopes(words[part], goes_on[part], classes[part], inner[part], state, counts[part])
            pace = 0.0025 * streams**0.5 * (1 - 0.9 * (done + (until - done) * min(t + window, steps) / steps))
            for v, slope, a, b in zip(self.values, slopes, speed, size, strict=True):
                a *= 0.9
                a += 0.1 * slope
                slope *= slope
                slope *= 0.01
                b *= 0.99
                b += slope
                np.sqrt(b, out=slope)
                slope *= (1 - 0.99**step) ** -0.5
                slope += 1e-6
                np.divide(a, slope, out=slope)
                slope *= pace / (1 - 0.9**step)
                v -= slope
