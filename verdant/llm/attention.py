"""A small causal self-attention model in NumPy that predicts the class of the next subword."""

from __future__ import annotations

from copy import copy

import numpy as np

WINDOW = 32
WIDTH, HIDDEN = 32, 64
#: Windows handled at once: few enough for the processor's cache.
STEP = 32
RATE = 0.003


def softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


class Attention:
    """One causal attention layer and one hidden layer on top of known follower frequencies.

    ``followers`` holds a row for each input: log frequencies of the classes that
    follow it.  They are the model's starting point and describe the inputs to it;
    only the small weights in ``w`` are learnt, so tasks exchange a few kilobytes.
    """

    MASK = np.where(np.tri(WINDOW, dtype=bool), 0, -1e9).astype(np.float32)
    ONES = np.ones((WINDOW, 1), np.float32)

    def __init__(self, followers: np.ndarray, seed: int = 3) -> None:
        self.followers = followers.astype(np.float32)
        self.features = self.followers - self.followers.mean(0)
        classes, r = followers.shape[1], np.random.default_rng(seed)
        shapes = {"embed": (classes, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "up": (WIDTH, HIDDEN), "out": (HIDDEN, classes)}
        self.w = {c: (r.standard_normal(s) * (0 if c == "out" else s[0] ** -0.5)).astype(np.float32) for c, s in shapes.items()}

    def copy(self) -> Attention:
        """A model with the same followers and weights of its own."""
        other = copy(self)
        other.w = dict(self.w)
        return other

    def flat(self) -> np.ndarray:
        """All learnt weights in a row."""
        return np.concatenate([a.ravel() for a in self.w.values()])

    def load(self, flat: np.ndarray) -> None:
        """Take the learnt weights from such a row."""
        ends = np.cumsum([a.size for a in self.w.values()])
        self.w = {c: x.reshape(a.shape).astype(np.float32) for (c, a), x in zip(self.w.items(), np.split(flat, ends[:-1]), strict=True)}

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log probability of the given class after each position of the windows."""
        w, out = self.w, np.empty(inputs.shape, np.float32)
        embedded, joint = self.features @ w["embed"], w["q"] @ w["k"].T * np.float32(WIDTH**-0.5)
        ones = np.ones(self.followers.shape[1], np.float32)
        inner = w["v"] @ w["up"]
        for at in range(0, len(inputs), STEP):
            own = inputs[at : at + STEP]
            x = embedded[own] + w["place"]
            flat = x.reshape(own.size, WIDTH)
            weights = (flat @ joint).reshape(x.shape) @ x.transpose(0, 2, 1)
            weights += self.MASK
            weights -= weights.max(-1, keepdims=True)
            np.exp(weights, out=weights)
            mixed = (weights @ x).reshape(own.size, WIDTH)
            mixed /= (weights @ self.ONES).reshape(own.size, 1)
            hidden = flat @ w["up"] + mixed @ inner
            np.maximum(hidden, 0, out=hidden)
            logits = hidden @ w["out"]
            logits += self.followers[own.ravel()]
            hit = logits[np.arange(own.size), classes[at : at + STEP].ravel()]
            np.exp(logits, out=logits)
            out[at : at + STEP] = (hit - np.log(logits @ ones)).reshape(own.shape)
        return out

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over the scored positions."""
        w, scale, n = self.w, np.float32(WIDTH**-0.5), inputs.size
        features = self.features[inputs.ravel()]
        x = (features @ w["embed"]).reshape(*inputs.shape, WIDTH) + w["place"]
        q, k, v = x @ w["q"], x @ w["k"], x @ w["v"]
        weights = softmax(q @ k.transpose(0, 2, 1) * scale + self.MASK)
        mixed = (x + weights @ v).reshape(n, WIDTH)
        hidden = np.maximum(mixed @ w["up"], 0)
        d = softmax(hidden @ w["out"] + self.followers[inputs.ravel()])
        d[np.arange(n), targets.ravel()] -= 1
        d *= (scored.reshape(n, 1) / max(1, scored.sum())).astype(np.float32)
        up = (d @ w["out"].T) * (hidden > 0)
        dh = (up @ w["up"].T).reshape(x.shape)
        dv, dw = weights.transpose(0, 2, 1) @ dh, dh @ v.transpose(0, 2, 1)
        ds = weights * (dw - (dw * weights).sum(-1, keepdims=True)) * scale
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        dx = dh + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
        flat = x.reshape(n, WIDTH).T
        found = {c: flat @ a.reshape(n, WIDTH) for c, a in (("q", dq), ("k", dk), ("v", dv))}
        return found | {"embed": features.T @ dx.reshape(n, WIDTH), "place": dx.sum(0), "up": mixed.T @ up, "out": hidden.T @ d}


class Trainer:
    """Adam steps on a model, from its present weights."""

    def __init__(self, model: Attention) -> None:
        self.model, self.steps = model, 0
        self.mean, self.square = ({c: np.zeros_like(a) for c, a in model.w.items()} for _ in range(2))

    def learn(self, inputs: np.ndarray, targets: np.ndarray, scored: np.ndarray, batch: int = 2 * STEP) -> None:
        """One pass over windows, shuffled."""
        order = np.random.default_rng(self.steps).permutation(len(inputs))
        for own in np.array_split(order, -(-len(order) // batch)):
            self.steps += 1
            rate = RATE * min(1, self.steps / 50) / (1 - 0.9**self.steps)
            for c, g in self.model.gradients(inputs[own], targets[own], scored[own]).items():
                self.mean[c] += np.float32(0.1) * (g - self.mean[c])
                self.square[c] += np.float32(0.01) * (g * g - self.square[c])
                self.model.w[c] = self.model.w[c] - np.float32(rate) * self.mean[c] / (np.sqrt(self.square[c] / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))
