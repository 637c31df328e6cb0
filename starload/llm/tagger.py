"""A character-level bidirectional LSTM with a CRF on top, in numpy.

The network tags every character as outside (0), first (1) or inside (2) of a
span. Gates are piecewise linear, which keeps inference cheap enough to run
over a whole corpus. Arrays have characters' positions first and the lanes of
a batch last.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SYMBOLS = 129  # ASCII, and one symbol for all other characters
TAGS = 3
HIDDEN = 8
LARGEST_SLOPE = 0.05


@dataclass
class Tagger:
    """Weights: per direction the symbol table and the recurrence; then the tag scores, their bias and the transitions."""

    table: np.ndarray  # 2 x SYMBOLS x 4 HIDDEN
    recur: np.ndarray  # 2 x 4 HIDDEN x HIDDEN
    score: np.ndarray  # 2 x TAGS x HIDDEN
    bias: np.ndarray  # TAGS
    move: np.ndarray  # TAGS x TAGS, from row to column

    @classmethod
    def new(cls, rng: np.random.Generator) -> Tagger:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        tagger = cls(draw(2, SYMBOLS, 4 * HIDDEN), draw(2, 4 * HIDDEN, HIDDEN), draw(2, TAGS, HIDDEN), np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32))
        tagger.table[:, :, HIDDEN : 2 * HIDDEN] += 0.5  # remember by default
        return tagger

    def parts(self) -> list[np.ndarray]:
        return [self.table, self.recur, self.score, self.bias, self.move]


def symbols(text: str) -> np.ndarray:
    """A symbol per code point."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), SYMBOLS - 1).astype(np.uint8)


def emissions(tagger: Tagger, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Tag scores (positions x TAGS x lanes) of symbols ``x`` (positions x lanes)."""
    steps, lanes = x.shape
    out = np.empty((steps, TAGS, lanes), np.float32)
    out[:] = tagger.bias[:, None]
    for d in (0, 1):
        table, recur, score = tagger.table[d], tagger.recur[d], tagger.score[d]
        h, c = np.zeros((HIDDEN, lanes), np.float32), np.zeros((HIDDEN, lanes), np.float32)
        for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
            a = recur @ h
            a += table[x[t]].T
            if trace is not None:
                trace.append((d, t, a.copy(), h, c))
            np.clip(a, -1, 1, out=a)
            gates = a[: 3 * HIDDEN]
            gates *= 0.5
            gates += 0.5
            c = gates[HIDDEN : 2 * HIDDEN] * c
            c += gates[:HIDDEN] * a[3 * HIDDEN :]
            h = np.clip(c, -1, 1)
            h *= gates[2 * HIDDEN :]
            out[t] += score @ h
    return out


def decode(tagger: Tagger, x: np.ndarray) -> np.ndarray:
    """The best tag of every position under the CRF."""
    scores = emissions(tagger, x)
    tags = np.zeros(x.shape, np.int8)
    # Where no position favours leaving tag 0 even with the best transition, the best path stays there.
    gain = (tagger.move - tagger.move[0, 0]).max()
    some = np.flatnonzero(((scores[:, 1:].max(1) - scores[:, 0]).max(0) + 2 * max(gain, 0)) > 0)
    if not len(some):
        return tags
    scores = scores[:, :, some]
    best, back = scores[0], np.zeros((len(x), TAGS, len(some)), np.int8)
    for t in range(1, len(x)):
        reach = best[:, None] + tagger.move[:, :, None]
        back[t] = reach.argmax(0)
        best = reach.max(0) + scores[t]
    now, lanes = best.argmax(0), np.arange(len(some))
    for t in range(len(x) - 1, -1, -1):
        tags[t, some] = now
        now = back[t, now, lanes]
    return tags


def _crf_gradient(tagger: Tagger, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradients of the mean negative log-likelihood by tag scores and by transitions, and the loss."""
    steps, _, lanes = scores.shape
    move = tagger.move[:, :, None]
    total = lambda a, axis: np.log(np.exp(a - (m := a.max(axis, keepdims=True))).sum(axis)) + m.squeeze(axis)
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = total(ahead[t - 1][:, None] + move, 0) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = total(move + (scores[t + 1] + behind[t + 1])[None], 1)
    z = total(ahead[-1], 0)
    true = np.eye(TAGS, dtype=np.float32)[tags].transpose(0, 2, 1)
    by_score = np.exp(ahead + behind - z) - true
    pair = np.exp(ahead[:-1, :, None] + move + (scores + behind)[1:, None] - z)
    by_move = pair.sum((0, 3)) - np.einsum("tin,tjn->ij", true[:-1], true[1:])
    path = (scores * true).sum() + (tagger.move * np.einsum("tin,tjn->ij", true[:-1], true[1:])).sum()
    return by_score / lanes, by_move / lanes, float((z.sum() - path) / lanes)


def gradient(tagger: Tagger, x: np.ndarray, tags: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Gradients of the loss by every part of the weights."""
    trace: list = []
    scores = emissions(tagger, x, trace)
    by_score, by_move, loss = _crf_gradient(tagger, scores, tags)
    table, recur, score = np.zeros_like(tagger.table), np.zeros_like(tagger.recur), np.zeros_like(tagger.score)
    direction = None
    for d, t, a, h0, c0 in reversed(trace):
        if d != direction:
            direction, dh_next, dc_next = d, 0.0, 0.0
        flat = np.clip(a, -1, 1)
        i, f, o = (0.5 + 0.5 * flat[k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
        g = flat[3 * HIDDEN :]
        c = f * c0 + i * g
        squashed = np.clip(c, -1, 1)
        score[d] += by_score[t] @ (o * squashed).T
        dh = tagger.score[d].T @ by_score[t] + dh_next
        # Saturated gates keep a small slope, so that they can recover.
        dc = dh * o * np.where(np.abs(c) < 1, 1, 0.1) + dc_next
        da = np.concatenate([0.5 * dc * g, 0.5 * dc * c0, 0.5 * dh * squashed, dc * i]) * np.where(np.abs(a) < 1, 1, 0.1)
        recur[d] += da @ h0.T
        table[d] += np.eye(SYMBOLS, dtype=np.float32)[:, x[t]] @ da.T
        # Bounded slopes keep long texts from blowing up the gradient.
        dh_next, dc_next = np.clip(tagger.recur[d].T @ da, -LARGEST_SLOPE, LARGEST_SLOPE), np.clip(dc * f, -LARGEST_SLOPE, LARGEST_SLOPE)
    return [table, recur, score, by_score.sum((0, 2)), by_move], loss


def train(batches, seed: int = 0, rate: float = 0.03) -> Tagger:
    """Fit a tagger on (symbols, tags) batches with Adam; the rate falls to a tenth over the batches."""
    tagger = Tagger.new(np.random.default_rng(seed))
    batches = list(batches)
    mean, square = ([np.zeros_like(p) for p in tagger.parts()] for _ in range(2))
    for step, (x, tags) in enumerate(batches, 1):
        slopes, _ = gradient(tagger, x, tags)
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        for part, slope, m, v in zip(tagger.parts(), slopes, mean, square):
            slope = slope * min(1, 5 / max(size, 1e-9))
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            step_rate = rate * (1 - 0.9 * step / len(batches))
            part -= (step_rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return tagger
