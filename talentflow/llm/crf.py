"""A linear-chain conditional random field over items with indicator features.

Sequences lie end to end in flat arrays, with a flag on the first item of each, so
that one call handles a whole batch of texts whatever their lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _chain(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Normalised forward messages, computed in blocks that advance side by side."""
    n, labels = scores.shape
    steps = int(n**0.5) + 1
    blocks = -(-n // steps)
    e = np.ones((blocks * steps, labels))
    e[:n] = scores
    e = e.reshape(blocks, steps, labels)
    s = np.zeros(blocks * steps, bool)
    s[:n] = starts
    s = s.reshape(blocks, steps)
    # First what each block does to any message that enters it, then the messages.
    through = np.tile(np.eye(labels), (blocks, 1, 1))
    for t in range(steps):
        fresh = through.sum(2, keepdims=True)
        through = np.where(s[:, t, None, None], fresh, through @ moves) * e[:, t, None, :]
        through /= through.max((1, 2), keepdims=True)
    message = np.full((blocks, labels), 1 / labels)
    for b in range(1, blocks):
        message[b] = message[b - 1] @ through[b - 1]
        message[b] /= message[b].sum()
    out = np.empty_like(e)
    for t in range(steps):
        message = np.where(s[:, t, None], 1.0, message @ moves) * e[:, t]
        message /= message.sum(1, keepdims=True)
        out[:, t] = message
    return out.reshape(-1, labels)[:n]


@dataclass
class ChainModel:
    """Learned weights: one row per feature, and one score per pair of labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, items: np.ndarray, n: int) -> np.ndarray:
        """Label scores of ``n`` items; ``features[k]`` is a feature of ``items[k]``."""
        columns = [np.bincount(items, w[features], n) for w in np.ascontiguousarray(self.weights.T)]
        return np.stack(columns, 1) if columns else np.zeros((n, 0))

    def _messages(self, scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        e = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50))
        moves = np.exp(self.transitions)
        ends = np.append(starts[1:], True)
        return e, _chain(e, moves, starts), _chain(e[::-1], moves.T, ends[::-1])[::-1]

    def marginals(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of each label for each item, by forward-backward."""
        e, forward, backward = self._messages(scores, starts)
        both = forward * backward / e
        return both / both.sum(1, keepdims=True)

    def best_path(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The most likely labels of each sequence, by Viterbi decoding."""
        moves = self.transitions.T.tolist()
        labels = range(len(moves))
        back, best = [], [0.0] * len(moves)
        for row, first in zip(scores.tolist(), starts.tolist(), strict=True):
            if first:
                top = max(labels, key=best.__getitem__)
                back.append([top] * len(moves))
                best = row
                continue
            came = [max(labels, key=lambda i, m=m: best[i] + m[i]) for m in moves]
            best = [best[i] + moves[j][i] + row[j] for j, i in enumerate(came)]
            back.append(came)
        path = np.zeros(len(back), np.int64)
        label = max(labels, key=best.__getitem__)
        for k in range(len(back) - 1, -1, -1):
            path[k] = label
            label = back[k][label]
        return path


def fit(
    features: np.ndarray,
    items: np.ndarray,
    tokens: np.ndarray,
    truth: np.ndarray,
    starts: np.ndarray,
    n_features: int,
    n_labels: int,
    rounds: int = 20,
    rate: float = 0.3,
    decay: float = 1e-6,
) -> ChainModel:
    """Fit to labelled sequences by gradient steps on the conditional likelihood.

    ``tokens[k]`` is the item at place ``k`` of the sequences and ``truth[k]`` its
    label, so that an item that occurs often has its features listed once.
    """
    n_items = int(tokens.max()) + 1
    model = ChainModel(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    sums = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    squares = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    right = np.eye(n_labels)[truth]
    joined = ~starts[1:]
    seen = np.einsum("ti,tj->ij", right[:-1][joined], right[1:][joined])
    for step in range(1, rounds + 1):
        scores = model.scores(features, items, n_items)[tokens]
        e, forward, backward = model._messages(scores, starts)
        both = forward * backward / e
        miss = both / both.sum(1, keepdims=True) - right
        per_item = np.stack([np.bincount(tokens, m, n_items) for m in miss.T], 1)
        by_feature = np.stack([np.bincount(features, g[items], n_features) for g in per_item.T], 1)
        moves = np.exp(model.transitions)
        f, b = forward[:-1][joined], backward[1:][joined]
        weight = 1 / np.maximum(((f @ moves) * b).sum(1), 1e-300)
        pairs = moves * np.einsum("ti,tj->ij", f * weight[:, None], b) - seen
        for k, (value, gradient) in enumerate(((model.weights, by_feature), (model.transitions, pairs))):
            gradient = gradient / len(tokens) + decay * value
            sums[k] = 0.9 * sums[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
            value -= rate * (sums[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return model
