"""Small decision trees, single and boosted, for tables of a few thousand rows."""

from __future__ import annotations

import numpy as np


class Tree:
    """Least-squares regression tree; a 0/1 target makes its values probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int, least: int = 1):
        self.value = float(y.mean())
        self.feature = -1
        if depth == 0 or len(y) < 2 * least or np.ptp(y) == 0:
            return
        best = ((y - y.mean()) ** 2).sum() * (1 - 1e-9)
        for j in range(x.shape[1]):
            order = np.argsort(x[:, j], kind="stable")
            at, ys = x[order, j], y[order]
            left = np.arange(1, len(y))
            total, squares = np.cumsum(ys), np.cumsum(ys**2)
            error = squares[-1] - total[:-1] ** 2 / left - (total[-1] - total[:-1]) ** 2 / (len(y) - left)
            error[(at[1:] == at[:-1]) | (left < least) | (len(y) - left < least)] = np.inf
            if error.min() < best:
                i = int(error.argmin())
                best, self.feature, self.cut = error[i], j, (at[i] + at[i + 1]) / 2
        if self.feature >= 0:
            low = x[:, self.feature] <= self.cut
            self.low, self.high = Tree(x[low], y[low], depth - 1, least), Tree(x[~low], y[~low], depth - 1, least)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.value)
        return np.where(x[:, self.feature] <= self.cut, self.low.predict(x), self.high.predict(x))


class BoostedTrees:
    """Gradient boosting with logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3):
        self.start, self.rate, self.trees = float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))), rate, []
        score = np.full(len(y), self.start)
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-score))
            self.trees.append(Tree(x, (y - chance) * 4, depth, least=3))
            score += rate * self.trees[-1].predict(x)

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = self.start + self.rate * sum(tree.predict(x) for tree in self.trees)
        return 1 / (1 + np.exp(-score))
