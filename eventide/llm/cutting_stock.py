"""Cutting stock by column generation: few patterns that fill many equal rolls."""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack by dynamic programming: the most valuable counts of
    items whose sizes add up to at most ``capacity``."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if fits:
            gains = worth[room - sizes[:fits]] + values[:fits]
            at = int(gains.argmax())
            if gains[at] > worth[room] + 1e-12:
                worth[room], choice[room] = gains[at], at
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(worth[capacity]), counts


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of counts of each size) and how often to use each, by the
    linear program that meets ``demand`` with the fewest rolls.

    ``sizes`` are distinct and ascending. The simplex method holds one pattern for
    each size; the knapsack prices new ones until none saves a roll.
    """
    if not len(sizes):
        return np.zeros((0, 0)), np.zeros(0)
    used = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(used))
    amount = inverse @ demand
    for _ in range(20 * len(sizes)):
        worth, entering = best_pattern(np.maximum(inverse.sum(axis=0), 0), sizes, capacity)
        if worth <= 1 + 1e-7:
            break
        change = inverse @ entering
        ratio = np.full(len(sizes), np.inf)
        np.divide(amount, change, out=ratio, where=change > 1e-9)
        leaving = int(ratio.argmin())
        step = max(ratio[leaving], 0.0)
        amount -= step * change
        amount[leaving] = step
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        used[:, leaving] = entering
    return used.T, np.maximum(amount, 0)
