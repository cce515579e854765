"""Cutting-stock patterns by column generation.

The work depends on the number of size classes only, never on how many
documents there are.
"""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable way to fill ``capacity`` with items of these sizes, by dynamic programming."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.flatnonzero(sizes <= room)
        if len(fits):
            gain = value[room - sizes[fits]] + prices[fits]
            if gain.max() > value[room] + 1e-12:
                last[room] = fits[gain.argmax()]
                value[room] = gain.max()
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Patterns ({size: items}) and how often to use each, so that they hold all items in the fewest bins.

    Solves the linear program over all patterns: start with one size per
    pattern, price a unit of each size by the dual solution, and bring in the
    best pattern for those prices until none is worth more than a bin by a
    thousandth.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    # A little uneven extra demand keeps two patterns from running out at once, on which the search could turn in circles.
    extra = np.random.default_rng(0).uniform(0.01, 0.02, len(sizes))
    need = np.array([demand[s] for s in sizes.tolist()]) * (1 + extra / 100) + extra
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    while True:
        amounts, prices = inverse @ need, inverse.sum(axis=0)
        pattern = best_pattern(sizes, prices, capacity)
        if pattern @ prices <= 1.001:
            break
        step = inverse @ pattern
        usable = step > 1e-9
        out = np.where(usable, amounts / np.where(usable, step, 1), np.inf).argmin()
        basis[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    columns = basis.astype(int).T.tolist()
    return [({int(s): n for s, n in zip(sizes, c) if n}, float(x)) for c, x in zip(columns, amounts)]
