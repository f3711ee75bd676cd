"""Which lengths to put together so that few equally long sequences hold them all.

Gilmore and Gomory's column generation: a linear program chooses how often each
pattern (a combination of lengths that fits) is used, starting from patterns of
one length. A knapsack over the program's prices finds the pattern that would
help most, until none would help by more than a small share. Its size depends
on the capacity alone, never on how many pieces there are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

GAP = 0.002
MOST_ROUNDS = 1500


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable combination of lengths that fits, each used any number of times."""
    worth = np.flatnonzero(prices > 1e-12)
    if not len(worth):
        return 0.0, np.zeros(len(lengths))
    size, price = lengths[worth], prices[worth]
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(size, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if upto[room]:
            value = best[room - size[: upto[room]]] + price[: upto[room]]
            k = int(value.argmax())
            if value[k] > best[room]:
                best[room], taken[room] = value[k], k
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[worth[taken[room]]] += 1
            room -= size[taken[room]]
    return float(best[capacity]), pattern


def _relaxed(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, fractions allowed."""
    each = capacity // lengths
    patterns, inverse, used = np.diag(each.astype(float)), np.diag(1 / each), wanted / each
    for _ in range(MOST_ROUNDS):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(lengths, prices, capacity)
        # No plan needs fewer sequences than the prices of all pieces divided by `value`.
        if value <= 1 + GAP:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used -= ratio[out] * step
        used[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return patterns, used


def _best_fit(left: dict[int, int], capacity: int) -> Counter:
    """Pack the given pieces, longest first, each where it leaves the least room;
    returns how often each combination occurs."""
    open_by_room: dict[int, list[list[int]]] = {}
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            fits = [room for room in open_by_room if room >= length]
            room = min(fits, default=capacity)
            content = open_by_room[room].pop() if fits else []
            if fits and not open_by_room[room]:
                del open_by_room[room]
            open_by_room.setdefault(room - length, []).append([*content, length])
    return Counter(tuple(x) for same in open_by_room.values() for x in same)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) for each combination; together they hold exactly
    the given number of pieces of each length below the capacity."""
    if not counts:
        return []
    lengths = np.array(sorted(counts), np.int64)
    wanted = np.array([counts[int(x)] for x in lengths], float)
    patterns, used = _relaxed(lengths, wanted, capacity)
    left, chosen = wanted.astype(np.int64), []
    for column, times in zip(patterns.T.round().astype(np.int64), used):
        some = np.flatnonzero(column)
        times = min(int(times + 1e-6), int((left[some] // column[some]).min()))
        if times > 0:
            left[some] -= times * column[some]
            chosen.append((times, {int(lengths[i]): int(column[i]) for i in some}))
    rest = _best_fit({int(x): int(n) for x, n in zip(lengths, left) if n}, capacity)
    return chosen + [(times, dict(Counter(content))) for content, times in rest.items()]
