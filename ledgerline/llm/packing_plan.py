"""How many windows of each mix of piece lengths fill up a histogram of pieces.

Mixes of two to four lengths that fill a window exactly are enumerated, their
repeat counts are solved as non-negative least squares against the histogram
and rounded down, and what is left is packed greedily, largest first. All of
it works on counts for each length, so the work doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np

Plan = list[tuple[tuple[int, ...], int]]  # piece lengths of a window, and how many such windows


def _mixes(counts: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Lengths present in the histogram that add up to the window, two to four at a time."""
    present = [int(n) for n in np.flatnonzero(counts[:window]) if n]
    there = set(present)
    mixes = {(a, window - a) for a in present if 2 * a <= window and window - a in there}
    spread = present[::max(1, len(present) // 48)]  # some lengths from all over the range
    for a in present:
        for b in spread:
            for fixed in ((a, b), (a, b, b)):
                rest = window - sum(fixed)
                if rest > 0 and rest in there:
                    mixes.add(tuple(sorted((*fixed, rest))))
    return sorted(mixes)


def _repeat_counts(mixes: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative x for which the mixes, x times each, use the histogram best in the least-squares sense."""
    column = np.repeat(np.arange(len(mixes)), [len(mix) for mix in mixes])
    row = np.concatenate([np.array(mix) for mix in mixes])
    wanted = np.bincount(column, counts[row].astype(float), len(mixes))
    x = np.full(len(mixes), max(counts.sum() / len(row), 1e-9))
    for _ in range(rounds):  # multiplicative updates keep x non-negative and never raise the error
        used = np.bincount(row, x[column], len(counts))
        x *= wanted / np.maximum(np.bincount(column, used[row], len(mixes)), 1e-12)
    return x


def _greedy(counts: np.ndarray, window: int) -> Plan:
    """Fill windows with the largest pieces that fit; every step uses up one length at least."""
    plan: Plan = []
    while counts.any():
        lengths, room = [], window
        left = counts.copy()
        while room and left[1:room + 1].any():
            length = int(np.flatnonzero(left[:room + 1])[-1])
            lengths.append(length)
            left[length] -= 1
            room -= length
        used = np.bincount(lengths, minlength=len(counts))
        times = int((counts[used > 0] // used[used > 0]).min())
        counts = counts - times * used
        plan.append((tuple(lengths), times))
    return plan


def plan_windows(counts: np.ndarray, window: int) -> Plan:
    """A plan that places every piece; counts[n] is the number of pieces of n tokens, up to the window's length."""
    left = counts.astype(np.int64).copy()
    plan: Plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    mixes = _mixes(left, window)
    if mixes:
        for mix, times in sorted(zip(mixes, _repeat_counts(mixes, left)), key=lambda pair: -pair[1]):
            used = np.bincount(mix, minlength=len(left))
            times = min(int(times), int((left[used > 0] // used[used > 0]).min()))
            if times:
                left -= times * used
                plan.append((mix, times))
    return plan + _greedy(left, window)
