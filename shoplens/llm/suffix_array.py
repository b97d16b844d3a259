"""Linear-time suffix sorting by groups of equal Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; a suffix sorts before its extensions.

    The first part groups suffixes by their longest Lyndon prefix. It starts from groups by
    first symbol and goes from the greatest group down: each of its suffixes prolongs the
    prefix of the nearest earlier suffix in a smaller group, which so moves to a new group
    right above its old one. The second part goes up: once a suffix has its place, those
    whose prefix ends where it starts take the next places of their groups.
    """
    n = len(text)
    symbols = np.frombuffer(text, np.uint8)
    counts = np.bincount(symbols, minlength=256)
    firsts = np.cumsum(counts) - counts
    by_symbol = np.argsort(symbols, kind="stable")
    places = np.empty(n, np.int64)
    places[by_symbol] = np.arange(n)
    sizes = np.zeros(n + 1, np.int64)
    sizes[firsts[counts > 0]] = counts[counts > 0]
    order, place, start, size = by_symbol.tolist(), places.tolist(), firsts[symbols].tolist(), sizes.tolist()
    smaller = [-1] * n  # the nearest earlier suffix in a smaller group

    end = n - 1
    while end >= 0:
        i = order[end]
        group = start[i]
        if group == end:  # one suffix alone prolongs one other at most
            p = i - 1
            while p >= 0 and start[p] > group:
                p = smaller[p]
            smaller[i] = p
            if p >= 0 and size[start[p]] > 1:
                old = start[p]
                last = old + size[old] - 1
                other, at = order[last], place[p]
                order[at], place[other] = other, at
                order[last], place[p] = p, last
                size[old] -= 1
                start[p], size[last] = last, 1
            end -= 1
            continue
        times: dict[int, int] = defaultdict(int)
        for i in sorted(order[group : end + 1]):
            p = i - 1
            while p >= 0 and start[p] > group:
                p = smaller[p]
            if p >= 0 and start[p] == group:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                times[p] += 1
        # Suffixes that the group prolongs more often are greater: they go to the top first.
        by_times: dict[int, list[int]] = defaultdict(list)
        for p, k in times.items():
            by_times[k].append(p)
        for k in sorted(by_times, reverse=True):
            for p in by_times[k]:
                old = start[p]
                last = old + size[old] - 1
                other, at = order[last], place[p]
                order[at], place[other] = other, at
                order[last], place[p] = p, last
                size[old] -= 1
            tops = [start[p] + size[start[p]] for p in by_times[k]]
            for p, top in zip(by_times[k], tops, strict=True):
                start[p] = top
                size[top] += 1
        end = group - 1

    found, placed, free = [0] * n, [False] * n, list(range(n))
    # The end of the text, the smallest suffix of all, comes first.
    for k in range(-1, n):
        i = (n if k < 0 else found[k]) - 1
        while i >= 0 and not placed[i]:
            found[free[start[i]]] = i
            free[start[i]] += 1
            placed[i] = True
            i = smaller[i]
    return found
