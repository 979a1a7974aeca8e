"""Suffix arrays by induced sorting, and their permuted common prefixes, on numpy arrays.

Suffixes are classified as smaller or larger than their right neighbour.  The leftmost of
each smaller run are sorted first: their substrings by one induction, ties among them by
ranking pairs, quadruples and so on of substrings.  From these all others follow bucket by
bucket, where each step places a whole run of suffixes at once.
"""

from __future__ import annotations

import numpy as np

LETTERS = 256
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def classify(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the next one; the end counts as smallest."""
    n = len(text)
    turn = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = np.zeros(n, bool)
    inside = turn < n
    smaller[:-1][inside] = text[turn[inside]] < text[turn[inside] + 1]
    return smaller


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sorts all suffixes, given the ``leftmost`` smaller ones in order."""
    suffixes = np.full(len(text), -1)
    count = np.bincount(text, minlength=LETTERS)
    ends = np.cumsum(count)
    starts = ends - count
    first = text[leftmost]
    leftmost = leftmost[np.argsort(first, kind="stable")]
    parts = np.r_[0, np.cumsum(np.bincount(first, minlength=LETTERS))]

    def place(found: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        found = found[found >= 0]
        found = found[smaller[found] == kind]
        if len(found):
            letters = text[found]
            order = np.argsort(letters, kind="stable")
            found, letters = found[order], letters[order]
            new = np.bincount(letters, minlength=LETTERS)
            rank = np.arange(len(found)) - np.repeat(np.cumsum(new) - new, new)
            suffixes[edge[letters] + rank if step > 0 else edge[letters] - 1 - rank] = found
            edge += step * new

    heads, tails = starts.copy(), ends.copy()
    place(np.array([len(text) - 1]), False, heads, 1)
    for letter in np.flatnonzero(count):
        done = starts[letter]
        while done < heads[letter]:
            done, new = heads[letter], suffixes[done:heads[letter]]
            place(new - 1, False, heads, 1)
        place(leftmost[parts[letter]:parts[letter + 1]] - 1, False, heads, 1)
    for letter in np.flatnonzero(count)[::-1]:
        done = ends[letter]
        while done > tails[letter]:
            done, new = tails[letter], suffixes[tails[letter]:done][::-1]
            place(new - 1, True, tails, -1)
        place(suffixes[starts[letter]:heads[letter]][::-1] - 1, True, tails, -1)
    return suffixes


def rank_runs(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``names``, by doubling the length compared."""
    order = np.argsort(names, kind="stable")
    rank = np.empty(len(names), np.int64)
    rank[order] = np.searchsorted(names[order], names[order])
    length, tied = 1, np.arange(len(names))
    while True:
        tied = tied[np.bincount(rank[tied], minlength=len(names))[rank[tied]] > 1]
        if not len(tied):
            return np.argsort(rank)
        after = np.where(tied + length < len(rank), rank[np.minimum(tied + length, len(rank) - 1)] + 1, 0)
        key = rank[tied] * (len(names) + 1) + after
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        group = rank[tied]
        rank[tied] = group + np.searchsorted(key, key) - np.searchsorted(group, group)
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (uint8), in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = classify(text)
    is_leftmost = smaller.copy()
    is_leftmost[1:] &= ~smaller[:-1]
    is_leftmost[0] = False
    leftmost = np.flatnonzero(is_leftmost)
    if len(leftmost) > 1:
        found = induce(text, smaller, leftmost)
        found = found[is_leftmost[found]]
        power = np.cumprod(np.full(n, _BASE))
        total = np.r_[np.uint64(0), np.cumsum((text + np.uint64(1)) * power)]
        end = np.minimum(np.r_[leftmost[1:], n - 1] + 1, n)
        place = np.empty(n, np.int64)
        place[leftmost] = np.arange(len(leftmost))
        content = (total[end] - total[leftmost]) * power[n - 1 - leftmost]
        row = place[found]
        new = (content[row][1:] != content[row][:-1]) | ((end - leftmost)[row][1:] != (end - leftmost)[row][:-1])
        names = np.empty(len(leftmost), np.int64)
        names[row] = np.r_[0, np.cumsum(new)]
        leftmost = leftmost[rank_runs(names)]
    return induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the start of the suffix sorted before its own, and how much they share.

    Where the letters before both are equal, the value is that of the position before less
    one.  Only the others are compared, eight letters at a time.  With ``most``, values are
    exact below it and at least ``most`` otherwise.
    """
    n = len(text)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    own = np.ones(n, bool)
    own[1:] = (before[1:] < 1) | (text[:-1] != text[before[1:] - 1]) | (before[:-1] < 0)
    own[::most or n] = True
    start = np.flatnonzero(own)
    other = before[start]
    shared = np.zeros(len(start), np.int64)
    words = np.ndarray(n + 1, "<u8", np.r_[text, np.zeros(16, np.uint8)].tobytes(), strides=(1,))
    live = np.flatnonzero(other >= 0)
    while len(live):
        a, b = start[live] + shared[live], other[live] + shared[live]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) // 8)
        same = np.minimum(same, n - np.maximum(a, b))
        shared[live] += same
        live = live[(same == 8) & (shared[live] < 2 * most if most else True)]
    last = np.cumsum(own) - 1
    return before, shared[last] - (np.arange(n) - start[last])
