"""Join a group of token sets by Jaccard similarity with a tree of signatures.

A leaf is one set, with a bitmap of its hashed tokens. Every node above holds the
OR of the bitmaps below it and the range of their sizes. Two nodes are compared
by the largest overlap that any two sets below them can have; pairs of nodes that
cannot reach the similarity are dropped with all pairs below them, as are those
whose sets are connected already.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
PAIRS = 1 << 15  # node pairs examined at once


class SignatureTree:
    """Finds links that connect all sets with 100 * intersection >= 80 * union."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        self.tokens, self.first = np.concatenate(sets), np.cumsum(self.size) - self.size
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def link(self, i: int, others: np.ndarray) -> None:
        """Compare one set with others exactly; connect those that are similar enough."""
        if len(others) == len(self.sets):
            tokens, first = self.tokens, self.first
        else:
            tokens = np.concatenate([self.sets[j] for j in others])
            first = np.cumsum(self.size[others]) - self.size[others]
        own = self.sets[i]
        shared = np.add.reduceat(own[np.minimum(np.searchsorted(own, tokens), len(own) - 1)] == tokens, first, dtype=np.int64)
        for j in others[100 * shared >= 80 * (len(own) + self.size[others] - shared)]:
            if self.group[j] != self.group[i]:
                self.links.append((i, int(j)))
                self.group[self.group == self.group[j]] = self.group[i]

    def levels(self, order: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Bitmaps, least and greatest size, most tokens lost to shared bits and common group, from leaves to root."""
        bits = 1 << int(np.clip(4 * self.size.max(), 256, 1 << 16)).bit_length() - 1
        maps = np.zeros((len(order), bits // 8), np.uint8)
        for row, i in enumerate(order):
            b = (self.sets[i] & np.uint64(bits - 1)).astype(np.int64)
            np.bitwise_or.at(maps[row], b >> 3, (1 << (b & 7)).astype(np.uint8))
        maps = maps.view(np.uint64)
        size, group = self.size[order], self.group[order]
        level = (maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64), group)
        out = [level]
        while len(level[1]) > 1:
            at = np.arange(0, len(level[1]), FANOUT)
            maps, low, high, lost, group = level
            same = np.where(np.minimum.reduceat(group, at) == np.maximum.reduceat(group, at), group[at], -1)
            level = (np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(lost, at), same)
            out.append(level)
        return out

    def join(self) -> list[tuple[int, int]]:
        """Pairs of places in ``sets`` that connect whatever is similar, without repeating connections."""
        everyone, pivot = np.arange(len(self.sets)), 0
        for _ in range(4):  # large groups of near copies mostly resemble one of their members
            self.link(pivot, everyone)
            apart = np.flatnonzero(self.group != self.group[pivot])
            if not len(apart):
                return self.links
            pivot = int(apart[0])
        order = np.lexsort((self.size, self.group))
        levels = self.levels(order)
        todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            depth, a, b = todo.pop()
            if len(a) > PAIRS:
                half = len(a) // 2
                todo += [(depth, a[half:], b[half:]), (depth, a[:half], b[:half])]
                continue
            maps, low, high, lost, group = levels[depth]
            common = np.bitwise_count(maps[a] & maps[b]).sum(1, dtype=np.int64)
            most = np.minimum(common + np.minimum(lost[a], lost[b]), np.minimum(high[a], high[b]))
            keep = (5 * high[a] >= 4 * low[b]) & (5 * high[b] >= 4 * low[a]) & (9 * most >= 4 * (low[a] + low[b])) & ((group[a] != group[b]) | (group[a] == -1))
            a, b = a[keep], b[keep]
            if depth:
                x, y = (np.repeat(p * FANOUT, FANOUT**2) for p in (a, b))
                x, y = x + np.tile(np.repeat(np.arange(FANOUT), FANOUT), len(a)), y + np.tile(np.arange(FANOUT), FANOUT * len(a))
                inside = (x <= y) & (y < len(levels[depth - 1][1]))
                todo.append((depth - 1, x[inside], y[inside]))
                continue
            a, b = order[a], order[b]
            for i in np.unique(a):
                others = b[(a == i)]
                others = others[self.group[others] != self.group[i]]
                if len(others):
                    self.link(int(i), others)
        return self.links
