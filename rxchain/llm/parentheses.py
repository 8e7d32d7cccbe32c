"""Trees written as balanced parentheses, with a range-minimum tree over their excess."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A sequence of opening (true) and closing (false) parentheses, in which every one is matched."""

    def __init__(self, opening: np.ndarray):
        self.opening = opening
        self.excess = np.cumsum(np.where(opening, 1, -1))
        padded = np.full(-(-len(opening) // BLOCK) * BLOCK, len(opening), np.int64)
        padded[: len(opening)] = self.excess
        self._blocks = padded.reshape(-1, BLOCK)
        self._least = [self._blocks.min(axis=1)]  # least excess of each block, then of pairs, and so on
        while len(self._least[-1]) > 1:
            below = self._least[-1]
            below = np.append(below, np.full(len(below) % 2, len(opening)))
            self._least[-1] = below
            self._least.append(np.minimum(below[::2], below[1::2]))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Position of the parenthesis that closes each of ``opens``."""
        target = self.excess[opens] - 1
        block, found = opens // BLOCK, np.full(len(opens), -1)
        self._scan(np.arange(len(opens)), block, opens % BLOCK + 1, target, found)

        # Up the tree to the next range that falls low enough, then down to its first such block.
        waiting, held = np.flatnonzero(found < 0), []
        node = block[waiting] + 1
        for level, least in enumerate(self._least):
            for first in (True, False):  # a left child, then its right sibling
                inside = node < len(least)
                hit = inside & (least[np.minimum(node, len(least) - 1)] <= target[waiting])
                held.append((level, waiting[hit], node[hit]))
                waiting, node = waiting[~hit], node[~hit]
                if first:
                    node = node + (node % 2 == 0)
            node = (node + 1) // 2
        for level, rows, node in held:
            for below in reversed(self._least[:level]):
                node = 2 * node + (below[2 * node] > target[rows])
            self._scan(rows, node, np.zeros(len(rows), np.int64), target, found)
        return found

    def _scan(self, rows: np.ndarray, block: np.ndarray, start: np.ndarray, target: np.ndarray, found: np.ndarray) -> None:
        """Set ``found`` for the rows whose target occurs in their block, from ``start`` on."""
        for at in range(0, len(rows), 1 << 14):
            part = slice(at, at + (1 << 14))
            hits = (self._blocks[block[part]] == target[rows[part], None]) & (np.arange(BLOCK) >= start[part, None])
            first = hits.argmax(axis=1)
            any_hit = hits[np.arange(len(first)), first]
            found[rows[part][any_hit]] = block[part][any_hit] * BLOCK + first[any_hit]

    def leaves_before(self) -> np.ndarray:
        """Number of pairs "()" that begin before each position, and in all at the end."""
        leaf = self.opening & ~np.append(self.opening[1:], True)
        return np.append(0, np.cumsum(leaf))
