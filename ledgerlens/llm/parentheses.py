"""Trees as balanced parentheses: each node opens, holds its subtree, and closes."""

from __future__ import annotations

import numpy as np


class Parentheses:
    """Finds closing parentheses by the smallest excess of each block, and of blocks of blocks.

    The excess at a position is the number of parentheses still open after it.  A
    node closes at the first later position whose excess is below that of its opening.
    """

    def __init__(self, opens: np.ndarray, block: int = 64):
        excess = np.cumsum(np.where(opens, 1, -1))
        width = 1 << max(0, -(-len(excess) // block) - 1).bit_length()
        self.blocks = np.full((width, block), len(excess) + 1)
        self.blocks.flat[: len(excess)] = excess
        self.least = [self.blocks.min(axis=1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))

    def close(self, at: np.ndarray) -> np.ndarray:
        """The position at which each of the nodes that open at the positions ``at`` closes."""
        size = self.blocks.shape[1]
        below = self.blocks.flat[at] - 1
        found = self._in_block(at // size, at % size + 1, below)
        todo = np.flatnonzero(found < 0)
        if len(todo):
            found[todo] = self._in_block(self._next_block(at[todo] // size + 1, below[todo]), np.zeros(len(todo), int), below[todo])
        return found

    def _in_block(self, block: np.ndarray, start: np.ndarray, below: np.ndarray) -> np.ndarray:
        """First position from ``start`` on in each block whose excess is ``below`` or less; -1 if there is none."""
        size, found = self.blocks.shape[1], np.empty(len(block), int)
        for i in range(0, len(block), 10_000):
            part = slice(i, i + 10_000)
            low = (self.blocks[block[part]] <= below[part, None]) & (np.arange(size) >= start[part, None])
            found[part] = np.where(low.any(axis=1), block[part] * size + low.argmax(axis=1), -1)
        return found

    def _next_block(self, block: np.ndarray, below: np.ndarray) -> np.ndarray:
        """First block from ``block`` on that holds an excess of ``below`` or less: up the tree of minima, then down."""
        node, level, top = block.copy(), np.full(len(block), -1), len(self.least) - 1
        for height, least in enumerate(self.least):
            # A left-hand node is covered by its parent; a right-hand one is looked at here.
            here = np.flatnonzero((level < 0) & ((node % 2 == 1) | (height == top)))
            hit = least[node[here]] <= below[here]
            level[here[hit]] = height
            node[here[~hit]] += 1
            node[level < 0] //= 2
        for height in range(len(self.least) - 1, 0, -1):
            falling = np.flatnonzero(level == height)
            child = node[falling] * 2
            node[falling] = np.where(self.least[height - 1][child] <= below[falling], child, child + 1)
            level[falling] = height - 1
        return node
