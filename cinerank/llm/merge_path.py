"""Merging the token ends of two tokenizers in independent pieces of equal work.

Both tokenizers cut the same bytes, so their tokens are two ascending lists of end offsets.
Merging the lists gives every overlap between a token of the one and a token of the other.
The merge is a path through a grid; where it crosses a diagonal, found by binary search, it
can be cut, and each piece merged by itself in bounded memory.
"""

from __future__ import annotations

import numpy as np

#: Ends of both lists in one piece.
PIECE = 1 << 16


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of `a` are among the first `diagonals` merged ends; equal ends of `a` come first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # Settled searches look at the first ends; their result is not used.
        first = a[np.where(open_, middle, 0)] <= b[np.where(open_, diagonals - middle - 1, 0)]
        low = np.where(open_ & first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    return low


def _merged_piece(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps that end within a piece: tokens of `a`, tokens of `b`, and whether both end there."""
    mine, other = a[i], b[j]
    over = j.start + np.searchsorted(other, mine)
    under = i.start + np.searchsorted(mine, other)
    # An end that both lists have is listed with `a`, also if that is the last end of the piece before.
    alone = a[np.minimum(under, len(a) - 1)] != other
    if i.start:
        alone &= a[i.start - 1] != other
    at = np.concatenate([mine, other[alone]]).argsort(kind="stable")
    first = np.concatenate([np.arange(i.start, i.stop), under[alone]])[at]
    second = np.concatenate([over, np.arange(j.start, j.stop)[alone]])[at]
    return first, second, a[first] == b[second]


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, in order, and the group of each.

    `a` and `b` are ascending end offsets of non-empty tokens and have the same last end. A
    group closes where both lists have an end. Pieces number no groups: a running count over
    their closing ends joins those that cross from one piece into the next.
    """
    if not len(a):
        return (np.zeros(0, np.int64),) * 3
    diagonals = np.append(np.arange(0, len(a) + len(b), PIECE), len(a) + len(b))
    i = crossings(a, b, diagonals)
    j = diagonals - i
    pieces = [_merged_piece(a, b, slice(*p), slice(*q)) for p, q in zip(zip(i.tolist(), i[1:].tolist()), zip(j.tolist(), j[1:].tolist()))]
    first, second, closes = map(np.concatenate, zip(*pieces))
    return first, second, np.cumsum(closes) - closes
