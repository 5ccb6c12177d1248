"""A compressed ordered set of offsets that finds its k-th member without walking the others.

Offsets are grouped by their high bits into containers of up to 65,536. Each container takes
the smallest of three forms: a sorted array, a bitmap with counts, or runs of consecutive
offsets. Cumulative cardinalities lead to the container that holds the k-th member, and a
local select finds it there.
"""

from __future__ import annotations

import numpy as np

SPAN = 1 << 16
#: Bits of a bitmap between two stored counts.
BLOCK = 512


class ArrayContainer:
    """Members as a sorted array of two-byte numbers."""

    def __init__(self, members: np.ndarray):
        self.members = np.flatnonzero(members).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class BitmapContainer:
    """One bit for each possible member, with the number of members before each block."""

    def __init__(self, members: np.ndarray):
        whole = np.zeros(-len(members) % BLOCK + len(members), bool)
        whole[: len(members)] = members
        self.bits = np.packbits(whole)
        self.before = np.r_[0, np.cumsum(whole.reshape(-1, BLOCK).sum(axis=1))]

    def select(self, k: int) -> int:
        block = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.bits[block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits)[k - self.before[block]])


class RunContainer:
    """Members as runs of consecutive numbers, with the number of members before each run."""

    def __init__(self, members: np.ndarray):
        edges = np.flatnonzero(np.diff(members.view(np.int8), prepend=0, append=0))
        self.starts = edges[::2]
        self.before = np.r_[0, np.cumsum(edges[1::2] - self.starts)]

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run] + k - self.before[run])


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the set bits of `members`."""
    runs = int(np.count_nonzero(members[1:] & ~members[:-1])) + int(members[0])
    sizes = {RunContainer: 4 * runs, ArrayContainer: 2 * int(np.count_nonzero(members)), BitmapContainer: SPAN // 8}
    return min(sizes, key=sizes.get)(members)


class BoundarySet:
    """The places at which `members` is true."""

    def __init__(self, members: np.ndarray):
        parts = [members[at : at + SPAN] for at in range(0, len(members), SPAN)]
        self.containers = [container(part) for part in parts]
        self.before = np.cumsum([0, *map(np.count_nonzero, parts)])

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The k-th member, counted from 0."""
        at = int(np.searchsorted(self.before, k, "right")) - 1
        return at * SPAN + self.containers[at].select(k - int(self.before[at]))


def character_boundaries(text: np.ndarray) -> BoundarySet:
    """Byte offsets at which the characters of a UTF-8 text start, and its end."""
    return BoundarySet(np.append((text & 0xC0) != 0x80, True))
