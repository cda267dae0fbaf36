"""Longest common extensions by recompression.

A sequence is compressed in alternate steps. A block step turns every run of
one symbol into one symbol; a pair step splits the alphabet in two halves and
turns every pair of a left symbol and a right symbol into one. Equal pieces
of the sequence get equal symbols except near their ends, so how far two
places agree is found by climbing the levels while whole symbols agree, and
going down again where they stop. All questions of a call are answered
together, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """One compression step: the symbols before it, and which of them became one."""

    symbols: np.ndarray
    parent: np.ndarray  # of each symbol, in the next level
    first: np.ndarray   # first symbol of each parent, and the end
    blocks: bool

    def reversed(self) -> Level:
        parents = len(self.first) - 1
        return Level(self.symbols[::-1], parents - 1 - self.parent[::-1],
                     len(self.symbols) - self.first[::-1], self.blocks)


def _left_half(symbols: np.ndarray, step: int) -> np.ndarray:
    """Which symbols are left ones in this step, by a hash of the symbol."""
    mixed = (symbols.astype(np.uint64) + np.uint64(step << 32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(63)).astype(bool)


def _level(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> Level:
    first = np.append(np.flatnonzero(starts), len(symbols)).astype(np.int32)
    return Level(symbols, (np.cumsum(starts, dtype=np.int32) - 1).astype(np.int32), first, blocks)


def compress(sequence: np.ndarray) -> list[Level]:
    """The levels of a sequence of small numbers, from the sequence itself up to a single symbol."""
    symbols, levels, step = sequence.astype(np.int32), [], 0
    unused = int(symbols.max(initial=-1)) + 1
    while len(symbols) > 1:
        starts = np.ones(len(symbols), bool)
        blocks = step % 2 == 0
        if blocks:
            np.not_equal(symbols[1:], symbols[:-1], out=starts[1:])
        else:
            left = _left_half(symbols, step)
            starts[1:] = ~(left[:-1] & ~left[1:])
        step += 1
        if starts.all():
            continue
        level = _level(symbols, starts, blocks)
        levels.append(level)
        length = np.diff(level.first)
        joined = np.flatnonzero(length > 1)
        heads = level.first[joined]
        second = length[joined] if blocks else symbols[heads + 1]
        named, name = np.unique(symbols[heads].astype(np.int64) << 32 | second, return_inverse=True)
        symbols = symbols[level.first[:-1]]
        symbols[joined] = unused + name
        unused += len(named)
    return levels


def common_extension(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many symbols from ``x`` on equal those from ``y`` on, for different places x and y.

    The sequence must end in a symbol that occurs nowhere else.
    """
    query, at_x, at_y, stopped = np.arange(len(x)), x, y, []
    for level in levels:
        if not len(query):
            break
        parent_x, parent_y = level.parent[at_x], level.parent[at_y]
        inside = (level.first[parent_x] != at_x) | (level.first[parent_y] != at_y)
        rest_x, rest_y = level.first[parent_x + 1] - at_x, level.first[parent_y + 1] - at_y
        same = level.symbols[at_x] == level.symbols[at_y]
        # Symbols inside a parent are passed one by one (a block's at once), whole parents on the next level.
        moved = np.where(same & inside, np.minimum(rest_x, rest_y), 0)
        at_x, at_y = at_x + moved, at_y + moved
        climb = same & ~(inside & (rest_x != rest_y))
        stopped.append((query[~climb], at_x[~climb], at_y[~climb]))
        query = query[climb]
        at_x, at_y = (np.where(inside, parent + 1, parent)[climb] for parent in (parent_x, parent_y))
    query, at_x, at_y = stopped.pop() if stopped else (query, at_x, at_y)
    while stopped:
        level = levels[len(stopped) - 1]
        at_x, at_y = level.first[at_x], level.first[at_y]
        same = level.symbols[at_x] == level.symbols[at_y]
        if level.blocks:
            rest = [level.first[level.parent[at] + 1] - at for at in (at_x, at_y)]
            moved = np.where(same, np.minimum(*rest), 0)
        else:
            moved = same.astype(np.int32)
        here = stopped.pop()
        query, at_x, at_y = (np.concatenate(both) for both in zip((query, at_x + moved, at_y + moved), here))
    found = np.empty(len(x), np.int64)
    found[query] = at_x - x[query]
    return found
