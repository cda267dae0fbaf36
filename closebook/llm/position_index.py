"""Words at one error from each other, by a bit-sliced position index.

For every position and letter the index holds one bit per word: whether the
word has that letter there. A search reads its own word letter by letter and
keeps four sets of words as bits: those equal so far, and those with one
letter replaced, one more or one less so far. The last two compare with the
next or the previous position. One operation updates 64 words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Searches that go through the index together.
BLOCK = 512


def _bits(flags: np.ndarray) -> np.ndarray:
    """Flags per word (last axis) packed into 64-bit numbers."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    room = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, room)]).view("<u8")


def letter_table(words: list[bytes]) -> np.ndarray:
    """One row per word, a letter per column, zero after its end."""
    return np.array(words, dtype=f"S{max(map(len, words), default=1)}").view(np.uint8).reshape(len(words), -1)


class PositionIndex:
    """``words`` are single-byte encoded and hold no zero byte."""

    def __init__(self, words: list[bytes]):
        letters = letter_table(words)
        self.lengths = np.array([len(w) for w in words])
        self.rows, self.bits = [], []
        for column in letters.T:
            present = np.unique(column[column > 0])
            row = np.full(256, len(present))
            row[present] = np.arange(len(present))
            self.rows.append(row)
            # The last row is for letters that no word has here.
            self.bits.append(_bits(np.vstack([column == present[:, None], np.zeros((1, len(words)), bool)])))
        self.none = _bits(np.zeros(len(words), bool))

    def _having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the words that have it at ``position``."""
        if not 0 <= position < len(self.bits):
            return np.broadcast_to(self.none, (len(letters), len(self.none)))
        return self.bits[position][self.rows[position][letters]]

    def _search(self, letters: np.ndarray) -> np.ndarray:
        """For each row of ``letters``, all of one length, the words at exactly one error."""
        count, length = letters.shape
        equal = np.broadcast_to(~self.none, (count, len(self.none)))
        replaced = longer = shorter = np.broadcast_to(self.none, equal.shape)
        for position, letter in enumerate(letters.T):
            here = self._having(position, letter)
            replaced = replaced & here | equal & ~here
            longer = (longer | equal) & self._having(position + 1, letter)
            shorter = shorter & self._having(position - 1, letter) | equal
            equal = equal & here
        return (replaced & _bits(self.lengths == length) | (longer | equal) & _bits(self.lengths == length + 1)
                | shorter & _bits(self.lengths == length - 1))

    def near(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched word and an indexed word at exactly one error, by their numbers."""
        lengths = np.array([len(w) for w in words])
        letters = letter_table(words)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            for start in range(0, len(own), BLOCK):
                asked = own[start:start + BLOCK]
                found = self._search(letters[asked, :length])
                row, place = np.nonzero(found)
                hit, bit = np.nonzero(np.unpackbits(
                    found[row, place].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                yield asked[row[hit]], place[hit] * 64 + bit
