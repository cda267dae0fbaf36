"""A generalised suffix automaton over word sequences, with the windows to report."""

from __future__ import annotations

from collections.abc import Iterable

ROOT = 0


class WindowAutomaton:
    """Knows every run of words of its items, and which of them are windows.

    A window is ``width`` consecutive words of an item; an item with fewer
    words is one window. While words are read, the automaton holds the
    longest run ending there that any item contains.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], width: int):
        self.width = width
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items)

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state of exactly ``state`` + ``word``, cut off from the longer runs of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        known = self.next[state].get(word)
        if known is not None:
            return self._split(state, word, known)
        new = self._add(self.length[state] + 1, {}, ROOT)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _mark_windows(self, items: list[tuple[str | None, list[bytes]]]) -> None:
        """``ending[s]``: (length, item names) of the windows that end the runs of state s."""
        own: list[dict[int, set]] = [{} for _ in self.link]
        for name, words in items:
            state = ROOT
            size = min(self.width, len(words))
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= size:
                    holder = state
                    while self.length[self.link[holder]] >= size:
                        holder = self.link[holder]
                    own[holder].setdefault(size, set()).add(name)
        self.ending: list[tuple] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            mine = tuple((size, tuple(names)) for size, names in own[state].items())
            self.ending[state] = mine + self.ending[self.link[state]]
        self.shortest = min((size for windows in own for size in windows), default=0)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans (start, end) of words inside windows, in order and apart, and the items they come from."""
        follow, link, lengths, ending, shortest = self.next, self.link, self.length, self.ending, self.shortest
        spans: list[tuple[int, int]] = []
        names: set = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            target = follow[state].get(word)
            if target is None:
                while target is None and state:
                    state = link[state]
                    target = follow[state].get(word)
                if target is None:
                    length = 0
                    continue
                length = lengths[state]
            length += 1
            state = target
            if length >= shortest and ending[state]:
                longest = 0
                for size, found in ending[state]:
                    if size <= length:
                        names.update(found)
                        longest = max(longest, size)
                if longest:
                    start = end - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, names
