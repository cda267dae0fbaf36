"""Periodic runs: stretches of words that repeat themselves, as looping or templated text does.

A run is a longest possible stretch of words in which words one period apart
are the same, with the smallest such period. It counts from ``MIN_WORDS``
words and ``MIN_REPEATS`` periods on.

Any run of a period covers two places, one period apart, on a grid that gets
coarser with the period, so a text of n words has about n log n such pairs of
places. Where the words at both places agree, the run-length grammar of the
text tells how far they agree to either side, and so where the run begins and
ends. Texts are read whole, several short ones in one grammar; memory grows
with the longest text.

Words stand between ASCII white space. A missing or blank text has no words
and no runs. Rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.llm.recompression import common_extension, compress

MIN_WORDS = 24
MIN_REPEATS = 3
# Texts share a grammar up to this many words; a longer text has its own.
GRAMMAR_WORDS = 1 << 17

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _candidates(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words that any run must contain, and the period between them."""
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, longest // MIN_REPEATS + 1):
        # Words of the shortest run with an equal word one period on.
        grid = max(MIN_WORDS, MIN_REPEATS * period) - period
        agree = np.flatnonzero(words[:-period:grid] == words[period::grid]) * grid
        if len(agree):
            places.append(agree)
            periods.append(np.full(len(agree), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each text, given as word numbers, its runs as rows of start, length and period."""
    lengths = np.array([len(t) for t in texts])
    # A number of its own before, between and after the texts keeps them apart.
    marks = max((int(t.max()) for t in texts if len(t)), default=0) + 1 + np.arange(len(texts) + 1)
    words = np.concatenate([part for text, mark in zip(texts, marks) for part in ([mark], text)] + [marks[-1:]])
    begin = np.cumsum(lengths + 1) - lengths
    place, period = _candidates(words, int(lengths.max()))
    text = np.searchsorted(begin, place, "right") - 1
    inside = (text >= 0) & (place + period < begin[text] + lengths[text])
    place, period, text = place[inside], period[inside], text[inside]
    runs = np.empty((0, 4), np.int64)
    if len(place):
        grammar = compress(words)
        after = common_extension(grammar, place, place + period)
        back = len(words) - place
        before = common_extension([level.reversed() for level in grammar], back - period, back)
        length = before + period + after
        runs = np.column_stack([text, place - before - begin[text], length, period])
        runs = runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
        # A stretch also has the multiples of its period; the smallest comes first.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[:len(runs)]]
    ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for i in range(len(texts)):
        own = runs[ends[i]:ends[i + 1], 1:]
        yield own[np.lexsort((own[:, 2], own[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that any run repeats: all it covers after its first period."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def _groups(texts: pa.Array) -> Iterator[tuple[list[list[bytes]], list[np.ndarray]]]:
    """Texts as words and as word numbers, in groups that share a grammar."""
    words, numbers, total = [], [], 0
    number: dict[bytes, int] = defaultdict(lambda: len(number))
    for value in texts:
        own = (value.as_py() or b"").split()
        if words and total + len(own) > GRAMMAR_WORDS:
            yield words, numbers
            words, numbers, total = [], [], 0
            number.clear()
        words.append(own)
        numbers.append(np.fromiter(map(number.__getitem__, own), np.int64, len(own)))
        total += len(own)
    if words:
        yield words, numbers


def repeated_runs(text: Column) -> Column:
    """``struct<n_words, runs, collapsed>`` of a text column.

    ``runs`` lists start (in words, from 0), length and period by start, then
    period. ``collapsed`` is the text with one period left of every run, its
    words joined by blanks.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        n_words, runs, collapsed = [], [], []
        for words, numbers in _groups(texts):
            for own, own_runs in zip(words, find_runs(numbers)):
                n_words.append(len(own))
                runs.append(own_runs)
                collapsed.append(collapse(own, own_runs))
        rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
        offsets = np.cumsum([0] + [len(r) for r in runs])
        lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            pa.StructArray.from_arrays([pa.array(rows[:, i].copy()) for i in range(3)], fields=list(RUN)))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["n_words", "runs", "collapsed"])

    return found(text.cast("binary"))
