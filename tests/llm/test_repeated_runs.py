"""Periodic runs: grammar extensions and runs against direct search, and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm import repeated_runs as module
from closebook.llm.queries import repetition_report
from closebook.llm.recompression import common_extension, compress
from closebook.llm.repeated_runs import find_runs, repeated_runs
from tests.llm.rows import ODD_TEXTS, documents


def looping(rng: random.Random, length: int) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 10])) for _ in range(length)]
    for _ in range(rng.randint(0, 3) if length else 0):
        period, start = rng.randint(1, max(1, length // 4)), rng.randrange(length)
        for i in range(start + period, rng.randint(start, length)):
            words[i] = words[i - period]
    return words


def runs_by_search(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_extensions_equal_a_direct_comparison():
    rng = random.Random(1)
    for _ in range(200):
        words = [100] + looping(rng, rng.randint(1, 40)) + [101]
        pairs = np.array([(i, j) for j in range(1, len(words)) for i in range(1, j)] or [(0, 1)])
        grammar = compress(np.array(words))
        for own, levels in ((words, grammar), (words[::-1], [level.reversed() for level in grammar])):
            expected = [next(k for k in range(len(own)) if j + k == len(own) or own[i + k] != own[j + k]) for i, j in pairs]
            assert common_extension(levels, pairs[:, 0], pairs[:, 1]).tolist() == expected


def test_runs_equal_a_direct_search():
    rng = random.Random(2)
    for _ in range(200):
        texts = [looping(rng, rng.choice([0, 1, 23, 24, 25, 60, 130])) for _ in range(rng.randint(1, 5))]
        for text, runs in zip(texts, find_runs([np.array(t, np.int64) for t in texts])):
            assert [tuple(run) for run in runs.tolist()] == runs_by_search(text)


@pytest.mark.parametrize("grammar_words", [1, 1 << 17])
def test_texts_of_odd_content(spark, monkeypatch, grammar_words):
    monkeypatch.setattr(module, "GRAMMAR_WORDS", grammar_words)
    loop = "a b c " * 10
    docs = documents(spark, ODD_TEXTS + [f"x\t{loop}\nend", loop + loop, "é " * 23, "é " * 24])
    found = [r["found"] for r in docs.orderBy("doc_id").select(repeated_runs(F.col("text")).alias("found")).collect()]
    assert [f["n_words"] for f in found[:5]] == [0, 0, 0, 1, 1]
    assert not any(f["runs"] for f in found[:9])
    assert found[9]["runs"] == [(1, 30, 3)] and found[9]["collapsed"] == "x a b c end"
    assert found[10]["runs"] == [(0, 60, 3)] and found[10]["collapsed"] == "a b c"
    assert not found[11]["runs"] and found[12]["runs"] == [(0, 24, 1)]


def test_report_names_the_run_that_repeats_most(spark):
    rows = {r["doc_id"]: r for r in repetition_report(
        documents(spark, [None, "a b " * 13 + "end " + "c " * 25 + "d " * 25, "a b c d"])).collect()}
    assert (rows[1]["n_runs"], rows[1]["start"], rows[1]["period"], rows[1]["exponent_milli"]) == (3, 27, 1, 25000)
    assert (rows[0]["n_runs"], rows[0]["start"], rows[0]["exponent_milli"]) == (0, None, None)
    assert rows[0]["runs_sha256"] == rows[0]["collapsed_sha256"] == rows[2]["runs_sha256"]
    assert repetition_report(documents(spark, ["x"]).where("false")).count() == 0
