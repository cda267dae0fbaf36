"""Water-filled targets against the step-by-step method, and the words really taken."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from closebook.llm.mixing import fill_targets, mix_sources, mixed_documents
from tests.llm.rows import ODD_TEXTS, documents


def filled(sizes, weights, most):
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        for s in full:
            targets[s] = most * sizes[s]
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def test_targets_equal_repeated_redistribution(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {f"s{i}": int(rng.paretovariate(0.5)) for i in range(12)}
        weights = {s: rng.choice([1.0, 2.0, 3.0, 40.0]) for s in sizes}
        frame = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size bigint, weight double")
        for r in fill_targets(frame, 3.0).collect():
            assert r["target"] == pytest.approx(filled(sizes, weights, 3.0)[r["source"]])


def test_taken_words_come_near_the_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, "word " * int(min(3000, 20 * rng.paretovariate(1.1))), rng.choice(["a", "a", "a", "b", "c", "d", None]))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "reads")
    first, again = mixed.collect(), mix_sources(docs.repartition(5)).select("row.doc_id", "reads").collect()
    assert {r["doc_id"]: r["reads"] for r in first} == {r["doc_id"]: r["reads"] for r in again}
    taken, targets = defaultdict(int), {}
    for r in first:
        assert 0 <= r["reads"] <= 3
        taken[r["source"]] += r["size"] * r["reads"]
        targets[r["source"]] = r["target"]
    assert len(targets) == 5 and sum(targets.values()) == pytest.approx(sum(r["size"] for r in first))
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.03)


def test_sources_of_few_documents_come_near_their_targets(spark):
    rng = random.Random(3)
    rows = [(f"s{i:02}", rng.randint(100, 1000)) for i in range(40) for _ in range(10)]
    # A few long texts among many short ones, and sources of a single text.
    rows += [("t0", 20_000)] * 3 + [("t0", 10)] * 200 + [("t1", 15_000), ("t2", 300)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(rows)], "doc_id bigint, text string, source string")
    taken, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in mix_sources(docs).select("row.source", "size", "target", "reads").collect():
        taken[r["source"]] += r["size"] * r["reads"]
        targets[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(taken[s] > 0 for s in targets)
    misses = {s: abs(taken[s] - targets[s]) / targets[s] for s in targets if s[0] == "s"}
    assert max(misses.values()) < 0.1 and sum(misses.values()) / len(misses) < 0.03
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "1 as size", "2 as target", "3 as s", "4 as row", "5 as reads")
    mixed = mix_sources(docs)
    assert mixed.count() == len(ODD_TEXTS)
    assert mixed.where("size = 0 and reads > 0").count() == 0
    assert mixed_documents(mixed).columns == docs.columns
    assert mixed_documents(mixed).count() == mixed.agg({"reads": "sum"}).first()[0]
    assert mix_sources(docs.where("false")).count() == 0
    assert mix_sources(docs.where("text is null")).select("reads").first()[0] == 0
