"""Nearest codes against a comparison with every row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from closebook.llm import hamming_search
from closebook.llm.hamming_search import nearest_codes, sign_code


def signed(code):
    return code - (1 << 64) if code >> 63 else code


@pytest.mark.parametrize("lookup_cost, block", [(1, 1 << 16), (500, 100), (10**9, 7)])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, lookup_cost, block):
    monkeypatch.setattr(hamming_search, "LOOKUP_COST", lookup_cost)
    monkeypatch.setattr(hamming_search, "CODE_BLOCK", block)
    monkeypatch.setattr(hamming_search, "QUERY_BLOCK", 5)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    codes = [rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(1500)]
    codes += [centres[0]] * 300 + [rng.getrandbits(64) for _ in range(100)]
    frame = spark.createDataFrame([(i, signed(c)) for i, c in enumerate(codes)] + [(5000, None), (None, 3)], "id bigint, code bigint")
    found = {}
    for r in nearest_codes(frame, frame.where("id % 100 = 0"), 10).collect():
        found.setdefault(r["query"], []).append((r["rank"], r["distance"], r["id"]))
    assert set(found) == set(range(0, len(codes), 100))
    for q, rows in found.items():
        nearest = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:10]
        assert sorted(rows) == [(n, d, i) for n, (d, i) in enumerate(nearest, 1)]


def test_fewer_codes_than_neighbours(spark):
    frame = spark.createDataFrame([(1, 5), (2, -1), (3, 5)], "id bigint, code bigint")
    assert nearest_codes(frame, frame, 10).count() == 9
    assert nearest_codes(frame.where("false"), frame, 10).count() == 0
    assert nearest_codes(frame, frame.where("false"), 10).count() == 0


def test_sign_codes(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 1) for _ in range(n)] for n in (64, 64, 3, 130)] + [None, [], [1.0, None, -1.0]]
    rows = spark.createDataFrame([(v,) for v in vectors], "v array<float>").select(sign_code(F.col("v"))).collect()
    for v, (code,) in zip(vectors, rows):
        sums = [sum(x or 0.0 for x in (v or [])[i::64]) for i in range(64)]
        assert code == (signed(sum(1 << i for i, s in enumerate(sums) if s > 0)) if v else None)


def test_values_around_a_value(spark):
    rows = spark.range(1).select(*[hamming_search._around(F.lit(5).cast("bigint"), 6, r).alias(str(r)) for r in range(4)]).first()
    for radius, values in enumerate(rows):
        assert sorted(values) == [v for v in range(64) if (v ^ 5).bit_count() == radius]


def test_a_query_far_from_all_codes(spark):
    rng = random.Random(6)
    codes = [rng.getrandbits(20) for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    found = nearest_codes(frame, spark.createDataFrame([(-1, -1)], "id bigint, code bigint"), 3).orderBy("rank").collect()
    nearest = sorted((64 - c.bit_count(), i) for i, c in enumerate(codes))[:3]
    assert [(r["distance"], r["id"]) for r in found] == nearest
