"""Resharding: fewest bytes moved, even shards, gapless slots and the files rewritten."""

from __future__ import annotations

import itertools
import zlib

from pyspark.sql import functions as F

from closebook.llm.resharding import fewest_moves, place_in_shards, rebalance, rewrite_affected
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_moves_equal_the_cheapest_of_all_flows():
    for sizes in itertools.product(range(4), repeat=3):
        for capacities in itertools.product(range(4), repeat=3):
            if sum(sizes) != sum(capacities):
                continue
            moves = fewest_moves(sizes, capacities)
            after = list(sizes)
            for source, target, amount in moves:
                assert amount > 0 and source != target
                after[source] -= amount
                after[target] += amount
            assert tuple(after) == capacities
            # Every way to deal out single units, each costing one where it leaves its shard.
            units = [i for i, s in enumerate(sizes) for _ in range(s)]
            places = [i for i, c in enumerate(capacities) for _ in range(c)]
            cheapest = min(sum(a != b for a, b in zip(units, order)) for order in set(itertools.permutations(places)))\
                if len(places) <= 6 else None
            assert cheapest is None or sum(m[2] for m in moves) == cheapest


def test_moves_are_cheapest_where_distances_differ():
    for costs in ([[0, 1, 5], [1, 0, 2], [5, 2, 0]], [[0, 3, 1], [1, 0, 4], [2, 1, 0]], [[2, 0, 1], [0, 1, 1], [3, 1, 0]]):
        for sizes in itertools.product(range(4), repeat=3):
            for capacities in itertools.product(range(4), repeat=3):
                if sum(sizes) != sum(capacities) or sum(sizes) > 5:
                    continue
                moves = fewest_moves(sizes, capacities, costs)
                kept = [s - sum(m[2] for m in moves if m[0] == i) for i, s in enumerate(sizes)]
                assert [k + sum(m[2] for m in moves if m[1] == i) for i, k in enumerate(kept)] == list(capacities)
                units = [i for i, s in enumerate(sizes) for _ in range(s)]
                places = [i for i, c in enumerate(capacities) for _ in range(c)]
                cheapest = min(sum(costs[a][b] for a, b in zip(units, order)) for order in itertools.permutations(places))
                assert sum(costs[a][b] * n for a, b, n in moves) + sum(costs[i][i] * k for i, k in enumerate(kept)) == cheapest


def test_near_shards_exchange_first(spark):
    docs = documents(spark, [prose(i, 30) for i in range(600)]).withColumn("at", F.when(F.col("doc_id") < 300, 0).otherwise(1))
    near_first = [[0, 1, 9], [1, 0, 1], [9, 1, 0]]
    moved = rebalance(docs, 3, F.col("at"), costs=near_first).where("shard != old_shard")
    assert {tuple(r) for r in moved.select("old_shard", "shard").distinct().collect()} == {(0, 1), (1, 2)}


def test_shards_are_even_and_numbered_without_gaps(spark):
    texts = ODD_TEXTS + [prose(i, 5 + i % 60) for i in range(1500)]
    rows = rebalance(documents(spark, texts), 8).collect()
    assert len(rows) == len(texts)
    sizes, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8 + 100
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_growing_and_closing_shards(spark):
    docs = documents(spark, [prose(i, 30) for i in range(600)])
    four = rebalance(docs, 4)
    grown = rebalance(docs.join(four.select("doc_id", "shard"), "doc_id"), 5, F.col("shard"))
    moved = grown.where("shard != old_shard")
    assert moved.where("shard != 4").count() == 0 and abs(moved.count() - 120) < 12
    closed = rebalance(docs.join(four.select("doc_id", "shard"), "doc_id"), 3, F.col("shard"))
    assert closed.where("shard > 2").count() == 0
    assert closed.where("shard != old_shard and old_shard != 3").count() == 0


def test_only_affected_shards_are_written(spark, scratch_dir):
    docs = documents(spark, [prose(i, 30) for i in range(300)]).withColumn(
        "shard", F.when(F.col("doc_id") < 200, F.col("doc_id") % 2).otherwise(F.col("doc_id") % 2 + 2).cast("int"))
    lengths = {r[0]: r[1] for r in docs.groupBy("shard").agg(F.sum(F.octet_length("text") + 1)).collect()}
    affected = {r[0] for r in rewrite_affected(docs, 4, f"{scratch_dir}/new").collect()}
    written = spark.read.parquet(f"{scratch_dir}/new")
    assert {r[0] for r in written.select("shard").distinct().collect()} == affected <= set(lengths)
    assert written.count() + docs.where(~F.col("shard").isin(list(affected))).count() == 300


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "'x' as shard", "1 as block", "2 as old_shard", "3 as size")
    placed = place_in_shards(docs.union(docs), 8)
    assert sorted(placed.columns) == sorted(docs.columns) and placed.count() == 2 * len(ODD_TEXTS)
    assert rebalance(docs.where("false"), 8).count() == 0 and place_in_shards(docs.where("false"), 8).count() == 0
    assert rebalance(docs.limit(1), 8).count() == 1
