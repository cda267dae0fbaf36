"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, each indexed by its value. If two codes
differ in fewer than ``segments x (r + 1)`` bits, some segment differs in at
most r. So queries look up all segment values at distance 0, then 1, and so
on; after radius r every code closer than that bound has been seen, and a
query is finished once its k-th neighbour is. Until then, only codes at least
as close as its k-th so far are of interest to it.

The number of lookups grows steeply with the radius. A query that lies far
from all codes would end up with more work than a look at every code, so the
queries still open at that point are compared with all codes, block by block.

Equal codes are one entry with the k smallest ids, so copies, however many,
neither fill a bucket nor lose a neighbour. Candidates keep only the k best
per query on each task before they are shuffled. Neighbours are ordered by
distance, then id. A query is its own nearest neighbour when it is part of
the searched rows. Rows without a vector are neither found nor asked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.lineage import reliable_checkpoint

BITS = 64
# Codes that are compared in the time of one lookup.
LOOKUP_COST = 500
# Codes and queries that are compared in one go, and rows of one part of the index.
CODE_BLOCK, QUERY_BLOCK, INDEX_ROWS = 1 << 16, 1 << 10, 1 << 20


def sign_code(vector: Column) -> Column:
    """A 64-bit code of a vector: bit i is set if the sum of its elements i, i + 64, ... is above zero."""
    def element(i: Column) -> Column:
        strided = F.filter(vector, lambda _, j: j % BITS == i)
        return F.aggregate(strided, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.cast("double"), F.lit(0.0)))

    powers = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)])
    whole = F.when(F.size(vector) == BITS, F.zip_with(vector, powers, lambda x, p: F.when(x > 0, p).otherwise(0)))
    folded = F.transform(powers, lambda p, i: F.when(element(i) > 0, p).otherwise(0))
    return F.when(F.size(vector) > 0, F.aggregate(
        F.coalesce(whole, folded), F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseOR(x)))


def segment_count(codes: int) -> int:
    """Segments of log2(codes) bits at most, so that most lookups find a code."""
    return min(8, max(2, math.ceil(BITS / math.log2(max(codes, 4)))))


def _segments(code: Column, count: int) -> list[tuple[int, Column]]:
    edges = [BITS * i // count for i in range(count + 1)]
    return [(hi - lo, F.shiftrightunsigned(code, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)))
            for lo, hi in zip(edges, edges[1:])]


def _around(value: Column, width: int, radius: int) -> Column:
    """All values of ``width`` bits at exactly ``radius`` bits from ``value``, made where the row is."""
    bits = F.sequence(F.lit(0), F.lit(width - 1))
    found = F.array(F.struct(value.alias("value"), F.lit(0).alias("next")))
    for _ in range(radius):
        found = F.flatten(F.transform(found, lambda f: F.transform(F.filter(bits, lambda b: b >= f["next"]), lambda b: F.struct(
            f["value"].bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).alias("value"), (b + 1).alias("next")))))
    return F.transform(found, lambda f: f["value"])


def _entries(code: Column, count: int, radius: int) -> Column:
    """(segment, value) of every segment value at exactly ``radius`` bits from the code's own."""
    def around(segment: int, width: int, value: Column) -> Column:
        return F.transform(_around(value, width, radius), lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value")))

    return F.flatten(F.array(*[around(s, width, value) for s, (width, value) in enumerate(_segments(code, count))]))


def _first_meeting(count: int, radius: int) -> Column:
    """Whether a pair meets in this segment for the first time: so far no segment was this close."""
    differing = F.col("asked").bitwiseXOR(F.col("code"))
    return F.forall(F.array(*[F.struct(F.lit(s).alias("segment"), F.bit_count(bits).alias("distance"))
                              for s, (_, bits) in enumerate(_segments(differing, count))]),
                    lambda d: F.when(d["segment"] < F.col("entry.segment"), d["distance"] > radius)
                    .otherwise(d["distance"] >= radius))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query", "asked").orderBy("distance", "id")
    return (found.select("query", "asked", "distance", "id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def _distance() -> Column:
    return F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))


def _with_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select("query", "asked", _distance().alias("distance"), F.explode("ids").alias("id"))


def _compare(k: int):
    """Each pair of blocks to the k best codes of every query in it."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = np.array([e["code"] for e in row["codes"]], np.int64)
                place = np.arange(len(codes), dtype=np.int64)
                found = {"query": [], "asked": [], "distance": [], "ids": []}
                for query in row["queries"]:
                    distance = np.bitwise_count((codes ^ np.int64(query["asked"])).view(np.uint64)).astype(np.int64)
                    # Codes stand by their smallest id, which decides between equal distances.
                    order = distance << 32 | place
                    best = np.partition(order, k - 1)[:k] if len(order) > k else order
                    for entry in best.tolist():
                        found["query"].append(query["query"])
                        found["asked"].append(query["asked"])
                        found["distance"].append(entry >> 32)
                        found["ids"].append(row["codes"][entry & 0xFFFFFFFF]["ids"])
                yield pa.RecordBatch.from_pydict(found, schema=pa.schema([
                    ("query", pa.int64()), ("asked", pa.int64()), ("distance", pa.int32()), ("ids", pa.list_(pa.int64()))]))

    return compared


def _compared_with_all(waiting: DataFrame, entries: DataFrame, size: int, k: int) -> DataFrame:
    """The k best of all codes for the waiting queries. Blocks of both meet, and keep k codes per query."""
    blocks = 1 + size // CODE_BLOCK
    codes = (entries.groupBy(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"))
             .agg(F.array_sort(F.collect_list(F.struct("ids", "code"))).alias("codes")))
    queries = (waiting.groupBy(F.pmod(F.xxhash64("query", "asked"), F.lit(1 + waiting.count() // QUERY_BLOCK)))
               .agg(F.collect_list(F.struct("query", "asked")).alias("queries"))
               .select("queries", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block")))
    found = queries.join(codes, "block").select("queries", "codes").mapInArrow(
        _compare(k), "query bigint, asked bigint, distance int, ids array<bigint>")
    return _best(found.select("query", "asked", "distance", F.explode("ids").alias("id")), k)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``codes`` (id, code) for each of ``queries``: ``query``, ``rank``, ``id``, ``distance``.

    Ids are whole numbers. The index is laid out by segment value once, for all radii.
    """
    same = Window.partitionBy("code").orderBy("id")
    entries = reliable_checkpoint(codes.where("id is not null and code is not null").withColumn("n", F.row_number().over(same))
                                  .where(F.col("n") <= k).groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    size = entries.count()
    count = segment_count(size)
    index = reliable_checkpoint(entries.select("code", "ids", F.explode(_entries(F.col("code"), count, 0)).alias("entry"))
                                .repartition(1 + count * size // INDEX_ROWS, "entry"))
    asked = queries.where("id is not null and code is not null").select(
        F.col("id").alias("query"), F.col("code").alias("asked"), F.lit(BITS).alias("limit")).distinct()
    waiting, best, results, radius = reliable_checkpoint(asked), None, [], 0
    while True:
        lookups = sum(math.comb(width, radius) for width, _ in _segments(F.lit(0), count))
        if radius and lookups * LOOKUP_COST > size:
            return reduce(DataFrame.union, results, _compared_with_all(waiting, entries, size, k)).drop("asked")
        probes = waiting.select("query", "asked", "limit", F.explode(_entries(F.col("asked"), count, radius)).alias("entry"))
        found = _with_ids(probes.join(index, "entry").where((_distance() <= F.col("limit")) & _first_meeting(count, radius)))
        ranked = reliable_checkpoint(_best(found if best is None else found.union(best), k))
        # Codes not met so far differ in more than ``radius`` bits in every segment.
        last = ranked.where(F.col("rank") == k).select("query", "asked", F.col("distance").alias("limit"))
        complete = last.where(F.col("limit") < count * (radius + 1))
        results.append(ranked.join(complete, ["query", "asked"], "left_semi"))
        waiting = reliable_checkpoint(
            waiting.drop("limit").join(last, ["query", "asked"], "left").where(
                F.col("limit").isNull() | (F.col("limit") >= count * (radius + 1))).fillna(BITS, ["limit"]))
        if waiting.isEmpty():
            return reduce(DataFrame.union, results).drop("asked")
        best = ranked.join(complete, ["query", "asked"], "left_anti").drop("rank")
        radius += 1
