"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint takes each bit from the majority of the text's shingle
hashes. Documents link when their fingerprints differ in at most
``max_distance`` bits, and linked documents form a group.

Equal fingerprints are joined first. For the rest, fingerprints are cut into
``max_distance + 4`` blocks: two that link agree in at least four of them, so
they meet in a bucket keyed by four agreeing blocks. With radius 2 a bucket
leaves 22 bits open and can hold at most 2^22 different fingerprints, however
many documents the corpus has. Buckets compare bit-sliced: bit planes are
stored as rows of machine words, one step of a carry-save counter adds a
plane to the distances of 64 fingerprints at once, and words whose
fingerprints are all too far are dropped on the way.

A missing, empty or blank text has fingerprint 0 and links like any other.
Repeated rows share a group. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from closebook.functions.lineage import reliable_checkpoint
from closebook.llm.components import connected_components
from closebook.llm.expressions import text_hash

HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory of a very long text.
CHUNK = 1 << 16
# Distances kept at a time while a bucket is compared.
CELLS = 1 << 24
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: lower-case A-Z, words between white space, XXH64 of each shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    ones, count = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, count, CHUNK):
        part = words[start:start + CHUNK + width - 1]
        hashes = [xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, zip(*(part[i:] for i in range(width))))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash(text.cast("binary"))


def within(queries: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """Which ``codes`` differ from each query in at most ``radius`` bits: (queries, codes) of booleans."""
    near = np.zeros((len(queries), len(codes)), bool)
    words = -(-len(codes) // 64)
    differing = int(np.bitwise_or.reduce(codes ^ codes[0]) | np.bitwise_or.reduce(queries ^ codes[0]))
    planes = []
    for bit in (b for b in range(64) if differing >> b & 1):
        packed = np.zeros(words * 8, np.uint8)
        ones = np.packbits((codes >> np.uint64(bit) & np.uint64(1)).astype(bool), bitorder="little")
        packed[:len(ones)] = ones
        planes.append((packed.view("<u8"), np.where(queries >> np.uint64(bit) & np.uint64(1), ALL, np.uint64(0))))
    # Counters start so that they overflow exactly when a distance passes the radius.
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full((len(queries), words), ALL if start >> b & 1 else 0, np.uint64) for b in range(width)]
    far, kept = np.zeros((len(queries), words), np.uint64), np.arange(words)
    for step, (plane, own) in enumerate(planes):
        carry = plane[kept][None, :] ^ own[:, None]
        for b in range(width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        far |= carry
        if step % 8 == 7 and len(kept) > 64:
            open_words = (far != ALL).any(axis=0)
            if open_words.mean() < 0.5:
                kept, far = kept[open_words], far[:, open_words]
                counters = [c[:, open_words] for c in counters]
    bits = np.unpackbits(np.ascontiguousarray(~far).view(np.uint8), axis=1, bitorder="little").astype(bool)
    columns = (kept[:, None] * 64 + np.arange(64)).ravel()
    real = columns < len(codes)
    near[:, columns[real]] = bits[:, real]
    return near


def groups_in_bucket(codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, int]]:
    """(members, smallest member) of each linked group of more than one code.

    Every code is asked once for its neighbours among those not reached yet,
    so a group of n codes gives n - 1 links, never all its pairs.
    """
    codes = np.sort(codes)
    waiting = np.ones(len(codes), bool)
    while waiting.any():
        first = int(waiting.argmax())
        waiting[first] = False
        group, frontier = [np.array([first])], np.array([first])
        while len(frontier) and waiting.any():
            rest = np.flatnonzero(waiting)
            batch = frontier[:max(1, CELLS // len(rest))]
            reached = rest[within(codes[batch], codes[rest], radius).any(axis=0)]
            waiting[reached] = False
            group.append(reached)
            frontier = np.concatenate([frontier[len(batch):], reached])
        members = codes[np.concatenate(group)]
        if len(members) > 1:
            yield members[1:], int(members[0])


def _bucket_links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for bucket in batch.column(0):
                codes = bucket.values.to_numpy(zero_copy_only=False).view(np.uint64)
                for members, smallest in groups_in_bucket(codes, radius):
                    a.append(members.view(np.int64))
                    b.append(np.full(len(members), smallest, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64()) for x in (a, b)], ["a", "b"])

    return link


def bucket_keys(code: Column, radius: int) -> Column:
    """One key for each choice of agreeing blocks: the choice and the agreeing bits."""
    blocks = radius + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, 4)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(i).alias("choice"), code.bitwiseAND(F.lit(signed).cast("bigint")).alias("bits")))
    return F.array(*keys)


def fingerprint_groups(codes: DataFrame, max_distance: int) -> DataFrame:
    """``codes`` (different ``fingerprint``s) that link to another: ``fingerprint`` and its ``group``."""
    buckets = (codes.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), max_distance)).alias("key"))
               .groupBy("key").agg(F.collect_list("fingerprint").alias("codes")).where(F.size("codes") > 1))
    links = buckets.select("codes").mapInArrow(_bucket_links(max_distance), "a bigint, b bigint")
    return connected_components(links).select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text_hash``, ``fingerprint``, ``group``, ``component``.

    ``group`` is the smallest fingerprint of all documents reachable over
    links, ``component`` their smallest key (null if none of them has one).
    """
    signed = reliable_checkpoint(docs.select(
        F.col(key).alias("key"), text_hash(F.col(text)).alias("text_hash"),
        fingerprints(F.col(text), shingle_words).alias("fingerprint")))
    codes = reliable_checkpoint(signed.groupBy("fingerprint").agg(F.min("key").alias("smallest")))
    grouped = (codes.join(fingerprint_groups(codes, max_distance), "fingerprint", "left")
               .withColumn("group", F.coalesce("group", "fingerprint")))
    smallest = grouped.groupBy("group").agg(F.min("smallest").alias("component"))
    named = grouped.select("fingerprint", "group").join(smallest, "group")
    return signed.join(named, "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint", "group", "component")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one of the smallest key.

    Rows that share that key and text are copies, of which one stays; rows
    without a key come last. All columns are returned as they were.
    """
    groups = near_duplicate_groups(docs, key, text, shingle_words, max_distance)

    def name(column: Column) -> Column:
        return F.coalesce(column.cast("string"), F.lit(""))

    first = F.min(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), "text_hash"))
    keepers = groups.groupBy("group").agg(first.alias("kept")).select(
        name(F.col("kept.id")).alias("id"), F.col("kept.text_hash").alias("hash"))
    rows = docs.select(F.struct("*").alias("row"), name(F.col(key)).alias("id"), text_hash(F.col(text)).alias("hash"))
    return rows.join(keepers, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
