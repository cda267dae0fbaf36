"""Rebalance shards by moving as few bytes as possible.

Shards hold blocks: rows whose key falls into the same hash slot. From the
old shards' sizes and the new capacities a minimum-cost flow decides how many
bytes go from which shard to which. By default a byte costs nothing where it
is and one wherever it moves, so the cheapest flow moves the fewest bytes;
with other costs, it prefers shards that are near each other.

Whole blocks carry out the transfers, the smallest of a shard first, so the
result is exact to about half a small block. Only tables of shards and
blocks are computed centrally; rows are placed by a join with their block.
``rewrite_affected`` then writes only shards that gave or received a block.

Rows that share a key stay in one block. A missing text counts one byte.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.lineage import reliable_checkpoint
from closebook.llm.storage import stored

BLOCKS = 4096


def home_shard(key: Column, shards: int) -> Column:
    """The shard a new row goes to before any rebalancing."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _cheapest_path(supply: np.ndarray, room: np.ndarray, cost: np.ndarray, flow: np.ndarray) -> list[tuple[int, int, int]]:
    """The cheapest way to bring one more byte from a shard with supply to one with room (Bellman-Ford).

    Its steps are (from, to, 1) for a byte sent, and (from, to, -1) for one
    sent earlier that stays behind to make room.
    """
    far = np.iinfo(np.int64).max // 4
    giver, kept = np.full(len(room), -1), np.full(len(supply), -1)
    leaving, arriving = np.where(supply > 0, 0, far), np.full(len(room), far)
    while True:
        sent = leaving[:, None] + cost
        closer = sent.min(axis=0) < arriving
        giver[closer], arriving[closer] = sent.argmin(axis=0)[closer], sent.min(axis=0)[closer]
        back = np.where(flow > 0, arriving - cost, far)
        closer = back.min(axis=1) < leaving
        if not closer.any():
            break
        kept[closer], leaving[closer] = back.argmin(axis=1)[closer], back.min(axis=1)[closer]
    target = int(np.where(room > 0, arriving, far).argmin())
    path = [(int(giver[target]), target, 1)]
    while (target := int(kept[path[-1][0]])) >= 0:
        path += [(path[-1][0], target, -1), (int(giver[target]), target, 1)]
    return path


def fewest_moves(sizes: Sequence[int], capacities: Sequence[int],
                 costs: Sequence[Sequence[int]] | None = None) -> list[tuple[int, int, int]]:
    """(from, to, bytes) of a minimum-cost flow; shards to be closed have capacity 0.

    ``sizes`` and ``capacities`` have the same total. ``costs[i][j]`` is the
    cost of a byte that goes from shard i to j, not negative; by default 0
    where it stays and 1 elsewhere. The flow is built along successive
    cheapest paths, each filled until a shard or an earlier transfer is used
    up. Among equally cheap paths, later shards come first.
    """
    last = len(sizes) - 1
    supply, room = (np.array(side, np.int64)[::-1].copy() for side in (sizes, capacities))
    cost = 1 - np.eye(last + 1, dtype=np.int64) if costs is None else np.array(costs, np.int64)[::-1, ::-1]
    flow = np.zeros_like(cost)
    while supply.any():
        path = _cheapest_path(supply, room, cost, flow)
        source, target = path[-1][0], path[0][1]
        amount = min(supply[source], room[target], *[flow[i, j] for i, j, sign in path if sign < 0])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        supply[source] -= amount
        room[target] -= amount
    return [(last - int(i), last - int(j), int(flow[i, j])) for i, j in zip(*np.nonzero(flow)) if i != j]


def equal_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def _new_shards(blocks: DataFrame, moves: list[tuple[int, int, int]]) -> DataFrame:
    """``blocks`` with the shard each goes to: in order of size, the smallest fill the transfers."""
    ranges, given = [], {}
    for source, target, amount in moves:
        start = given.get(source, 0)
        given[source] = start + amount
        ranges.append(F.struct(F.lit(source).alias("source"), F.lit(target).alias("target"),
                               F.lit(start).cast("bigint").alias("start"), F.lit(start + amount).cast("bigint").alias("end")))
    order = Window.partitionBy("old_shard").orderBy("bytes", "block")
    middle = F.sum("bytes").over(order) - F.col("bytes") / 2
    placed = blocks.withColumn("middle", middle)
    if not ranges:
        return placed.withColumn("shard", F.col("old_shard"))
    hit = F.filter(F.array(*ranges), lambda r: (r["source"] == F.col("old_shard"))
                   & (r["start"] <= F.col("middle")) & (F.col("middle") < r["end"]))
    return placed.withColumn("shard", F.coalesce(F.get(hit, F.lit(0))["target"], "old_shard"))


def block_of(key: Column) -> Column:
    """The block of a row within its shard, by other bits of the hash than its shard."""
    return F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(BLOCKS)).cast("int")


def _located(docs: DataFrame, shards: int, old_shard: Column | None, key: str, text: str, *more: Column) -> DataFrame:
    home = home_shard(F.col(key), shards)
    return docs.select(
        *more, (home if old_shard is None else F.coalesce(old_shard, home)).alias("old_shard"),
        block_of(F.col(key)).alias("block"), (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("bigint").alias("size"))


def plan_blocks(rows: DataFrame, shards: int, capacities: Sequence[float] | None = None,
                costs: Sequence[Sequence[int]] | None = None) -> DataFrame:
    """Where every block of ``rows`` (old_shard, block, size) goes: its ``shard`` and the place of its ``first`` row."""
    blocks = stored(rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    held = {r["old_shard"]: r["bytes"] for r in blocks.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    count, total = max([shards, *(s + 1 for s in held)]), sum(held.values())
    wanted = equal_capacities(total, shards)
    if capacities is not None:
        wanted = [int(total * c / sum(capacities)) for c in capacities]
        wanted[0] += total - sum(wanted)
    moves = fewest_moves([held.get(i, 0) for i in range(count)], wanted + [0] * (count - shards), costs)
    before = Window.partitionBy("shard").orderBy("old_shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    return stored(_new_shards(blocks, moves).select(
        "old_shard", "block", F.col("shard").cast("int"), "rows").withColumn(
        "first", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))


def rebalance(docs: DataFrame, shards: int, old_shard: Column | None = None, capacities: Sequence[float] | None = None,
              key: str = "doc_id", text: str = "text", costs: Sequence[Sequence[int]] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``old_shard``, ``block``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``old_shard`` says where rows are now, by default where new rows go;
    ``capacities`` are the shards' shares of all bytes, by default equal.
    ``costs`` has the cost of moving a byte from each shard (old ones that are
    closed included) to each other; by default all moves cost the same.
    ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    rows = reliable_checkpoint(_located(docs, shards, old_shard, key, text, F.col(key).alias("key"),
                                        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32")))
    within = F.row_number().over(Window.partitionBy("old_shard", "block").orderBy("key", "text_crc32", "size"))
    return (rows.withColumn("place", within - 1).join(plan_blocks(rows, shards, capacities, costs), ["old_shard", "block"])
            .select(F.col("key").alias(key), "old_shard", "block", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("bigint").alias("slot")))


def place_in_shards(docs: DataFrame, shards: int, old_shard: Column | None = None,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the column ``shard``, which replaces one of that name."""
    places = plan_blocks(_located(docs, shards, old_shard, key, text), shards)
    rows = _located(docs, shards, old_shard, key, text, F.struct("*").alias("row"))
    return rows.join(places, ["old_shard", "block"]).select(
        *[F.col(f"row.{c}").alias(c) for c in docs.columns if c != "shard"], "shard")


def rewrite_affected(docs: DataFrame, shards: int, folder: str, old_shard: str = "shard",
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the shards that give or receive blocks to the new ``folder`` (``shard=N``); returns their numbers.

    ``docs`` are the rows of all shards with their present ``old_shard``.
    Shards that are not returned stay valid where they are.
    """
    rows = _located(docs, shards, F.col(old_shard), key, text, F.struct("*").alias("row"))
    places = plan_blocks(rows, shards)
    affected = stored(places.where("old_shard != shard").select(F.explode(F.array("old_shard", "shard")).alias("shard"))
                      .distinct())
    (rows.join(places.join(affected, "shard"), ["old_shard", "block"])
     .select(*[F.col(f"row.{c}").alias(c) for c in docs.columns if c != "shard"], "shard")
     .write.partitionBy("shard").parquet(folder))
    return affected
