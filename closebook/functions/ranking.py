"""Ranking helpers that never pull a whole table into one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task. ``global_row_number`` numbers rows in a total order instead by range
partitioning on the sort key, numbering rows inside each range, and adding
the row counts of the earlier ranges; the per-range counts are one row per
range, a bounded table that is broadcast. Top-k lists do not need it:
``top_k`` keeps k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.lineage import reliable_checkpoint

# Bits of monotonically_increasing_id() that hold the record number within a partition.
_RECORD_BITS = 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_column: str) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (a bounded top-k)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_row_number(df: DataFrame, order: list[Column], rank_column: str,
                      ranges: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order).

    The range partitioning is written to the checkpoint folder before the
    numbering, so the range of each row is fixed even if a task is retried.
    Without ``ranges`` adaptive execution sizes the ranges from the data
    (merging only neighbouring ranges, which keeps them in order).
    """
    ranged = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    placed = reliable_checkpoint(
        ranged.sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id()))
    with_range = placed.withColumn("_range", F.shiftright("_row_id", _RECORD_BITS))
    sizes = with_range.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_range"), _RECORD_BITS) + 1
    return (with_range.join(F.broadcast(offsets), "_range")
            .withColumn(rank_column, (local + F.col("_offset")).cast("bigint"))
            .drop("_row_id", "_range", "_offset"))
