"""Supplier costs that were probably booked twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebook.operators.ledger import ledger_lines

# Largest difference in cents and in days between a booking and its repetition.
CENTS = 5
DAYS = 30
SAME = ["vendor_id", "account_id", "department_id", "region_id"]
# Amounts are first compared within ranges of this many cents.
RANGE_CENTS = 1000


def _with_close_amount(lines: DataFrame) -> DataFrame:
    """Lines that have another one of the same supplier and place within ``CENTS``.

    Sorted by amount, it is a neighbour. A line near the edge of its range
    also visits the next range, so the ranges can be searched apart.
    """
    ranges = F.array_distinct(F.array(*[F.floor((F.col("cents") + d) / RANGE_CENTS) for d in (0, -CENTS, CENTS)]))
    placed = lines.withColumn("range", F.explode(ranges))
    by_amount = Window.partitionBy(*SAME, "range").orderBy("cents")
    gap = F.least(F.col("cents") - F.lag("cents").over(by_amount), F.lead("cents").over(by_amount) - F.col("cents"))
    home = F.col("range") == F.floor(F.col("cents") / RANGE_CENTS)
    return placed.withColumn("gap", gap).where(home & (F.col("gap") <= CENTS)).drop("range", "gap")


def suspected_double_payments(gl: DataFrame) -> DataFrame:
    """Ledger lines that repeat an earlier one: same supplier and place, nearly the same amount, days apart.

    Only lines with a close amount go on. Each of them is then listed under
    every amount it is close to, and the line before it in that list, by
    date and id, is the latest one that it can repeat. A supplier of any size
    is thus split by amount, and no pairs are formed.
    """
    lines = (ledger_lines(gl).where(F.col("vendor_id").isNotNull() & (F.col("amount_usd") > 0))
             .select("gl_line_id", *SAME, "posting_date", "amount_usd",
                     (F.col("amount_usd") * 100).cast("bigint").alias("cents")))
    listed = _with_close_amount(lines).withColumn("amount", F.explode(F.sequence(F.col("cents") - CENTS, F.col("cents") + CENTS)))
    in_time = Window.partitionBy(*SAME, "amount").orderBy("posting_date", "gl_line_id")
    earlier = F.lag(F.struct("gl_line_id", "posting_date", "amount_usd")).over(in_time)
    return (listed.withColumn("earlier", earlier)
            .where((F.col("amount") == F.col("cents"))
                   & (F.datediff("posting_date", "earlier.posting_date") <= DAYS))
            .select("gl_line_id", "vendor_id", "posting_date", "amount_usd",
                    F.col("earlier.gl_line_id").alias("earlier_gl_line_id"),
                    F.col("earlier.posting_date").alias("earlier_posting_date"),
                    F.col("earlier.amount_usd").alias("earlier_amount_usd")))
