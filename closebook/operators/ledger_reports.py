"""Ledger analyses: supplier spend and posting timeliness.

Both read each ledger line once (its earliest copy) as stored, with no
dimension join, so unmapped accounts and departments still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.money import money, ratio, sum_where
from closebook.operators.ledger import COPY_ORDER, ledger_lines


def _lines_with(gl: DataFrame, last: str) -> DataFrame:
    """Ledger lines with every column that decides between copies up to ``last``.

    Copies loaded at the same instant are told apart by these columns in
    order, so a report that skipped one could count another copy than the ledger.
    """
    return ledger_lines(gl.select("gl_line_id", *COPY_ORDER[:COPY_ORDER.index(last) + 1]))


def vendor_spend_monthly(gl: DataFrame) -> DataFrame:
    """Spend per vendor and month, with each vendor's share of the month's supplier spend.

    One supplier can carry a large share of all lines; the per-vendor sums
    combine on the map side, so that vendor reaches the reducer as one
    partial sum per task.
    """
    lines = _lines_with(gl, "vendor_id")
    spend = (lines.where(F.col("vendor_id").isNotNull())
             .groupBy("month_start", "vendor_id")
             .agg(F.sum("amount_usd").alias("spend"), F.count(F.lit(1)).alias("line_count")))
    totals = spend.groupBy("month_start").agg(F.sum("spend").alias("month_spend"))
    return spend.join(totals, "month_start").select(
        "month_start", "vendor_id", money("spend").alias("spend_usd"),
        F.col("line_count").cast("bigint"),
        ratio("spend", "month_spend").alias("share_of_month_spend"))


def late_posting_summary(gl: DataFrame) -> DataFrame:
    """Per period: lines and amounts posted after the period's last day, and how late."""
    lines = _lines_with(gl, "posting_date")
    days_late = F.datediff("posting_date", F.last_day("month_start"))
    late = days_late > 0
    sums = lines.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        sum_where(late, "amount_usd").alias("late_amount"),
        F.max(F.when(late, days_late)).alias("max_days_late"))
    return sums.select(
        "month_start", F.col("lines").cast("bigint").alias("line_count"),
        F.col("late_lines").cast("bigint").alias("late_line_count"),
        money("late_amount").alias("late_amount_usd"),
        F.col("max_days_late").cast("bigint").alias("max_days_late"),
        ratio("late_lines", "lines").alias("late_line_share"))
