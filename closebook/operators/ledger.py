"""The general ledger as the reports see it: each ledger line once.

Ledger files can be loaded twice and lines re-sent in later loads, so a
``gl_line_id`` may be stored several times. A line counts once, as its copy
with the earliest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Which copy of a ledger line counts: the earliest load. Copies loaded at the
# same instant are ordered by their other values, in this order with NULL
# last, so the choice never depends on how the rows were partitioned.
COPY_ORDER = ["loaded_at", "journal_id", "month_start", "account_id", "amount_usd",
              "department_id", "region_id", "business_line", "customer_id", "project_id",
              "vendor_id", "posting_date", "source_system", "line_description"]


def ledger_lines(gl: DataFrame) -> DataFrame:
    """One row per ``gl_line_id``: the copy with the earliest ``loaded_at``.

    The ledger is exchanged once on ``gl_line_id`` (only the columns the
    caller selected travel). Spark keeps the first copy per id on each map
    task before that exchange (a partial window group limit), so even a line
    copied into a large share of all rows reaches its reducer as at most one
    row per map task.
    Ties are broken on the columns ``gl`` carries (a caller selects only
    what it reports, so wide memo columns are never shuffled for it).
    """
    return first_copies(gl)


def first_copies(gl: DataFrame, *then: str) -> DataFrame:
    """The first copy per ``gl_line_id``; copies equal in every order column are ordered by ``then``."""
    order = [F.col(c).asc_nulls_last() for c in COPY_ORDER if c in gl.columns] + [F.col(c) for c in then]
    first_copy = Window.partitionBy("gl_line_id").orderBy(*order)
    return (gl.withColumn("_copy", F.row_number().over(first_copy))
            .where(F.col("_copy") == 1)
            .drop("_copy"))


def ledger_lines_in_months(gl: DataFrame, start, end) -> DataFrame:
    """Ledger lines (each once) whose counted copy falls in months ``start``..``end``.

    Only rows of the window are de-duplicated with all their columns. Rows
    outside it can only take a line away, by holding an earlier copy; for
    that their first few order columns suffice, reduced to one value per id
    on each map task. Copies on either side of the window differ in their
    month, so those columns always decide.
    """
    in_window = F.col("month_start").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    copy = F.struct(*[c for c in COPY_ORDER[:COPY_ORDER.index("month_start") + 1] if c in gl.columns])
    elsewhere = (gl.where(~in_window).groupBy(F.col("gl_line_id").alias("_id")).agg(F.min(copy).alias("_first")))
    lines = ledger_lines(gl.where(in_window))
    return lines.join(elsewhere, (F.col("gl_line_id") == F.col("_id")) & (F.col("_first") < copy), "left_anti")
