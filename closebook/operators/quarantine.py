"""Ledger lines that the income statement cannot place, kept apart with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.ledger import ledger_lines
from closebook.sources.contracts import FACT_GL_ACTUALS
from closebook.sources.extracts import SUCCESS_MARKERS, check_replaceable

# Dimensions that every ledger line must resolve to, in the order reasons are listed.
REQUIRED = ("account", "department", "region")
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def split_ledger(tables) -> DataFrame:
    """Ledger lines (each once) with ``reasons``, the unresolved dimensions, and the ``status`` that follows."""
    lines = ledger_lines(tables["fact_gl_actuals"])
    for name in REQUIRED:
        known = tables[f"dim_{name}"].select(f"{name}_id", F.lit(True).alias(f"_{name}")).distinct()
        lines = lines.join(known, f"{name}_id", "left")
    unresolved = F.concat_ws(",", *[F.when(F.col(f"_{name}").isNull(), name) for name in REQUIRED])
    return (lines.withColumn("reasons", F.nullif(unresolved, F.lit("")))
            .withColumn("status", F.when(F.col("reasons").isNull(), ACCEPTED).otherwise(QUARANTINED))
            .select(*FACT_GL_ACTUALS.column_names, "reasons", "status"))


def write_ledger_parts(tables, folder: str) -> DataFrame:
    """Write both parts in one pass, replacing those of an earlier run; returns the quarantined lines.

    The parts are the folders ``status=accepted`` and ``status=quarantined``
    of ``folder``; ``reasons`` is NULL in the accepted one.
    """
    check_replaceable(folder)
    split = split_ledger(tables)
    (split.write.mode("overwrite").option("partitionOverwriteMode", "static").option(SUCCESS_MARKERS, True)
     .partitionBy("status").parquet(folder))
    written = tables.spark.read.schema(split.schema).parquet(folder)
    return written.where(F.col("status") == QUARANTINED).select(
        "gl_line_id", "month_start", "account_id", "department_id", "region_id", "amount_usd", "reasons")
