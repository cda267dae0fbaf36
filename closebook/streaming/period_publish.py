"""Publishing a closed period's ledger lines into the actuals table.

The actuals table is partitioned by ``month_start``. Publishing a period
overwrites the folder of that period alone, so a rerun, or a rerun after a
stop midway, leaves exactly the same rows, a period that has lost its lines
becomes empty, and other periods are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import date_lit
from closebook.operators.ledger import ledger_lines_in_months
from closebook.sources.contracts import FACT_GL_ACTUALS

LEDGER_COLUMNS = FACT_GL_ACTUALS.column_names


def period_lines(gl: DataFrame, period: dt.date) -> DataFrame:
    """Lines whose counted copy (earliest ``loaded_at``) falls in ``period``."""
    return ledger_lines_in_months(gl, period, period).select(LEDGER_COLUMNS)


def publish_period(spark: SparkSession, gl: DataFrame, actuals_table: str, period: dt.date) -> DataFrame:
    """Replace ``period`` in the actuals table with its de-duplicated lines; return them."""
    lines = period_lines(gl, period).drop("month_start")
    lines.write.mode("overwrite").parquet(f"{actuals_table.rstrip('/')}/month_start={period.isoformat()}")
    return read_period(spark, actuals_table, period)


def read_period(spark: SparkSession, actuals_table: str, period: dt.date) -> DataFrame:
    stored = spark.read.schema(FACT_GL_ACTUALS.schema).parquet(actuals_table)
    return stored.where(F.col("month_start") == date_lit(period)).select(LEDGER_COLUMNS)
