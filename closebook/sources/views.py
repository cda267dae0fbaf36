"""Registering the source tables and reporting views for SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.sources.contracts import CONTRACTS
from closebook.sources.loader import FinanceTables, table_path
from closebook.sources.view_sql import create_view, view_statements


def register_sources(tables: FinanceTables) -> None:
    """Make every source table a temp view of its name; Parquet tables follow their files."""
    for name in tables:
        frame = tables[name]
        if tables.folder is None:
            frame.createOrReplaceTempView(name)
        else:
            path = table_path(tables.folder, name).replace("`", "``")
            create_view(tables.spark, name, f"SELECT {', '.join(CONTRACTS[name].column_names)} FROM parquet.`{path}`")


def register_reporting_views(tables: FinanceTables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Create or replace the source and reporting temp views; one row per reporting view.

    Views hold no rows, and each query on one reads the files that its
    sources have by then. The returned frame counts each view's rows when read.
    """
    register_sources(tables)
    statements = view_statements(cfg)
    for name, query in statements.items():
        create_view(tables.spark, name, query)
    counts = [tables.spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in statements]
    return reduce(DataFrame.unionByName, counts)
