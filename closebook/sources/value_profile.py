"""A value profile of every source column, kept current from newly delivered files alone.

Each run reads the files that no earlier run has read, and stores their
counts, date ranges and sketches of their different values, together with
their names, as one file. Sketches merge, so the profile of all files is the
merger of what the runs stored. A run that was stopped stored nothing, and
the next one reads the same files.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from closebook.sources.contracts import CONTRACTS, FINANCE_TABLES
from closebook.sources.loader import table_path

# Distinct counts are off by 0.8 % on average; a sketch takes 16 KB at most.
SKETCH_BITS = 14
PART = ("table_name string, column_name string, value_count bigint, null_count bigint, sketch binary, "
        "first_date date, last_date date, files array<string>")


def _read_before(spark: SparkSession, profile: str) -> DataFrame | None:
    """What earlier runs stored; None before the first one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(profile)
    if not folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
        return None
    return spark.read.schema(PART).option("recursiveFileLookup", True).parquet(profile)


def profile_rows(rows: DataFrame, name: str, files: list[str]) -> DataFrame:
    """Counts, sketch and date range of every column, from one read of ``rows``."""
    def column(field) -> Column:
        value = F.col(field.name)
        dated = value if isinstance(field.dataType, DateType) else F.lit(None).cast("date")
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(SKETCH_BITS)).alias("sketch"),
            F.min(dated).alias("first_date"), F.max(dated).alias("last_date"))

    read = F.when(F.col("c.column_name") == rows.columns[0], F.lit(files)).alias("files")
    return rows.agg(F.array(*map(column, rows.schema.fields)).alias("columns")).select(
        F.explode("columns").alias("c")).select(F.lit(name).alias("table_name"), "c.*", read)


def update_profile(spark: SparkSession, folder: str, profile: str) -> list[str]:
    """Bring the profile stored at ``profile`` up to date with the tables in ``folder``; the files read."""
    before = _read_before(spark, profile)
    seen = set() if before is None else {row[0] for row in before.select(F.explode("files")).collect()}
    parts, added = [], []
    for contract in FINANCE_TABLES:
        schema = CONTRACTS[contract.name].schema
        delivered = spark.read.schema(schema).parquet(table_path(folder, contract.name)).inputFiles()
        if new := sorted(set(delivered) - seen):
            # Spark lists files as URIs, with their names escaped, and reads plain paths.
            rows = spark.read.schema(schema).parquet(*map(unquote, new))
            parts.append(profile_rows(rows, contract.name, new))
            added += new
    if parts:
        run = hashlib.sha1("\n".join(added).encode()).hexdigest()
        reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("overwrite").parquet(f"{profile}/{run}")
    return added


def read_profile(spark: SparkSession, profile: str) -> DataFrame:
    """One row per table and column over all files read so far."""
    stored = spark.read.schema(PART).option("recursiveFileLookup", True).parquet(profile)
    return stored.groupBy("table_name", "column_name").agg(
        F.sum("value_count").alias("value_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
