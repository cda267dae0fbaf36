"""Typed loading of the finance source tables.

A table is read lazily; nothing is scanned until a query needs it, and each
query scans only the columns and row groups it uses. Parquet sources are
checked against their declared schema from the file footer alone, so a
renamed column or a changed type stops the job instead of being coerced.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.contracts import CONTRACTS, FINANCE_TABLES, TableContract


class SchemaMismatchError(ValueError):
    """A source table does not have the columns and types of its contract."""


def schema_differences(actual, contract: TableContract) -> list[str]:
    expected = [(n, t.simpleString()) for n, t in contract.columns]
    found = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    problems = []
    found_map = dict(found)
    for name, dtype in expected:
        if name not in found_map:
            problems.append(f"missing column {name} {dtype}")
        elif found_map[name] != dtype:
            problems.append(f"column {name} is {found_map[name]}, declared {dtype}")
    extra = [n for n, _ in found if n not in dict(expected)]
    if extra:
        problems.append("undeclared columns " + ", ".join(extra))
    if not problems and [n for n, _ in found] != [n for n, _ in expected]:
        problems.append("columns out of declared order")
    return problems


def check_schema(df: DataFrame, contract: TableContract) -> DataFrame:
    problems = schema_differences(df.schema, contract)
    if problems:
        raise SchemaMismatchError(f"{contract.name}: " + "; ".join(problems))
    return df


# Local Parquet sources whose footer schema already matched their contract,
# with the size and modification time of their files when it was checked.
_VERIFIED: dict[tuple[str, str], tuple] = {}


def _file_signature(path: str):
    """Size and modification time of a local file or folder; None if not local.

    A folder's own time changes whenever a file is added to it or removed,
    so its files need not be listed.
    """
    if not os.path.exists(path):
        return None
    stat = os.stat(path)
    return stat.st_size, stat.st_mtime_ns


def load_table(spark: SparkSession, path: str, contract: TableContract,
               fmt: str = "parquet") -> DataFrame:
    """Read one source table and verify it against its contract.

    ``fmt`` is ``parquet`` (schema taken from the footer and compared) or
    ``csv`` (header names checked, the declared types enforced and any
    malformed value failing the read). A local Parquet source whose files
    have not changed since their footer last matched is read with the
    declared schema directly, skipping the footer read.
    """
    if fmt == "parquet":
        signature = _file_signature(path)
        key = (path, contract.name)
        if signature is not None and _VERIFIED.get(key) == signature:
            return spark.read.schema(contract.schema).parquet(path)
        df = check_schema(spark.read.parquet(path), contract)
        if signature is not None:
            _VERIFIED[key] = signature
        return df
    if fmt == "csv":
        df = (spark.read.schema(contract.schema)
              .option("header", True)
              .option("enforceSchema", False)
              .option("mode", "FAILFAST")
              .csv(path))
        return check_schema(df, contract)
    raise ValueError(f"unsupported source format {fmt!r}")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """``<folder>/<name>.<fmt>`` if present, else the bare ``<folder>/<name>``."""
    candidate = f"{folder.rstrip('/')}/{name}.{fmt}"
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


class FinanceTables(Mapping):
    """The twelve source tables of one review, loaded on first use.

    Build it from a folder (``FinanceTables.from_folder``) or from
    DataFrames already in hand (``FinanceTables.from_frames``); every
    operator reads its inputs from here by table name.
    """

    def __init__(self, spark: SparkSession, loader):
        self.spark = spark
        self._loader = loader
        self._frames: dict[str, DataFrame] = {}
        # Where the tables' Parquet files are, if that is what they are read from.
        self.folder: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> FinanceTables:
        def load(name):
            return load_table(spark, table_path(folder, name, fmt), CONTRACTS[name], fmt)
        tables = cls(spark, load)
        tables.folder = folder if fmt == "parquet" else None
        return tables

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> FinanceTables:
        """Use given DataFrames; a table not given is an empty frame of its schema."""
        def load(name):
            if name in frames:
                return check_schema(frames[name], CONTRACTS[name])
            return spark.createDataFrame([], CONTRACTS[name].schema)
        return cls(spark, load)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in CONTRACTS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self):
        return iter(c.name for c in FINANCE_TABLES)

    def __len__(self):
        return len(FINANCE_TABLES)
