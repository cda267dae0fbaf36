"""Checking the columns and types of every Parquet file of the source tables.

Spark takes a table's schema from one of its files and reads a column that
another file lacks as NULL. Here each file's own footer is compared with the
declared schema, on the executors, so a table may have any number of files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.sources.contracts import CONTRACTS
from closebook.sources.loader import FinanceTables, SchemaMismatchError, schema_differences

# Faulty files named in the error message.
NAMED_FILES = 5


def _faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        faults = []
        for table, uri in zip(*(column.to_pylist() for column in batch.columns)):
            # Hadoop's name for S3 differs from Arrow's.
            files, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with files.open_input_file(path) as file:
                schema = pq.read_schema(file)
            found = schema_differences(from_arrow_schema(schema, prefer_timestamp_ntz=True), CONTRACTS[table])
            if found:
                faults.append(f"{table}: {'; '.join(found)} in {uri}")
        yield pa.RecordBatch.from_arrays([pa.array(faults, pa.string())], ["fault"])


def check_every_file(tables: FinanceTables) -> None:
    """Raise ``SchemaMismatchError`` if a file with rows differs from its table's declared schema."""
    files = reduce(DataFrame.union, [
        tables[name].select(F.lit(name).alias("table"), F.col("_metadata.file_path").alias("file")).distinct()
        for name in tables])
    spread = files.repartition(tables.spark.sparkContext.defaultParallelism, "file")
    faults = [row["fault"] for row in spread.mapInArrow(_faults, "fault string").take(NAMED_FILES)]
    if faults:
        raise SchemaMismatchError("\n".join(sorted(faults)))
