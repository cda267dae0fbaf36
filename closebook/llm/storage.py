"""Small intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from closebook.functions.lineage import checkpoint_dir


class StoredTable:
    """``df`` written once as Parquet under ``spark.checkpoint.dir``; ``rows`` reads it back."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = f"{checkpoint_dir(self._spark)}/tables/{uuid4().hex}"
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def delete(self) -> None:
        """Remove the folder that this table wrote; ``rows`` can't be read any more."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` from a stored table.

    Spark then knows its measured size, so a join broadcasts it exactly while
    it is small enough, and a lost executor costs no recomputation.
    """
    return StoredTable(df).rows
