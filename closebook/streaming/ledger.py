"""Streaming ingestion of ledger lines, and the running monthly actuals.

Ledger files arrive over time; a line may be loaded twice or re-sent in a
later load under the same ``gl_line_id``. The stream keeps a ledger table
with each line once (its earliest copy) and, optionally, actual totals per
period and account that count each line once.

Each micro-batch is handled in ``foreachBatch``:

1. the batch's own copies are reduced to the earliest per ``gl_line_id``;
2. stored copies of the same ids are looked up. Stored lines are kept in
   folders by id range, and only the ranges that the batch touches are read
   and probed against its ids, so the cost of a batch does not grow with the
   history as long as ids rise over time. A copy is
   written when its id is new or when it is earlier than the stored one, so
   the order in which files arrive makes no difference;
3. these lines are written as a part of the table, and the totals are rolled
   forward into a snapshot of that batch id: new lines are added and the
   copies that they replace subtracted.

Every ``MERGED`` parts of a level are merged into one part of the next level,
with one copy of each line. After n batches the table thus consists of at most
``MERGED - 1`` parts of each of log(n) levels, and a line is rewritten once a
level. Parts that were merged and totals that were replaced stay for
``MERGED`` more batches, for readers that began before; then the run that
wrote them removes them. What an earlier run left is no longer read, and is
left to the table's owner to remove.

Readers take the earliest stored copy of each line.

A batch that is replayed after a failure rewrites exactly its own parts, from
parts of earlier batches that are still there, so a restart at any point gives
the same table: no line lost, none stored twice. The stream's own checkpoint
records which files were consumed; a table belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from closebook.operators.ledger import first_copies, ledger_lines
from closebook.sources.contracts import FACT_GL_ACTUALS
from closebook.sources.extracts import SUCCESS_MARKERS

BATCH_COLUMN = "ingest_batch"
# Files that one micro-batch takes, which bounds what it keeps in memory.
FILES_PER_BATCH = 1000
# Ledger ids that share a folder: a few hundred megabytes of lines.
IDS_PER_RANGE = 10_000_000
# Parts of the stored ledger that are merged into one.
MERGED = 8
LEDGER_COLUMNS = FACT_GL_ACTUALS.column_names
LEDGER_SCHEMA = FACT_GL_ACTUALS.schema.add("id_range", LongType())
TOTALS_COLUMNS = ["month_start", "account_id", "amount_usd", "line_count", "last_loaded_at"]


def _id_range() -> Column:
    return F.floor(F.col("gl_line_id") / IDS_PER_RANGE).alias("id_range")


def parts_of(batches: int) -> list[tuple[int, int]]:
    """Level and number of the parts that hold the first ``batches`` batches.

    Part k of level l holds ``MERGED ** l`` batches, from ``k * MERGED ** l`` on.
    """
    parts, level = [], 0
    while batches:
        parts += [(level, part) for part in range(batches - batches % MERGED, batches)]
        batches, level = batches // MERGED, level + 1
    return parts


def _part_folder(table: str, level: int, part: int) -> str:
    return f"{table}/level={level}/part={part}"


def _read_parts(spark: SparkSession, table: str, parts: list[tuple[int, int]]) -> DataFrame:
    return (spark.read.schema(LEDGER_SCHEMA).option("basePath", table)
            .parquet(*[_part_folder(table, *part) for part in parts]))


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    found, files = _hadoop_path(spark, path)
    if files.exists(found) and files.getFileStatus(found).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def _latest(spark: SparkSession, folder: str, column: str) -> int:
    """The highest number among the folders ``column=number`` that were written to the end."""
    path, files = _hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    numbers = sorted((int(name.split("=")[1]) for name in names if name.startswith(f"{column}=")), reverse=True)
    for number in numbers:
        if files.exists(_hadoop_path(spark, f"{folder}/{column}={number}/_SUCCESS")[0]):
            return number
    raise FileNotFoundError(f"no batch of a ledger stream is stored in {folder}")


class LedgerBatchWriter:
    """The ``foreachBatch`` handler that keeps the ledger table (and totals)."""

    def __init__(self, ledger_table: str, totals_table: str | None = None):
        self.ledger_table = ledger_table
        self.totals_table = totals_table
        # Folders written by this run, each with the batch from which on nobody reads it.
        self._written: dict[str, int] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._remove_unread(spark, batch_id)
        self._merge_parts(spark, batch_id)
        # Used more than once below; kept for this batch only (their size is the batch's).
        arrived = ledger_lines(batch.select(LEDGER_COLUMNS)).withColumn("is_new", F.lit(1)).persist()
        known = None
        try:
            lines, replaced = arrived, None
            if batch_id:
                touched = [row["id_range"] for row in arrived.select(_id_range()).distinct().collect()]
                stored = _read_parts(spark, self.ledger_table, parts_of(batch_id))
                known = (stored.where(F.col("id_range").isin(touched)).join(arrived.select("gl_line_id"), "gl_line_id", "left_semi")
                         .select(*LEDGER_COLUMNS, F.lit(0).alias("is_new"))).persist()
                # Of equal copies the stored one stays.
                lines = first_copies(known.unionByName(arrived), "is_new").where("is_new = 1")
                replaced = ledger_lines(known).join(lines.select("gl_line_id"), "gl_line_id", "left_semi")
            self._write_part(lines, 0, batch_id)
            if self.totals_table:
                self._roll_totals(spark, batch_id, replaced)
        finally:
            arrived.unpersist()
            if known is not None:
                known.unpersist()

    def _write(self, df: DataFrame, folder: str, unread_from: int, *partitions: str) -> None:
        # A replayed batch replaces all that its first attempt left, whatever the session's overwrite mode.
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static").option(SUCCESS_MARKERS, True)
         .partitionBy(*partitions).parquet(folder))
        self._written[folder] = unread_from

    def _write_part(self, lines: DataFrame, level: int, part: int) -> None:
        merged_at = (part // MERGED + 1) * MERGED ** (level + 1)
        # Rebalancing gives each range few files, and splits one that holds most of the lines.
        self._write(lines.select(*LEDGER_COLUMNS, _id_range()).hint("rebalance", "id_range"),
                    _part_folder(self.ledger_table, level, part), merged_at + MERGED, "id_range")

    def _merge_parts(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the parts that the batches before ``batch_id`` have completed."""
        level, parts = 0, batch_id
        while parts and parts % MERGED == 0:
            full = [(level, part) for part in range(parts - MERGED, parts)]
            level, parts = level + 1, parts // MERGED
            self._write_part(ledger_lines(_read_parts(spark, self.ledger_table, full).select(LEDGER_COLUMNS)), level, parts - 1)

    def _remove_unread(self, spark: SparkSession, batch_id: int) -> None:
        for folder in [folder for folder, unread_from in self._written.items() if unread_from <= batch_id]:
            path, files = _hadoop_path(spark, folder)
            files.delete(path, True)
            del self._written[folder]

    def _roll_totals(self, spark: SparkSession, batch_id: int, replaced: DataFrame | None) -> None:
        group = ["month_start", "account_id"]
        totals = _totals(_read_parts(spark, self.ledger_table, [(0, batch_id)]))
        if replaced is not None:
            before = spark.read.parquet(f"{self.totals_table}/{BATCH_COLUMN}={batch_id - 1}")
            lost = _totals(replaced).select(
                *group, *[(-F.col(c)).alias(c) for c in ("amount_usd", "amounts", "line_count")],
                F.col("last_loaded_at").alias("lost_loaded_at"))
            totals = (before.unionByName(totals).unionByName(lost, allowMissingColumns=True).groupBy(group).agg(
                *[F.sum(c).alias(c) for c in ("amount_usd", "amounts", "line_count")],
                F.max("last_loaded_at").alias("last_loaded_at"), F.max("lost_loaded_at").alias("lost_loaded_at"))
                .where("line_count > 0").persist())
            # A latest load can't be subtracted; it is looked up where a replaced copy held it.
            unsure = totals.where("lost_loaded_at >= last_loaded_at").select(group)
            if not unsure.isEmpty():
                totals = _with_latest_loads(totals, _read_parts(spark, self.ledger_table, parts_of(batch_id) + [(0, batch_id)]), unsure)
        self._write(totals.select(
            *group, F.when(F.col("amounts") > 0, F.col("amount_usd")).cast("decimal(18,2)").alias("amount_usd"),
            *[F.col(c).cast("bigint").alias(c) for c in ("amounts", "line_count")], "last_loaded_at"),
            f"{self.totals_table}/{BATCH_COLUMN}={batch_id}", batch_id + MERGED)


def _totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("month_start", "account_id").agg(
        F.sum("amount_usd").alias("amount_usd"), F.count("amount_usd").alias("amounts"),
        F.count(F.lit(1)).alias("line_count"), F.max("loaded_at").alias("last_loaded_at"))


def _same_group(left: DataFrame, right: DataFrame) -> Column:
    return left["month_start"].eqNullSafe(right["month_start"]) & left["account_id"].eqNullSafe(right["account_id"])


def _with_latest_loads(totals: DataFrame, stored: DataFrame, groups: DataFrame) -> DataFrame:
    """``totals`` with the latest load of each of ``groups`` taken from its counted lines."""
    copies = stored.select(LEDGER_COLUMNS)
    ids = copies.join(groups, _same_group(copies, groups), "left_semi").select("gl_line_id").distinct()
    latest = (ledger_lines(copies.join(ids, "gl_line_id", "left_semi")).groupBy("month_start", "account_id")
              .agg(F.max("loaded_at").alias("latest")))
    latest = latest.join(groups, _same_group(latest, groups), "left_semi")
    return totals.join(latest, _same_group(totals, latest), "left").select(
        *[totals[c] for c in ("month_start", "account_id", "amount_usd", "amounts", "line_count")],
        F.coalesce("latest", "last_loaded_at").alias("last_loaded_at"))


def ingest_ledger(spark: SparkSession, source: str, ledger_table: str, checkpoint: str,
                  totals_table: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH):
    """Run the ledger stream over everything available now, then stop.

    ``source`` is a folder (or glob) that receives ledger files, in arrival
    order. Rerunning with the same checkpoint resumes where the last run
    stopped.
    """
    reader = spark.readStream.schema(FACT_GL_ACTUALS.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(stream_source(spark, source)).writeStream
             .foreachBatch(LedgerBatchWriter(ledger_table, totals_table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def read_ledger_table(spark: SparkSession, ledger_table: str) -> DataFrame:
    """The ingested ledger: one row per ``gl_line_id`` with the source columns."""
    latest = _latest(spark, f"{ledger_table}/level=0", "part")
    parts = parts_of(latest) + [(0, latest)]
    return ledger_lines(_read_parts(spark, ledger_table, parts).select(LEDGER_COLUMNS))


def read_monthly_actuals(spark: SparkSession, totals_table: str) -> DataFrame:
    """The latest totals snapshot: amount, line count and last load per period and account."""
    latest = _latest(spark, totals_table, BATCH_COLUMN)
    return spark.read.parquet(f"{totals_table}/{BATCH_COLUMN}={latest}").select(TOTALS_COLUMNS)
