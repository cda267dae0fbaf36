"""Customers' recurring revenue and latest movement, kept from a stream of monthly balances.

The stream sums balances per customer and month in Spark's own state, and
every batch stores the sums it changed. A month that arrives late changes its
own sum and nothing else; a customer's status is worked out from all its
months when it is read. Results therefore do not depend on the order of
arrival. A batch that is replayed after a stop finds the state as it was
before it and rewrites its own folder, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import MONEY, date_lit, zero_money
from closebook.sources.contracts import CONTRACTS
from closebook.streaming.ledger import BATCH_COLUMN, FILES_PER_BATCH, stream_source

BALANCES = f"customer_id string, month_start date, balance decimal(28,2), {BATCH_COLUMN} bigint"


def follow_balances(spark: SparkSession, source: str, balances: str, checkpoint: str,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Take in the balance files that arrived since the last run with this checkpoint."""
    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{balances}/{BATCH_COLUMN}={batch_id}")

    rows = (spark.readStream.schema(CONTRACTS["fact_subscription_mrr"].schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_source(spark, source)))
    (rows.groupBy("customer_id", "month_start").agg(F.sum("ending_mrr_usd").alias("balance"))
     .writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def current_balances(spark: SparkSession, balances: str) -> DataFrame:
    """The latest sum per customer and month."""
    return (spark.read.schema(BALANCES).parquet(balances).groupBy("customer_id", "month_start")
            .agg(F.max_by("balance", BATCH_COLUMN).alias("balance")))


def customer_status(balances: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer that ever had a positive balance up to the closing month.

    A missing month and a negative sum count as 0. Only months with a row and
    the months after them can bring a change, so no other months are added.
    """
    closing = date_lit(cfg.closing_month)
    known = balances.where(F.col("month_start") <= closing).select(
        "customer_id", "month_start", F.greatest("balance", zero_money()).cast(MONEY).alias("balance"))
    after = known.select("customer_id", F.add_months("month_start", 1).alias("month_start"), zero_money().alias("balance"))
    months = (known.unionByName(after.where(F.col("month_start") <= closing))
              .groupBy("customer_id", "month_start").agg(F.max("balance").alias("balance")))
    customer = Window.partitionBy("customer_id").orderBy("month_start")
    previous = F.when(F.lag("month_start").over(customer) == F.add_months("month_start", -1), F.lag("balance").over(customer))
    first = F.min(F.when(F.col("balance") > 0, F.col("month_start"))).over(Window.partitionBy("customer_id"))
    moved = months.select("*", F.coalesce(previous, zero_money()).alias("previous"), first.alias("first"))
    change = F.col("balance") - F.col("previous")
    movement = (F.when(F.col("month_start") == F.col("first"), "New").when(F.col("previous") == 0, "Return")
                .when(F.col("balance") == 0, "Churn").when(change > 0, "Expansion").otherwise("Contraction"))
    latest = F.max(F.when(change != 0, F.struct("month_start", movement.alias("movement"), change.cast(MONEY).alias("change"))))
    status = moved.where(F.col("first").isNotNull()).groupBy("customer_id").agg(
        F.first("first").alias("first_active_month"), F.count_if(F.col("balance") > 0).alias("active_months"),
        F.max(F.when(F.col("month_start") == closing, F.col("balance"))).alias("current"), latest.alias("latest"))
    return status.select(
        "customer_id", "first_active_month", "active_months",
        F.coalesce("current", zero_money()).alias("current_mrr_usd"), F.col("latest.month_start").alias("last_movement_month"),
        F.col("latest.movement").alias("last_movement"), F.col("latest.change").alias("last_movement_usd"))
