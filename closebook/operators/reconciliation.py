"""What is behind the differences between the ledger and its sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import money, zero_money
from closebook.operators.controls import PAYROLL_TIE, SERVICES_TIE, SUBSCRIPTION_TIE
from closebook.operators.ledger import ledger_lines

NO_LEDGER, NO_SOURCE = "No ledger lines", "No source rows"
REPEATED, AMOUNT = "Repeated source row", "Amount differs"


def _source_side(check: str, rows: DataFrame, entity: str, amount: str) -> DataFrame:
    """Rows, amount, and amount with equal rows counted once, per month and entity."""
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("month_start", F.col(entity).alias("entity_id")).agg(
        F.sum("copies").alias("source_rows"), F.lit(0).cast("bigint").alias("ledger_lines"),
        F.sum(F.col(amount) * F.col("copies")).alias("source"), F.sum(amount).alias("once"),
        zero_money().alias("ledger")).withColumn("check_name", F.lit(check))


def _ledger_side(check: Column, entity: Column, lines: DataFrame) -> DataFrame:
    return lines.groupBy("month_start", entity.alias("entity_id"), check.alias("check_name")).agg(
        F.lit(0).cast("bigint").alias("source_rows"), F.count(F.lit(1)).alias("ledger_lines"),
        zero_money().alias("source"), zero_money().alias("once"), F.sum("amount_usd").alias("ledger"))


def tie_out_breaks(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers, projects and regions whose month differs between ledger and source, with the cause.

    Both sides are summed to month and entity before they meet, so a hot
    customer is one row by then. The differences of a check add up to the
    difference that the close control reports.
    """
    account = F.col("account_id")
    mrr, projects = tables["fact_subscription_mrr"], tables["fact_project_financials"]
    payroll = tables["fact_headcount_monthly"].where(F.col("department_id") == cfg.services_department_id)
    lines = ledger_lines(tables["fact_gl_actuals"].select(
        "gl_line_id", "loaded_at", "journal_id", "month_start", "account_id", "department_id", "region_id",
        "business_line", "customer_id", "project_id", "amount_usd"))
    checks = ((SUBSCRIPTION_TIE, cfg.subscription_revenue_accounts, "customer_id"),
              (SERVICES_TIE, cfg.services_revenue_accounts, "project_id"),
              (PAYROLL_TIE, cfg.services_payroll_accounts, "region_id"))

    def chosen(value) -> Column:
        return F.coalesce(*[F.when(account.isin(*accounts), value(name, entity)) for name, accounts, entity in checks])

    posted = lines.where(account.isin(*[a for _, accounts, _ in checks for a in accounts]))
    sides = [_source_side(SUBSCRIPTION_TIE, mrr, "customer_id", "recognized_revenue_usd"),
             _source_side(SERVICES_TIE, projects, "project_id", "revenue_usd"),
             _source_side(PAYROLL_TIE, payroll, "region_id", "total_personnel_cost_usd"),
             _ledger_side(chosen(lambda name, _: F.lit(name)), chosen(lambda _, entity: F.col(entity)), posted)]
    sums = reduce(DataFrame.unionByName, sides).groupBy("check_name", "month_start", "entity_id").agg(
        *[F.sum(c).alias(c) for c in ("source_rows", "ledger_lines", "source", "once", "ledger")])
    cause = (F.when(F.col("ledger_lines") == 0, NO_LEDGER).when(F.col("source_rows") == 0, NO_SOURCE)
             .when(F.col("once") == F.col("ledger"), REPEATED).otherwise(AMOUNT))
    return sums.where(F.col("source") != F.col("ledger")).select(
        "check_name", "month_start", "entity_id", "source_rows", "ledger_lines",
        money("source").alias("source_usd"), money("ledger").alias("ledger_usd"),
        money(F.col("source") - F.col("ledger")).alias("difference_usd"), cause.alias("cause"))
