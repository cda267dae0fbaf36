"""Services projects against their plans and their invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig, add_months
from closebook.functions.money import MONEY, date_lit, money, zero_money

SERVICES_INVOICE = "Professional Services"


def _named(projects: DataFrame, tables) -> DataFrame:
    """``projects`` with customer and region names, NULL where an id has no exact match."""
    return (projects.join(tables["dim_customer"].select("customer_id", "customer_name"), "customer_id", "left")
            .join(tables["dim_region"].select("region_id", "region_name"), "region_id", "left"))


def _months(start: Column, end: Column) -> Column:
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def late_project_starts(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Projects whose first revenue came after their planned start, and the contract value of the lost months."""
    closing = date_lit(cfg.closing_month)
    started = (tables["fact_project_financials"].where(F.col("month_start") <= closing)
               .groupBy("project_id", "month_start").agg(F.sum("revenue_usd").alias("revenue")).where("revenue > 0")
               .groupBy("project_id").agg(F.min("month_start").alias("first_revenue_month")))
    planned = tables["dim_project"].where(F.col("start_month").between(date_lit(cfg.history_start), closing))
    start, end = F.col("start_month"), F.col("planned_end_month")
    late = _months(start, F.coalesce("first_revenue_month", date_lit(add_months(cfg.closing_month, 1))))
    length = _months(start, end) + 1
    delayed = F.when(end >= start, money(F.col("contract_value_usd") * F.least("months_late", length) / length))
    found = planned.join(started, "project_id", "left").withColumn("months_late", late).where("months_late > 0")
    return _named(found, tables).select(
        "project_id", "customer_name", "region_name", "project_type", "status", "start_month", "first_revenue_month",
        F.col("months_late").cast("int"), delayed.alias("delayed_revenue_usd"))


def unbilled_services_revenue(tables) -> DataFrame:
    """Projects whose earned revenue differs from what was invoiced, with the month the gap dates from.

    Invoices cover the earliest revenue first. Revenue is summed to months
    and invoices to projects before they meet, so a project is a few dozen rows.
    """
    earned = tables["fact_project_financials"].groupBy("project_id", "month_start").agg(F.sum("revenue_usd").alias("earned"))
    invoices = (tables["fact_invoice"].where(F.col("invoice_type") == SERVICES_INVOICE)
                .groupBy("invoice_id").agg(F.max("project_id").alias("project_id"), F.max("invoice_amount_usd").alias("amount")))
    billed = invoices.groupBy("project_id").agg(F.sum("amount").alias("billed"))
    rows = (earned.withColumn("billed", zero_money())
            .unionByName(billed.withColumn("earned", zero_money()).withColumn("month_start", F.lit(None).cast("date"))))
    project = Window.partitionBy("project_id")
    so_far = F.sum("earned").over(project.orderBy(F.col("month_start").asc_nulls_first()))
    uncovered = F.when(so_far > F.sum("billed").over(project), F.col("month_start"))
    sums = (rows.withColumn("uncovered", uncovered).groupBy("project_id")
            .agg(F.sum("earned").alias("earned"), F.sum("billed").alias("billed"), F.min("uncovered").alias("uncovered"))
            .withColumn("unbilled", F.col("earned") - F.col("billed")).where("unbilled != 0"))
    customer = (tables["dim_project"].select("project_id", "customer_id")
                .join(tables["dim_customer"].select("customer_id", "customer_name"), "customer_id"))
    return sums.join(customer, "project_id", "left").select(
        "project_id", "customer_name", money("earned").alias("earned_usd"), money("billed").alias("billed_usd"),
        money("unbilled").alias("unbilled_usd"), F.when(F.col("unbilled") > 0, F.col("uncovered")).alias("oldest_unbilled_month"))


def project_target_margin_gap(tables) -> DataFrame:
    """Profit per project against the margin planned at signing, split into billing rate and cost."""
    sums = tables["fact_project_financials"].groupBy("project_id").agg(
        F.sum("billable_hours").alias("hours"), F.sum("revenue_usd").alias("revenue"),
        F.sum(F.col("direct_labor_cost_usd") + F.col("subcontractor_cost_usd") + F.col("travel_cost_usd")).alias("cost"))
    contracted = F.col("hours").cast("decimal(15,2)") * F.col("blended_bill_rate_usd").cast("decimal(12,2)")
    values = _named(tables["dim_project"].join(sums, "project_id"), tables).select(
        "project_id", "customer_name", "region_name", "project_type", "contract_type", "status",
        money("revenue").alias("revenue_usd"), money(contracted).alias("contracted_revenue_usd"),
        money(F.col("revenue") - F.col("cost")).alias("actual_profit_usd"),
        money(contracted * F.col("target_margin_pct")).alias("target_profit_usd"))
    gap = F.col("actual_profit_usd") - F.col("target_profit_usd")
    rate = F.col("revenue_usd") - F.col("contracted_revenue_usd")
    return values.select("*", gap.cast(MONEY).alias("gap_usd"), rate.cast(MONEY).alias("rate_effect_usd"),
                         (gap - rate).cast(MONEY).alias("cost_effect_usd"))
