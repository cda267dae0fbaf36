"""Professional services and workforce: project margins, FTE, utilization, labor cost."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import MONEY, date_lit, fte, money, ratio, sum_where, zero_if_null
from closebook.functions.ranking import top_k


def project_margin(tables) -> DataFrame:
    """Life-to-date revenue, direct costs, margin and realised bill rate per project.

    Financial rows are summed per project first (all months, reversals and
    reposts as stored); gross profit sums the stored column. Projects
    without financials, or whose customer or region does not resolve, are
    left out.
    """
    sums = tables["fact_project_financials"].groupBy("project_id").agg(
        F.sum("revenue_usd").alias("revenue"),
        F.sum("direct_labor_cost_usd").alias("labor"),
        F.sum("subcontractor_cost_usd").alias("subcontractor"),
        F.sum("travel_cost_usd").alias("travel"),
        F.sum("gross_profit_usd").alias("gross_profit"),
        F.sum("billable_hours").alias("hours"))
    project = tables["dim_project"].select(
        "project_id", "customer_id", "region_id", "project_type", "contract_type",
        "start_month", "planned_end_month", "status")
    customer = tables["dim_customer"].select("customer_id", "customer_name", "segment")
    region = tables["dim_region"].select("region_id", "region_name")
    joined = (project.join(sums, "project_id")
              .join(customer, "customer_id")
              .join(region, "region_id"))
    return joined.select(
        "project_id", "customer_name", "segment", "region_name", "project_type",
        "contract_type", "start_month", "planned_end_month", "status",
        money("revenue").alias("revenue_to_date_usd"),
        money("labor").alias("direct_labor_cost_usd"),
        money("subcontractor").alias("subcontractor_cost_usd"),
        money("travel").alias("travel_cost_usd"),
        money("gross_profit").alias("gross_profit_usd"),
        ratio("gross_profit", "revenue").alias("gross_margin_pct"),
        ratio("revenue", "hours", 2).cast(MONEY).alias("realized_bill_rate_usd"))


def project_margin_exceptions(margin: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lowest-margin projects among those at or above the revenue floor."""
    floor = F.lit(Decimal(cfg.margin_exception_min_revenue))
    eligible = margin.where(F.col("revenue_to_date_usd") >= floor)
    order = [F.col("gross_margin_pct").asc_nulls_last(), F.col("project_id").asc()]
    return (top_k(eligible, order, cfg.margin_exceptions, "_rank")
            .orderBy("_rank")
            .select("project_id", "customer_name", "project_type", "contract_type",
                    "revenue_to_date_usd", "gross_margin_pct", "realized_bill_rate_usd"))


def _utilization_by_region(utilization: DataFrame) -> DataFrame:
    return utilization.groupBy("month_start", "region_id").agg(
        F.sum("billable_hours").alias("billable"), F.sum("available_hours").alias("available"))


def headcount_utilization(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """FTE and personnel cost per month, department and region.

    Utilization (billable over available hours of the month and region) is
    reported on the professional services department only.
    """
    groups = tables["fact_headcount_monthly"].groupBy("month_start", "department_id", "region_id").agg(
        F.sum("fte").alias("fte"), F.sum("total_personnel_cost_usd").alias("cost"))
    department = tables["dim_department"].select("department_id", "department_name", "function_group")
    region = tables["dim_region"].select("region_id", "region_name")
    util = _utilization_by_region(tables["fact_utilization_monthly"])
    joined = (groups.join(department, "department_id")
              .join(region, "region_id")
              .join(util, ["month_start", "region_id"], "left"))
    services = F.col("department_id") == cfg.services_department_id
    return joined.select(
        "month_start", "department_name", "function_group", "region_name",
        fte("fte").alias("fte"),
        money("cost").alias("personnel_cost_usd"),
        F.when(services, ratio("billable", "available")).alias("services_utilization_pct"))


def headcount_trend(headcount: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG,
                    utilization: DataFrame | None = None) -> DataFrame:
    """Monthly staffing from the trend start.

    FTE sums the already rounded department-region values; utilization is
    the highest regional services value of the month, not a weighted one.
    Given the utilization facts, utilization is instead hours-weighted
    (billable over available hours of the month, all regions).
    """
    services = F.col("department_name") == cfg.services_department_name
    trend = (headcount.where(F.col("month_start") >= date_lit(cfg.trend_start))
             .groupBy("month_start")
             .agg(F.sum("fte").cast("decimal(18,1)").alias("total_fte"),
                  sum_where(services, "fte").cast("decimal(18,1)").alias("services_fte"),
                  money(sum_where(services, "personnel_cost_usd")).alias("services_personnel_cost_usd"),
                  F.max("services_utilization_pct").alias("services_utilization_pct")))
    if utilization is not None:
        weighted = utilization.groupBy("month_start").agg(
            ratio(F.sum("billable_hours"), F.sum("available_hours")).alias("weighted"))
        trend = (trend.join(weighted, "month_start", "left")
                 .withColumn("services_utilization_pct", F.col("weighted")).drop("weighted"))
    return trend.orderBy("month_start")


def loaded_personnel_cost(headcount: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each employee-month's loaded cost from salary and bonus at fixed employer rates."""
    salary = F.col("monthly_base_salary_usd")
    benefits = money(salary * F.lit(Decimal(cfg.benefits_rate)))
    taxes = money(salary * F.lit(Decimal(cfg.payroll_tax_rate)))
    total = (salary + F.col("bonus_accrual_usd") + benefits + taxes).cast(MONEY)
    return headcount.select(
        "employee_id", "month_start", "department_id", "monthly_base_salary_usd",
        "bonus_accrual_usd",
        benefits.alias("derived_benefits_usd"),
        taxes.alias("derived_payroll_taxes_usd"),
        total.alias("derived_total_usd"),
        F.col("total_personnel_cost_usd").alias("stored_total_usd"),
        (F.col("total_personnel_cost_usd") - total).cast(MONEY).alias("difference_usd"))


def allocate_project_labor(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services payroll allocated to projects by billable hours.

    The month's rate is services personnel cost over available hours, so the
    cost of internal and bench hours stays unallocated.
    """
    payroll = (tables["fact_headcount_monthly"]
               .where(F.col("department_id") == cfg.services_department_id)
               .groupBy("month_start").agg(F.sum("total_personnel_cost_usd").alias("cost")))
    hours = tables["fact_utilization_monthly"].groupBy("month_start").agg(
        F.sum("available_hours").alias("available"))
    rate = payroll.join(hours, "month_start")
    projects = tables["fact_project_financials"].groupBy("project_id", "month_start").agg(
        F.sum("billable_hours").alias("billable"), F.sum("direct_labor_cost_usd").alias("stored"))
    joined = projects.join(rate, "month_start", "left")
    # billable x cost / available, multiplied before dividing so the one
    # rounding happens at the end, on an exact product.
    product = F.col("billable").cast("decimal(12,2)") * F.col("cost").cast("decimal(18,2)")
    allocated = F.try_divide(product, F.col("available").cast("decimal(14,2)"))
    return joined.select(
        "project_id", "month_start",
        F.col("billable").cast(MONEY).alias("billable_hours"),
        ratio("cost", "available").alias("cost_per_available_hour"),
        money(allocated).alias("allocated_labor_usd"),
        money("stored").alias("stored_labor_usd"))


def project_revenue_vs_prior_year(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-half revenue of every project against the prior year's first half.

    Projects keep their row when they, their customer or their region are
    unknown, so the changes add up to the change in all project revenue.
    """
    month = F.col("month_start")
    (start, end), (prior_start, prior_end) = cfg.ytd_window, cfg.prior_ytd_window
    current = month.between(date_lit(start), date_lit(end))
    prior = month.between(date_lit(prior_start), date_lit(prior_end))
    sums = tables["fact_project_financials"].where(current | prior).groupBy("project_id").agg(
        sum_where(prior, "revenue_usd").alias("prior"), sum_where(current, "revenue_usd").alias("current"))
    project = tables["dim_project"].select(
        "project_id", "customer_id", "region_id", "project_type", "status", "start_month")
    customer = tables["dim_customer"].select("customer_id", "customer_name")
    region = tables["dim_region"].select("region_id", "region_name")
    change = F.col("current") - F.col("prior")
    return (sums.join(project, "project_id", "left").join(customer, "customer_id", "left")
            .join(region, "region_id", "left").select(
                "project_id", "customer_name", "region_name", "project_type", "status", "start_month",
                money("prior").alias(f"h1_{cfg.prior_year}_revenue_usd"),
                money("current").alias(f"h1_{cfg.plan_year}_revenue_usd"),
                money(change).alias("change_usd"), ratio(change, "prior").alias("change_pct")))


def services_backlog(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contract value of open projects not yet earned, by region and project type.

    A project that has earned more than its contract counts as overrun and
    does not reduce the backlog of others.
    """
    earned = tables["fact_project_financials"].groupBy("project_id").agg(F.sum("revenue_usd").alias("earned"))
    region = tables["dim_region"].select("region_id", "region_name")
    opened = (tables["dim_project"].where(F.col("status") == "In Progress")
              .join(earned, "project_id", "left").join(region, "region_id", "left")
              .withColumn("earned", zero_if_null("earned"))
              .withColumn("left", F.col("contract_value_usd") - F.col("earned")))
    late = F.col("planned_end_month") <= date_lit(cfg.closing_month)
    return opened.groupBy("region_name", "project_type").agg(
        F.count(F.lit(1)).alias("project_count"),
        money(F.sum("contract_value_usd")).alias("contract_value_usd"),
        money(F.sum("earned")).alias("revenue_to_date_usd"),
        money(sum_where(F.col("left") > 0, "left")).alias("backlog_usd"),
        money(sum_where(F.col("left") < 0, -F.col("left"))).alias("overrun_usd"),
        money(sum_where((F.col("left") > 0) & late, "left")).alias("late_backlog_usd"))
