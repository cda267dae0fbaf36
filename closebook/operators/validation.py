"""Row-level validation: accounting identities and out-of-range rows.

An identity check reduces a table to one row of partial aggregates, so it
costs one scan and no shuffle of the data. A residual exactly at the
tolerance passes; a NULL operand makes the residual NULL, which neither
fails nor sets the maximum.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_TYPE = "decimal(18,4)"


def check_equation(df: DataFrame, name: str, residual: Column, tolerance: str) -> DataFrame:
    """Largest absolute residual and rows strictly above tolerance."""
    tol = Decimal(tolerance)
    return df.agg(
        F.max(F.abs(residual)).alias("max_difference"),
        F.count_if(F.abs(residual) > tol).alias("failing_rows"),
    ).select(
        F.lit(name).alias("check_name"),
        F.col("max_difference").cast(CHECK_TYPE),
        F.lit(tol).cast(CHECK_TYPE).alias("tolerance"),
        F.col("failing_rows").cast("bigint"))


def check_region_weights(region: DataFrame, tolerance: str = "0.0001") -> DataFrame:
    """Region revenue weights should sum to one."""
    tol = Decimal(tolerance)
    gap = F.abs(F.sum("revenue_weight") - F.lit(Decimal("1")))
    return region.agg(gap.alias("gap")).select(
        F.lit("Region weights equal 1.0").alias("check_name"),
        F.col("gap").cast(CHECK_TYPE).alias("max_difference"),
        F.lit(tol).cast(CHECK_TYPE).alias("tolerance"),
        F.when(F.col("gap") > tol, 1).otherwise(0).cast("bigint").alias("failing_rows"))


def _c(name):
    return F.col(name)


def check_mrr_rollforward(mrr: DataFrame) -> DataFrame:
    """Ending MRR = opening + new + expansion - contraction - churn, to 0.011."""
    residual = _c("ending_mrr_usd") - (_c("opening_mrr_usd") + _c("new_mrr_usd") + _c("expansion_mrr_usd")
                                       - _c("contraction_mrr_usd") - _c("churn_mrr_usd"))
    return check_equation(mrr, "MRR roll-forward", residual, "0.011")


def check_invoice_balance(invoice: DataFrame) -> DataFrame:
    """Invoice amount - paid - outstanding = 0, to 0.01."""
    residual = _c("invoice_amount_usd") - _c("amount_paid_usd") - _c("outstanding_usd")
    return check_equation(invoice, "invoice_outstanding_equation", residual, "0.01")


def check_personnel_cost(headcount: DataFrame) -> DataFrame:
    """Total personnel cost = salary + bonus + benefits + payroll taxes, to 0.021."""
    residual = _c("total_personnel_cost_usd") - (_c("monthly_base_salary_usd") + _c("bonus_accrual_usd")
                                                 + _c("benefits_usd") + _c("payroll_taxes_usd"))
    return check_equation(headcount, "Headcount personnel-cost equation", residual, "0.021")


def check_utilization_hours(utilization: DataFrame) -> DataFrame:
    """Available hours = billable + internal + bench, to 0.11."""
    residual = _c("available_hours") - (_c("billable_hours") + _c("internal_hours") + _c("bench_hours"))
    return check_equation(utilization, "Utilization hours equation", residual, "0.11")


def check_project_profit(project_financials: DataFrame) -> DataFrame:
    """Gross profit = revenue - labor - subcontractor - travel, to 0.021."""
    residual = _c("gross_profit_usd") - (_c("revenue_usd") - _c("direct_labor_cost_usd")
                                         - _c("subcontractor_cost_usd") - _c("travel_cost_usd"))
    return check_equation(project_financials, "Project gross-profit equation", residual, "0.021")


def row_equation_checks(tables) -> DataFrame:
    """The six accounting identities of the source data, one row each."""
    checks = [
        check_region_weights(tables["dim_region"]),
        check_mrr_rollforward(tables["fact_subscription_mrr"]),
        check_invoice_balance(tables["fact_invoice"]),
        check_personnel_cost(tables["fact_headcount_monthly"]),
        check_utilization_hours(tables["fact_utilization_monthly"]),
        check_project_profit(tables["fact_project_financials"]),
    ]
    return reduce(DataFrame.unionByName, checks)


def invalid_fte_rows(headcount: DataFrame) -> DataFrame:
    """Headcount rows with FTE at or below zero or above one (NULL is not returned)."""
    return headcount.where((_c("fte") <= 0) | (_c("fte") > 1))


def _any_true(tests) -> Column:
    """True when some test is true; NULL tests count as not failing."""
    return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests])


def invalid_utilization_rows(utilization: DataFrame) -> DataFrame:
    """Utilization rows with negative hours or a rate outside [0, 1]."""
    hours = ["available_hours", "billable_hours", "internal_hours", "bench_hours"]
    rate = _c("utilization_rate")
    return utilization.where(_any_true([_c(h) < 0 for h in hours] + [rate < 0, rate > 1]))


def invalid_invoice_rows(invoice: DataFrame) -> DataFrame:
    """Invoices with a negative amount, paid or outstanding value, or paid above the amount."""
    return invoice.where(_any_true([
        _c("invoice_amount_usd") < 0, _c("amount_paid_usd") < 0, _c("outstanding_usd") < 0,
        _c("amount_paid_usd") > _c("invoice_amount_usd")]))


def invoice_terms_check(invoice: DataFrame, customer: DataFrame) -> DataFrame:
    """Invoices whose due date is missing or is not issue date plus the customer's terms."""
    joined = invoice.join(customer.select("customer_id", "payment_terms_days"), "customer_id")
    expected = F.date_add("issue_date", _c("payment_terms_days"))
    return (joined.where(_c("due_date").isNull() | (_c("due_date") != expected))
            .select("invoice_id", "customer_id", "issue_date", "due_date", "payment_terms_days",
                    expected.alias("expected_due_date")))
