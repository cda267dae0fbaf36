"""Reports on a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from closebook.operators import pnl, receivables, revenue, services, validation, workforce
from closebook.operators.quarantine import write_ledger_parts
from tests.builders import d, frame, gl, month, plan, tables

JUNE, MAY = month(2026, 6), month(2026, 5)


def values(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_project_margin_sums_reversals_and_applies_the_revenue_floor(spark):
    def month_of(project, revenue_usd, profit, hours):
        return {"project_id": project, "month_start": JUNE, "revenue_usd": revenue_usd, "gross_profit_usd": profit,
                "billable_hours": hours}

    t = tables(spark, dim_customer=[{"customer_id": "C1", "customer_name": "Acme"}],
               dim_project=[{"project_id": p, "customer_id": "C1", "region_id": "R1"} for p in ("P1", "P2", "P3")],
               fact_project_financials=[month_of("P1", 150000, 30000, 1000), month_of("P1", -50000, -5000, -200),
                                        month_of("P2", "99999.99", 0, 0)])
    margin = services.project_margin(t)
    assert values(margin, "project_id", "gross_margin_pct", "realized_bill_rate_usd") == [
        ("P1", 0.25, d(125)), ("P2", 0.0, None)]
    assert values(services.project_margin_exceptions(margin), "project_id") == [("P1",)]


def test_revenue_mix_and_outlook(spark):
    t = tables(spark, fact_gl_actuals=[gl(MAY, "A4000", 200), gl(JUNE, "A4000", 100), gl(JUNE, "A4010", 100)],
               fact_plan=[plan(JUNE, "A4000", 200), plan(month(2026, 12), "A4000", 150, "Q2 Forecast")])
    statement = pnl.monthly_pnl(t)
    assert values(pnl.revenue_mix(statement), "calendar_year", "subscription_share", "services_share") == [(2026, 0.75, 0.25)]
    assert ("total_revenue_usd", d(-50), -0.25) in values(
        pnl.full_year_outlook(statement), "measure_name", "variance_usd", "variance_pct")


def test_recognised_revenue_rounds_half_a_cent_up(spark):
    mrr = frame(spark, "fact_subscription_mrr", [
        {"customer_id": "C1", "month_start": JUNE, "opening_mrr_usd": 100, "ending_mrr_usd": "100.01",
         "recognized_revenue_usd": 100}])
    assert values(revenue.recognize_subscription_revenue(mrr), "derived_revenue_usd", "difference_usd") == [
        (d("100.01"), d("-0.01"))]


def test_out_of_range_rows(spark):
    invoices = frame(spark, "fact_invoice", [
        {"invoice_id": "ok", "invoice_amount_usd": 5, "amount_paid_usd": 5, "outstanding_usd": 0},
        {"invoice_id": "credit", "invoice_amount_usd": -5}, {"invoice_id": "unknown"},
        {"invoice_id": "overpaid", "invoice_amount_usd": 5, "amount_paid_usd": 6, "outstanding_usd": 0}])
    assert values(validation.invalid_invoice_rows(invoices), "invoice_id") == [("credit",), ("overpaid",)]
    hours = frame(spark, "fact_utilization_monthly", [
        {"employee_id": "ok", "utilization_rate": 1}, {"employee_id": "rate", "utilization_rate": "1.0001"},
        {"employee_id": "bench", "bench_hours": -1}])
    assert values(validation.invalid_utilization_rows(hours), "employee_id") == [("bench",), ("rate",)]


def test_invoice_terms(spark):
    customer = frame(spark, "dim_customer", [{"customer_id": "C1", "payment_terms_days": 30}])
    invoices = frame(spark, "fact_invoice", [
        {"invoice_id": i, "customer_id": "C1", "issue_date": MAY, "due_date": due}
        for i, due in (("ok", dt.date(2026, 5, 31)), ("late", JUNE), ("none", None))])
    assert values(validation.invoice_terms_check(invoices, customer), "invoice_id") == [("late",), ("none",)]


def test_receipts_follow_each_customers_habit(spark):
    def invoice(i, customer, issued, **more):
        return {"invoice_id": i, "customer_id": customer, "issue_date": issued, "invoice_amount_usd": 1, **more}

    rows = [invoice("1", "C1", MAY, days_to_pay=10), invoice("2", "C1", MAY, days_to_pay=11),
            invoice("3", "C1", dt.date(2026, 7, 21), outstanding_usd=5), invoice("4", "C2", dt.date(2026, 6, 20), outstanding_usd=7),
            invoice("5", "C2", dt.date(2026, 6, 19), outstanding_usd=9)]
    forecast = receivables.collections_forecast(frame(spark, "fact_invoice", rows + rows))
    assert sorted(map(tuple, forecast.collect())) == [
        (month(2026, 7), 2, d(16), d(9)), (month(2026, 8), 1, d(5), d(0))]


def test_deferred_revenue_leaves_no_remainder(spark):
    invoice = {"invoice_id": "1", "customer_id": "C1", "invoice_type": "Subscription", "issue_date": dt.date(2026, 1, 15),
               "invoice_amount_usd": 100}
    schedule = receivables.deferred_revenue_schedule(
        frame(spark, "fact_invoice", [invoice, invoice]),
        frame(spark, "dim_customer", [{"customer_id": "C1", "billing_cadence": "Quarterly"}]))
    assert [tuple(map(str, row)) for row in schedule.orderBy("month_start").collect()] == [
        ("2026-01-01", "0.00", "100.00", "33.33", "66.67"), ("2026-02-01", "66.67", "0.00", "33.34", "33.33"),
        ("2026-03-01", "33.33", "0.00", "33.33", "0.00")]


def test_payroll_against_register_and_plan(spark):
    def paid(employee, period, cost=60):
        return {"employee_id": employee, "month_start": period, "department_id": "D00", "region_id": "R1", "fte": 1,
                "total_personnel_cost_usd": cost}

    employees = frame(spark, "dim_employee", [{"employee_id": "E1", "hire_month": MAY, "department_id": "D00"},
                                              {"employee_id": "E2", "hire_month": JUNE, "department_id": "D03"}])
    payroll = frame(spark, "fact_headcount_monthly", [paid("E1", JUNE), paid("E2", MAY, 7), paid("E2", JUNE), paid("E9", JUNE, 5)])
    assert sorted(map(tuple, workforce.payroll_roster_check(employees, payroll).collect())) == [
        ("E1", MAY, "Missing from payroll", "D00", d(0)), ("E2", MAY, "Paid outside employment", "D03", d(7)),
        ("E9", JUNE, "Not in register", None, d(5))]
    staffing = frame(spark, "fact_headcount_plan", [
        {"month_start": JUNE, "department_id": "D00", "region_id": "R1", "planned_fte": 4, "planned_cost_usd": 200}])
    effects = workforce.staffing_plan_variance(payroll, staffing)
    assert values(effects, "month_start", "cost_variance_usd", "staffing_effect_usd", "pay_effect_usd") == [
        (MAY, d(-7), d(-7), d(0)), (JUNE, d(75), d(50), d(25))]


def test_hired_and_gone_in_one_month_counts_as_both(spark):
    first = month(2023, 1)
    employees = frame(spark, "dim_employee", [
        {"employee_id": "E1", "hire_month": month(2020, 5), "department_id": "D00"},
        {"employee_id": "E2", "hire_month": first, "end_month": first, "department_id": "D00"},
        {"employee_id": "E3", "hire_month": first, "end_month": month(2022, 1), "department_id": "D01"}])
    rows = {row["month_start"]: tuple(row)[1:] for row in workforce.workforce_movements(employees).collect()}
    assert len(rows) == 42
    assert rows[first] == ("D00", 1, 1, 1, 1, 1.0) and rows[month(2024, 1)] == ("D00", 1, 0, 0, 1, 0.0)


def test_customers_without_closing_arr_are_lost(spark):
    def billed(customer, period, amount, ending=0):
        return {"customer_id": customer, "month_start": period, "region_id": "R1", "recognized_revenue_usd": amount,
                "ending_mrr_usd": ending}

    t = tables(spark, dim_customer=[{"customer_id": c, "segment": "SMB"} for c in ("C1", "C2", "C3")],
               fact_subscription_mrr=[billed("C1", month(2025, 6), 10), billed("C1", MAY, 20), billed("C2", JUNE, 5, 5),
                                      billed("C3", month(2025, 1), 8), billed("C3", JUNE, 6, 6)])
    bridge = revenue.revenue_change_bridge(revenue.customer_revenue_monthly(t))
    assert values(bridge, "driver", "customer_count", "change_usd") == [
        ("Decline", 1, d(-2)), ("Lost", 1, d(10)), ("New", 1, d(5))]


def test_both_parts_of_the_ledger_are_replaced(spark, scratch_dir):
    rows = [gl(JUNE, "A4000", 1, gl_line_id=1), gl(JUNE, "a4000 ", 2, gl_line_id=2, region_id=None)]
    folder = f"{scratch_dir}/parts"
    assert values(write_ledger_parts(tables(spark, fact_gl_actuals=rows), folder), "gl_line_id", "reasons") == [(2, "account,region")]
    assert values(spark.read.parquet(f"{folder}/status=accepted"), "gl_line_id", "amount_usd") == [(1, Decimal(1))]
    assert write_ledger_parts(tables(spark, fact_gl_actuals=rows[:1]), folder).count() == 0
