"""Management reports on a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from closebook.operators import pnl, receivables, revenue
from tests.builders import d, frame, gl, month, plan, tables

APRIL, MAY, JUNE, JULY, DECEMBER = (month(2026, m) for m in (4, 5, 6, 7, 12))
AS_OF = dt.date(2026, 6, 30)
CUSTOMERS = [{"customer_id": "C1", "customer_name": "Acme", "segment": "SMB", "region_id": "R1"},
             {"customer_id": "C2", "customer_name": "Birch", "segment": "Enterprise", "region_id": "R2"}]


def values(df, *columns):
    """Rows in the order the report gives them."""
    return [tuple(row) for row in df.select(*columns).collect()]


def balance(customer_id, month_start, ending=0, **movements):
    return {"customer_id": customer_id, "month_start": month_start, "region_id": "R1", "opening_mrr_usd": 0,
            "ending_mrr_usd": ending, "recognized_revenue_usd": 0, **movements}


@pytest.fixture(scope="module")
def statement(spark):
    t = tables(
        spark,
        fact_gl_actuals=[gl(month(2025, 8), "A4000", 300), gl(month(2025, 8), "A4010", 100), gl(MAY, "A4000", 50),
                         gl(JUNE, "A4000", 1000), gl(JUNE, "A5000", 400), gl(JUNE, "A6000", 300), gl(JUNE, "A6370", 7)],
        fact_plan=[plan(JUNE, "A4000", 800), plan(JUNE, "A6000", 250), plan(DECEMBER, "A4000", 500),
                   plan(MAY, "A4000", 60, "Q2 Forecast"), plan(JUNE, "A4000", 1000, "Q2 Forecast"),
                   plan(DECEMBER, "A4000", 700, "Q2 Forecast")])
    return t, pnl.monthly_pnl(t)


def test_past_due_balances_and_days_of_sales(spark):
    def invoice(i, customer, days_past_due, outstanding):
        return {"invoice_id": i, "customer_id": customer, "as_of_date": AS_OF, "outstanding_usd": outstanding,
                "due_date": AS_OF - dt.timedelta(days=days_past_due)}

    t = tables(spark, dim_customer=CUSTOMERS,
               fact_invoice=[invoice("I1", "C1", 10, 100), invoice("I2", "C1", 40, 50), invoice("I3", "C2", 5, 200),
                             invoice("I4", "C1", -9, 1000)],
               fact_gl_actuals=[gl(month(2026, 3), "A4000", 5000), gl(APRIL, "A4000", 300), gl(JUNE, "A4000", 600)],
               fact_plan=[plan(JUNE, "A4000", 9999)])
    aging = receivables.ar_aging(t)
    assert values(receivables.past_due_customers(aging), "past_due_rank", "customer_id", "past_due_usd",
                  "past_due_invoices", "oldest_days_past_due") == [(1, "C2", d(200), 1, 5), (2, "C1", d(150), 2, 40)]
    # April to June: 1350 open, 900 of revenue, 91 days.
    assert values(receivables.days_sales_outstanding(aging, pnl.monthly_pnl(t)), "*") == [(d(1350), d(900), 91, 136.5)]


def test_paid_invoices_count_once(spark):
    def paid(i, days, due):
        return {"invoice_id": i, "customer_id": "C1", "invoice_type": "Subscription", "days_to_pay": days,
                "due_date": dt.date(2026, 1, due), "paid_date": dt.date(2026, 1, 21)}

    invoices = frame(spark, "fact_invoice", [paid("I1", 10, 20), paid("I1", 10, 20), paid("I2", 20, 21)])
    result = receivables.payment_behavior(invoices, frame(spark, "dim_customer", CUSTOMERS))
    assert values(result, "*") == [("SMB", "Subscription", 2, 15.0, 20, 0.5)]


def test_kpis_and_snapshot(spark, statement):
    _, monthly = statement
    bridge = revenue.arr_bridge_monthly(frame(spark, "fact_subscription_mrr", [balance("C1", JUNE, 100), balance("C2", JUNE, 50)]))
    staff = frame(spark, "fact_headcount_monthly", [{"month_start": JUNE, "fte": fte} for fte in ("1", "0.5")])
    # Weighted by hours: 90 of 150, not the average of 80% and 20%.
    hours = frame(spark, "fact_utilization_monthly", [
        {"month_start": JUNE, "billable_hours": billable, "available_hours": available} for billable, available in ((80, 100), (10, 50))])
    kpi = pnl.monthly_kpi(monthly, bridge, staff, hours)
    assert values(kpi, "*") == [(JUNE, d(1000), 0.6, d(300), 0.3, d(1800), 2, d("1.5"), 0.6)]
    snapshot = pnl.executive_snapshot(monthly, kpi).first().asDict()
    expected = {"fy2025_revenue_usd": d(400), "fy2025_subscription_share": 0.75, "h1_revenue_usd": d(1050),
                "h1_revenue_vs_budget_usd": d(250), "h1_adjusted_ebitda_usd": d(350),
                "h1_adjusted_ebitda_margin_pct": 0.3333, "fy2026_forecast_revenue_usd": d(1760),
                "fy2026_budget_revenue_usd": d(1300), "ending_arr_usd": d(1800), "total_fte": d("1.5")}
    assert {name: snapshot[name] for name in expected} == expected


def test_scenarios_side_by_side_from_january_of_the_plan_year(statement):
    assert values(pnl.pnl_scenario_comparison(statement[1]), "month_start", "scenario", "total_revenue_usd") == [
        (MAY, "Actual", d(50)), (MAY, "Q2 Forecast", d(60)),
        (JUNE, "Actual", d(1000)), (JUNE, "Budget", d(800)), (JUNE, "Q2 Forecast", d(1000)),
        (DECEMBER, "Budget", d(500)), (DECEMBER, "Q2 Forecast", d(700))]


def test_variances_by_dimension_are_positive_when_favorable(statement):
    cuts = pnl.variance_by_dimension(statement[0])
    columns = ("member_name", "statement_section", "favorable_variance_usd", "favorable_variance_pct")
    by_section = [("Cost of Revenue", d(-400), None), ("Operating Expense", d(-50), -0.2), ("Revenue", d(250), 0.3125)]
    for dimension, member in (("region", "North"), ("department", "Sales"), ("business_line", "Corporate")):
        assert sorted(values(cuts.where(f"dimension = '{dimension}'"), *columns)) == [(member, *row) for row in by_section]


def test_forecast_of_closed_months_against_actuals(statement):
    found = pnl.forecast_actuals_consistency(statement[0]).where("pnl_line = 'Subscription Revenue'")
    assert sorted(values(found, "month_start", "difference_usd", "difference_pct")) == [(MAY, d(10), 0.2), (JUNE, d(0), 0.0)]


def test_customer_revenue_windows(spark):
    t = tables(spark, dim_customer=CUSTOMERS,
               fact_subscription_mrr=[balance("C1", JUNE, 110, recognized_revenue_usd=100),
                                      balance("C1", month(2025, 6), 900, recognized_revenue_usd=900)],
               fact_project_financials=[{"project_id": "P1", "customer_id": "C2", "region_id": "R2",
                                         "month_start": month(2025, 7), "revenue_usd": 300}])
    monthly = revenue.customer_revenue_monthly(t)
    # June 2025 lies just before the trailing twelve months, July 2025 is their first.
    assert sorted(values(revenue.customer_ttm(monthly, t), "revenue_rank", "customer_id", "revenue_ttm_usd", "revenue_share")) == [
        (1, "C2", d(300), 0.75), (2, "C1", d(100), 0.25)]
    assert sorted(values(revenue.segment_mix(monthly), "*")) == [
        ("Enterprise", d(300), 0.75, d(0), 0.0, 1), ("SMB", d(100), 0.25, d(1320), 1.0, 1)]
    assert values(revenue.segment_revenue_vs_prior_year(monthly), "*") == [
        ("SMB", d(900), d(100), d(-800), -0.8889, d(100), d(0))]


def test_lost_and_retained_customers(spark):
    def lost(customer, month_start, churn):
        return balance(customer, month_start, churn_mrr_usd=churn)

    mrr = frame(spark, "fact_subscription_mrr", [lost("C1", MAY, 10), lost("C1", month(2025, 6), 20), lost("C1", JULY, 30),
                                                 lost("C2", JUNE, 5), lost("C2", JUNE, -5)])
    churned = revenue.churned_customers(mrr, frame(spark, "dim_customer", CUSTOMERS))
    assert values(churned, "*") == [("C1", MAY, "Acme", "SMB", d(120))]

    year_ago = month(2025, 6)
    mrr = frame(spark, "fact_subscription_mrr", [balance("C1", year_ago, 100), balance("C2", year_ago, 50),
                                                 balance("C1", JUNE, 130), balance("C3", JUNE, 70)])
    # C1 grew, C2 left, and C3 is new and does not count.
    assert values(revenue.net_revenue_retention(mrr), "*") == [(JUNE, 2, d(1800), d(1560), d(1200), 0.8667, 0.6667)]


def test_trend_starts_in_january_of_the_prior_year(spark):
    mrr = frame(spark, "fact_subscription_mrr", [balance("C1", m, 10) for m in (JUNE, month(2024, 12), month(2025, 1))])
    trend = revenue.arr_trend(revenue.arr_bridge_monthly(mrr))
    assert values(trend, "month_start", "ending_arr_usd", "active_customers") == [(month(2025, 1), d(120), 1), (JUNE, d(120), 1)]
