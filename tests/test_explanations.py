"""Explanations and suspected errors: small made-up tables with results worked out by hand or by full search."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from closebook.operators import double_payments, forecasting, projects, revenue
from closebook.operators.drilldown import DIMENSIONS, variance_cells, variance_drilldown
from closebook.operators.id_suggestions import unresolved_id_suggestions
from closebook.operators.pnl import gross_margin_bridge, monthly_pnl
from closebook.operators.reconciliation import tie_out_breaks
from closebook.operators.restatement import pnl_as_reported
from closebook.plans import monthly_review
from tests.builders import d, frame, gl, month, plan, tables

JUN = month(2026, 6)


def steps_by_full_search(cells: dict[tuple, int]) -> list[tuple]:
    cells, total, steps = dict(cells), sum(map(abs, cells.values())), []
    while sum(map(abs, cells.values())) * 100 > 20 * total:
        found = []
        for size in range(1, 5):
            for fixed in combinations(range(4), size):
                for values in {tuple(cell[i] for i in fixed) for cell in cells}:
                    own = [cell for cell in cells if tuple(cell[i] for i in fixed) == values]
                    net, gross = sum(cells[c] for c in own), sum(abs(cells[c]) for c in own)
                    if abs(net) * 100 >= 90 * gross:
                        found.append((-abs(net), size, fixed, values, net, own))
        _, _, fixed, values, net, own = min(found, key=lambda f: f[:4])
        named = dict(zip(fixed, values))
        steps.append((*[named.get(i, "All") for i in range(4)], len(own), net))
        for cell in own:
            del cells[cell]
    return steps + [("Rest",) * 4 + (len(cells), sum(cells.values()))]


@pytest.mark.parametrize("seed", range(6))
def test_drilldown_equals_a_full_search(spark, seed):
    rng = random.Random(seed)
    cells = {(f"A{rng.randrange(4)}", f"D{rng.randrange(3)}", f"R{rng.randrange(3)}", rng.choice("XY")):
             rng.choice([-500, -100, -7, 0, 3, 100, 100, 900]) for _ in range(rng.choice([0, 1, 25]))}
    frame_ = spark.createDataFrame([(*c, d(v)) for c, v in cells.items()],
                                   ", ".join(f"{n} string" for n in DIMENSIONS) + ", variance decimal(18,2)")
    found = variance_drilldown(frame_).orderBy("step").collect()
    assert [tuple(r)[1:] for r in found] == [(*s[:5], d(s[5])) for s in steps_by_full_search(cells)]
    assert [r["step"] for r in found] == list(range(1, len(found) + 1))


def test_drilldown_adds_up_to_the_variance(spark, sf001):
    found = monthly_review.variance_drilldown(spark, sf001)
    variance = monthly_review.variance_ytd(spark, sf001)
    assert (found.agg(F.sum("favorable_variance_usd")).first()[0]
            == variance.agg(F.sum("favorable_variance_usd")).first()[0])


def test_variance_cells_take_the_account_for_a_missing_business_line(spark):
    t = tables(spark, fact_gl_actuals=[gl(JUN, "A4000", 90, business_line=None), gl(JUN, "A6000", 30)],
               fact_plan=[plan(JUN, "A4000", 100), plan(JUN, "A6000", 10)])
    assert {(r["account_id"], r["business_line"], r["variance"]) for r in variance_cells(t).collect()} == {
        ("A4000", "Corporate", d(-10)), ("A6000", "Corporate", d(-20))}


def test_reports_do_not_see_later_loads(spark, sf001):
    t = tables(spark, fact_gl_actuals=[
        gl(month(2026, 4), "A4000", 10, loaded_at=dt.datetime(2026, 5, 12, 23, 59)),
        gl(month(2026, 4), "A4000", 5, loaded_at=dt.datetime(2026, 5, 13)),
        gl(month(2026, 4), "A6000", 2, loaded_at=dt.datetime(2026, 7, 12)),
        gl(month(2026, 4), "A6000", 100, loaded_at=dt.datetime(2026, 7, 13))])
    found = {r["report_month"].month: tuple(r)[2:] for r in pnl_as_reported(t).collect()}
    assert found == {4: (d(10), d(10), d(10), None, None), 5: (d(15), d(15), d(15), d(5), d(5)),
                     6: (d(15), d(15), d(13), d(0), d(-2))}
    # The given tables have no load after the last close.
    last = monthly_review.pnl_as_reported(spark, sf001).where("report_month = '2026-06-01'").select(
        "month_start", "total_revenue_usd", "gross_profit_usd", "adjusted_ebitda_usd")
    actual = monthly_pnl(monthly_review.tables_at(spark, sf001), scenarios=("Actual",)).select(last.columns)
    assert last.exceptAll(actual).isEmpty() and actual.where("month_start <= '2026-06-01'").exceptAll(last).isEmpty()


def test_margin_effects_by_hand(spark):
    def year(y, sub, services, hosting, labor):
        return [gl(month(y, 6), a, v) for a, v in (("A4000", sub), ("A4010", services), ("A5000", hosting), ("A5020", labor))]

    hours = [{"employee_id": "E", "month_start": month(y, 6), "available_hours": 100, "billable_hours": b}
             for y, b in ((2025, 50), (2026, 80))]
    t = tables(spark, fact_gl_actuals=year(2025, 80, 20, 16, 10) + year(2026, 60, 40, 15, 20), fact_utilization_monthly=hours)
    # Margins: subscription 80 % then 75 %, services 50 % both years; services share 20 % then 40 %.
    assert [tuple(r)[1:] for r in gross_margin_bridge(t).collect()] == [
        (0.65, 0.74, -0.09, -0.06, -0.03, 0.0, 0.075, -0.075)]


def test_double_payments_equal_a_comparison_of_all_lines(spark, monkeypatch):
    monkeypatch.setattr(double_payments, "RANGE_CENTS", 20)
    rng = random.Random(5)
    lines = [gl(JUN, "A6000", d(rng.randrange(100, 220)) / 100, gl_line_id=i, vendor_id=rng.choice(["V1", "V1", "V2", None]),
                region_id=rng.choice(["R1", None]), posting_date=dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(150)))
             for i in range(400)]
    expected = {}
    for b in lines:
        earlier = [(a["posting_date"], a["gl_line_id"]) for a in lines if b["vendor_id"] and a["vendor_id"] == b["vendor_id"]
                   and a["region_id"] == b["region_id"] and abs(a["amount_usd"] - b["amount_usd"]) <= d("0.05")
                   and (a["posting_date"], a["gl_line_id"]) < (b["posting_date"], b["gl_line_id"])
                   and (b["posting_date"] - a["posting_date"]).days <= 30]
        if earlier:
            expected[b["gl_line_id"]] = max(earlier)
    found = double_payments.suspected_double_payments(frame(spark, "fact_gl_actuals", lines + lines[:50])).collect()
    assert {r["gl_line_id"]: (r["earlier_posting_date"], r["earlier_gl_line_id"]) for r in found} == expected
    assert len(found) == len(expected) > 50


def test_suggested_ids(spark):
    def customer(i):
        return {"customer_id": i, "region_id": "R1"}

    t = tables(spark, dim_customer=[customer(i) for i in ("C1000", "C2000", "C2001")],
               fact_subscription_mrr=[{"customer_id": i} for i in (" c1000", " c1000", "C20012", "C200", "X99999", "")])
    found = {r["unresolved_id"]: tuple(r)[2:] for r in unresolved_id_suggestions(t).where("parent_table = 'dim_customer'").collect()}
    assert found == {" c1000": (2, "C1000", 0, 1), "C20012": (1, "C2001", 1, 1), "C200": (1, None, 1, 2),
                     "X99999": (1, None, None, 0), "": (1, None, None, 0)}


def test_survival_counts_present_customers_as_unfinished(spark):
    def customer(i, start, churn=None):
        return {"customer_id": i, "segment": "SMB", "contract_start_month": start, "churn_month": churn}

    rows = [customer("C1", month(2026, 3), month(2026, 5)), customer("C2", month(2026, 3), month(2026, 7)),
            customer("C3", month(2026, 5)), customer("C4", month(2026, 6), month(2026, 6)),
            customer("C5", month(2026, 8)), customer("C6", month(2026, 4), month(2026, 3))]
    found = revenue.customer_survival(frame(spark, "dim_customer", rows)).orderBy("age_months").collect()
    assert [tuple(r)[1:4] for r in found] == [(0, 4, 1), (1, 3, 0), (2, 2, 1), (3, 1, 0)]
    assert [r["survival_rate"] for r in found] == [0.75, 0.75, 0.375, 0.375]


def test_forecasts_use_no_later_month(spark):
    rows = [gl(month(2023 + i // 12, i % 12 + 1), "A4000", 100 + i * i) for i in range(42) if i != 30]
    level, trend, expected = 100.0, 0.0, {}
    for i in range(1, 42):
        y = float(100 + i * i) if i != 30 else 0.0
        level, trend, old = 0.5 * y + 0.5 * (level + trend), trend, level
        trend = 0.1 * (level - old) + 0.9 * trend
        expected[month(2023 + i // 12, i % 12 + 1)] = (level, trend)

    def forecasts(lines):
        found = forecasting.revenue_forecast_backtest(tables(spark, fact_gl_actuals=lines)).collect()
        return {(r["cutoff_month"], r["month_start"]): r for r in found}

    found = forecasts(rows)
    assert len(found) == 19 * 6
    for (cutoff, at), row in found.items():
        ahead = (at.year - cutoff.year) * 12 + at.month - cutoff.month
        assert row["forecast_usd"] == pytest.approx(expected[cutoff][0] + ahead * expected[cutoff][1], rel=1e-12)
        assert (row["actual_usd"] is None) == (at > JUN) and (row["error_pct"] is None) == (at > JUN or at == month(2025, 7))
    changed = forecasts(rows[:-1] + [gl(JUN, "A4000", 10**6)])
    assert all(changed[key]["forecast_usd"] == row["forecast_usd"] for key, row in found.items() if key[0] < JUN)


def test_project_plans_and_invoices_by_hand(spark):
    def project(i, **more):
        return {"project_id": i, "customer_id": "C1", "region_id": "R9", "start_month": month(2026, 1),
                "planned_end_month": month(2026, 4), "contract_value_usd": 100, "blended_bill_rate_usd": 10,
                "target_margin_pct": "0.25", **more}

    def revenue_row(i, m, amount, **more):
        return {"project_id": i, "month_start": month(2026, m), "revenue_usd": amount, "billable_hours": 10,
                "direct_labor_cost_usd": 30, "subcontractor_cost_usd": 0, "travel_cost_usd": 0, **more}

    def invoice(i, project_id, amount):
        return {"invoice_id": i, "project_id": project_id, "invoice_type": "Professional Services", "invoice_amount_usd": amount}

    t = tables(spark, dim_customer=[{"customer_id": "C1", "customer_name": "One"}],
               dim_project=[project("P1"), project("P2"), project("P3", planned_end_month=None), project("P4")],
               fact_project_financials=[revenue_row("P1", 1, 0), revenue_row("P1", 4, 60), revenue_row("P1", 5, 60),
                                        revenue_row("P2", 1, 50)],
               fact_invoice=[invoice("I1", "P1", 60), invoice("I1", "P1", 60), invoice("I2", "P2", 70), invoice("I3", None, 5)])
    late = {r["project_id"]: (r["months_late"], r["delayed_revenue_usd"], r["region_name"])
            for r in projects.late_project_starts(t).collect()}
    assert late == {"P1": (3, d(75), None), "P3": (6, None, None), "P4": (6, d(100), None)}
    unbilled = {r["project_id"]: (r["customer_name"], r["unbilled_usd"], r["oldest_unbilled_month"])
                for r in projects.unbilled_services_revenue(t).collect()}
    assert unbilled == {"P1": ("One", d(60), month(2026, 5)), "P2": ("One", d(-20), None), None: (None, d(-5), None)}
    gap = {r["project_id"]: tuple(r)[6:] for r in projects.project_target_margin_gap(t).collect()}
    # P1: 30 hours at 10 planned 75 of profit; earned 120 at a cost of 90.
    assert gap == {"P1": (d(120), d(300), d(30), d(75), d(-45), d(-180), d(135)),
                   "P2": (d(50), d(100), d(20), d(25), d(-5), d(-50), d(45))}
