"""Income statement, variance and ledger de-duplication on hand-built rows."""

from __future__ import annotations

import datetime as dt

from closebook.config import DEFAULT_CONFIG
from closebook.operators import pnl
from tests.builders import d, gl, month, plan, tables

JAN = month(2026, 1)
FEB = month(2026, 2)


def _month_lines(m):
    return [gl(m, "A4000", 1000), gl(m, "A4010", 200), gl(m, "A5000", 250), gl(m, "A5020", 150),
            gl(m, "A6000", 300), gl(m, "A6200", 200), gl(m, "A6300", 100), gl(m, "A6370", 20)]


def test_monthly_income_statement(spark):
    t = tables(spark, fact_gl_actuals=_month_lines(JAN) + [gl(FEB, "A6300", 100)])
    rows = {r["month_start"]: r for r in pnl.monthly_pnl(t).collect()}
    jan, feb = rows[JAN], rows[FEB]
    assert jan["total_revenue_usd"] == d("1200.00")
    assert jan["gross_profit_usd"] == d("800.00") and jan["gross_margin_pct"] == 0.6667
    assert jan["adjusted_ebitda_usd"] == d("200.00") and jan["adjusted_ebitda_margin_pct"] == 0.1667
    assert jan["operating_income_usd"] == d("180.00")
    assert feb["adjusted_ebitda_usd"] == d("-100.00")
    assert feb["gross_margin_pct"] is None and feb["adjusted_ebitda_margin_pct"] is None


def test_ledger_line_counts_once_as_its_earliest_copy(spark):
    early, late = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    lines = [gl(JAN, "A4000", 100, gl_line_id=7, loaded_at=late),
             gl(JAN, "A4000", 90, gl_line_id=7, loaded_at=early),
             gl(JAN, "A4000", 90, gl_line_id=7, loaded_at=early),   # the same load delivered twice
             gl(JAN, "A4000", 5, gl_line_id=8),
             gl(JAN, "A6999", 50, gl_line_id=9),                     # unmapped account: left out
             gl(JAN, "A4000", 70, gl_line_id=10, region_id=None)]    # NULL region: left out
    t = tables(spark, fact_gl_actuals=lines)
    [row] = pnl.monthly_pnl(t).collect()
    assert row["subscription_revenue_usd"] == d("95.00")


def test_variance_signs_and_zero_budget(spark):
    budget = [plan(JAN, "A4000", 1100), plan(JAN, "A6000", 320), plan(JAN, "A6300", 100)]
    t = tables(spark, fact_gl_actuals=_month_lines(JAN), fact_plan=budget)
    ranked = pnl.variance_ranking(pnl.variance_ytd(t, DEFAULT_CONFIG)).collect()
    by_line = {r["pnl_line"]: r for r in ranked}
    assert "Depreciation & Amortization" not in by_line and len(ranked) == 7
    sub = by_line["Subscription Revenue"]
    assert (sub["favorable_variance_usd"], sub["favorable_variance_pct"], sub["variance_status"]) == (
        d("-100.00"), -0.0909, "Unfavorable")
    sm = by_line["Sales & Marketing"]
    assert (sm["favorable_variance_usd"], sm["favorable_variance_pct"], sm["variance_status"]) == (
        d("20.00"), 0.0625, "Favorable")
    assert by_line["General & Administrative"]["variance_status"] == "Favorable"
    rd = by_line["Research & Development"]
    assert (rd["favorable_variance_usd"], rd["favorable_variance_pct"]) == (d("-200.00"), None)
    magnitudes = [abs(r["favorable_variance_usd"]) for r in ranked]
    assert magnitudes == sorted(magnitudes, reverse=True)


def test_fiscal_rollup_recomputes_margins(spark):
    lines = _month_lines(JAN) + [gl(FEB, "A4000", 1000), gl(FEB, "A5000", 900)]
    t = tables(spark, fact_gl_actuals=lines)
    rows = {(r["grain"], r["period_label"]): r for r in pnl.fiscal_period_rollup(pnl.monthly_pnl(t)).collect()}
    q1 = rows[("quarter", "2026 Q1")]
    assert q1["months"] == 2 and q1["total_revenue_usd"] == d("2200.00")
    assert q1["gross_margin_pct"] == round(900 / 2200, 4)
    assert rows[("year", "FY2026")]["months"] == 2 and ("half", "2026 H1") in rows
