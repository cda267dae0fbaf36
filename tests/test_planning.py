"""Growth budget, reforecast and workforce cost rules on hand-built rows."""

from __future__ import annotations

from closebook.config import ReviewConfig
from closebook.operators import planning, pnl, services
from tests.builders import d, frame, gl, month, plan, tables


def test_growth_budget_and_reforecast(spark):
    cfg = ReviewConfig()
    t = tables(spark, fact_gl_actuals=[gl(month(2025, 8), "A4000", 1000), gl(month(2026, 3), "A4000", 500)],
               fact_plan=[plan(month(2026, 8), "A4000", 1180)])
    budget = {(r["month_start"], r["pnl_line"]): r for r in
              planning.growth_budget(pnl.scenario_pnl_detail(t, cfg, ("Actual",)), cfg).collect()}
    assert len(budget) == 24
    aug = budget[(month(2026, 8), "Subscription Revenue")]
    assert (aug["prior_year_usd"], aug["budget_usd"]) == (d(1000), d(1180))
    assert budget[(month(2026, 1), "Professional Services Revenue")]["budget_usd"] == d(0)
    fc = {(r["month_start"], r["pnl_line"]): r for r in
          planning.reforecast(pnl.scenario_pnl_detail(t, cfg, ("Actual", "Budget")), cfg).collect()}
    assert fc[(month(2026, 8), "Subscription Revenue")]["forecast_usd"] == d("1126.90")
    closed = fc[(month(2026, 3), "Subscription Revenue")]
    assert (closed["base_source"], closed["forecast_usd"]) == ("Actual", d(500))


def test_loaded_cost_and_labor_allocation(spark):
    m = month(2026, 1)
    hc = frame(spark, "fact_headcount_monthly", [
        {"employee_id": "E1", "month_start": m, "department_id": "D03", "region_id": "R1",
         "monthly_base_salary_usd": 10000, "bonus_accrual_usd": 500, "total_personnel_cost_usd": 16000}])
    [row] = services.loaded_personnel_cost(hc).collect()
    assert (row["derived_benefits_usd"], row["derived_payroll_taxes_usd"], row["derived_total_usd"]) == (
        d(1500), d(765), d(12765))
    t = tables(spark, fact_headcount_monthly=hc,
               fact_utilization_monthly=[{"employee_id": "E1", "month_start": m, "region_id": "R1",
                                          "available_hours": 200, "billable_hours": 150}],
               fact_project_financials=[{"project_id": "P1", "month_start": m, "billable_hours": 50,
                                         "direct_labor_cost_usd": 3900}])
    [alloc] = services.allocate_project_labor(t).collect()
    assert alloc["allocated_labor_usd"] == d(4000) and alloc["cost_per_available_hour"] == 80.0


def test_plan_version_filter_and_weighted_utilization(spark):
    jan = month(2026, 1)
    t = tables(spark, fact_plan=[plan(jan, "A4000", 100, version="V1"), plan(jan, "A4000", 120, version="V2")])
    every = pnl.monthly_pnl(t, ReviewConfig(), ("Budget",)).first()
    chosen = pnl.monthly_pnl(t, ReviewConfig(budget_version="V2"), ("Budget",)).first()
    assert every["total_revenue_usd"] == d(220) and chosen["total_revenue_usd"] == d(120)
    util = [{"employee_id": "E1", "month_start": jan, "region_id": "R1", "available_hours": 100, "billable_hours": 90},
            {"employee_id": "E2", "month_start": jan, "region_id": "R2", "available_hours": 300, "billable_hours": 150}]
    hc = [{"employee_id": e, "month_start": jan, "department_id": "D03", "region_id": r, "fte": 1,
           "total_personnel_cost_usd": 10} for e, r in (("E1", "R1"), ("E2", "R2"))]
    t = tables(spark, fact_headcount_monthly=hc, fact_utilization_monthly=util)
    regional = services.headcount_utilization(t)
    assert services.headcount_trend(regional).first()["services_utilization_pct"] == 0.9
    weighted = services.headcount_trend(regional, utilization=t["fact_utilization_monthly"]).first()
    assert weighted["services_utilization_pct"] == 0.6
