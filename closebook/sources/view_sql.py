"""The nine reporting views as SQL text.

Spark keeps the text of such a view and reads it anew with every query, so a
view always shows the files that its sources have at that time. Labels,
windows and accounts come from the review's configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from closebook.config import ReviewConfig
from closebook.operators import pnl
from closebook.operators.ledger import COPY_ORDER
from closebook.operators.receivables import AGING_BUCKETS, AGING_COLUMNS, OLDEST_BUCKET
from closebook.operators.revenue import BRIDGE_COLUMNS, MOVEMENTS

LEDGER_FACTS = ["month_start", "account_id", "department_id", "region_id", "business_line", "customer_id",
                "project_id", "amount_usd"]


def text(value) -> str:
    """A string or date as an SQL literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'" if isinstance(value, str) else f"DATE '{escaped}'"


def money(expression: str) -> str:
    return f"CAST(ROUND({expression}, 2) AS DECIMAL(18,2))"


def ratio(numerator: str, denominator: str, places: int = 4) -> str:
    n, d = (f"CAST({e} AS DECIMAL(18,2))" for e in (numerator, denominator))
    return f"CAST(ROUND(try_divide({n}, {d}), {places}) AS DOUBLE)"


def total(condition: str, value: str = "amount_usd") -> str:
    return f"COALESCE(SUM({value}) FILTER (WHERE {condition}), 0)"


def _ledger(months: tuple | None) -> str:
    """Ledger lines, each once; given ``months``, those whose counted copy lies in them."""
    order = [c for c in COPY_ORDER if c == "loaded_at" or c == "journal_id" or c in LEDGER_FACTS]
    inside = "TRUE" if months is None else f"month_start BETWEEN {text(months[0])} AND {text(months[1])}"
    once = f"""SELECT * FROM (
        SELECT gl_line_id, {', '.join(order)}, ROW_NUMBER() OVER (
            PARTITION BY gl_line_id ORDER BY {', '.join(f'{c} NULLS LAST' for c in order)}) AS copy
        FROM fact_gl_actuals WHERE {inside}) WHERE copy = 1"""
    if months is None:
        return once
    return f"""SELECT * FROM ({once}) AS line LEFT ANTI JOIN (
        SELECT gl_line_id, MIN(STRUCT(loaded_at, journal_id, month_start)) AS first
        FROM fact_gl_actuals WHERE NOT ({inside}) GROUP BY gl_line_id) AS elsewhere
      ON line.gl_line_id = elsewhere.gl_line_id
        AND elsewhere.first < STRUCT(line.loaded_at, line.journal_id, line.month_start)"""


def _detail(cfg: ReviewConfig, months: tuple | None = None) -> str:
    versions = [(cfg.budget_label, cfg.budget_version), (cfg.forecast_label, cfg.forecast_version)]
    plans = " OR ".join(f"(plan_scenario = {text(label)}" + (f" AND plan_version = {text(version)})" if version else ")")
                        for label, version in versions)
    plan_facts = ", ".join("''" if c in ("customer_id", "project_id") else c for c in LEDGER_FACTS)
    inside = "" if months is None else f" AND month_start BETWEEN {text(months[0])} AND {text(months[1])}"
    return f"""SELECT {', '.join(pnl.DETAIL_COLUMNS)}
      FROM (SELECT {text(cfg.actual_label)} AS scenario, {', '.join(LEDGER_FACTS)} FROM ({_ledger(months)})
            UNION ALL SELECT plan_scenario, {plan_facts} FROM fact_plan WHERE ({plans}){inside})
      JOIN (SELECT account_id, account_code, account_name, statement_section, pnl_line, sort_order FROM dim_account)
        USING (account_id)
      JOIN (SELECT department_id, department_name, function_group FROM dim_department) USING (department_id)
      JOIN (SELECT region_id, region_name FROM dim_region) USING (region_id)"""


def _monthly_pnl() -> str:
    line = {name: total(f"pnl_line = {text(value)}") for name, value in {
        "sub": pnl.SUBSCRIPTION_REVENUE, "svc": pnl.SERVICES_REVENUE, "cos_sub": pnl.COST_OF_SUBSCRIPTION,
        "cos_svc": pnl.COST_OF_SERVICES, "sm": pnl.SALES_MARKETING, "rd": pnl.RESEARCH_DEVELOPMENT,
        "ga": pnl.GENERAL_ADMINISTRATIVE, "da_line": pnl.DEPRECIATION_LINE}.items()}
    section = {name: total(f"statement_section = {text(value)}") for name, value in {
        "rev": pnl.REVENUE, "cor": pnl.COST_OF_REVENUE, "opex": pnl.OPERATING_EXPENSE,
        "da": pnl.DEPRECIATION_SECTION}.items()}
    values = {
        "subscription_revenue_usd": "sub", "services_revenue_usd": "svc", "total_revenue_usd": "rev",
        "cost_of_subscription_usd": "cos_sub", "cost_of_services_usd": "cos_svc", "gross_profit_usd": "rev - cor",
        "sales_marketing_usd": "sm", "research_development_usd": "rd", "general_administrative_usd": "ga",
        "adjusted_ebitda_usd": "rev - cor - opex", "depreciation_amortization_usd": "da_line",
        "operating_income_usd": "rev - cor - opex - da"}
    columns = {name: money(value) for name, value in values.items()} | {
        "month_start": "month_start", "scenario": "scenario", "gross_margin_pct": ratio("rev - cor", "rev"),
        "adjusted_ebitda_margin_pct": ratio("rev - cor - opex", "rev")}
    sums = ", ".join(f"{value} AS {name}" for name, value in (line | section).items())
    return f"""SELECT {', '.join(f'{columns[c]} AS {c}' for c in pnl.PNL_COLUMNS)}
      FROM (SELECT month_start, scenario, {sums} FROM scenario_pnl_detail GROUP BY month_start, scenario)"""


def _arr_bridge() -> str:
    sums = {f"{m}_arr_usd": money(f"SUM({m}_mrr_usd) * 12") for m in MOVEMENTS} | {
        "month_start": "month_start", "active_customers": "COUNT_IF(ending_mrr_usd > 0)"}
    return f"""SELECT {', '.join(f'{sums[c]} AS {c}' for c in BRIDGE_COLUMNS)}
      FROM fact_subscription_mrr GROUP BY month_start"""


def _monthly_kpi(cfg: ReviewConfig) -> str:
    return f"""SELECT month_start, total_revenue_usd, gross_margin_pct, adjusted_ebitda_usd, adjusted_ebitda_margin_pct,
        ending_arr_usd, active_customers, CAST(ROUND(fte, 1) AS DECIMAL(18,1)) AS total_fte,
        {ratio('billable', 'available')} AS services_utilization_pct
      FROM (SELECT * FROM monthly_pnl WHERE scenario = {text(cfg.actual_label)})
      JOIN arr_bridge_monthly USING (month_start)
      LEFT JOIN (SELECT month_start, SUM(fte) AS fte FROM fact_headcount_monthly GROUP BY month_start) USING (month_start)
      LEFT JOIN (SELECT month_start, SUM(billable_hours) AS billable, SUM(available_hours) AS available
                 FROM fact_utilization_monthly GROUP BY month_start) USING (month_start)"""


def _customer_revenue() -> str:
    return f"""SELECT month_start, customer_id, customer_name, segment, industry, region_name,
        {money('sub')} AS subscription_revenue_usd, {money('svc')} AS services_revenue_usd,
        {money('sub + svc')} AS total_revenue_usd, {money('ending * 12')} AS ending_arr_usd
      FROM (SELECT month_start, customer_id, region_id, SUM(sub) AS sub, SUM(svc) AS svc, SUM(ending) AS ending
            FROM (SELECT month_start, customer_id, region_id, recognized_revenue_usd AS sub, 0 AS svc, ending_mrr_usd AS ending
                  FROM fact_subscription_mrr
                  UNION ALL SELECT month_start, customer_id, region_id, 0, revenue_usd, 0 FROM fact_project_financials)
            GROUP BY month_start, customer_id, region_id)
      JOIN (SELECT customer_id, customer_name, segment, industry FROM dim_customer) USING (customer_id)
      JOIN (SELECT region_id, region_name FROM dim_region) USING (region_id)"""


def _project_margin() -> str:
    sums = {"revenue_to_date_usd": "revenue_usd", "direct_labor_cost_usd": "direct_labor_cost_usd",
            "subcontractor_cost_usd": "subcontractor_cost_usd", "travel_cost_usd": "travel_cost_usd",
            "gross_profit_usd": "gross_profit_usd"}
    return f"""SELECT project_id, customer_name, segment, region_name, project_type, contract_type, start_month,
        planned_end_month, status, {', '.join(sums)}, {ratio('gross_profit_usd', 'revenue_to_date_usd')} AS gross_margin_pct,
        CAST({ratio('revenue_to_date_usd', 'hours', 2)} AS DECIMAL(18,2)) AS realized_bill_rate_usd
      FROM (SELECT project_id, SUM(billable_hours) AS hours, {', '.join(f'{money(f"SUM({c})")} AS {n}' for n, c in sums.items())}
            FROM fact_project_financials GROUP BY project_id)
      JOIN dim_project USING (project_id)
      JOIN (SELECT customer_id, customer_name, segment FROM dim_customer) USING (customer_id)
      JOIN (SELECT region_id AS home, region_name FROM dim_region) ON region_id = home"""


def _headcount(cfg: ReviewConfig) -> str:
    keys = "month_start, department_id, region_id"
    return f"""SELECT month_start, department_name, function_group, region_name,
        CAST(ROUND(fte, 1) AS DECIMAL(18,1)) AS fte, {money('cost')} AS personnel_cost_usd,
        IF(department_id = {text(cfg.services_department_id)}, {ratio('billable', 'available')}, NULL) AS services_utilization_pct
      FROM (SELECT {keys}, SUM(fte) AS fte, SUM(total_personnel_cost_usd) AS cost FROM fact_headcount_monthly GROUP BY {keys})
      JOIN (SELECT department_id, department_name, function_group FROM dim_department) USING (department_id)
      JOIN (SELECT region_id, region_name FROM dim_region) USING (region_id)
      LEFT JOIN (SELECT month_start, region_id, SUM(billable_hours) AS billable, SUM(available_hours) AS available
                 FROM fact_utilization_monthly GROUP BY month_start, region_id) USING (month_start, region_id)"""


def _ar_aging() -> str:
    buckets = " ".join(f"WHEN days_past_due <= {most} THEN {text(name)}" for name, most in AGING_BUCKETS)
    return f"""SELECT {', '.join(AGING_COLUMNS)}
      FROM (SELECT *, CAST(DATEDIFF(as_of_date, due_date) AS BIGINT) AS days_past_due,
                   CASE {buckets} ELSE {text(OLDEST_BUCKET)} END AS aging_bucket
            FROM fact_invoice WHERE outstanding_usd > 0)
      JOIN (SELECT customer_id, customer_name, segment, region_id FROM dim_customer) USING (customer_id)
      JOIN (SELECT region_id, region_name FROM dim_region) USING (region_id)"""


def _variance(cfg: ReviewConfig) -> str:
    actual, budget = (total(f"scenario = {text(label)}") for label in (cfg.actual_label, cfg.budget_label))
    return f"""SELECT pnl_line, {money('actual')} AS actual_ytd_usd, {money('budget')} AS budget_ytd_usd,
        {money('gain')} AS favorable_variance_usd, {ratio('gain', 'budget')} AS favorable_variance_pct
      FROM (SELECT pnl_line, COALESCE(a, 0) AS actual, COALESCE(b, 0) AS budget,
                   IF(is_revenue, actual - budget, budget - actual) AS gain
            FROM (SELECT pnl_line, BOOL_OR(statement_section = {text(pnl.REVENUE)}) AS is_revenue FROM dim_account
                  WHERE pnl_line != {text(pnl.DEPRECIATION_LINE)} GROUP BY pnl_line)
            LEFT JOIN (SELECT pnl_line, {actual} AS a, {budget} AS b FROM ({_detail(cfg, cfg.ytd_window)}) GROUP BY pnl_line)
              USING (pnl_line))"""


def view_statements(cfg: ReviewConfig) -> dict[str, str]:
    """Each view's query; a view may read those before it."""
    return {
        "scenario_pnl_detail": _detail(cfg),
        "monthly_pnl": _monthly_pnl(),
        "arr_bridge_monthly": _arr_bridge(),
        "monthly_kpi": _monthly_kpi(cfg),
        "customer_revenue_monthly": _customer_revenue(),
        "project_margin": _project_margin(),
        "headcount_utilization": _headcount(cfg),
        "ar_aging": _ar_aging(),
        "variance_ytd": _variance(cfg),
    }


def create_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
