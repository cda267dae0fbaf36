"""Scenario income statements and budget variances.

Actuals (the de-duplicated ledger) and the plan scenarios are stacked first
and joined to the account, department and region dimensions once; every P&L
report then aggregates that stack. The dimensions are a few dozen rows and
are broadcast, so the only shuffle of the ledger is its de-duplication, and
every aggregate combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import date_lit, money, ratio, sum_where
from closebook.operators.ledger import ledger_lines, ledger_lines_in_months

# Statement sections and P&L lines of the chart of accounts.
REVENUE = "Revenue"
COST_OF_REVENUE = "Cost of Revenue"
OPERATING_EXPENSE = "Operating Expense"
DEPRECIATION_SECTION = "D&A"
SUBSCRIPTION_REVENUE = "Subscription Revenue"
SERVICES_REVENUE = "Professional Services Revenue"
COST_OF_SUBSCRIPTION = "Cost of Subscription"
COST_OF_SERVICES = "Cost of Services"
SALES_MARKETING = "Sales & Marketing"
RESEARCH_DEVELOPMENT = "Research & Development"
GENERAL_ADMINISTRATIVE = "General & Administrative"
DEPRECIATION_LINE = "Depreciation & Amortization"

DETAIL_COLUMNS = [
    "month_start", "scenario", "account_id", "account_code", "account_name",
    "statement_section", "pnl_line", "sort_order", "department_id", "department_name",
    "function_group", "region_id", "region_name", "business_line", "customer_id",
    "project_id", "amount_usd",
]

# Money columns of the monthly income statement, in report order.
PNL_MONEY_COLUMNS = [
    "subscription_revenue_usd", "services_revenue_usd", "total_revenue_usd",
    "cost_of_subscription_usd", "cost_of_services_usd", "gross_profit_usd",
    "sales_marketing_usd", "research_development_usd", "general_administrative_usd",
    "adjusted_ebitda_usd", "depreciation_amortization_usd", "operating_income_usd",
]
PNL_COLUMNS = [
    "month_start", "scenario", "subscription_revenue_usd", "services_revenue_usd",
    "total_revenue_usd", "cost_of_subscription_usd", "cost_of_services_usd",
    "gross_profit_usd", "gross_margin_pct", "sales_marketing_usd",
    "research_development_usd", "general_administrative_usd", "adjusted_ebitda_usd",
    "adjusted_ebitda_margin_pct", "depreciation_amortization_usd", "operating_income_usd",
]


def scenario_pnl_detail(tables, cfg: ReviewConfig = DEFAULT_CONFIG,
                        scenarios: tuple[str, ...] | None = None,
                        months: tuple | None = None) -> DataFrame:
    """Actual, budget and forecast amounts with account, department and region attributes.

    Actuals are ledger lines counted once per ``gl_line_id``; plan rows are
    taken as stored, every version. Rows whose account, department or
    region id has no exact match in its dimension are left out. Plan rows
    carry empty strings for customer and project; a version set in ``cfg``
    keeps only that version of its scenario. ``months`` (first, last)
    limits the detail to a window, and then only ledger lines with a copy
    in the window are de-duplicated.
    """
    wanted = scenarios or (cfg.actual_label, cfg.budget_label, cfg.forecast_label)
    fact_columns = ["month_start", "scenario", "account_id", "department_id", "region_id",
                    "business_line", "customer_id", "project_id", "amount_usd"]
    parts = []
    if cfg.actual_label in wanted:
        gl = tables["fact_gl_actuals"].select(
            "gl_line_id", "loaded_at", "journal_id", "month_start", "account_id", "department_id",
            "region_id", "business_line", "customer_id", "project_id", "amount_usd")
        lines = ledger_lines(gl) if months is None else ledger_lines_in_months(gl, *months)
        parts.append(lines.withColumn("scenario", F.lit(cfg.actual_label)).select(fact_columns))
    plan_labels = [s for s in wanted if s != cfg.actual_label]
    if plan_labels:
        plan_rows = tables["fact_plan"]
        if months is not None:
            plan_rows = plan_rows.where(F.col("month_start").between(date_lit(months[0]), date_lit(months[1])))
        for label, version in ((cfg.budget_label, cfg.budget_version),
                               (cfg.forecast_label, cfg.forecast_version)):
            if version is not None:
                plan_rows = plan_rows.where((F.col("plan_scenario") != label)
                                            | (F.col("plan_version") == version))
        plan = (plan_rows.where(F.col("plan_scenario").isin(*plan_labels))
                .withColumnRenamed("plan_scenario", "scenario")
                .withColumn("customer_id", F.lit(""))
                .withColumn("project_id", F.lit("")))
        parts.append(plan.select(fact_columns))
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part)
    account = tables["dim_account"].select(
        "account_id", "account_code", "account_name", "statement_section", "pnl_line", "sort_order")
    department = tables["dim_department"].select(
        "department_id", "department_name", "function_group")
    region = tables["dim_region"].select("region_id", "region_name")
    return (facts.join(account, "account_id")
            .join(department, "department_id")
            .join(region, "region_id")
            .select(DETAIL_COLUMNS))


# Grain of the P&L cube: every attribute the P&L reports group or filter on.
CUBE_GRAIN = ["month_start", "scenario", "account_id", "statement_section", "pnl_line",
              "department_name", "region_name", "business_line"]


def pnl_cube(detail: DataFrame) -> DataFrame:
    """Scenario detail summed to the grain the P&L reports use.

    Every P&L report is a sum over this cube, which is a few thousand rows
    however large the ledger grows, so a report pack can build it once
    (one de-duplication of the ledger) and derive all statements from it.
    """
    return detail.groupBy(*CUBE_GRAIN).agg(F.sum("amount_usd").alias("amount_usd"))


def monthly_pnl_from_detail(detail: DataFrame) -> DataFrame:
    """Income statement per month and scenario from scenario detail (or cube) rows."""
    amount = F.col("amount_usd")
    line = F.col("pnl_line")
    section = F.col("statement_section")
    sums = detail.groupBy("month_start", "scenario").agg(
        sum_where(line == SUBSCRIPTION_REVENUE, amount).alias("sub"),
        sum_where(line == SERVICES_REVENUE, amount).alias("svc"),
        sum_where(section == REVENUE, amount).alias("rev"),
        sum_where(line == COST_OF_SUBSCRIPTION, amount).alias("cos_sub"),
        sum_where(line == COST_OF_SERVICES, amount).alias("cos_svc"),
        sum_where(section == COST_OF_REVENUE, amount).alias("cor"),
        sum_where(line == SALES_MARKETING, amount).alias("sm"),
        sum_where(line == RESEARCH_DEVELOPMENT, amount).alias("rd"),
        sum_where(line == GENERAL_ADMINISTRATIVE, amount).alias("ga"),
        sum_where(section == OPERATING_EXPENSE, amount).alias("opex"),
        sum_where(line == DEPRECIATION_LINE, amount).alias("da_line"),
        sum_where(section == DEPRECIATION_SECTION, amount).alias("da"),
    )
    gross_profit = F.col("rev") - F.col("cor")
    ebitda = gross_profit - F.col("opex")
    return sums.select(
        "month_start", "scenario",
        money("sub").alias("subscription_revenue_usd"),
        money("svc").alias("services_revenue_usd"),
        money("rev").alias("total_revenue_usd"),
        money("cos_sub").alias("cost_of_subscription_usd"),
        money("cos_svc").alias("cost_of_services_usd"),
        money(gross_profit).alias("gross_profit_usd"),
        ratio(gross_profit, "rev").alias("gross_margin_pct"),
        money("sm").alias("sales_marketing_usd"),
        money("rd").alias("research_development_usd"),
        money("ga").alias("general_administrative_usd"),
        money(ebitda).alias("adjusted_ebitda_usd"),
        ratio(ebitda, "rev").alias("adjusted_ebitda_margin_pct"),
        money("da_line").alias("depreciation_amortization_usd"),
        money(ebitda - F.col("da")).alias("operating_income_usd"),
    )


def monthly_pnl(tables, cfg: ReviewConfig = DEFAULT_CONFIG,
                scenarios: tuple[str, ...] | None = None) -> DataFrame:
    return monthly_pnl_from_detail(scenario_pnl_detail(tables, cfg, scenarios))


def pnl_scenario_comparison(pnl: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan-year months of the monthly P&L, by month then scenario."""
    return (pnl.where(F.col("month_start") >= date_lit(cfg.plan_year_start))
            .orderBy("month_start", "scenario"))


def _pnl_lines(account: DataFrame) -> DataFrame:
    """Distinct P&L lines below EBITDA excluded, with whether each is revenue."""
    return (account.where(F.col("pnl_line") != DEPRECIATION_LINE)
            .groupBy("pnl_line")
            .agg(F.max(F.col("statement_section") == REVENUE).alias("is_revenue")))


def _favorable(actual, budget, is_revenue):
    return F.when(is_revenue, actual - budget).otherwise(budget - actual)


def variance_ytd_from_detail(detail: DataFrame, account: DataFrame,
                             cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    start, end = cfg.ytd_window
    scenario = F.col("scenario")
    sums = (detail.where(F.col("month_start").between(date_lit(start), date_lit(end))
                         & scenario.isin(cfg.actual_label, cfg.budget_label))
            .groupBy("pnl_line")
            .agg(sum_where(scenario == cfg.actual_label, "amount_usd").alias("actual"),
                 sum_where(scenario == cfg.budget_label, "amount_usd").alias("budget")))
    joined = _pnl_lines(account).join(sums, "pnl_line", "left").fillna(0, ["actual", "budget"])
    variance = _favorable(F.col("actual"), F.col("budget"), F.col("is_revenue"))
    return joined.select(
        "pnl_line",
        money("actual").alias("actual_ytd_usd"),
        money("budget").alias("budget_ytd_usd"),
        money(variance).alias("favorable_variance_usd"),
        ratio(variance, "budget").alias("favorable_variance_pct"),
    )


def variance_ytd(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date actual against budget per P&L line, positive when favorable."""
    detail = scenario_pnl_detail(tables, cfg, (cfg.actual_label, cfg.budget_label), cfg.ytd_window)
    return variance_ytd_from_detail(detail, tables["dim_account"], cfg)


def variance_ranking(variance: DataFrame) -> DataFrame:
    """Variances labelled favorable or not, largest absolute amount first."""
    return (variance
            .withColumn("variance_status",
                        F.when(F.col("favorable_variance_usd") >= 0, "Favorable")
                        .otherwise("Unfavorable"))
            .orderBy(F.abs("favorable_variance_usd").desc(), F.col("pnl_line").asc()))


def variance_by_dimension(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date actual against budget by business line, region, department and account.

    The detail is first summed at the combined grain of the four cuts, so the
    fan-out into four dimensions works on a few thousand rows, not the ledger.
    """
    start, end = cfg.ytd_window
    scenario = F.col("scenario")
    detail = scenario_pnl_detail(tables, cfg, (cfg.actual_label, cfg.budget_label), cfg.ytd_window)
    grain = (detail.where(F.col("month_start").between(date_lit(start), date_lit(end))
                          & (F.col("statement_section") != DEPRECIATION_SECTION))
             .groupBy("business_line", "region_name", "department_name", "account_id",
                      "statement_section")
             .agg(sum_where(scenario == cfg.actual_label, "amount_usd").alias("actual"),
                  sum_where(scenario == cfg.budget_label, "amount_usd").alias("budget")))
    cuts = grain.select(
        F.explode(F.array(
            F.struct(F.lit("business_line").alias("dimension"), F.col("business_line").alias("member_name")),
            F.struct(F.lit("region").alias("dimension"), F.col("region_name").alias("member_name")),
            F.struct(F.lit("department").alias("dimension"), F.col("department_name").alias("member_name")),
            F.struct(F.lit("account").alias("dimension"), F.col("account_id").alias("member_name")),
        )).alias("cut"),
        "statement_section", "actual", "budget")
    sums = (cuts.groupBy("cut.dimension", "cut.member_name", "statement_section")
            .agg(F.sum("actual").alias("actual"), F.sum("budget").alias("budget")))
    variance = _favorable(F.col("actual"), F.col("budget"), F.col("statement_section") == REVENUE)
    return sums.select(
        "dimension", "member_name", "statement_section",
        money("actual").alias("actual_ytd_usd"),
        money("budget").alias("budget_ytd_usd"),
        money(variance).alias("favorable_variance_usd"),
        ratio(variance, "budget").alias("favorable_variance_pct"),
    )


def forecast_actuals_consistency(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed plan-year months: forecast against actual per month and P&L line."""
    start, end = cfg.ytd_window
    scenario = F.col("scenario")
    detail = scenario_pnl_detail(tables, cfg, (cfg.actual_label, cfg.forecast_label), cfg.ytd_window)
    sums = (detail.where(F.col("month_start").between(date_lit(start), date_lit(end)))
            .groupBy("month_start", "pnl_line")
            .agg(sum_where(scenario == cfg.actual_label, "amount_usd").alias("actual"),
                 sum_where(scenario == cfg.forecast_label, "amount_usd").alias("forecast")))
    difference = F.col("forecast") - F.col("actual")
    return sums.select(
        "month_start", "pnl_line",
        money("actual").alias("actual_usd"),
        money("forecast").alias("forecast_usd"),
        money(difference).alias("difference_usd"),
        ratio(difference, "actual").alias("difference_pct"),
    )


def fiscal_period_rollup(pnl: DataFrame) -> DataFrame:
    """Monthly P&L summed to fiscal quarter, half and year; margins from the sums.

    The fiscal year is the calendar year.
    """
    year = F.year("month_start").cast("string")
    quarter = F.quarter("month_start").cast("string")
    half = F.when(F.month("month_start") <= 6, F.lit("1")).otherwise(F.lit("2"))
    periods = pnl.withColumn("period", F.explode(F.array(
        F.struct(F.lit("quarter").alias("grain"), F.concat(year, F.lit(" Q"), quarter).alias("label")),
        F.struct(F.lit("half").alias("grain"), F.concat(year, F.lit(" H"), half).alias("label")),
        F.struct(F.lit("year").alias("grain"), F.concat(F.lit("FY"), year).alias("label")),
    )))
    sums = (periods.groupBy(F.col("period.grain").alias("grain"),
                            F.col("period.label").alias("period_label"), "scenario")
            .agg(F.count(F.lit(1)).alias("months"),
                 *[F.sum(c).alias(c) for c in PNL_MONEY_COLUMNS]))
    out = PNL_COLUMNS[2:]
    margins = {
        "gross_margin_pct": ratio("gross_profit_usd", "total_revenue_usd"),
        "adjusted_ebitda_margin_pct": ratio("adjusted_ebitda_usd", "total_revenue_usd"),
    }
    return sums.select(
        "grain", "period_label", "months", "scenario",
        *[margins[c].alias(c) if c in margins else money(c).alias(c) for c in out])


def revenue_mix(pnl: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscription and services share of actual revenue per calendar year."""
    sums = (pnl.where(F.col("scenario") == cfg.actual_label)
            .groupBy(F.year("month_start").alias("calendar_year"))
            .agg(F.sum("subscription_revenue_usd").alias("sub"),
                 F.sum("services_revenue_usd").alias("svc"),
                 F.sum("total_revenue_usd").alias("rev")))
    return sums.select(
        F.col("calendar_year").cast("int"),
        money("sub").alias("subscription_revenue_usd"),
        money("svc").alias("services_revenue_usd"),
        money("rev").alias("total_revenue_usd"),
        ratio("sub", "rev").alias("subscription_share"),
        ratio("svc", "rev").alias("services_share"),
    )


def full_year_outlook(pnl: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan-year forecast against budget for total revenue and adjusted EBITDA."""
    year_rows = pnl.where(F.year("month_start") == cfg.plan_year)
    scenario = F.col("scenario")
    measures = ["total_revenue_usd", "adjusted_ebitda_usd"]
    totals = year_rows.agg(*[
        sum_where(scenario == label, m).alias(f"{m}|{label}")
        for m in measures for label in (cfg.forecast_label, cfg.budget_label)])
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure_name"),
                 F.col(f"`{m}|{cfg.forecast_label}`").alias("forecast"),
                 F.col(f"`{m}|{cfg.budget_label}`").alias("budget"))
        for m in measures])).alias("m")).select("m.*")
    variance = F.col("forecast") - F.col("budget")
    return rows.select(
        "measure_name",
        money("forecast").alias("forecast_usd"),
        money("budget").alias("budget_usd"),
        money(variance).alias("variance_usd"),
        ratio(variance, "budget").alias("variance_pct"),
    )


def monthly_kpi(pnl: DataFrame, bridge: DataFrame, headcount: DataFrame, utilization: DataFrame,
                cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly management KPIs of the actuals.

    Months need both an actual P&L and an ARR bridge row. FTE and
    hours-weighted utilization are summed per month before joining, so
    neither fact multiplies the other.
    """
    actual = pnl.where(F.col("scenario") == cfg.actual_label).select(
        "month_start", "total_revenue_usd", "gross_margin_pct", "adjusted_ebitda_usd",
        "adjusted_ebitda_margin_pct")
    staff = headcount.groupBy("month_start").agg(F.sum("fte").alias("fte"))
    hours = utilization.groupBy("month_start").agg(
        F.sum("billable_hours").alias("billable"), F.sum("available_hours").alias("available"))
    joined = (actual.join(bridge.select("month_start", "ending_arr_usd", "active_customers"), "month_start")
              .join(staff, "month_start", "left")
              .join(hours, "month_start", "left"))
    return joined.select(
        "month_start", "total_revenue_usd", "gross_margin_pct", "adjusted_ebitda_usd",
        "adjusted_ebitda_margin_pct", "ending_arr_usd", "active_customers",
        F.round("fte", 1).cast("decimal(18,1)").alias("total_fte"),
        ratio("billable", "available").alias("services_utilization_pct"))


def executive_snapshot(pnl: DataFrame, kpi: DataFrame,
                       cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-row summary: prior year, first half against budget, outlook and closing KPIs."""
    month = F.col("month_start")
    scenario = F.col("scenario")
    year = F.year(month)
    start, end = cfg.ytd_window
    in_h1 = month.between(date_lit(start), date_lit(end))
    actual = scenario == cfg.actual_label
    prior = actual & (year == cfg.prior_year)
    totals = pnl.agg(
        sum_where(prior, "total_revenue_usd").alias("fy_rev"),
        sum_where(prior, "subscription_revenue_usd").alias("fy_sub"),
        sum_where(actual & in_h1, "total_revenue_usd").alias("h1_rev"),
        sum_where((scenario == cfg.budget_label) & in_h1, "total_revenue_usd").alias("h1_budget"),
        sum_where(actual & in_h1, "adjusted_ebitda_usd").alias("h1_ebitda"),
        sum_where((scenario == cfg.forecast_label) & (year == cfg.plan_year),
                  "total_revenue_usd").alias("fc_rev"),
        sum_where((scenario == cfg.budget_label) & (year == cfg.plan_year),
                  "total_revenue_usd").alias("bud_rev"),
    )
    closing = (kpi.where(month == date_lit(cfg.closing_month))
               .agg(F.max("ending_arr_usd").alias("ending_arr_usd"),
                    F.max("total_fte").alias("total_fte"),
                    F.max("services_utilization_pct").alias("services_utilization_pct")))
    return totals.crossJoin(closing).select(
        money("fy_rev").alias("fy2025_revenue_usd"),
        ratio("fy_sub", "fy_rev").alias("fy2025_subscription_share"),
        money("h1_rev").alias("h1_revenue_usd"),
        money(F.col("h1_rev") - F.col("h1_budget")).alias("h1_revenue_vs_budget_usd"),
        money("h1_ebitda").alias("h1_adjusted_ebitda_usd"),
        ratio("h1_ebitda", "h1_rev").alias("h1_adjusted_ebitda_margin_pct"),
        money("fc_rev").alias("fy2026_forecast_revenue_usd"),
        money("bud_rev").alias("fy2026_budget_revenue_usd"),
        F.col("ending_arr_usd").cast("decimal(18,2)"),
        F.col("total_fte").cast("decimal(18,1)"),
        F.col("services_utilization_pct").cast("double"),
    )


def margin_driver_trend(pnl: DataFrame, detail: DataFrame, utilization: DataFrame,
                        cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly gross-margin drivers of the actuals.

    Margin per revenue stream, subscription share of revenue, hosting cost
    against subscription revenue, and hours-weighted services utilization.
    """
    actual = pnl.where(F.col("scenario") == cfg.actual_label)
    hosting = (detail.where((F.col("scenario") == cfg.actual_label)
                            & F.col("account_id").isin(*cfg.hosting_cost_accounts))
               .groupBy("month_start").agg(F.sum("amount_usd").alias("hosting")))
    util = (utilization.groupBy("month_start")
            .agg(F.sum("billable_hours").alias("billable"),
                 F.sum("available_hours").alias("available")))
    joined = (actual.join(hosting, "month_start", "left")
              .join(util, "month_start", "left")
              .fillna(0, ["hosting"]))
    sub = F.col("subscription_revenue_usd")
    svc = F.col("services_revenue_usd")
    return joined.select(
        "month_start",
        ratio(sub - F.col("cost_of_subscription_usd"), sub).alias("subscription_gross_margin_pct"),
        ratio(svc - F.col("cost_of_services_usd"), svc).alias("services_gross_margin_pct"),
        ratio(sub, "total_revenue_usd").alias("subscription_revenue_share"),
        money("hosting").alias("hosting_cost_usd"),
        ratio("hosting", sub).alias("hosting_cost_share"),
        ratio("billable", "available").alias("services_utilization_pct"),
    )


def opex_run_rate(detail: DataFrame, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Operating-expense run rate against the budget's rate, per department and P&L line.

    The actual run rate is the monthly average of the last ``dso_months``
    closed months; the budget rates are the monthly averages of the closed
    and of the remaining plan-year months. A positive gap (rest-of-year
    budget rate above the actual run rate) means spending must rise to meet
    the budget, so savings so far are timing rather than structural.
    ``detail`` holds the plan year's Actual and Budget rows.
    """
    month, scenario = F.col("month_start"), F.col("scenario")
    recent_start, recent_end = cfg.dso_window
    closed_months = cfg.closing_month.month if cfg.closing_month.year == cfg.plan_year else 12
    open_months = 12 - closed_months
    recent = (scenario == cfg.actual_label) & month.between(date_lit(recent_start), date_lit(recent_end))
    budget_closed = (scenario == cfg.budget_label) & (month <= date_lit(cfg.closing_month))
    budget_open = (scenario == cfg.budget_label) & (month > date_lit(cfg.closing_month))
    sums = (detail.where((F.col("statement_section") == OPERATING_EXPENSE)
                         & (F.year(month) == cfg.plan_year))
            .groupBy("department_name", "pnl_line")
            .agg(sum_where(recent, "amount_usd").alias("recent"),
                 sum_where(budget_closed, "amount_usd").alias("budget_closed"),
                 sum_where(budget_open, "amount_usd").alias("budget_open")))
    actual_rate = F.col("recent") / F.lit(cfg.dso_months)
    open_rate = F.col("budget_open") / F.lit(open_months) if open_months else F.lit(None)
    return sums.select(
        "department_name", "pnl_line",
        money("recent").alias("actual_recent_usd"),
        money(actual_rate).alias("actual_run_rate_usd"),
        money(F.col("budget_closed") / F.lit(closed_months)).alias("budget_closed_run_rate_usd"),
        money(open_rate).alias("budget_open_run_rate_usd"),
        money(open_rate - actual_rate).alias("run_rate_gap_usd"))


def gross_margin_bridge(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each month's change in gross margin against the prior year, split into effects that add up to it.

    Mix values the shift between subscription and services at last year's
    margins. Hosting and utilization value their own change at this year's
    mix, and what they leave of each stream's change is its other effect.
    """
    line, account = F.col("pnl_line"), F.col("account_id")
    sums = {"S": line == SUBSCRIPTION_REVENUE, "V": line == SERVICES_REVENUE, "C": line == COST_OF_SUBSCRIPTION,
            "D": line == COST_OF_SERVICES, "H": account.isin(*cfg.hosting_cost_accounts),
            "L": account.isin(*cfg.services_payroll_accounts)}
    actuals = (scenario_pnl_detail(tables, cfg, (cfg.actual_label,)).groupBy("month_start")
               .agg(*[sum_where(rows, "amount_usd").cast("double").alias(name) for name, rows in sums.items()]))
    hours = tables["fact_utilization_monthly"].groupBy("month_start").agg(
        F.try_divide(F.sum("billable_hours").cast("double"), F.sum("available_hours").cast("double")).alias("U"))
    c, share = F.col, F.try_divide
    months = actuals.join(hours, "month_start", "left").select(
        "month_start", "L", "V", "U", share(c("H"), c("S")).alias("h"), (1 - share(c("C"), c("S"))).alias("a"),
        (1 - share(c("D"), c("V"))).alias("b"), share(c("V"), c("S") + c("V")).alias("w"),
        (1 - share(c("C") + c("D"), c("S") + c("V"))).alias("margin"))
    before = months.select(F.add_months("month_start", 12).alias("month_start"),
                           *[c(name).alias(f"{name}0") for name in months.columns[1:]])
    hosting = (1 - c("w")) * (c("h0") - c("h"))
    utilization = c("w") * share(c("L0"), c("V0")) * (1 - share(c("U0"), c("U")))
    columns = {
        "gross_margin_pct": c("margin"), "prior_margin_pct": c("margin0"), "change_pct": c("margin") - c("margin0"),
        "mix_effect": (c("w") - c("w0")) * (c("b0") - c("a0")),
        "hosting_effect": hosting,
        "other_subscription_effect": (1 - c("w")) * (c("a") - c("a0")) - hosting,
        "utilization_effect": utilization,
        "other_services_effect": c("w") * (c("b") - c("b0")) - utilization}
    return months.join(before, "month_start").select(
        "month_start", *[F.round(value, 6).alias(name) for name, value in columns.items()])
