"""The monthly finance review as named reports over a folder of source tables.

Each function takes a Spark session and the folder holding the twelve
source tables, and returns the report as a DataFrame that reads only the
tables and columns it needs. The report itself runs when the caller acts
on it; while it is built, only small jobs run (row-count checks before a
broadcast, and the customer ranking's checkpoint). The publishing reports
(extracts, controls, views, the ledger stream, the period publish) write
their outputs before returning what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.operators import (audit, controls, double_payments, drilldown, forecasting, id_suggestions,
                                 ledger_reports, planning, pnl, projects, quarantine, receivables, reconciliation,
                                 restatement, revenue, services, validation, workforce)
from closebook.sources import extracts, value_profile, views
from closebook.sources.file_schemas import check_every_file
from closebook.sources.loader import FinanceTables, table_path
from closebook.sources.workspace import stream_checkpoint, work_folder
from closebook.streaming import customer_status as status_stream
from closebook.streaming import ledger as ledger_stream
from closebook.streaming import period_publish


def tables_at(spark: SparkSession, path: str) -> FinanceTables:
    """The source tables in ``path``, loaded on first use."""
    return FinanceTables.from_folder(spark, path)


# Reporting views ---------------------------------------------------------

def scenario_pnl_detail(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Actual, budget and forecast amounts with their dimension attributes."""
    return pnl.scenario_pnl_detail(tables_at(spark, path), cfg)


def monthly_pnl(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Income statement per month and scenario."""
    return pnl.monthly_pnl(tables_at(spark, path), cfg)


def arr_bridge_monthly(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly ARR bridge with active customers."""
    return revenue.arr_bridge_monthly(tables_at(spark, path)["fact_subscription_mrr"])


def monthly_kpi(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly management KPIs of the actuals."""
    t = tables_at(spark, path)
    return pnl.monthly_kpi(pnl.monthly_pnl(t, cfg, (cfg.actual_label,)),
                           revenue.arr_bridge_monthly(t["fact_subscription_mrr"]),
                           t["fact_headcount_monthly"], t["fact_utilization_monthly"], cfg)


def customer_revenue_monthly(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscription and services revenue per customer, month and region."""
    return revenue.customer_revenue_monthly(tables_at(spark, path))


def project_margin(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Life-to-date margin and bill rate per services project."""
    return services.project_margin(tables_at(spark, path))


def headcount_utilization(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """FTE, personnel cost and services utilization per month, department and region."""
    return services.headcount_utilization(tables_at(spark, path), cfg)


def ar_aging(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open receivables with days past due and aging bucket."""
    return receivables.ar_aging(tables_at(spark, path))


def variance_ytd(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date actual against budget per P&L line."""
    return pnl.variance_ytd(tables_at(spark, path), cfg)


# Management analyses -------------------------------------------------------

def pnl_scenario_comparison(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan-year income statements of every scenario side by side."""
    return pnl.pnl_scenario_comparison(pnl.monthly_pnl(tables_at(spark, path), cfg), cfg)


def variance_ranking(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Budget variances by P&L line, largest first, labelled favorable or not."""
    return pnl.variance_ranking(pnl.variance_ytd(tables_at(spark, path), cfg))


def arr_trend(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR bridge from January of the prior year."""
    bridge = revenue.arr_bridge_monthly(tables_at(spark, path)["fact_subscription_mrr"])
    return revenue.arr_trend(bridge, cfg)


def customer_concentration(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Top customers by trailing-twelve-month revenue with their share."""
    t = tables_at(spark, path)
    return revenue.customer_concentration(revenue.customer_revenue_monthly(t), t, cfg)


def project_margin_exceptions(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lowest-margin projects above the revenue floor."""
    return services.project_margin_exceptions(services.project_margin(tables_at(spark, path)), cfg)


def headcount_trend(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG,
                    weighted_utilization: bool = False) -> DataFrame:
    """Monthly total and services FTE, services cost and top regional (or hours-weighted) utilization."""
    t = tables_at(spark, path)
    utilization = t["fact_utilization_monthly"] if weighted_utilization else None
    return services.headcount_trend(services.headcount_utilization(t, cfg), cfg, utilization)


def ar_aging_summary(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open receivables by aging bucket."""
    return receivables.ar_aging_summary(receivables.ar_aging(tables_at(spark, path)))


def customer_ttm(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every customer's trailing-twelve-month revenue, ranked."""
    t = tables_at(spark, path)
    return revenue.customer_ttm(revenue.customer_revenue_monthly(t), t, cfg)


def executive_snapshot(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-row executive summary of the review."""
    t = tables_at(spark, path)
    statement = pnl.monthly_pnl(t, cfg)
    kpi = pnl.monthly_kpi(statement, revenue.arr_bridge_monthly(t["fact_subscription_mrr"]),
                          t["fact_headcount_monthly"], t["fact_utilization_monthly"], cfg)
    return pnl.executive_snapshot(statement, kpi, cfg)


def full_year_outlook(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan-year forecast against budget for revenue and adjusted EBITDA."""
    plans = (cfg.budget_label, cfg.forecast_label)
    return pnl.full_year_outlook(pnl.monthly_pnl(tables_at(spark, path), cfg, plans), cfg)


def revenue_mix(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscription and services share of actual revenue per year."""
    return pnl.revenue_mix(pnl.monthly_pnl(tables_at(spark, path), cfg, (cfg.actual_label,)), cfg)


def segment_mix(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing revenue and closing ARR by customer segment."""
    return revenue.segment_mix(revenue.customer_revenue_monthly(tables_at(spark, path)), cfg)


def segment_revenue_vs_prior_year(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-half revenue by segment against the prior year's first half."""
    return revenue.segment_revenue_vs_prior_year(
        revenue.customer_revenue_monthly(tables_at(spark, path)), cfg)


def variance_by_dimension(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date variance by business line, region, department and account."""
    return pnl.variance_by_dimension(tables_at(spark, path), cfg)


def fiscal_period_rollup(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Income statement by fiscal quarter, half and year."""
    return pnl.fiscal_period_rollup(pnl.monthly_pnl(tables_at(spark, path), cfg))


def margin_driver_trend(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly gross-margin drivers of the actuals."""
    t = tables_at(spark, path)
    detail = pnl.scenario_pnl_detail(t, cfg, (cfg.actual_label,))
    return pnl.margin_driver_trend(pnl.monthly_pnl_from_detail(detail), detail,
                                   t["fact_utilization_monthly"], cfg)


def forecast_actuals_consistency(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast against closed actuals per month and P&L line."""
    return pnl.forecast_actuals_consistency(tables_at(spark, path), cfg)


# Receivables ---------------------------------------------------------------

def ar_exposure_by_region(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open and past-due receivables by customer region."""
    return receivables.ar_exposure_by_region(receivables.ar_aging(tables_at(spark, path)))


def past_due_customers(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers with the largest past-due balances."""
    return receivables.past_due_customers(receivables.ar_aging(tables_at(spark, path)), cfg)


def days_sales_outstanding(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate days sales outstanding at the as-of date."""
    t = tables_at(spark, path)
    statement = pnl.monthly_pnl_from_detail(
        pnl.scenario_pnl_detail(t, cfg, (cfg.actual_label,), cfg.dso_window))
    return receivables.days_sales_outstanding(receivables.ar_aging(t), statement, cfg)


# Revenue rules -------------------------------------------------------------

def mrr_movements(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """MRR movements derived from customer balances alone."""
    return revenue.mrr_movements(tables_at(spark, path)["fact_subscription_mrr"], cfg)


def arr_bridge_from_balances(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR bridge rebuilt from balances, footing by construction."""
    movements = revenue.mrr_movements(tables_at(spark, path)["fact_subscription_mrr"], cfg)
    return revenue.arr_bridge_from_balances(movements)


def arr_bridge_by_segment(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly ARR bridge per customer segment."""
    t = tables_at(spark, path)
    return revenue.arr_bridge_by_segment(t["fact_subscription_mrr"], t["dim_customer"])


def arr_rollforward_continuity(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-to-month continuity and footing of the ARR bridge."""
    bridge = revenue.arr_bridge_monthly(tables_at(spark, path)["fact_subscription_mrr"])
    return revenue.arr_rollforward_continuity(bridge)


def customer_arr_tie_out(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Booked customer ARR against the bridge's closing ARR."""
    t = tables_at(spark, path)
    return revenue.customer_arr_tie_out(
        t["dim_customer"], revenue.arr_bridge_monthly(t["fact_subscription_mrr"]), cfg)


def recognize_subscription_revenue(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored recognised revenue against the opening-ending MRR average."""
    return revenue.recognize_subscription_revenue(tables_at(spark, path)["fact_subscription_mrr"])


def churned_customers(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers lost in the first half of the plan year."""
    t = tables_at(spark, path)
    return revenue.churned_customers(t["fact_subscription_mrr"], t["dim_customer"], cfg)


# Planning and workforce rules ------------------------------------------------

def growth_budget(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plan-year revenue budget grown from prior-year actuals."""
    prior_year = (dt.date(cfg.prior_year, 1, 1), dt.date(cfg.prior_year, 12, 1))
    detail = pnl.scenario_pnl_detail(tables_at(spark, path), cfg, (cfg.actual_label,), prior_year)
    return planning.growth_budget(detail, cfg)


def reforecast(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Second-quarter revenue reforecast from actuals and adjusted budget."""
    plan_year = (cfg.plan_year_start, cfg.plan_year_end)
    detail = pnl.scenario_pnl_detail(tables_at(spark, path), cfg, (cfg.actual_label, cfg.budget_label),
                                     plan_year)
    return planning.reforecast(detail, cfg)


def loaded_personnel_cost(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Loaded personnel cost recomputed at fixed employer rates."""
    return services.loaded_personnel_cost(tables_at(spark, path)["fact_headcount_monthly"], cfg)


def allocate_project_labor(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services payroll allocated to projects by billable hours."""
    return services.allocate_project_labor(tables_at(spark, path), cfg)


# Source audit and close ----------------------------------------------------

def load_finance_sources(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load the twelve sources, every file against its declared schema, and report what was read."""
    tables = tables_at(spark, path)
    check_every_file(tables)
    return audit.load_report(tables)


def table_row_counts(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of every source table, ordered by table name."""
    return audit.table_row_counts(tables_at(spark, path))


def column_profile(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Field inventory of every source table: position, type, key position and NULL count."""
    return audit.column_profile(tables_at(spark, path))


def sample_rows(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five rows of each source table in a fixed order, as JSON."""
    return audit.sample_rows(tables_at(spark, path))


def duplicate_key_audit(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Declared key values held by more than one row, per table."""
    return audit.duplicate_key_audit(tables_at(spark, path))


def primary_key_audit(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each declared key with its duplicated values and NULL-key rows."""
    return audit.primary_key_audit(tables_at(spark, path))


def foreign_key_audit(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Child rows whose id matches no parent row, per foreign key."""
    return audit.foreign_key_audit(tables_at(spark, path))


def orphan_mrr_rows(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subscription MRR rows whose customer is unknown."""
    t = tables_at(spark, path)
    return audit.orphan_rows(t["fact_subscription_mrr"], t["dim_customer"], "customer_id")


def date_coverage(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last month, distinct and missing months of every date column."""
    return audit.date_coverage(tables_at(spark, path))


def source_audit_report(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per table: rows, duplicated keys, NULL keys and rows with unresolved ids."""
    return audit.source_audit_report(tables_at(spark, path))


def row_equation_checks(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """The six accounting identities: largest residual and failing rows."""
    return validation.row_equation_checks(tables_at(spark, path))


def invalid_fte_rows(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headcount rows with FTE at or below zero or above one."""
    return validation.invalid_fte_rows(tables_at(spark, path)["fact_headcount_monthly"])


def invalid_utilization_rows(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Utilization rows with negative hours or a rate outside zero to one."""
    return validation.invalid_utilization_rows(tables_at(spark, path)["fact_utilization_monthly"])


def invalid_invoice_rows(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoices with negative values or paid above the amount."""
    return validation.invalid_invoice_rows(tables_at(spark, path)["fact_invoice"])


def invoice_terms_check(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoices whose due date is missing or not issue date plus terms."""
    t = tables_at(spark, path)
    return validation.invoice_terms_check(t["fact_invoice"], t["dim_customer"])


# Columns of the controls extract, as written.
CONTROLS_SCHEMA = ("check_order int, check_name string, difference double, tolerance double, "
                   "status string, fix_location string")


def close_controls(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG,
                   folder: str | None = None) -> DataFrame:
    """Run the nine close controls, write the controls extract, and return it as written.

    All nine run even when some fail. The extract goes to ``folder`` (by
    default under the warehouse folder) and is read back, so the controls
    are computed once.
    """
    folder = folder or work_folder(spark, "close_controls", path)
    extracts.export_extract(controls.close_controls(tables_at(spark, path), cfg), folder)
    return (spark.read.schema(CONTROLS_SCHEMA).option("header", True).csv(folder)
            .orderBy("check_order"))


def monthly_tie_out(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """The revenue and payroll tie-outs of the close, month by month."""
    return controls.monthly_tie_out(tables_at(spark, path), cfg)


def plan_version_summary(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, months, amount and repeated grain rows per plan scenario and version."""
    return controls.plan_version_summary(tables_at(spark, path)["fact_plan"])


# Publishing, views and streaming -------------------------------------------

def publish_bi_extracts(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG,
                        folder: str | None = None) -> DataFrame:
    """Write the seven dashboard extracts as CSV folders, replacing earlier ones.

    Each extract is the full result of the report of the same name; the
    result has one row per extract with the rows written.

    The P&L extracts share one P&L cube, kept in memory while the pack is
    written, so the ledger is de-duplicated once for all of them.
    """
    folder = folder or work_folder(spark, "bi_extracts", path)
    t = tables_at(spark, path)
    cube = pnl.pnl_cube(pnl.scenario_pnl_detail(t, cfg)).persist()
    try:
        statement = pnl.monthly_pnl_from_detail(cube)
        bridge = revenue.arr_bridge_monthly(t["fact_subscription_mrr"])
        reports = {
            "monthly_pnl": statement,
            "arr_bridge_monthly": bridge,
            "monthly_kpi": pnl.monthly_kpi(statement, bridge, t["fact_headcount_monthly"],
                                           t["fact_utilization_monthly"], cfg),
            "ar_aging": receivables.ar_aging(t),
            "variance_ytd": pnl.variance_ytd_from_detail(cube, t["dim_account"], cfg),
            "close_controls": controls.close_controls(t, cfg),
            "customer_ttm": revenue.customer_ttm(revenue.customer_revenue_monthly(t), t, cfg),
        }
        return extracts.export_extracts(spark, reports, folder)
    finally:
        cube.unpersist()


def register_reporting_views(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Make the nine reporting views queryable by name in SQL; rows per view."""
    return views.register_reporting_views(tables_at(spark, path), cfg)


def _run_ledger_stream(spark, path, folder: str | None, purpose: str) -> str:
    """Bring the ledger table and monthly totals up to date; their folder.

    Outputs go to ``folder`` (with the stream checkpoint inside it) or, by
    default, under the warehouse folder with the checkpoint under the
    session's streaming checkpoint location when one is set. Each report
    has its own default folder, so the two never share a running stream.
    """
    checkpoint = f"{folder}/_checkpoint" if folder else stream_checkpoint(spark, purpose, path)
    folder = folder or work_folder(spark, purpose, path)
    ledger_stream.ingest_ledger(spark, table_path(path, "fact_gl_actuals"), f"{folder}/ledger",
                                checkpoint, totals_table=f"{folder}/monthly_actuals")
    return folder


def ledger_stream_ingest(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG,
                         folder: str | None = None) -> DataFrame:
    """Stream the ledger into a table holding each line once; the table afterwards."""
    folder = _run_ledger_stream(spark, path, folder, "ledger_parts_stream")
    return ledger_stream.read_ledger_table(spark, f"{folder}/ledger")


def streaming_monthly_actuals(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG,
                              folder: str | None = None) -> DataFrame:
    """Actual totals per period and account kept by the ledger stream."""
    folder = _run_ledger_stream(spark, path, folder, "actuals_parts_stream")
    totals = ledger_stream.read_monthly_actuals(spark, f"{folder}/monthly_actuals")
    return totals.withColumn("last_loaded_at", F.col("last_loaded_at").cast("timestamp"))


def close_month_publish(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG,
                        actuals_table: str | None = None) -> DataFrame:
    """Publish the closing month's ledger lines into the actuals table; that period afterwards."""
    actuals_table = actuals_table or work_folder(spark, "actuals", path)
    gl = tables_at(spark, path)["fact_gl_actuals"]
    published = period_publish.publish_period(spark, gl, actuals_table, cfg.closing_month)
    return published.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


# Further analyses of the domain ----------------------------------------------

def net_revenue_retention(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing-twelve-month net and gross revenue retention per month."""
    return revenue.net_revenue_retention(tables_at(spark, path)["fact_subscription_mrr"])


def vendor_spend_monthly(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger spend per vendor and month with its share of the month."""
    return ledger_reports.vendor_spend_monthly(tables_at(spark, path)["fact_gl_actuals"])


def late_posting_summary(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines and amounts posted after their period closed, per period."""
    return ledger_reports.late_posting_summary(tables_at(spark, path)["fact_gl_actuals"])


def customer_cohort_retention(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR and customers retained per start cohort and months since start."""
    return revenue.customer_cohort_retention(tables_at(spark, path)["fact_subscription_mrr"])


def ar_exposure_by_risk_tier(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open and past-due receivables by the customer's credit risk tier."""
    aging = receivables.ar_aging(tables_at(spark, path), ("credit_risk_tier",))
    return receivables.ar_exposure(aging, "credit_risk_tier")


def payment_behavior(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days to pay and late-payment share of paid invoices by segment and invoice type."""
    t = tables_at(spark, path)
    return receivables.payment_behavior(t["fact_invoice"], t["dim_customer"])


def opex_run_rate(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Operating-expense run rate against the budget's closed and rest-of-year rates."""
    plan_year = (cfg.plan_year_start, cfg.plan_year_end)
    detail = pnl.scenario_pnl_detail(tables_at(spark, path), cfg, (cfg.actual_label, cfg.budget_label),
                                     plan_year)
    return pnl.opex_run_rate(detail, cfg)


def project_revenue_vs_prior_year(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-half revenue of every services project against the prior year's first half."""
    return services.project_revenue_vs_prior_year(tables_at(spark, path), cfg)


def services_backlog(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unearned contract value of open services projects by region and project type."""
    return services.services_backlog(tables_at(spark, path), cfg)


def renewals_due(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recurring revenue up for renewal in the next twelve months."""
    return revenue.renewals_due(tables_at(spark, path), cfg)


def revenue_change_bridge(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-half revenue change by new, lost, growing and shrinking customers."""
    return revenue.revenue_change_bridge(revenue.customer_revenue_monthly(tables_at(spark, path)), cfg)


def collections_forecast(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cash receipts expected from open invoices, per month."""
    return receivables.collections_forecast(tables_at(spark, path)["fact_invoice"], cfg)


def deferred_revenue_schedule(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly roll-forward of subscription revenue billed in advance."""
    t = tables_at(spark, path)
    return receivables.deferred_revenue_schedule(t["fact_invoice"], t["dim_customer"])


def payroll_roster_check(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Employee-months paid without employment, or employed without pay."""
    t = tables_at(spark, path)
    return workforce.payroll_roster_check(t["dim_employee"], t["fact_headcount_monthly"], cfg)


def staffing_plan_variance(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payroll against the staffing plan, split into open positions and pay."""
    t = tables_at(spark, path)
    return workforce.staffing_plan_variance(t["fact_headcount_monthly"], t["fact_headcount_plan"], cfg)


def workforce_movements(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hires, leavers, closing staff and attrition per month and department."""
    return workforce.workforce_movements(tables_at(spark, path)["dim_employee"], cfg)


def ledger_quarantine(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG, folder: str | None = None) -> DataFrame:
    """Write the usable and the quarantined ledger lines apart; the quarantined ones with their reasons."""
    return quarantine.write_ledger_parts(tables_at(spark, path), folder or work_folder(spark, "ledger_parts", path))


# Explanations, forecasts and suspected errors ----------------------------------

def variance_drilldown(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """The few combinations of dimensions that explain the year-to-date budget gap."""
    return drilldown.variance_drilldown(drilldown.variance_cells(tables_at(spark, path), cfg))


def tie_out_breaks(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers, projects and regions behind every difference between ledger and sources, with the cause."""
    return reconciliation.tie_out_breaks(tables_at(spark, path), cfg)


def pnl_as_reported(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every closed month as each month-end report knew it, and its restatements."""
    return restatement.pnl_as_reported(tables_at(spark, path), cfg)


def gross_margin_bridge(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Gross margin against the prior year, split into mix, hosting, utilization and the rest."""
    return pnl.gross_margin_bridge(tables_at(spark, path), cfg)


def suspected_double_payments(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Supplier costs that were probably booked twice."""
    return double_payments.suspected_double_payments(tables_at(spark, path)["fact_gl_actuals"])


def unresolved_id_suggestions(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids that their dimension lacks, with the id each was probably meant to be."""
    return id_suggestions.unresolved_id_suggestions(tables_at(spark, path))


def revenue_forecast_backtest(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue forecasts per line and region from every past cut-off, with their errors."""
    return forecasting.revenue_forecast_backtest(tables_at(spark, path), cfg)


def customer_survival(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of customers still active by months since contract start and segment."""
    return revenue.customer_survival(tables_at(spark, path)["dim_customer"], cfg)


def late_project_starts(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services projects whose revenue began later than planned."""
    return projects.late_project_starts(tables_at(spark, path), cfg)


def unbilled_services_revenue(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services revenue earned but not invoiced, or invoiced ahead, per project."""
    return projects.unbilled_services_revenue(tables_at(spark, path))


def project_target_margin_gap(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Project profit against the margin planned at signing, by billing rate and cost."""
    return projects.project_target_margin_gap(tables_at(spark, path))


def customer_status_stream(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG, folder: str | None = None) -> DataFrame:
    """Stream the monthly balances; each customer's recurring revenue and latest movement afterwards."""
    purpose = "customer_status"
    checkpoint = f"{folder}/_checkpoint" if folder else stream_checkpoint(spark, purpose, path)
    balances = f"{folder or work_folder(spark, purpose, path)}/balances"
    status_stream.follow_balances(spark, table_path(path, "fact_subscription_mrr"), balances, checkpoint)
    return status_stream.customer_status(status_stream.current_balances(spark, balances), cfg)


def source_profile_incremental(spark, path, cfg: ReviewConfig = DEFAULT_CONFIG, folder: str | None = None) -> DataFrame:
    """Profile newly delivered source files; the profile of every column over all files afterwards."""
    folder = folder or work_folder(spark, "value_profile", path)
    value_profile.update_profile(spark, path, folder)
    return value_profile.read_profile(spark, folder)
