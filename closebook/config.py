"""Reporting calendar, chart-of-accounts roles and control tolerances.

Every date window, account code and tolerance the monthly review depends on
lives here, so a new close or a different chart of accounts changes one
object rather than literals scattered through the queries.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class ReviewConfig:
    """Parameters of one monthly finance review."""

    # Reporting cut-off: the last day of the last closed month.
    as_of_date: dt.date = dt.date(2026, 6, 30)
    # Calendar year covered by the budget and the forecast.
    plan_year: int = 2026

    # First month of the actuals.
    history_start: dt.date = dt.date(2023, 1, 1)
    # First month of the payroll and workforce reports.
    payroll_start: dt.date = dt.date(2023, 1, 1)

    # Scenario labels as they appear in the plan table and the reports.
    actual_label: str = "Actual"
    budget_label: str = "Budget"
    forecast_label: str = "Q2 Forecast"

    # Plan versions to report (None: every version of the scenario, as stored).
    budget_version: str | None = None
    forecast_version: str | None = None

    # Ledger accounts that carry the revenue and payroll tie-outs.
    subscription_revenue_accounts: tuple[str, ...] = ("A4000",)
    services_revenue_accounts: tuple[str, ...] = ("A4010", "A4020")
    services_payroll_accounts: tuple[str, ...] = ("A5020",)
    hosting_cost_accounts: tuple[str, ...] = ("A5000",)

    # The professional services department, by id and by name.
    services_department_id: str = "D03"
    services_department_name: str = "Professional Services"

    # Tolerance of the money tie-outs in the close (currency units).
    money_tolerance: str = "0.05"

    # Growth rates of the plan-year budget and the second-quarter reforecast
    # adjustments, per revenue P&L line.
    budget_growth: tuple[tuple[str, str], ...] = (
        ("Subscription Revenue", "0.18"),
        ("Professional Services Revenue", "0.14"),
    )
    reforecast_adjustment: tuple[tuple[str, str], ...] = (
        ("Subscription Revenue", "-0.045"),
        ("Professional Services Revenue", "-0.08"),
    )

    # Employer cost rates applied to monthly base salary.
    benefits_rate: str = "0.15"
    payroll_tax_rate: str = "0.0765"

    # Size of the top-k management lists.
    top_customers: int = 15
    margin_exceptions: int = 20
    margin_exception_min_revenue: str = "100000"
    past_due_customers: int = 20
    dso_months: int = 3

    @property
    def closing_month(self) -> dt.date:
        """First day of the last closed month."""
        return month_start(self.as_of_date)

    @property
    def plan_year_start(self) -> dt.date:
        return dt.date(self.plan_year, 1, 1)

    @property
    def plan_year_end(self) -> dt.date:
        """First day of the last month of the plan year."""
        return dt.date(self.plan_year, 12, 1)

    @property
    def prior_year(self) -> int:
        return self.plan_year - 1

    @property
    def ytd_window(self) -> tuple[dt.date, dt.date]:
        """Plan-year months through the closing month, inclusive."""
        return self.plan_year_start, self.closing_month

    @property
    def prior_ytd_window(self) -> tuple[dt.date, dt.date]:
        start, end = self.ytd_window
        return add_months(start, -12), add_months(end, -12)

    @property
    def ttm_window(self) -> tuple[dt.date, dt.date]:
        """Trailing twelve months ending with the closing month."""
        return add_months(self.closing_month, -11), self.closing_month

    @property
    def trend_start(self) -> dt.date:
        """Trend reports start in January of the prior year."""
        return dt.date(self.prior_year, 1, 1)

    @property
    def dso_window(self) -> tuple[dt.date, dt.date]:
        return add_months(self.closing_month, -(self.dso_months - 1)), self.closing_month


DEFAULT_CONFIG = ReviewConfig()
