"""Declared schemas, keys and foreign keys of the source tables.

The contract is what the audits check the data against: a table is read with
exactly these columns and types, its declared key should be unique and
non-NULL, and its id columns should resolve to their dimension tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
QTY = DecimalType(9, 2)
RATE = DecimalType(9, 4)
S = StringType()
D = DateType()
I32 = IntegerType()
I64 = LongType()
TS = TimestampNTZType()


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    key: tuple[str, ...]
    # Dimension tables of fixed size (a handful of rows whatever the data volume).
    fixed_size: bool = False

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def date_columns(self) -> list[str]:
        return [n for n, t in self.columns if isinstance(t, DateType)]


def _contract(name, columns, key, fixed_size=False):
    return TableContract(name, tuple(columns), tuple(key), fixed_size)


DIM_REGION = _contract(
    "dim_region",
    [("region_id", S), ("region_name", S), ("primary_hub", S), ("country", S),
     ("currency", S), ("salary_index", RATE), ("revenue_weight", RATE)],
    ["region_id"], fixed_size=True)

DIM_DEPARTMENT = _contract(
    "dim_department",
    [("department_id", S), ("department_name", S), ("function_group", S),
     ("cost_center", S), ("budget_owner", S)],
    ["department_id"], fixed_size=True)

DIM_ACCOUNT = _contract(
    "dim_account",
    [("account_id", S), ("account_code", S), ("account_name", S), ("statement_section", S),
     ("pnl_line", S), ("business_line", S), ("natural_balance", S),
     ("favorable_direction", S), ("sort_order", I32)],
    ["account_id"], fixed_size=True)

DIM_CUSTOMER = _contract(
    "dim_customer",
    [("customer_id", S), ("customer_name", S), ("industry", S), ("segment", S),
     ("region_id", S), ("contract_start_month", D), ("renewal_month", I32),
     ("billing_cadence", S), ("payment_terms_days", I32), ("credit_risk_tier", S),
     ("initial_acv_usd", MONEY), ("churn_month", D), ("current_arr_usd", MONEY)],
    ["customer_id"])

DIM_PROJECT = _contract(
    "dim_project",
    [("project_id", S), ("customer_id", S), ("region_id", S), ("project_type", S),
     ("contract_type", S), ("start_month", D), ("planned_end_month", D), ("status", S),
     ("contract_value_usd", MONEY), ("blended_bill_rate_usd", MONEY),
     ("target_margin_pct", RATE)],
    ["project_id"])

FACT_SUBSCRIPTION_MRR = _contract(
    "fact_subscription_mrr",
    [("customer_id", S), ("month_start", D), ("region_id", S),
     ("opening_mrr_usd", MONEY), ("new_mrr_usd", MONEY), ("expansion_mrr_usd", MONEY),
     ("contraction_mrr_usd", MONEY), ("churn_mrr_usd", MONEY), ("ending_mrr_usd", MONEY),
     ("recognized_revenue_usd", MONEY)],
    ["customer_id", "month_start"])

FACT_PROJECT_FINANCIALS = _contract(
    "fact_project_financials",
    [("project_id", S), ("month_start", D), ("customer_id", S), ("region_id", S),
     ("billable_hours", QTY), ("revenue_usd", MONEY), ("direct_labor_cost_usd", MONEY),
     ("subcontractor_cost_usd", MONEY), ("travel_cost_usd", MONEY),
     ("gross_profit_usd", MONEY)],
    ["project_id", "month_start"])

FACT_HEADCOUNT_MONTHLY = _contract(
    "fact_headcount_monthly",
    [("employee_id", S), ("month_start", D), ("department_id", S), ("region_id", S),
     ("fte", QTY), ("monthly_base_salary_usd", MONEY), ("bonus_accrual_usd", MONEY),
     ("benefits_usd", MONEY), ("payroll_taxes_usd", MONEY),
     ("total_personnel_cost_usd", MONEY)],
    ["employee_id", "month_start"])

FACT_UTILIZATION_MONTHLY = _contract(
    "fact_utilization_monthly",
    [("employee_id", S), ("month_start", D), ("region_id", S), ("available_hours", QTY),
     ("billable_hours", QTY), ("internal_hours", QTY), ("bench_hours", QTY),
     ("utilization_rate", RATE)],
    ["employee_id", "month_start"])

FACT_INVOICE = _contract(
    "fact_invoice",
    [("invoice_id", S), ("customer_id", S), ("project_id", S), ("invoice_type", S),
     ("issue_date", D), ("due_date", D), ("paid_date", D), ("days_to_pay", I32),
     ("invoice_status", S), ("as_of_date", D), ("invoice_amount_usd", MONEY),
     ("amount_paid_usd", MONEY), ("outstanding_usd", MONEY)],
    ["invoice_id"])

FACT_GL_ACTUALS = _contract(
    "fact_gl_actuals",
    [("gl_line_id", I64), ("journal_id", S), ("month_start", D), ("posting_date", D),
     ("account_id", S), ("department_id", S), ("region_id", S), ("business_line", S),
     ("customer_id", S), ("project_id", S), ("vendor_id", S), ("amount_usd", MONEY),
     ("line_description", S), ("source_system", S), ("loaded_at", TS)],
    ["gl_line_id"])

FACT_PLAN = _contract(
    "fact_plan",
    [("plan_line_id", I64), ("plan_scenario", S), ("plan_version", S), ("month_start", D),
     ("account_id", S), ("department_id", S), ("region_id", S), ("business_line", S),
     ("amount_usd", MONEY), ("submitted_at", TS)],
    ["plan_scenario", "plan_version", "month_start", "account_id", "department_id",
     "region_id", "business_line"])

DIM_EMPLOYEE = _contract(
    "dim_employee",
    [("employee_id", S), ("hire_month", D), ("end_month", D), ("department_id", S)],
    ["employee_id"])

FACT_HEADCOUNT_PLAN = _contract(
    "fact_headcount_plan",
    [("month_start", D), ("department_id", S), ("region_id", S), ("planned_fte", QTY),
     ("planned_cost_usd", MONEY)],
    ["month_start", "department_id", "region_id"])

# Source tables in the order of the monthly review.
FINANCE_TABLES: tuple[TableContract, ...] = (
    DIM_REGION, DIM_DEPARTMENT, DIM_ACCOUNT, DIM_CUSTOMER, DIM_PROJECT,
    FACT_SUBSCRIPTION_MRR, FACT_PROJECT_FINANCIALS, FACT_HEADCOUNT_MONTHLY,
    FACT_UTILIZATION_MONTHLY, FACT_INVOICE, FACT_GL_ACTUALS, FACT_PLAN,
)
# Read by the workforce reports only; the source audit does not cover them.
WORKFORCE_TABLES: tuple[TableContract, ...] = (DIM_EMPLOYEE, FACT_HEADCOUNT_PLAN)
CONTRACTS: dict[str, TableContract] = {c.name: c for c in FINANCE_TABLES + WORKFORCE_TABLES}

# An id column refers to the dimension that owns it, in every other table
# that carries a column of the same name.
FOREIGN_KEY_PARENTS: tuple[tuple[str, str], ...] = (
    ("region_id", "dim_region"),
    ("department_id", "dim_department"),
    ("account_id", "dim_account"),
    ("customer_id", "dim_customer"),
    ("project_id", "dim_project"),
)


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def foreign_keys(contracts=FINANCE_TABLES) -> list[ForeignKey]:
    """Every (child table, id column) pair that must resolve to a parent."""
    found = []
    for contract in contracts:
        for column, parent in FOREIGN_KEY_PARENTS:
            if contract.name != parent and column in contract.column_names:
                found.append(ForeignKey(contract.name, column, parent, column))
    return found
