"""Small hand-built finance tables for tests.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from closebook.sources.contracts import CONTRACTS
from closebook.sources.loader import FinanceTables

ACCOUNTS = [
    # account_id, statement_section, pnl_line
    ("A4000", "Revenue", "Subscription Revenue"),
    ("A4010", "Revenue", "Professional Services Revenue"),
    ("A5000", "Cost of Revenue", "Cost of Subscription"),
    ("A5020", "Cost of Revenue", "Cost of Services"),
    ("A6000", "Operating Expense", "Sales & Marketing"),
    ("A6200", "Operating Expense", "Research & Development"),
    ("A6300", "Operating Expense", "General & Administrative"),
    ("A6370", "D&A", "Depreciation & Amortization"),
]


def d(value) -> Decimal:
    return Decimal(str(value))


def month(y: int, m: int) -> dt.date:
    return dt.date(y, m, 1)


def frame(spark, table: str, rows: list[dict]):
    contract = CONTRACTS[table]
    values = [tuple(_coerce(r.get(n), t) for n, t in contract.columns) for r in rows]
    return spark.createDataFrame(values, contract.schema)


def _coerce(value, dtype):
    if value is None:
        return None
    name = dtype.simpleString()
    if name.startswith("decimal"):
        return d(value)
    return value


def dims(spark) -> dict:
    return {
        "dim_region": frame(spark, "dim_region", [
            {"region_id": "R1", "region_name": "North", "revenue_weight": "0.6"},
            {"region_id": "R2", "region_name": "South", "revenue_weight": "0.4"}]),
        "dim_department": frame(spark, "dim_department", [
            {"department_id": "D00", "department_name": "Sales"},
            {"department_id": "D03", "department_name": "Professional Services"}]),
        "dim_account": frame(spark, "dim_account", [
            {"account_id": a, "account_code": a[1:], "account_name": line, "statement_section": s,
             "pnl_line": line, "business_line": "Corporate", "sort_order": i}
            for i, (a, s, line) in enumerate(ACCOUNTS)]),
    }


def tables(spark, **frames) -> FinanceTables:
    built = dims(spark)
    for name, rows in frames.items():
        built[name] = frame(spark, name, rows) if isinstance(rows, list) else rows
    return FinanceTables.from_frames(spark, built)


_line_ids = iter(range(1, 10**9))


def gl(month_start, account_id, amount, *, department_id="D00", region_id="R1",
       loaded_at=dt.datetime(2026, 7, 1), gl_line_id=None, **extra) -> dict:
    row = {"gl_line_id": gl_line_id or next(_line_ids), "journal_id": "J1", "month_start": month_start,
           "posting_date": month_start, "account_id": account_id, "department_id": department_id,
           "region_id": region_id, "business_line": "Corporate", "amount_usd": amount,
           "source_system": "manual", "loaded_at": loaded_at}
    row.update(extra)
    return row


def plan(month_start, account_id, amount, scenario="Budget", version="V1", department_id="D00",
         region_id="R1") -> dict:
    return {"plan_line_id": next(_line_ids), "plan_scenario": scenario, "plan_version": version,
            "month_start": month_start, "account_id": account_id, "department_id": department_id,
            "region_id": region_id, "business_line": "Corporate", "amount_usd": amount,
            "submitted_at": dt.datetime(2025, 12, 1)}
