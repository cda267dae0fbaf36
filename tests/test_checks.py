"""Audits, identities and controls: each must be seen to fail on faulty rows."""

from __future__ import annotations

from closebook.operators import  validation
from tests.builders import d, month, tables

JAN = month(2026, 1)


def _inv(i, amount, paid, outstanding):
    return {"invoice_id": f"I{i}", "customer_id": "C1", "invoice_type": "Subscription",
            "issue_date": JAN, "due_date": JAN, "invoice_status": "Open", "as_of_date": JAN,
            "invoice_amount_usd": amount, "amount_paid_usd": paid, "outstanding_usd": outstanding}


def test_invalid_fte_boundaries(spark):
    rows = [{"employee_id": f"E{i}", "month_start": JAN, "department_id": "D00", "region_id": "R1", "fte": f}
            for i, f in enumerate(["0", "0.5", "1", "1.1", None])]
    t = tables(spark, fact_headcount_monthly=rows)
    got = sorted(r["fte"] for r in validation.invalid_fte_rows(t["fact_headcount_monthly"]).collect())
    assert got == [d("0.00"), d("1.10")]
