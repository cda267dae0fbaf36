"""Aging buckets, boundaries and the summary order."""

from __future__ import annotations

import datetime as dt

from closebook.operators import receivables
from tests.builders import tables

AS_OF = dt.date(2026, 6, 30)


def _invoice(i, days_past_due, outstanding=10):
    due = None if days_past_due is None else AS_OF - dt.timedelta(days=days_past_due)
    return {"invoice_id": f"I{i}", "customer_id": "C1", "invoice_type": "Subscription",
            "issue_date": dt.date(2026, 1, 1), "due_date": due, "invoice_status": "Open",
            "as_of_date": AS_OF, "invoice_amount_usd": outstanding, "amount_paid_usd": 0,
            "outstanding_usd": outstanding}


def test_buckets_boundaries_and_order(spark):
    days = [-1, 0, 1, 30, 31, 60, 61, 90, 91, None]
    invoices = [_invoice(i, x) for i, x in enumerate(days)] + [_invoice(99, 5, outstanding=0)]
    t = tables(spark, dim_customer=[{"customer_id": "C1", "customer_name": "Acme", "segment": "SMB",
                                     "region_id": "R1"}], fact_invoice=invoices)
    aging = receivables.ar_aging(t)
    assert aging.count() == 10
    summary = receivables.ar_aging_summary(aging).collect()
    assert [(r["aging_bucket"], r["invoice_count"]) for r in summary] == [
        ("Current", 2), ("1-30 days", 2), ("31-60 days", 2), ("61-90 days", 2), ("90+ days", 2)]
    assert all(r["share_of_open_ar"] == 0.2 for r in summary)
    exposure = receivables.ar_exposure_by_region(aging).collect()
    assert exposure[0]["past_due_share"] == 0.8
