"""Reports on small invented tables whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from closebook.operators import ledger_reports, revenue, services
from closebook.operators.ledger import ledger_lines, ledger_lines_in_months
from closebook.streaming.ledger import ingest_ledger, read_ledger_table, read_monthly_actuals
from closebook.streaming.period_publish import publish_period
from tests.builders import d, frame, month, tables

JUNE = month(2026, 6)


def line(i, loaded_day, period=JUNE, amount=10, **more):
    return {"gl_line_id": i, "journal_id": "J1", "month_start": period, "posting_date": period, "account_id": "A4000",
            "department_id": "D00", "amount_usd": amount, "source_system": "manual",
            "loaded_at": dt.datetime(2026, 7, loaded_day), **more}


def test_an_earlier_copy_outside_the_window_takes_the_line_away(spark):
    gl = frame(spark, "fact_gl_actuals", [
        line(1, 2), line(1, 1, month(2026, 5)), line(2, 1), line(2, 2, month(2026, 5)), line(3, 1),
        line(4, 1), line(4, 1, month(2026, 5)), line(5, 1, month(2026, 5))])
    inside = ledger_lines_in_months(gl, JUNE, JUNE)
    assert sorted(r["gl_line_id"] for r in inside.collect()) == [2, 3]
    assert sorted(inside.collect()) == sorted(ledger_lines(gl).where(ledger_lines(gl).month_start == JUNE).collect())


def test_reports_count_the_same_copy_as_the_ledger(spark):
    late = dt.date(2026, 7, 9)
    gl = frame(spark, "fact_gl_actuals", [
        line(1, 1, department_id="D01", vendor_id="V1", posting_date=JUNE),
        line(1, 1, department_id="D00", vendor_id="V9", posting_date=late)])
    assert ledger_lines(gl).first()["vendor_id"] == "V9"
    assert [r["vendor_id"] for r in ledger_reports.vendor_spend_monthly(gl).collect()] == ["V9"]
    assert ledger_reports.late_posting_summary(gl).first()["max_days_late"] == 9


def test_a_period_that_lost_its_lines_is_published_empty(spark, scratch_dir):
    gl = frame(spark, "fact_gl_actuals", [line(1, 1), line(2, 1, month(2026, 5))])
    target = f"{scratch_dir}/actuals"
    assert publish_period(spark, gl, target, month(2026, 5)).count() == 1
    assert [r["gl_line_id"] for r in publish_period(spark, gl, target, JUNE).collect()] == [1]
    assert publish_period(spark, gl.where("gl_line_id = 2"), target, JUNE).count() == 0
    assert [r["gl_line_id"] for r in spark.read.parquet(target).collect()] == [2]


def test_the_stream_counts_the_earliest_copy_in_whatever_order_files_arrive(spark, scratch_dir):
    source, target, totals = (f"{scratch_dir}/{x}" for x in ("in", "ledger", "totals"))
    arrivals = [[line(1, 5, amount=99), line(2, 3, amount=7)], [line(1, 2, amount=10), line(3, 9, month(2026, 5), 1)],
                [line(2, 3, amount=7), line(2, 4, amount=8), line(3, 1, JUNE, 4)], [line(1, 3, amount=50)]]
    for i, rows in enumerate(arrivals):
        frame(spark, "fact_gl_actuals", rows).coalesce(1).write.mode("append").parquet(source)
        if i != 1:
            ingest_ledger(spark, source, target, f"{scratch_dir}/checkpoint", totals, max_files_per_trigger=1)
    batch = ledger_lines(frame(spark, "fact_gl_actuals", [r for rows in arrivals for r in rows]))
    assert sorted(read_ledger_table(spark, target).collect()) == sorted(batch.select(read_ledger_table(spark, target).columns).collect())
    (row,) = [r for r in read_monthly_actuals(spark, totals).collect() if r["line_count"]]
    assert tuple(row) == (JUNE, "A4000", d(21), 3, dt.datetime(2026, 7, 3))


def project(i, **more):
    return {"project_id": i, "customer_id": "C1", "region_id": "R1", "project_type": "Setup", "contract_type": "Fixed Price",
            "start_month": month(2025, 1), "status": "In Progress", "contract_value_usd": 100} | more


def earned(i, period, amount):
    return {"project_id": i, "month_start": period, "customer_id": "C1", "region_id": "R1", "revenue_usd": amount}


def test_project_revenue_against_the_prior_year(spark):
    t = tables(spark, dim_customer=[{"customer_id": "C1", "customer_name": "Acme"}], dim_project=[project("P1")],
               fact_project_financials=[earned("P1", month(2025, 1), 80), earned("P1", JUNE, 100), earned("P1", JUNE, -20),
                                        earned("P1", month(2025, 7), 999), earned("P9", month(2026, 1), 5)])
    rows = {r["project_id"]: r for r in services.project_revenue_vs_prior_year(t).collect()}
    assert (rows["P1"]["change_usd"], rows["P1"]["change_pct"], rows["P1"]["customer_name"]) == (0, 0.0, "Acme")
    assert (rows["P9"]["h1_2026_revenue_usd"], rows["P9"]["change_pct"], rows["P9"]["status"]) == (5, None, None)


def test_backlog_counts_overruns_apart(spark):
    t = tables(spark, dim_project=[
        project("P1", planned_end_month=JUNE), project("P2"), project("P3", planned_end_month=month(2026, 7)),
        project("P4", status="Completed")],
        fact_project_financials=[earned("P1", JUNE, 30), earned("P2", month(2024, 1), 150)])
    (row,) = services.services_backlog(t).collect()
    assert tuple(row)[2:] == (3, d(300), d(180), d(170), d(50), d(70))


def test_renewals_fall_in_the_next_twelve_months(spark):
    def customer(i, renewal):
        return {"customer_id": i, "segment": "SMB", "credit_risk_tier": "A", "renewal_month": renewal}

    def mrr(i, amount, period=JUNE):
        return {"customer_id": i, "month_start": period, "ending_mrr_usd": amount}

    t = tables(spark, dim_customer=[customer("C1", 7), customer("C2", 6), customer("C3", 12), customer("C4", 0), customer("C5", 7)],
               fact_subscription_mrr=[mrr("C1", 10), mrr("C1", 10), mrr("C2", 20), mrr("C3", 40), mrr("C4", 20), mrr("C5", 0),
                                      mrr("C9", 5), mrr("C5", 9, month(2026, 5))])
    rows = {r["due_month"]: (r["customer_count"], r["closing_arr_usd"], r["arr_share"]) for r in revenue.renewals_due(t).collect()}
    assert rows == {month(2026, 7): (1, Decimal(240), 0.2), month(2027, 6): (1, Decimal(240), 0.2),
                    month(2026, 12): (1, Decimal(480), 0.4), None: (1, Decimal(240), 0.2)}
