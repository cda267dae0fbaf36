"""Customer status from a stream and the stored value profile: late files, restarts and reruns."""

from __future__ import annotations

import os
import shutil

from closebook.sources import value_profile
from closebook.sources.contracts import CONTRACTS
from closebook.streaming.customer_status import current_balances, customer_status, follow_balances
from tests.builders import d, frame, month


def _mrr(customer, at, balance):
    return {"customer_id": customer, "month_start": at, "ending_mrr_usd": balance}


def test_late_months_and_restarts_give_the_same_status(spark, scratch_dir):
    months = [_mrr("C1", month(2026, 1), 10), _mrr("C1", month(2026, 2), 30), _mrr("C1", month(2026, 5), 20),
              _mrr("C1", month(2026, 6), 25), _mrr("C1", month(2026, 6), -5), _mrr("C1", month(2026, 7), 99),
              _mrr("C2", month(2026, 3), 7), _mrr("C3", month(2026, 3), -7)]
    expected = {("C1", month(2026, 1), 4, d(20), month(2026, 5), "Return", d(20)),
                ("C2", month(2026, 3), 1, d(0), month(2026, 4), "Churn", d(-7))}
    for run, order in enumerate(([0, 1, 2, 3, 4, 5, 6, 7], [7, 3, 2, 6, 5, 4, 1, 0])):
        landing, balances, checkpoint = (os.path.join(scratch_dir, f"{name}{run}") for name in ("in", "out", "checkpoint"))
        for part in (order[:3], order[3:4], order[4:]):
            for i in part:
                frame(spark, "fact_subscription_mrr", [months[i]]).coalesce(1).write.parquet(f"{landing}/{i}")
            # Each run takes up where the last one stopped, one file at a time; a second run finds nothing new.
            for _ in range(2):
                follow_balances(spark, f"{landing}/*/*.parquet", balances, checkpoint, max_files_per_trigger=1)
        assert {tuple(r) for r in customer_status(current_balances(spark, balances)).collect()} == expected


def test_balances_are_followed_from_one_file_named_by_a_uri(spark, scratch_dir):
    frame(spark, "fact_subscription_mrr", [_mrr("C1", month(2026, 6), 10)]).coalesce(1).write.parquet(f"{scratch_dir}/in")
    [file] = spark.read.parquet(f"{scratch_dir}/in").inputFiles()
    assert file.startswith("file:/")
    follow_balances(spark, file, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert [tuple(r)[:3] for r in current_balances(spark, f"{scratch_dir}/out").collect()] == [("C1", month(2026, 6), d(10))]


def test_only_new_files_are_profiled(spark, data_root, scratch_dir):
    source, stored, whole = (os.path.join(scratch_dir, name) for name in ("source", "profile", "whole"))
    tables = os.path.join(data_root, "sf0.001")
    invoices = os.path.join(source, "fact_invoice.parquet")
    os.makedirs(invoices)
    for name in os.listdir(tables):
        if name.startswith(("dim_", "fact_")):
            copy = os.path.join(invoices, "first.parquet") if name == "fact_invoice.parquet" else os.path.join(source, name)
            shutil.copyfile(os.path.join(tables, name), copy)
    first = spark.read.parquet(os.path.join(tables, "fact_invoice.parquet"))

    def rows(profile):
        return {tuple(r)[:2]: tuple(r)[2:] for r in value_profile.read_profile(spark, profile).collect()}

    assert len(value_profile.update_profile(spark, source, stored)) == 12
    before = rows(stored)
    assert value_profile.update_profile(spark, source, stored) == [] and rows(stored) == before
    assert before["fact_invoice", "paid_date"][1] == first.where("paid_date is null").count()
    assert before["fact_invoice", "invoice_id"][2] in range(int(0.95 * first.select("invoice_id").distinct().count()),
                                                           int(1.05 * first.count()))

    frame(spark, "fact_invoice", [{"invoice_id": "new", "due_date": month(2031, 1)}]).coalesce(1).write.mode("append").parquet(invoices)
    added = value_profile.update_profile(spark, source, stored)
    assert len(added) == 1 and "first" not in added[0]
    after = rows(stored)
    assert after["fact_invoice", "due_date"][4] == month(2031, 1)
    assert after["fact_invoice", "invoice_id"][0] == before["fact_invoice", "invoice_id"][0] + 1
    value_profile.update_profile(spark, source, whole)
    assert rows(whole) == after


def test_files_in_a_folder_with_a_space_are_profiled(spark, scratch_dir):
    source, stored = os.path.join(scratch_dir, "month end"), os.path.join(scratch_dir, "profile")
    for name in CONTRACTS:
        rows = [_mrr("C1", month(2026, 6), 10)] if name == "fact_subscription_mrr" else []
        frame(spark, name, rows).coalesce(1).write.parquet(f"{source}/{name}.parquet")
    assert value_profile.update_profile(spark, source, stored)
    counts = {tuple(r)[:2]: r["value_count"] for r in value_profile.read_profile(spark, stored).collect()}
    assert counts["fact_subscription_mrr", "customer_id"] == 1 and counts["fact_invoice", "invoice_id"] == 0
    assert value_profile.update_profile(spark, source, stored) == []
