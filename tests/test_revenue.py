"""ARR bridges, MRR movements, customer revenue and ranking on hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from closebook.config import ReviewConfig
from closebook.functions.ranking import global_row_number
from closebook.operators import revenue
from tests.builders import d, frame, month, tables


def _mrr(customer, m, ending, region="R1", revenue_usd=0):
    return {"customer_id": customer, "month_start": m, "region_id": region, "opening_mrr_usd": 0,
            "new_mrr_usd": 0, "expansion_mrr_usd": 0, "contraction_mrr_usd": 0, "churn_mrr_usd": 0,
            "ending_mrr_usd": ending, "recognized_revenue_usd": revenue_usd}


def test_movements_from_balances(spark):
    months = [month(2026, m) for m in range(1, 6)]
    rows = [_mrr("C1", m, e) for m, e in zip(months, [100, 130, 110, None, 50]) if e is not None]
    rows.append(_mrr("C1", months[1], 0))            # a repeated zero row adds nothing
    mrr = frame(spark, "fact_subscription_mrr", rows)
    cfg = ReviewConfig()
    got = {r["month_start"]: r for r in revenue.mrr_movements(mrr, cfg).collect()}
    assert got[months[0]]["new_mrr_usd"] == d(100)
    assert got[months[1]]["expansion_mrr_usd"] == d(30)
    assert got[months[2]]["contraction_mrr_usd"] == d(20)
    assert got[months[3]]["churn_mrr_usd"] == d(110) and got[months[3]]["ending_mrr_usd"] == d(0)
    assert got[months[4]]["new_mrr_usd"] == d(50)
    assert month(2026, 6) in got and got[month(2026, 6)]["churn_mrr_usd"] == d(50)
    bridge = {r["month_start"]: r for r in revenue.arr_bridge_from_balances(revenue.mrr_movements(mrr, cfg)).collect()}
    assert [bridge[m]["ending_arr_usd"] for m in months] == [d(1200), d(1560), d(1320), d(0), d(600)]
    for r in bridge.values():
        assert r["ending_arr_usd"] == (r["opening_arr_usd"] + r["new_arr_usd"] + r["expansion_arr_usd"]
                                       - r["contraction_arr_usd"] - r["churn_arr_usd"])


def test_customer_revenue_keeps_regions_apart(spark):
    m = month(2026, 1)
    t = tables(spark,
               dim_customer=[{"customer_id": "C1", "customer_name": "Acme", "segment": "SMB", "region_id": "R1"}],
               fact_subscription_mrr=[_mrr("C1", m, 10, "R1", revenue_usd=100)],
               fact_project_financials=[
                   {"project_id": "P1", "month_start": m, "customer_id": "C1", "region_id": "R1", "revenue_usd": 40},
                   {"project_id": "P2", "month_start": m, "customer_id": "C1", "region_id": "R2", "revenue_usd": 60},
                   {"project_id": "P3", "month_start": m, "customer_id": "C9", "region_id": "R2", "revenue_usd": 5}])
    got = {r["region_name"]: r for r in revenue.customer_revenue_monthly(t).collect()}
    assert set(got) == {"North", "South"}
    assert got["North"]["total_revenue_usd"] == d(140) and got["North"]["ending_arr_usd"] == d(120)
    assert got["South"]["total_revenue_usd"] == d(60) and got["South"]["subscription_revenue_usd"] == d(0)


def test_concentration_ties_and_share(spark):
    m = month(2026, 3)
    customers = [{"customer_id": c, "customer_name": c.upper(), "segment": "SMB", "region_id": "R1"}
                 for c in ("a", "b", "c")]
    mrr = [_mrr(c, m, 1, revenue_usd=v) for c, v in (("a", 40), ("b", 40), ("c", 20))]
    t = tables(spark, dim_customer=customers, fact_subscription_mrr=mrr)
    cfg = ReviewConfig(top_customers=2)
    rows = revenue.customer_concentration(revenue.customer_revenue_monthly(t), t, cfg).collect()
    assert [(r["revenue_rank"], r["customer_id"], r["revenue_share"]) for r in rows] == [(1, "a", 0.4), (2, "b", 0.4)]


def test_global_row_number_matches_a_full_sort(spark):
    rnd = random.Random(7)
    data = [(f"k{i:04d}", rnd.choice([0, 5, 5, 7, 100, 250])) for i in range(700)]
    df = spark.createDataFrame(data, "key string, value int")
    order = [F.col("value").desc(), F.col("key").asc()]
    got = {r["key"]: r["rank"] for r in global_row_number(df, order, "rank", ranges=6).collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(data, key=lambda kv: (-kv[1], kv[0])))}
    assert got == expected


def test_bridge_counts_repeated_rows_as_stored(spark):
    m = month(2026, 1)
    mrr = frame(spark, "fact_subscription_mrr", [_mrr("C1", m, 10), _mrr("C1", m, 10), _mrr("C2", m, -5)])
    [row] = revenue.arr_bridge_monthly(mrr).collect()
    assert row["ending_arr_usd"] == d(180) and row["active_customers"] == 2
