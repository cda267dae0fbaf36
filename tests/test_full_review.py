"""The whole review stores the same rows as its reports return, and a rerun replaces them."""

from __future__ import annotations

import os

from closebook.plans import monthly_review
from closebook.plans.full_review import monthly_finance_review

# Reports that the run derives from results it stored before.
FROM_STORED_MODELS = {"monthly_pnl", "monthly_kpi", "variance_ytd", "variance_ranking", "headcount_trend", "ar_aging_summary"}


def test_stored_results_are_those_of_the_reports(spark, data_root, scratch_dir):
    path = os.path.join(data_root, "sf0.001")
    spark.range(3).write.parquet(f"{scratch_dir}/monthly_pnl")
    rows = monthly_finance_review(spark, path, folder=scratch_dir).collect()
    assert [r["run_order"] for r in rows] == list(range(1, 29))
    for row in rows:
        name = row["result_name"]
        stored = spark.read.parquet(f"{scratch_dir}/{name}")
        assert stored.count() == row["row_count"]
        if name in FROM_STORED_MODELS:
            alone = getattr(monthly_review, name)(spark, path)
            assert stored.columns == alone.columns
            assert sorted(map(repr, stored.collect())) == sorted(map(repr, alone.collect())), name
