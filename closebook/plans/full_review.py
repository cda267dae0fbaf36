"""The whole monthly review in one run, every result stored as a table.

Audits and controls run first, then the reporting models, then the analyses.
Analyses read the stored models, so the ledger is not worked through again
for each of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.operators import pnl, receivables, revenue, services
from closebook.plans import monthly_review as review
from closebook.sources.extracts import export_extract
from closebook.sources.workspace import work_folder

AUDITS = (review.column_profile, review.table_row_counts, review.sample_rows, review.duplicate_key_audit,
          review.primary_key_audit, review.foreign_key_audit, review.orphan_mrr_rows, review.row_equation_checks,
          review.invalid_fte_rows, review.invalid_utilization_rows, review.invalid_invoice_rows)


def monthly_finance_review(spark: SparkSession, path: str, cfg: ReviewConfig = DEFAULT_CONFIG,
                           folder: str | None = None) -> DataFrame:
    """Run the 28 reports of the review in order; one row per report with the rows stored.

    Each result is the Parquet table ``<folder>/<report>``, by default under
    the warehouse folder, and replaces that of an earlier run. Failed controls
    and faulty source rows are results like any other and stop nothing.
    """
    folder = folder or work_folder(spark, "monthly_finance_review", path)
    t = review.tables_at(spark, path)

    def model(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    stages: dict[str, dict[str, Callable[[], DataFrame]]] = {
        "audit": {report.__name__: lambda report=report: report(spark, path, cfg) for report in AUDITS},
        "controls": {"close_controls": lambda: review.close_controls(spark, path, cfg, f"{folder}/_controls_extract")},
        "models": {
            "scenario_pnl_detail": lambda: pnl.scenario_pnl_detail(t, cfg),
            "monthly_pnl": lambda: pnl.monthly_pnl_from_detail(model("scenario_pnl_detail")),
            "arr_bridge_monthly": lambda: revenue.arr_bridge_monthly(t["fact_subscription_mrr"]),
            "monthly_kpi": lambda: pnl.monthly_kpi(model("monthly_pnl"), model("arr_bridge_monthly"),
                                                   t["fact_headcount_monthly"], t["fact_utilization_monthly"], cfg),
            "customer_revenue_monthly": lambda: revenue.customer_revenue_monthly(t),
            "project_margin": lambda: services.project_margin(t),
            "headcount_utilization": lambda: services.headcount_utilization(t, cfg),
            "ar_aging": lambda: receivables.ar_aging(t),
            "variance_ytd": lambda: pnl.variance_ytd_from_detail(model("scenario_pnl_detail"), t["dim_account"], cfg),
        },
        "analyses": {
            "pnl_scenario_comparison": lambda: pnl.pnl_scenario_comparison(model("monthly_pnl"), cfg),
            "variance_ranking": lambda: pnl.variance_ranking(model("variance_ytd")),
            "arr_trend": lambda: revenue.arr_trend(model("arr_bridge_monthly"), cfg),
            "customer_concentration": lambda: revenue.customer_concentration(model("customer_revenue_monthly"), t, cfg),
            "project_margin_exceptions": lambda: services.project_margin_exceptions(model("project_margin"), cfg),
            "headcount_trend": lambda: services.headcount_trend(model("headcount_utilization"), cfg),
            "ar_aging_summary": lambda: receivables.ar_aging_summary(model("ar_aging")),
        },
    }
    stored = []
    for stage, reports in stages.items():
        for name, report in reports.items():
            rows = export_extract(report(), f"{folder}/{name}", "parquet")
            stored.append((len(stored) + 1, stage, name, rows))
    return spark.createDataFrame(stored, "run_order int, stage string, result_name string, row_count bigint")
