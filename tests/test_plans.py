"""Physical plans stay inside the JVM and never form a cartesian product."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from closebook.plans import monthly_review

# Reports that write outputs as they run; their plans are covered by the
# reports they are built from.
WRITERS = {"publish_bi_extracts", "ledger_stream_ingest", "streaming_monthly_actuals",
           "close_month_publish", "register_reporting_views", "close_controls", "tables_at"}
# One Python task searches a table that is no larger than the dimensions combine.
BOUNDED_SEARCHES = {"variance_drilldown"}
REPORTS = sorted(name for name, fn in inspect.getmembers(monthly_review, inspect.isfunction)
                 if fn.__module__ == monthly_review.__name__ and name not in WRITERS | BOUNDED_SEARCHES
                 and not name.startswith("_"))
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow",
                    "PythonUDF", "FlatMapCoGroupsInPandas")


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = _physical_plan(getattr(monthly_review, name)(spark, sf001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    assert "CartesianProduct" not in plan, plan


def test_forms_of_ids_are_never_broadcast(spark, sf001):
    plan = _physical_plan(monthly_review.unresolved_id_suggestions(spark, sf001))
    assert re.findall(r"(\w+Join)[^\n]*\nLeft keys[^\n]*\bform#", plan) == ["SortMergeJoin"], plan
