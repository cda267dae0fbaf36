"""Which combinations of dimensions explain a budget gap."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.config import DEFAULT_CONFIG, ReviewConfig
from closebook.functions.money import MONEY, date_lit, sum_where
from closebook.operators.pnl import DEPRECIATION_SECTION, REVENUE, scenario_pnl_detail

DIMENSIONS = ("account_id", "department_id", "region_id", "business_line")
# A combination moves in one direction if its net variance is at least this
# share (in percent) of its cells' variances, and the search ends when cells
# without an explanation hold at most that share of all variance.
ONE_DIRECTION = 90
UNEXPLAINED = 20
ALL, REST = "All", "Rest"

STEPS = ("step int, account_id string, department_id string, region_id string, business_line string, "
         "cell_count bigint, cents bigint")


def variance_cells(tables, cfg: ReviewConfig = DEFAULT_CONFIG) -> DataFrame:
    """Year-to-date variance per account, department, region and business line, positive when favorable."""
    start, end = cfg.ytd_window
    scenario = F.col("scenario")
    detail = scenario_pnl_detail(tables, cfg, (cfg.actual_label, cfg.budget_label), cfg.ytd_window)
    own_line = tables["dim_account"].select("account_id", F.col("business_line").alias("own_line"))
    gap = (sum_where(scenario == cfg.actual_label, "amount_usd") - sum_where(scenario == cfg.budget_label, "amount_usd"))
    return (detail.where(F.col("month_start").between(date_lit(start), date_lit(end))
                         & (F.col("statement_section") != DEPRECIATION_SECTION))
            .join(own_line, "account_id")
            .withColumn("business_line", F.coalesce("business_line", "own_line"))
            .groupBy(*DIMENSIONS, "statement_section").agg(gap.alias("gap"))
            .select(*DIMENSIONS, F.when(F.col("statement_section") == REVENUE, F.col("gap")).otherwise(-F.col("gap"))
                    .cast(MONEY).alias("variance")))


def _explained(cells: dict[str, np.ndarray], cents: np.ndarray) -> Iterator[tuple]:
    """The steps of the search: values of the four dimensions, cells covered, and their net variance."""
    codes = {name: np.unique(values, return_inverse=True) for name, values in cells.items()}
    groups = []
    for fixed in (names for size in range(1, 5) for names in combinations(DIMENSIONS, size)):
        # Groups are numbered in the order of their values.
        _, first, group = np.unique(np.column_stack([codes[name][1] for name in fixed]), axis=0,
                                    return_index=True, return_inverse=True)
        groups.append((fixed, first, group.reshape(-1)))
    open_cells, everything = np.ones(len(cents), bool), np.abs(cents).sum()
    while np.abs(cents[open_cells]).sum() * 100 > everything * UNEXPLAINED:
        best = (0, None, None)
        for fixed, first, group in groups:
            net, gross = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
            np.add.at(net, group[open_cells], cents[open_cells])
            np.add.at(gross, group[open_cells], np.abs(cents[open_cells]))
            size = np.where(np.abs(net) * 100 >= gross * ONE_DIRECTION, np.abs(net), 0)
            if size.max() > best[0]:
                best = (size.max(), fixed, (group == size.argmax()) & open_cells)
        _, fixed, covered = best
        example = covered.argmax()
        yield (*[cells[name][example] if name in fixed else ALL for name in DIMENSIONS],
               int(covered.sum()), int(cents[covered].sum()))
        open_cells &= ~covered
    yield (REST, REST, REST, REST, int(open_cells.sum()), int(cents[open_cells].sum()))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = [batch for batch in batches if batch.num_rows]
    table = pa.Table.from_batches(read) if read else pa.table({name: [] for name in (*DIMENSIONS, "cents")})
    cells = {name: np.array(table[name].to_pylist(), dtype=object).astype(str) for name in DIMENSIONS}
    steps = _explained(cells, np.array(table["cents"].to_pylist(), np.int64))
    columns = list(zip(*[(i, *map(lambda v: str(v) if isinstance(v, str) else v, step))
                         for i, step in enumerate(steps, start=1)]))
    types = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                     ["step", *DIMENSIONS, "cell_count", "cents"])


def variance_drilldown(cells: DataFrame) -> DataFrame:
    """The fewest combinations of dimension values that explain the variance of ``cells``, largest first.

    Every step takes, among combinations whose cells vary in one direction,
    the one with the largest net variance, and sets its cells aside; a last
    row sums what is left. There are at most as many cells as dimension
    values combine, whatever the size of the ledger, so one task searches them.
    """
    cents = (F.col("variance") * 100).cast("bigint").alias("cents")
    steps = cells.select(*DIMENSIONS, cents).coalesce(1).mapInArrow(_steps, STEPS)
    return steps.select("step", *DIMENSIONS, "cell_count",
                        (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("favorable_variance_usd"))
