"""Audits without a SQL statement, checked against a direct reading of the files."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from closebook.plans import monthly_review
from closebook.sources.contracts import CONTRACTS, FINANCE_TABLES


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _arrow(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"))


def test_column_profile_counts_nulls(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in monthly_review.column_profile(spark, odd).collect()}
    assert len(got) == sum(len(c.columns) for c in FINANCE_TABLES)
    for contract in FINANCE_TABLES:
        table = _arrow(odd, contract.name)
        for position, (name, dtype) in enumerate(contract.columns, start=1):
            row = got[(contract.name, name)]
            assert row["null_count"] == table.column(name).null_count
            assert row["column_order"] == position and row["data_type"] == dtype.simpleString()
            key_position = contract.key.index(name) + 1 if name in contract.key else None
            assert row["primary_key_order"] == key_position
            assert row["is_required"] == (key_position is not None)


def _months_between(first, last):
    return (last.year - first.year) * 12 + last.month - first.month + 1


def test_date_coverage_matches_the_files(spark, odd):
    got = {(r["table_name"], r["column_name"]): r for r in monthly_review.date_coverage(spark, odd).collect()}
    expected_keys = {(c.name, d) for c in FINANCE_TABLES for d in c.date_columns}
    assert set(got) == expected_keys
    for table_name, column in expected_keys:
        values = [v for v in _arrow(odd, table_name).column(column).to_pylist() if v is not None]
        months = {v.replace(day=1) for v in values}
        row = got[(table_name, column)]
        if not months:
            assert row["first_month"] is None and row["distinct_months"] == 0 and row["missing_months"] == 0
            continue
        first, last = min(months), max(months)
        assert (row["first_month"], row["last_month"], row["distinct_months"]) == (first, last, len(months))
        assert row["missing_months"] == _months_between(first, last) - len(months)


def _sort_key(row, columns):
    return tuple((value is not None, value) for value in (row[c] for c in columns))


def _json_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def test_sample_rows_are_the_first_five_in_column_order(spark, odd):
    got = monthly_review.sample_rows(spark, odd).collect()
    for contract in FINANCE_TABLES:
        rows = _arrow(odd, contract.name).to_pylist()
        columns = contract.column_names
        expected = sorted(rows, key=lambda r: _sort_key(r, columns))[:5]
        mine = sorted((r for r in got if r["table_name"] == contract.name), key=lambda r: r["row_number"])
        assert [r["row_number"] for r in mine] == list(range(1, len(expected) + 1))
        for want, have in zip(expected, mine):
            parsed = json.loads(have["row_json"])
            assert list(parsed) == columns
            for column in columns:
                value = parsed[column]
                expected_value = _json_value(want[column])
                if isinstance(expected_value, float):
                    assert float(value) == expected_value
                elif isinstance(want[column], dt.datetime):
                    assert dt.datetime.fromisoformat(value) == want[column]
                else:
                    assert value == expected_value, (contract.name, column)


def test_load_report_and_row_counts(spark, odd):
    loaded = {r["table_name"]: r for r in monthly_review.load_finance_sources(spark, odd).collect()}
    for contract in FINANCE_TABLES:
        table = _arrow(odd, contract.name)
        assert loaded[contract.name]["row_count"] == table.num_rows
        assert loaded[contract.name]["column_count"] == len(CONTRACTS[contract.name].columns)
        assert spark.table(contract.name).count() == table.num_rows
