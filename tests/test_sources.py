"""Schema enforcement, CSV loading, extracts and SQL views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from closebook.plans import monthly_review
from closebook.sources.contracts import DIM_REGION
from closebook.sources.loader import FinanceTables, SchemaMismatchError, load_table
from tests.builders import dims


def test_parquet_with_a_changed_type_is_rejected(spark, scratch_dir):
    region = dims(spark)["dim_region"]
    bad = os.path.join(scratch_dir, "dim_region_bad")
    region.withColumn("revenue_weight", F.col("revenue_weight").cast("double")).write.parquet(bad)
    with pytest.raises(SchemaMismatchError, match="revenue_weight"):
        load_table(spark, bad, DIM_REGION)
    renamed = os.path.join(scratch_dir, "dim_region_renamed")
    region.withColumnRenamed("region_name", "name").write.parquet(renamed)
    with pytest.raises(SchemaMismatchError, match="missing column region_name"):
        load_table(spark, renamed, DIM_REGION)


@pytest.mark.parametrize("change", [lambda df: df.drop("segment"),
                                    lambda df: df.withColumn("renewal_month", F.col("renewal_month").cast("bigint"))])
def test_one_differing_file_stops_the_load(spark, data_root, scratch_dir, change):
    tables = FinanceTables.from_folder(spark, os.path.join(data_root, "sf0.001"))
    for name in tables:
        tables[name].limit(20).write.parquet(f"{scratch_dir}/{name}")
    assert monthly_review.load_finance_sources(spark, scratch_dir).count() == 12
    change(tables["dim_customer"].limit(1)).write.mode("append").parquet(f"{scratch_dir}/dim_customer")
    with pytest.raises(SchemaMismatchError, match="dim_customer"):
        monthly_review.load_finance_sources(spark, scratch_dir)


def test_views_answer_sql(spark, sf001):
    counts = {r["view_name"]: r["row_count"] for r in monthly_review.register_reporting_views(spark, sf001).collect()}
    assert len(counts) == 9
    assert spark.sql("SELECT count(*) FROM monthly_pnl").first()[0] == counts["monthly_pnl"]
    direct = monthly_review.variance_ytd(spark, sf001).orderBy("pnl_line").collect()
    assert spark.sql("SELECT * FROM variance_ytd ORDER BY pnl_line").collect() == direct


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_view_returns_its_report(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    names = [r["view_name"] for r in monthly_review.register_reporting_views(spark, path).collect()]
    for name in names:
        view, report = spark.table(name), getattr(monthly_review, name)(spark, path)
        assert view.dtypes == report.dtypes, name
        assert view.exceptAll(report).isEmpty() and report.exceptAll(view).isEmpty(), name


def test_views_follow_their_sources(spark, sf001, scratch_dir):
    tables = FinanceTables.from_folder(spark, sf001)
    for name in tables:
        tables[name].limit(1000).write.parquet(f"{scratch_dir}/{name}")
    monthly_review.register_reporting_views(spark, scratch_dir)
    before = spark.table("ar_aging").count()
    tables["fact_invoice"].limit(1000).write.mode("append").parquet(f"{scratch_dir}/fact_invoice")
    assert before > 0 and spark.table("ar_aging").count() == 2 * before


def test_extract_pack_counts_match_reports(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "extracts")
    written = {r["extract_name"]: r["row_count"] for r in
               monthly_review.publish_bi_extracts(spark, sf001, folder=folder).collect()}
    assert written["variance_ytd"] == 7 and written["close_controls"] == 9
    back = spark.read.option("header", True).csv(os.path.join(folder, "monthly_pnl"))
    assert back.count() == written["monthly_pnl"] == monthly_review.monthly_pnl(spark, sf001).count()


def test_verified_folder_is_checked_again_after_its_files_change(spark, scratch_dir):
    region = dims(spark)["dim_region"]
    path = os.path.join(scratch_dir, "dim_region_folder")
    region.repartition(2).write.parquet(path)
    first = sorted(load_table(spark, path, DIM_REGION).collect())
    second = sorted(load_table(spark, path, DIM_REGION).collect())
    assert first == second == sorted(region.collect())
    region.withColumnRenamed("region_name", "name").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatchError, match="missing column region_name"):
        load_table(spark, path, DIM_REGION)


def test_extra_and_reordered_columns_are_reported(spark):
    from closebook.sources.loader import schema_differences
    region = dims(spark)["dim_region"]
    extra = region.withColumn("note", F.lit("made-up column for the test")).schema
    assert schema_differences(extra, DIM_REGION) == ["undeclared columns note"]
    reordered = region.select(*reversed(region.columns)).schema
    assert schema_differences(reordered, DIM_REGION) == ["columns out of declared order"]
    assert schema_differences(region.schema, DIM_REGION) == []
