"""Ledger stream restarts and closed-period publishing on hand-built lines."""

from __future__ import annotations

import datetime as dt
import os

from closebook.streaming import ledger as ledger_stream
from closebook.streaming import period_publish
from tests.builders import d, frame, gl, month

T1, T2, T3 = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 9)
JUN, MAY = month(2026, 6), month(2026, 5)


def _load(spark, folder, name, rows):
    frame(spark, "fact_gl_actuals", rows).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_keeps_each_line_once_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    table, totals, checkpoint = (os.path.join(scratch_dir, n) for n in ("ledger", "totals", "ckpt"))
    _load(spark, source, "load1", [
        gl(JUN, "A4000", 10, gl_line_id=1, loaded_at=T1),
        gl(JUN, "A4000", 20, gl_line_id=2, loaded_at=T1),
        gl(JUN, "A4000", 20, gl_line_id=2, loaded_at=T1),          # file delivered twice
        gl(JUN, "A4000", 30, gl_line_id=3, loaded_at=T2),          # later copy in the same batch
        gl(JUN, "A4000", 33, gl_line_id=3, loaded_at=T1)])
    watched = os.path.join(source, "*", "*.parquet")
    ledger_stream.ingest_ledger(spark, watched, table, checkpoint, totals_table=totals)
    first = {r["gl_line_id"]: r["amount_usd"] for r in ledger_stream.read_ledger_table(spark, table).collect()}
    assert first == {1: d(10), 2: d(20), 3: d(33)}

    _load(spark, source, "load2", [
        gl(JUN, "A4000", 99, gl_line_id=3, loaded_at=T3),          # re-sent later: dropped
        gl(MAY, "A6300", 5, gl_line_id=4, loaded_at=T3)])          # late line for an earlier period
    ledger_stream.ingest_ledger(spark, watched, table, checkpoint, totals_table=totals)
    ledger_stream.ingest_ledger(spark, watched, table, checkpoint, totals_table=totals)
    rows = ledger_stream.read_ledger_table(spark, table).collect()
    assert sorted((r["gl_line_id"], r["amount_usd"]) for r in rows) == [
        (1, d(10)), (2, d(20)), (3, d(33)), (4, d(5))]
    actuals = {(r["month_start"], r["account_id"]): r for r in
               ledger_stream.read_monthly_actuals(spark, totals).collect()}
    assert actuals[(JUN, "A4000")]["amount_usd"] == d(63) and actuals[(JUN, "A4000")]["line_count"] == 3
    assert actuals[(MAY, "A6300")]["last_loaded_at"] == T3


def test_stream_reads_one_file_named_by_a_uri(spark, scratch_dir):
    _load(spark, scratch_dir, "load", [gl(JUN, "A4000", 10, gl_line_id=1), gl(JUN, "A4000", 20, gl_line_id=2)])
    [file] = spark.read.parquet(os.path.join(scratch_dir, "load")).inputFiles()
    assert file.startswith("file:/")
    table, totals, checkpoint = (os.path.join(scratch_dir, n) for n in ("ledger", "totals", "ckpt"))
    ledger_stream.ingest_ledger(spark, file, table, checkpoint, totals_table=totals)
    assert {r["gl_line_id"] for r in ledger_stream.read_ledger_table(spark, table).collect()} == {1, 2}
    [actuals] = ledger_stream.read_monthly_actuals(spark, totals).collect()
    assert (actuals["amount_usd"], actuals["line_count"]) == (d(30), 2)


def test_stream_is_read_on_a_cluster_without_success_markers(spark, scratch_dir):
    _load(spark, scratch_dir, "load", [gl(JUN, "A4000", 10, gl_line_id=1), gl(JUN, "A4000", 20, gl_line_id=2)])
    table, totals, checkpoint = (os.path.join(scratch_dir, n) for n in ("ledger", "totals", "ckpt"))
    hadoop, markers = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop.set(markers, "false")
    try:
        ledger_stream.ingest_ledger(spark, os.path.join(scratch_dir, "load"), table, checkpoint, totals_table=totals)
    finally:
        hadoop.unset(markers)
    assert {r["gl_line_id"] for r in ledger_stream.read_ledger_table(spark, table).collect()} == {1, 2}
    [actuals] = ledger_stream.read_monthly_actuals(spark, totals).collect()
    assert (actuals["amount_usd"], actuals["line_count"]) == (d(30), 2)


def test_stream_stays_small_and_right_over_many_batches(spark, scratch_dir, monkeypatch):
    import random

    from pyspark.sql import functions as F

    from closebook.operators.ledger import ledger_lines

    monkeypatch.setattr(ledger_stream, "MERGED", 2)
    table, totals = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "totals")
    rng = random.Random(5)
    # Made up for the test: the same few lines again and again, at any load time, period and account, some without an amount.
    rows = [[gl(rng.choice([MAY, JUN]), rng.choice(["A4000", "A6300", None]), rng.choice([None, 1, 2, 3, 4]),
                gl_line_id=rng.randint(1, 20) * 4_000_000, loaded_at=T1 + dt.timedelta(hours=rng.randrange(99)))
             for _ in range(5)] for _ in range(10)]
    batches = [frame(spark, "fact_gl_actuals", own) for own in rows]
    writer = ledger_stream.LedgerBatchWriter(table, totals)
    for number, batch in enumerate(batches):
        writer(batch, number)
        if number in (4, 8):   # lost after its last write: a new run repeats it
            writer = ledger_stream.LedgerBatchWriter(table, totals)
            writer(batch, number)
        if number in (4, 8, 9):
            expected = ledger_lines(frame(spark, "fact_gl_actuals", sum(rows[:number + 1], [])))
            assert _same(ledger_stream.read_ledger_table(spark, table), expected)
            assert _same(ledger_stream.read_monthly_actuals(spark, totals), expected.groupBy("month_start", "account_id").agg(
                F.sum("amount_usd"), F.count(F.lit(1)), F.max("loaded_at")))
    assert ledger_stream.parts_of(10) == [(1, 4), (3, 0)]


def test_a_long_run_removes_what_it_merged(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ledger_stream, "MERGED", 2)
    table, totals = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "totals")
    other = os.path.join(table, "level=0", "part=99x")
    os.makedirs(other)
    writer = ledger_stream.LedgerBatchWriter(table, totals)
    for number in range(9):
        writer(frame(spark, "fact_gl_actuals", [gl(JUN, "A4000", 1, gl_line_id=number + 1, loaded_at=T1)]), number)
    os.rmdir(other)   # not written by the stream, so still there
    assert len(os.listdir(os.path.join(table, "level=0"))) <= 5
    assert len([n for n in os.listdir(totals) if n.startswith("ingest_batch")]) <= 3
    assert ledger_stream.read_ledger_table(spark, table).count() == 9


def test_period_publish_replaces_only_its_period(spark, scratch_dir):
    table = os.path.join(scratch_dir, "actuals")
    lines = frame(spark, "fact_gl_actuals", [
        gl(JUN, "A4000", 10, gl_line_id=1, loaded_at=T1),
        gl(JUN, "A4000", 12, gl_line_id=1, loaded_at=T2),
        gl(MAY, "A4000", 7, gl_line_id=2, loaded_at=T1)])
    period_publish.publish_period(spark, lines, table, MAY)
    first = sorted(tuple(r) for r in period_publish.publish_period(spark, lines, table, JUN).collect())
    again = sorted(tuple(r) for r in period_publish.publish_period(spark, lines, table, JUN).collect())
    assert first == again and len(first) == 1 and first[0][11] == d(10)
    may = period_publish.read_period(spark, table, MAY).collect()
    assert [r["amount_usd"] for r in may] == [d(7)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _same(left, right):
    """Equal rows, NULL included."""
    return sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, map(tuple, right.collect())))


def test_stream_and_publish_equal_the_batch_ledger_on_odd_tables(spark, data_root, scratch_dir):
    from pyspark.sql import functions as F

    from closebook.config import DEFAULT_CONFIG
    from closebook.operators.ledger import ledger_lines
    from closebook.plans import monthly_review

    odd = os.path.join(data_root, "odd")
    gl = monthly_review.tables_at(spark, odd)["fact_gl_actuals"]
    batch = ledger_lines(gl)
    streamed = monthly_review.ledger_stream_ingest(spark, odd, folder=os.path.join(scratch_dir, "s"))
    assert _rows(streamed) == _rows(batch)

    totals = monthly_review.streaming_monthly_actuals(spark, odd, folder=os.path.join(scratch_dir, "s"))
    expected = batch.groupBy("month_start", "account_id").agg(
        F.sum("amount_usd").cast("decimal(18,2)").alias("amount_usd"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.max("loaded_at").alias("last_loaded_at"))
    assert _rows(totals) == _rows(expected)

    table = os.path.join(scratch_dir, "actuals")
    published = monthly_review.close_month_publish(spark, odd, actuals_table=table)
    period = batch.where(F.col("month_start") == F.lit(DEFAULT_CONFIG.closing_month))
    assert _rows(published) == _rows(period)
    assert _rows(monthly_review.close_month_publish(spark, odd, actuals_table=table)) == _rows(period)


def test_published_loads_are_timestamps(spark, data_root, scratch_dir):
    from closebook.plans import monthly_review

    folder = os.path.join(data_root, "sf0.001")
    totals = monthly_review.streaming_monthly_actuals(spark, folder, folder=os.path.join(scratch_dir, "stream"))
    assert totals.schema["last_loaded_at"].dataType.simpleString() == "timestamp"
    published = monthly_review.close_month_publish(spark, folder, actuals_table=os.path.join(scratch_dir, "actuals"))
    assert published.schema["loaded_at"].dataType.simpleString() == "timestamp"


def test_quarantine_reruns_under_dynamic_overwrite(spark, data_root, scratch_dir):
    from closebook.plans import monthly_review

    folder, parts = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "parts")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        first = _rows(monthly_review.ledger_quarantine(spark, folder, folder=parts))
        assert first and _rows(monthly_review.ledger_quarantine(spark, folder, folder=parts)) == first
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_quarantine_reruns_on_a_cluster_without_success_markers(spark, data_root, scratch_dir):
    from closebook.plans import monthly_review

    folder, parts = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "parts")
    hadoop, markers = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop.set(markers, "false")
    try:
        first = _rows(monthly_review.ledger_quarantine(spark, folder, folder=parts))
        assert first and _rows(monthly_review.ledger_quarantine(spark, folder, folder=parts)) == first
    finally:
        hadoop.unset(markers)
