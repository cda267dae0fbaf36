"""The corpus pipeline on small invented tables: every stage keeps clean documents and the columns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_stages(spark, scratch_dir, monkeypatch):
    item = prose(900, 30)
    texts = ODD_TEXTS + [prose(i, 80) for i in range(20, 60)] + [prose(20, 80), prose(70, 60) + " " + item + " " + prose(71, 60), item]
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    ids = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        after = stage(spark, docs, scratch_dir)
        assert set(docs.columns) <= set(after.columns) and (n == 5 or after.columns == docs.columns)
        after.write.parquet(f"{scratch_dir}/{n}")
        docs = spark.read.parquet(f"{scratch_dir}/{n}")
        ids.append([r[0] for r in docs.select("doc_id").collect()])
    languages, single, clean, mixed, sharded = ids
    first = len(ODD_TEXTS)
    assert sorted(languages) == list(range(4, len(texts)))
    assert set(languages) - set(single) == {6, first + 40}
    assert set(single) - set(clean) == {first + 42}
    assert set(mixed) <= set(clean) and sorted(sharded) == sorted(mixed)
    assert docs.where(F.contains("text", F.lit(item))).count() == 0
    made = []

    class Watched(corpus_pipeline.StoredTable):
        def __init__(self, df):
            super().__init__(df)
            made.append(self)

    monkeypatch.setattr(corpus_pipeline, "StoredTable", Watched)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(sharded)
    # Only the last stored copy of the corpus is left.
    assert [os.path.exists(table._path.removeprefix("file:")) for table in made] == [False, False, False, True]


def test_empty_tables(spark, scratch_dir):
    documents(spark, ODD_TEXTS).where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
