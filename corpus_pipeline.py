"""A training corpus from raw documents: identified, deduplicated, decontaminated, mixed and sharded.

Each stage takes (spark, documents, data folder) and returns the documents
that go on, with the columns of the table ``documents``; the last one adds
the shard and the place in it. ``run`` writes every stage's result to the
shared checkpoint folder before the next one reads it, so a lost executor
costs one stage's task and not the stages before. A stage's input is deleted
once its result is stored; the last result stays for the returned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.llm.decontamination import remove_leaks
from closebook.llm.language_id import keep_identified
from closebook.llm.mixing import mix_sources, mixed_documents
from closebook.llm.resharding import place_in_shards
from closebook.llm.simhash import drop_near_duplicates
from closebook.llm.storage import StoredTable

SHARDS = 8


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a text in some language."""
    return keep_identified(docs, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources reads them."""
    return mixed_documents(mix_sources(docs))


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and place, in shards of equal size."""
    return place_in_shards(docs, SHARDS)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("mixture", mixture),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        table = StoredTable(stage(spark, docs, folder))
        if before:
            before.delete()
        docs, before = table.rows, table
    return STAGES[-1][1](spark, docs, folder)
