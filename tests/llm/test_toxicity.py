"""Toxicity: held-out labels, odd texts and tables without labels."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from closebook.llm.queries import toxicity_scores
from closebook.llm.toxicity import labelled_sample, learn_toxicity, toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    toxic, caught, wrong = held.agg(F.sum("toxic"), F.sum(F.col("toxic") * F.col("predicted")),
                                    F.sum((1 - F.col("toxic")) * F.col("predicted"))).first()
    # About a fifth of these labels mark texts without any word of their own.
    assert toxic > 50 and caught > 0.75 * toxic and wrong < 0.05 * caught


def test_learned_words_decide(spark):
    # Invented texts: "villain" stands for an insult.
    texts = [prose(i, 30) + (" you villain" if i % 3 == 0 else "") for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), F.lit(1).alias("text"))
    model = learn_toxicity(labelled_sample(docs, labels))
    again = learn_toxicity(labelled_sample(docs.repartition(7), labels.repartition(3)))
    assert model.bias == again.bias and model.weights.tolist() == again.weights.tolist()
    asked = documents(spark, ODD_TEXTS + [prose(500, 20) + " YOU villain! " + prose(501, 20)])
    scores = [r[0] for r in asked.orderBy("doc_id").select(toxicity(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] == scores[2] == scores[3] < 0.5
    assert scores[5] == scores[6] and max(scores[:-1]) < 0.5 < scores[-1] <= 1


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = learn_toxicity(labelled_sample(docs, labels))
    assert {r[0] for r in docs.select(toxicity(F.col("text"), model)).collect()} == {0.0}
    clean = learn_toxicity(labelled_sample(docs, labels.fillna(0)))
    assert all(r[0] < 0.5 for r in docs.select(toxicity(F.col("text"), clean)).collect())


def test_the_sample_is_bounded(spark):
    docs = documents(spark, [f"text {i}" for i in range(50)])
    assert labelled_sample(docs, docs.select("doc_id", F.lit(1).alias("toxic")), size=10).count() == 10
