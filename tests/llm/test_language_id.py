"""Language identification: accuracy on held-out lines, and odd texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from closebook.llm import language_id
from closebook.llm.language_id import count_grams, identify, keep_identified, learn_profiles
from closebook.llm.queries import document_languages
from tests.llm.rows import ODD_TEXTS, documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, total = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right / total > 0.95


def test_pieces_do_not_change_the_counts(monkeypatch):
    text = "Über den Fluß, river and stone 42 " * 40
    whole = count_grams(text)
    monkeypatch.setattr(language_id, "PIECE", 17)
    pieces = count_grams(text)
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))


def test_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS + ["12 345 !", "Ünï", "½ ② Ⅷ"]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    profiles = learn_profiles(docs)
    assert list(profiles) == ["en"]
    found = {r["doc_id"]: r["x"] for r in docs.select("doc_id", identify(F.col("text"), profiles).alias("x")).collect()}
    assert [i for i, x in found.items() if x["lang"] == "und"] == [0, 1, 2, 3, 9, 11]
    assert all(0 <= x["score"] <= 1 for x in found.values())
    kept = keep_identified(docs, docs)
    assert kept.columns == docs.columns and kept.count() == len(found) - 6
    assert {r["x"]["lang"] for r in docs.select(identify(F.col("text"), {}).alias("x")).collect()} == {"und"}
    assert keep_identified(docs.where("false"), docs.where("false")).count() == 0


def test_texts_with_letters_stay_when_no_language_is_labelled(spark):
    docs = documents(spark, ODD_TEXTS)
    expected = {r["doc_id"] for r in keep_identified(docs, docs).collect()}
    assert expected == {4, 5, 6, 7, 8}
    for label in (None, "und"):
        unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
        assert {r["doc_id"] for r in keep_identified(unlabelled, unlabelled).collect()} == expected


def test_the_closest_profile_wins_by_direct_distance(spark):
    texts = ["stone river lamp stones", "fluß stein lampe steine", "river stein lamp", "qqq", "steine und lampen"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 0, "en").when(F.col("doc_id") == 1, "de"))
    profiles = learn_profiles(docs, size=20)

    def order(text):
        words, counts = f" {text} ", {}
        for n in (1, 2, 3):
            for gram in (words[i:i + n] for i in range(len(words) - n + 1)):
                counts[gram] = counts.get(gram, 0) + 1
        packed = {g: sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g)) for g in counts}
        return sorted(counts, key=lambda g: (-counts[g], packed[g]))[:20]

    for row in docs.select("text", identify(F.col("text"), profiles, 20).alias("x")).collect():
        own = order(row["text"])
        distance = {lang: sum(abs(order(t).index(g) - i) if g in order(t) else 20 for i, g in enumerate(own))
                    for lang, t in (("de", texts[1]), ("en", texts[0]))}
        nearest = min(distance, key=lambda lang: (distance[lang], lang))
        assert (row["x"]["lang"], row["x"]["score"]) == (nearest, 1 - distance[nearest] / (20 * len(own)))


def test_adding_up_sooner_does_not_change_the_counts(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en", "en"] * 5, "text": ["river stone", "fluß", None, "lamp"] * 5})

    def totals():
        found = Counter()
        for part in language_id._count_by_language(iter([batch, batch])):
            for language, gram, times in zip(*(column.to_pylist() for column in part.columns)):
                found[language, gram] += times
        return found

    whole = totals()
    monkeypatch.setattr(language_id, "WAITING_GRAMS", 20)
    monkeypatch.setattr(language_id, "KEPT_GRAMS", 15)
    assert totals() == whole and whole["de", ord("ß")] == 10
