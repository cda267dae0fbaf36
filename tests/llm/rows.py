"""Small invented documents with the odd cases every text operator has to take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone the of Über lamp green and window seven PAPER cloud été ñandú for old boat 42 x1 garden".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n", "  ", "-"]) for _ in range(words)).strip()


def documents(spark: SparkSession, texts: list[str | None], **columns) -> DataFrame:
    rows = [(i, t, "en", f"src{i % 3}" if i % 7 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "?!", "word", prose(1, 40), prose(1, 40), prose(2, 5000), "İ KK   x y"]
