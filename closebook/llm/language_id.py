"""Language identification by rank-order profiles.

A profile lists a language's most frequent n-grams of one to three
characters in order. A document's own most frequent n-grams are compared
with each profile by the out-of-place distance: the sum of how far each
n-gram's rank lies from its rank in the profile, with the profile's length
for an n-gram it lacks. The closest profile wins; equal distances go to the
first language by name.

Profiles count the n-grams of all labelled texts. Only letters count, so
digits, signs and spacing do not matter. A text that is missing or has no
letter is ``und`` with score 0, and so is every text when nothing labelled
was there to learn from. Very long texts are counted in pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
WORDS = re.compile(r"[^\W\d_]+")
PIECE = 1 << 17
# Different n-grams that a task keeps per language before it passes its counts on.
KEPT_GRAMS = 1 << 20
# N-grams of single texts that a task holds before it adds them up.
WAITING_GRAMS = 1 << 20

Counts = tuple[np.ndarray, np.ndarray]


def _added(parts: list[Counts]) -> Counts:
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)


def letter_runs(text: str | None) -> list[str]:
    """Runs of letters; signs such as fractions and circled numbers are none, though words may hold them."""
    words = WORDS.findall(text or "")
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def count_grams(text: str | None) -> Counts | None:
    """N-grams of a text as packed code points, with their counts; None without a letter."""
    words = " ".join(letter_runs((text or "").lower()))
    if not words:
        return None
    letters = f" {words} ".encode("utf-32-le")
    points, parts = np.frombuffer(letters, "<u4").astype(np.int64), []
    for start in range(0, len(points), PIECE):
        one = points[start:start + PIECE + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        parts.append(np.unique(np.concatenate([one[:PIECE], two[:PIECE], three[:PIECE]]), return_counts=True))
    return _added(parts)


def ranked(counts: Counts, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equal counts by code."""
    grams, times = counts
    return grams[np.lexsort((grams, -times))[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: dict[str, Counts] = {}

    def passed_on(language: str) -> pa.RecordBatch:
        grams, times = kept.pop(language)
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(times)], ["lang", "gram", "times"])

    def add_up() -> None:
        for language, parts in found.items():
            kept[language] = _added(parts + ([kept[language]] if language in kept else []))
        found.clear()

    found: dict[str, list[Counts]] = {}
    waiting = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if (counts := count_grams(text.as_py())) is None:
                continue
            found.setdefault(language, []).append(counts)
            waiting += len(counts[0])
            if waiting > WAITING_GRAMS:
                add_up()
                waiting = 0
                for full in [language for language, (grams, _) in kept.items() if len(grams) > KEPT_GRAMS]:
                    yield passed_on(full)
    add_up()
    for language in list(kept):
        yield passed_on(language)


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's profile, from every row of ``labelled`` with a language.

    The driver receives ``size`` n-grams per language and nothing else.
    """
    counted = (labelled.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string"), F.col(text))
               .mapInArrow(_count_by_language, "lang string, gram bigint, times bigint")
               .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    profiles: dict[str, list[tuple[int, int]]] = {}
    for row in counted.withColumn("rank", rank).where(F.col("rank") <= size).collect():
        profiles.setdefault(row["lang"], []).append((row["rank"], row["gram"]))
    return {language: np.array([gram for _, gram in sorted(grams)], np.int64)
            for language, grams in sorted(profiles.items())}


def identify(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """``struct<lang, score>`` of a text column; score is 1 for the profile itself, 0 for nothing in common."""
    languages = list(profiles)
    # Every n-gram of any profile, and its rank in each of them.
    grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.int64)]))
    ranks = np.full((len(languages), len(grams) + 1), size, np.int64)
    for i, profile in enumerate(profiles.values()):
        ranks[i, np.searchsorted(grams, profile)] = np.arange(len(profile))

    @F.arrow_udf("struct<lang:string,score:double>")
    def nearest(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for value in texts:
            counts = count_grams(value.as_py()) if languages else None
            if counts is None:
                found.append(UNDETERMINED)
                scores.append(0.0)
                continue
            own = ranked(counts, size)
            place = np.searchsorted(grams, own)
            place[grams[np.minimum(place, len(grams) - 1)] != own] = len(grams)
            known = ranks[:, place]
            distances = np.where(known < size, np.abs(known - np.arange(len(own))), size).sum(axis=1)
            best = int(distances.argmin())
            found.append(languages[best])
            scores.append(1.0 - distances[best] / (size * len(own)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return nearest(text)


def has_letter(text: Column) -> Column:
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([bool(letter_runs(value.as_py())) for value in texts], pa.bool_())

    return found(text)


def keep_identified(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text is in no language at all: missing, or without a letter.

    Without any labelled text there is no language to tell, and every text
    with a letter stays. Texts labelled ``und`` teach no language.
    """
    profiles = learn_profiles(labelled.where(F.col(lang) != UNDETERMINED), text, lang)
    if not profiles:
        return docs.where(has_letter(F.col(text)))
    return docs.where(identify(F.col(text), profiles)["lang"] != UNDETERMINED)
