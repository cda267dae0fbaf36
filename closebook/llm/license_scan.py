"""Licence scan with a positional index of the rarest words of each licence text.

Every template is indexed by its rarest words (highest inverse document
frequency among the templates), each with its place in the template. A word
of a file that the index knows proposes a start of the template; proposals
that name the same start are one candidate. A candidate is confirmed by the
other rare words at their relative places and by the mandatory key phrases.

The scan is one pass of column expressions: no shuffle, and rows are judged
by themselves, so repeated rows get the same result. Texts are read whole,
however long. A missing or empty text has no words, no labels and the score 0;
an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.expressions import WORD_SEPARATORS, constant, let
from closebook.llm.license_templates import NOTICES, PHRASES, TAGS, Template

# Indexed words per notice, and the share of them that must stand at their places.
RARE_WORDS = 5
AGREEMENT = 0.6
# Words around a candidate in which key phrases may have moved.
DRIFT = 12

_PLACE = "array<struct<template:int,start:int,agreement:double>>"


def words_of(text: str) -> list[str]:
    return [w for w in re.split(WORD_SEPARATORS, text.lower()) if w]


def rare_words(templates: tuple[Template, ...], exact: int) -> list[list[tuple[str, int]]]:
    """(word, place) of each template's rarest words; the first ``exact`` templates keep only one.

    Equally rare words rank by length, then place: long words are rarer in running text.
    """
    texts = [words_of(t.text) for t in templates]
    seen_in = Counter(w for words in texts for w in set(words))
    ranked = [sorted(enumerate(words), key=lambda p: (-math.log(len(texts) / seen_in[p[1]]), -len(p[1]), p[0]))
              for words in texts]
    return [[(w, i) for i, w in places[:1 if k < exact else RARE_WORDS]] for k, places in enumerate(ranked)]


def find_templates(words: Column, exact_texts: tuple[Template, ...], notices: tuple[Template, ...]) -> Column:
    """Every confirmed place of a template in an array of lower-case words.

    ``template`` counts through the exact texts, then the notices; ``agreement``
    is the share of indexed words at their places (1 for an exact text).
    """
    templates = exact_texts + notices
    index = rare_words(templates, len(exact_texts))
    postings: dict[str, list[tuple[int, int]]] = {}
    for t, places in enumerate(index):
        for word, offset in places:
            postings.setdefault(word, []).append((t, offset))
    vocabulary = sorted(postings)
    by_word = constant([[{"template": t, "offset": o} for t, o in postings[w]] for w in vocabulary],
                       "array<array<struct<template:int,offset:int>>>")
    rare = constant([[{"word": w, "offset": o} for w, o in places] for places in index],
                    "array<array<struct<word:string,offset:int>>>")
    texts = constant([words_of(t.text) for t in templates], "array<array<string>>")
    keys = constant([[f" {k} " for k in t.key_phrases] for t in templates], "array<array<string>>")
    entry = constant(vocabulary, "array<string>")

    def proposals(found: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(found, lambda i: F.transform(
            by_word[F.array_position(entry, F.get(words, i)).cast("int") - 1],
            lambda p: F.struct(p["template"].alias("template"), (i - p["offset"]).alias("start"))))))

    def agreement(c: Column) -> Column:
        exact = F.slice(words, F.greatest(c["start"], F.lit(0)) + 1, F.size(texts[c["template"]]))
        nearby = F.concat(F.lit(" "), F.array_join(F.slice(
            words, F.greatest(c["start"] - DRIFT, F.lit(0)) + 1,
            F.size(texts[c["template"]]) + 2 * DRIFT), " "), F.lit(" "))
        in_place = F.size(F.filter(rare[c["template"]], lambda r: F.coalesce(
            F.get(words, c["start"] + r["offset"]) == r["word"], F.lit(False))))
        share = in_place / F.size(rare[c["template"]])
        return (F.when(c["template"] < len(exact_texts),
                       F.when((c["start"] >= 0) & (exact == texts[c["template"]]), 1.0).otherwise(0.0))
                .when(share < AGREEMENT, 0.0)
                .when(let(nearby, lambda near: F.forall(keys[c["template"]], lambda k: F.contains(near, k))), share)
                .otherwise(0.0))

    known = F.filter(F.transform(words, lambda w, i: F.when(w.isin(vocabulary), i)), lambda i: i.isNotNull())
    places = F.transform(proposals(known), lambda c: F.struct(
        c["template"].alias("template"), c["start"].alias("start"), agreement(c).alias("agreement")))
    return F.filter(places, lambda p: p["agreement"] > 0).cast(_PLACE)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: tuple[Template, ...] = PHRASES,
                  tags: tuple[Template, ...] = TAGS, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: the row itself as ``row``, its word count and what was found.

    ``phrase_starts`` has the word place of every phrase, ``phrase_labels``
    and ``labels`` the distinct labels of phrases and of everything found,
    ``score`` the best agreement.
    """
    labels = F.array(*[F.lit(t.label) for t in phrases + tags + notices])
    # Two letters outside ASCII have lower-case forms inside it; they must not become part of a phrase.
    plain = F.replace(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")),
                      F.lit("İ"), F.lit("ı"))
    words = F.array_remove(F.split(F.lower(plain), WORD_SEPARATORS), "")
    found = (docs.select(F.struct("*").alias("row"), words.alias("words"))
             .select("row", F.size("words").alias("n_words"), find_templates(F.col("words"), phrases + tags, notices)
                     .alias("places")))
    named = F.filter("places", lambda p: p["template"] < len(phrases))

    def distinct_labels(places: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(places, lambda p: labels[p["template"]])))

    return found.select(
        "row", F.col("n_words").cast("bigint").alias("n_words"),
        F.transform(named, lambda p: p["start"].cast("bigint")).alias("phrase_starts"),
        distinct_labels(named).alias("phrase_labels"), distinct_labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["agreement"])), F.lit(0.0)).alias("score"))
