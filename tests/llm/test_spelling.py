"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from closebook.llm import spelling
from closebook.llm.queries import spelling_groups
from closebook.llm.spelling import count_words, spelling_variants
from tests.llm.rows import ODD_TEXTS, documents


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_comparison(counts: dict[str, int]) -> dict[str, tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((v for v in counts if one_error(v, word)), key=lambda v: (-counts[v], v))
        form[word] = near[word][0] if near[word] and counts[near[word][0]] >= 10 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("group, bucket", [(1 << 13, 1 << 15), (5, 64)])
def test_all_pairs_give_the_same(spark, monkeypatch, group, bucket):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket)
    rng = random.Random(4)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 25, 30, 400, 5000])
              for _ in range(400)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == variants_by_comparison(counts)
    assert len(found) == len(counts)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "KEPT_WORDS", 1)
    texts = ["Straßen ÜBERALL überall", "straßen,straßen2überall", "STRASSEN éééÉÉÉé short", None, "Ωstraßen", "漢字"]
    found = {r["word"]: r["n"] for r in count_words(documents(spark, texts)).collect()}
    # Only A-Z is lowered: Ü and ü stay different letters.
    assert found == {"straßen": 4, "überall": 2}


def test_odd_tables(spark):
    assert spelling_groups(documents(spark, ODD_TEXTS).where("false")).count() == 0
    assert spelling_groups(documents(spark, [None, "", "one two"])).count() == 0
    # An invented misspelling, one letter short, beside its frequent form.
    row, = spelling_groups(documents(spark, ["notebook " * 20, "notebok notebok"])).where("form is not null").collect()
    assert (row["word"], row["form"], row["root"], row["form_n"]) == ("notebok", "notebook", "notebook", 20)
