"""Spelling variants: words at one error from a much more frequent word.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
lower case. Two words are near if one letter inserted, deleted or replaced
turns one into the other. Of the near words the most frequent one is a
word's form, if it is ``FORM_TIMES`` as frequent as the word itself.

One error leaves the first or the last half of a word as it is, so near words
meet in a group of words with an equal half and about equal length. Groups
are joined into buckets of bounded size, each searched with a position index.
A group above that size is cut into parts, and every part is searched for the
words of every part, each time in a bucket of its own.

A missing text has no words. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.position_index import PositionIndex
from closebook.llm.storage import stored

MIN_LETTERS = 7
MIN_TIMES = 2
FORM_TIMES = 10
# Words of a bucket, and of one group in it.
BUCKET_WORDS = 1 << 15
GROUP_WORDS = 1 << 13
# Different words that a task counts before it passes its counts on.
KEPT_WORDS = 1 << 20

LATIN = "latin-1"
# Letters of the one-byte encoding, A-Z in lower case; everything else separates.
LETTERS = bytes(ord(" ") if not (chr(c).isascii() and chr(c).isalpha() or c >= 0xC0)
                else ord(chr(c).lower()) if c < 128 else c for c in range(256))

NEAR = "word string, n_near bigint, best struct<less:bigint,form:string>"


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text, one byte per letter."""
    return (text or "").encode(LATIN, "replace").translate(LETTERS).split()


def _count(shortest: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array([w.decode(LATIN) for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in letter_runs(text.as_py()) if len(w) >= shortest)
                if len(counts) > KEPT_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return counted


def count_words(docs: DataFrame, text: str = "text", shortest: int = MIN_LETTERS, least: int = MIN_TIMES) -> DataFrame:
    """``word`` and ``n`` for words of ``shortest`` letters or more that occur ``least`` times or more."""
    found = docs.select(F.col(text)).mapInArrow(_count(shortest), "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its first and its last half, for near words as long or longer and for shorter ones.

    ``length`` is that of the shorter word of a pair, which sets the half.
    """
    def groups(length: Column) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        first = F.col("word").substr(F.lit(1), half)
        last = F.col("word").substr(F.length("word") - half + 1, half)
        head = F.xxhash64(length, F.lit("first"), first)
        return [F.struct(length.alias("length"), F.lit(side).alias("side"), key.alias("key"), head.alias("head"))
                for side, key in ((0, head), (1, F.xxhash64(length, F.lit("last"), last)))]

    length = F.length("word")
    return words.select("word", "n", F.explode(F.array(*groups(length), *groups(length - 1))).alias("g")).select(
        "word", "n", "g.*")


def _bucketed(words: DataFrame) -> DataFrame:
    """The groups in buckets, with whether a word is found there (``held``) and whether it is searched (``asked``)."""
    rows = _halves(words)
    buckets = 1 + 4 * words.count() // BUCKET_WORDS
    large = (rows.groupBy("key").count().where(F.col("count") > GROUP_WORDS)
             .select(F.col("key").alias("large"), F.ceil(F.col("count") / GROUP_WORDS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")

    def cell(held: Column, asked: Column, is_held: Column, is_asked: Column) -> Column:
        return F.struct(F.xxhash64("key", held, asked).alias("cell"), is_held.alias("held"), is_asked.alias("asked"))

    def cells(part: Column) -> Column:
        here = part == F.col("own")
        return F.when(here, F.array(cell(part, part, here, here))).otherwise(
            F.array(cell(F.col("own"), part, ~here, here), cell(part, F.col("own"), here, ~here)))

    return (rows.join(large, F.col("key") == F.col("large"), "left").withColumn("parts", parts).withColumn("own", own)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("c", F.explode(cells(F.col("part"))))
            .select("word", "n", "length", "side", "head", "c.*",
                    F.pmod("c.cell", F.lit(buckets)).alias("bucket")))


def _near_in_bucket(bucket: pa.Table) -> pa.Table:
    """For each word of a bucket: near words found in it, and the most frequent, earliest of them."""
    word = np.array([w.encode(LATIN) for w in bucket["word"].to_pylist()], dtype=object)
    n, length, side, head, cell = (bucket[c].to_numpy() for c in ("n", "length", "side", "head", "cell"))
    is_held, is_asked = bucket["held"].to_numpy(), bucket["asked"].to_numpy()
    found = {"word": [], "n_near": [], "less": [], "form": []}
    groups = length * 2 + side
    for group in np.unique(groups):
        asked, held = np.flatnonzero((groups == group) & is_asked), np.flatnonzero((groups == group) & is_held)
        if not len(held) or not len(asked):
            continue
        for a, b in PositionIndex(list(word[held])).near(list(word[asked])):
            a, b = asked[a], held[b]
            # Equal in both halves: counted under the first. Two of the longer words are another group's pair.
            meet = (cell[a] == cell[b]) & ((side[a] == 0) | (head[a] != head[b]))
            meet &= np.fromiter((min(len(x), len(y)) for x, y in zip(word[a], word[b])), int, len(a)) == length[a]
            a, b = a[meet], b[meet]
            order = np.lexsort((word[b].astype("S"), -n[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1])[:len(a)])
            found["word"] += [w.decode(LATIN) for w in word[a[first]]]
            found["n_near"] += np.diff(np.append(first, len(a))).tolist()
            found["less"] += (-n[b[first]]).tolist()
            found["form"] += [w.decode(LATIN) for w in word[b[first]]]
    best = pa.StructArray.from_arrays([pa.array(found["less"], pa.int64()), pa.array(found["form"], pa.string())],
                                      ["less", "form"])
    return pa.table({"word": pa.array(found["word"], pa.string()), "n_near": pa.array(found["n_near"], pa.int64()),
                     "best": best})


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form: the form's form, and so on to the last.

    Each step doubles the distance; a form is ``FORM_TIMES`` as frequent, so there are few.
    """
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, times: int = FORM_TIMES) -> DataFrame:
    """``words`` (word, n; each once) with ``n_near``, ``form``, ``form_n`` and ``root``.

    ``n_near`` counts near words. ``form`` is the most frequent of them, the
    first by code points among equals, and null unless ``times`` as frequent
    as the word. ``root`` is the last form on the way from the word, or the
    word itself.
    """
    words = stored(words.select("word", "n"))
    found = _bucketed(words).groupBy("bucket").applyInArrow(_near_in_bucket, NEAR)
    nothing = F.lit(None).cast("struct<less:bigint,form:string>")
    best = (found.select("word", F.lit(None).cast("bigint").alias("n"), "n_near", "best")
            .unionByName(words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), nothing.alias("best")))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = stored(best.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                                F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _with_roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
