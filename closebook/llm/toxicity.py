"""Toxicity scores by logistic regression, learned with FTRL-proximal updates.

A text's features are its words, its pairs of neighbouring words and its
pairs with one word between them, hashed to ``2 ** FEATURE_BITS`` places; each
counts once, however often it occurs. Every place has a learning rate of its
own, and the L1 penalty leaves most weights at exactly zero, so the model is
a short list of places and weights that travels with the scoring tasks.

The model learns from at most ``SAMPLE`` labelled texts. Their features are
found where the texts are; one task then goes through these numbers. Every
text is scored, and read whole.

Words stand between ASCII signs, with A-Z in lower case. A missing or
wordless text has no features and gets the bias as its score. Labels other
than 0 and 1 teach nothing, and without any label every score is 0. Repeated
rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.decontamination import words_of

FEATURE_BITS = 22
SAMPLE = 20_000
PASSES = 4
# Texts whose features are found together, in bytes; a longer text stands alone.
PART_BYTES = 1 << 20
# Learning rate, its damping, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 1.0

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """Places with a weight other than zero, in order, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def in_parts(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts in lists of bounded size."""
    part, size = [], 0
    for value in texts:
        text = value.as_py()
        if part and size + len(text or b"") > PART_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or b"")
    if part:
        yield part


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of many texts, as text number and place, as often as they occur."""
    split = [words_of(text) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, len(owner))
    found = [(owner, word)]
    for apart in (1, 2):
        together = owner[:-apart] == owner[apart:]
        pair = (word[:-apart] * _MIX + np.uint64(apart)) * _MIX + word[apart:]
        found.append((owner[:-apart][together], pair[together]))
    place = np.concatenate([(h * _MIX) >> np.uint64(64 - FEATURE_BITS) for _, h in found]).astype(np.int64)
    return np.concatenate([o for o, _ in found]), place


def once(owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's places in order, without repetitions."""
    both = np.sort(owner << FEATURE_BITS | place)
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return both >> FEATURE_BITS, both & (1 << FEATURE_BITS) - 1


def fit(texts: list[np.ndarray], toxic: np.ndarray, passes: int = PASSES) -> ToxicityModel:
    """FTRL-proximal over the texts' feature places, in the given order, ``passes`` times."""
    size = 1 << FEATURE_BITS
    # The place after the last is the bias: in every text, without penalty.
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    l1 = np.full(size + 1, L1)
    l1[size] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1[at] - z[at]
        return np.where(np.abs(z[at]) <= l1[at], 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(passes):
        for places, label in zip(texts, toxic):
            at = np.append(places, size)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    learned = weights(slice(None))
    kept = np.flatnonzero(learned[:size])
    return ToxicityModel(kept, learned[kept], float(learned[size]) if len(texts) else -np.inf)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic", size: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``size`` labelled documents, chosen by a hash of their key."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).alias("toxic"))
              .orderBy(F.xxhash64("_key"), "_key", "toxic").limit(size))
    return docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.col(text).alias("text"), "toxic")


def _text_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in in_parts(batch.column(0)):
            owner, place = once(*features(texts))
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place, pa.int32()))
            yield pa.RecordBatch.from_arrays([places, batch.column(1)[done:done + len(texts)]], ["places", "toxic"])
            done += len(texts)


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        texts += [places.values.to_numpy() for places in batch.column(0)]
        toxic += batch.column(1).to_pylist()
    model = fit(texts, np.array(toxic, float))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(model.places, -1), pa.int32()), pa.array(np.append(model.weights, model.bias))],
        ["place", "weight"])


def learn_toxicity(labelled: DataFrame, size: int = SAMPLE) -> ToxicityModel:
    """The model of at most ``size`` rows of ``text`` and ``toxic`` (0 or 1).

    A hash of their features chooses and orders them, so the model does not
    depend on how the rows are spread over the tasks.
    """
    found = (labelled.select(F.col("text").cast("binary"), F.col("toxic").cast("int"))
             .mapInArrow(_text_places, "places array<int>, toxic int"))
    rows = (found.orderBy(F.xxhash64("places"), "toxic").limit(size)
            .mapInArrow(_learned, "place int, weight double").toPandas())
    own = rows["place"] >= 0
    bias = rows.loc[~own, "weight"]
    return ToxicityModel(rows.loc[own, "place"].to_numpy(np.int64), rows.loc[own, "weight"].to_numpy(),
                         float(bias.iloc[0]) if len(bias) else -np.inf)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; from 0.5 on a text is more likely toxic than not."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[model.places] = model.weights
        odds = [np.empty(0)]
        for part in in_parts(texts):
            owner, place = features(part)
            counted = weights[place] != 0
            owner, place = once(owner[counted], place[counted])
            odds.append(np.bincount(owner, weights[place], len(part)) + model.bias)
        with np.errstate(over="ignore"):
            return pa.array(1 / (1 + np.exp(-np.concatenate(odds))))

    return score(text.cast("binary"))
