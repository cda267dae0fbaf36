"""Mix sources to target weights without repeating any document too often.

The words of the mix are shared out by weight. A source that would have to
be read more than ``max_epochs`` times stops there, and its excess goes to
the others by weight until none is above its limit (water-filling). The
level of the fill has a closed form over the sources sorted by how soon they
are full, so no loop is needed.

A source read 2.4 times gives every document twice and 40% of its words a
third time. Which documents those are follows from a seeded hash of the
document's key: they are the documents below a threshold of their source.
Sources are summed in hash slots, so a threshold needs no sort of documents
and a source with a third of all rows makes no large task. Large documents
(over ``1/LARGE`` of their source, so fewer than ``LARGE``) are drawn first, one
by one by their own hash; the rest then makes up exactly what is missing. Where
the rest is too small for that, the draw gives way to the choice of large
documents that comes closest. A source with words is never left out: if its
target is less than any of its documents, it still gives one.

Because the decision is a function of the document and its source's totals,
texts are never shuffled, and a rerun takes the same documents. A missing
text has size 0 and is never taken; documents without a source form one.
Rows that share a key are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.lineage import reliable_checkpoint
from closebook.llm.expressions import SPACED_WORD, total
from closebook.llm.storage import stored

# A document above this fraction of its source (1/50) is large.
LARGE = 50


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``source``, ``weight``: sources by code point, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): words that each gives to the mix.

    With f(k) what the sources from the k-th on would get per weight if all
    before it were full, the level is the largest f.
    """
    full = F.col("source_size") * max_epochs
    order = Window.orderBy(full / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("share", left / open_weight)
            .withColumn("level", F.max("share").over(everything))
            .withColumn("target", F.least(full, F.col("level") * F.col("weight")))
            .drop("share", "level"))


def _draw(key: Column, seed: int) -> Column:
    """A seeded hash of the key, spread evenly from 0 to 2^31 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 33)


def _is_large() -> Column:
    return F.col("size") * LARGE > F.col("source_size")


def _words(docs: Column) -> Column:
    return total(F.transform(docs, lambda d: d["size"]))


def _choices(docs: Column, share: Column, wanted: Column) -> Column:
    """Sets of ``docs`` (draw, size) that may be read once more: the fair draw first, then sets of about ``wanted`` words.

    Those take documents in turn, from each one on, that fit into what is
    still wanted, or that at least bring the sum closer to it.
    """
    def taken(order: Column, most: int) -> Column:
        start = F.struct(F.slice(order, 1, 0).alias("docs"), F.lit(0).cast("bigint").alias("words"))
        return F.aggregate(order, start, lambda done, d: F.when(
            d["size"] <= most * (wanted - done["words"]),
            F.struct(F.concat(done["docs"], F.array(d)).alias("docs"), (done["words"] + d["size"]).alias("words"))
        ).otherwise(done), lambda done: done["docs"])

    orders = F.transform(docs, lambda _, i: F.concat(F.slice(docs, i + 1, F.size(docs)), F.slice(docs, F.lit(1), i)))
    return F.concat(F.array(F.filter(docs, lambda d: d["draw"] < share * (1 << 31))),
                    F.transform(orders, lambda order: taken(order, 1)), F.transform(orders, lambda order: taken(order, 2)),
                    F.transform(docs, lambda d: F.array(d)))


def _large_reads(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the draws of the large documents read ``once_more`` than the whole epochs, and all words these give."""
    large = (sizes.join(targets, F.col("source").eqNullSafe(F.col("s"))).where(_is_large())
             .groupBy("s", "source_size", "target", "draw").agg(F.sum("size").alias("size"))
             .groupBy("s", "source_size", "target").agg(F.array_sort(F.collect_list(F.struct("draw", "size"))).alias("docs"),
                                                        F.sum("size").alias("words")))
    epochs = F.col("target") / F.col("source_size")
    large = large.withColumn("whole", F.floor(epochs)).withColumn("share", epochs - F.floor(epochs))
    # Smaller documents can give any number of words up to their own; what lies outside is missed.
    small, wanted = F.col("source_size") - F.col("words"), F.col("share") * F.col("source_size")
    missed = F.transform(_choices(F.col("docs"), F.col("share"), F.col("share") * F.col("words")), lambda docs, i: F.struct(
        ((F.size(docs) == 0) & (F.col("whole") == 0) & (small == 0)).alias("left_out"),
        F.greatest(_words(docs) - wanted, wanted - small - _words(docs), F.lit(0.0)).alias("words"), i.alias("i"), docs.alias("docs")))
    chosen = large.withColumn("chosen", F.array_min(missed)["docs"]).select(
        F.col("s").alias("t"), F.transform("chosen", lambda d: d["draw"]).alias("once_more"),
        (F.col("whole") * F.col("words") + _words(F.col("chosen"))).alias("large_words"))
    return targets.join(chosen, F.col("s").eqNullSafe(F.col("t")), "left").drop("t")


def _thresholds(sizes: DataFrame, targets: DataFrame, max_epochs: float) -> DataFrame:
    """Per source, how often its smaller documents are read: ``whole`` times, and once more up to ``last_slot``."""
    known = sizes.join(targets, F.col("source").eqNullSafe(F.col("s")))
    slots = known.groupBy("s", "target", "large_words", F.shiftright("draw", 15).alias("slot")).agg(
        F.sum(F.when(_is_large(), 0).otherwise(F.col("size"))).alias("small"))
    source = Window.partitionBy("s")
    large_words = F.coalesce("large_words", F.lit(0))
    epochs = F.try_divide(F.col("target") - large_words, F.sum("small").over(source))
    filled = (slots.withColumn("upto", F.sum("small").over(source.orderBy("slot")))
              .withColumn("all_small", F.sum("small").over(source))
              .withColumn("epochs", F.when(F.col("all_small") > 0, F.least(
                  F.lit(float(max_epochs)), F.greatest(F.lit(0.0), epochs))).otherwise(0.0))
              .withColumn("missing", (F.col("epochs") - F.floor("epochs")) * F.col("all_small"))
              .withColumn("left_out", (large_words == 0) & (F.col("epochs") < 1)))
    # The slot whose end comes closest to the words still missing, unless taking none is closer.
    closest = F.min(F.when(F.col("upto") > 0, F.struct(F.abs(F.col("upto") - F.col("missing")).alias("off"), "slot")))
    return (filled.groupBy("s").agg(closest.alias("last"), F.max("epochs").alias("epochs"),
                                    F.max("missing").alias("missing"), F.max("left_out").alias("left_out"))
            .select("s", F.floor("epochs").alias("whole"),
                    F.when((F.col("last.off") < F.col("missing")) | F.col("left_out"), F.col("last.slot"))
                    .otherwise(-1).alias("last_slot")))


def mix_sources(docs: DataFrame, weights=repeating_weights, max_epochs: float = 3.0, seed: int = 17,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per row of ``docs``: the row itself as ``row``, ``size``, ``source_size``, ``target``, ``reads``.

    ``weights`` turns the frame of sources into (source, weight), all above
    zero; ``reads`` is how often the mix repeats the document, 0 to
    ``max_epochs``.
    """
    def measured(*more: Column) -> DataFrame:
        return docs.select(*more, F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                           _draw(F.col(key), seed).alias("draw"))

    sizes = reliable_checkpoint(measured())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights(totals.select("source")).select(F.col("source").alias("s"), F.col("weight").cast("double"))
    targets = stored(fill_targets(totals.join(weighted, F.col("source").eqNullSafe(F.col("s"))).drop("s"), max_epochs)
                     .select(F.col("source").alias("s"), "source_size", "target"))
    targets = stored(_large_reads(sizes, targets))
    thresholds = _thresholds(sizes, targets, max_epochs).withColumnRenamed("s", "t")
    plan = stored(targets.join(thresholds, F.col("s").eqNullSafe(F.col("t"))).drop("t"))
    reads = F.when(F.col("size") == 0, 0).when(
        _is_large(), F.floor(F.col("target") / F.col("source_size")) + F.array_contains("once_more", F.col("draw")).cast("int")
    ).otherwise(F.col("whole") + F.when(F.shiftright("draw", 15) <= F.col("last_slot"), 1).otherwise(0))
    return measured(F.struct("*").alias("row")).join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "row", "size", "source_size", "target", F.least(reads, F.lit(int(max_epochs))).cast("int").alias("reads"))


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The rows of the mix itself, each as often as it is read."""
    return (mixed.where("reads > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "reads")))
            .select("row.*"))
