"""The existing ids that unresolved ids were probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.audit import unresolved_ids
from closebook.sources.contracts import FOREIGN_KEY_PARENTS

MOST_EDITS = 2


def _shortened(texts: Column) -> Column:
    """Every text of an array, and each of them with one character left out."""
    def without_one(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), text.substr(i + 1, F.length(text))))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))


def _with_forms(ids: DataFrame) -> DataFrame:
    """``ids`` once per form: the id in lower case and trimmed, with up to ``MOST_EDITS`` characters left out."""
    plain = F.lower(F.regexp_replace("id", r"^\s+|\s+$", ""))
    forms = F.array("plain")
    for _ in range(MOST_EDITS):
        forms = _shortened(forms)
    return ids.withColumn("plain", plain).withColumn("form", F.explode(forms))


def unresolved_id_suggestions(tables) -> DataFrame:
    """Every id that its dimension lacks, with the closest existing id if there is just one.

    Two ids at most ``MOST_EDITS`` edits apart have a common form with as many
    characters left out, so they meet in an equi-join on these forms. Only the
    ids that meet are compared.

    An id has dozens of forms, which the planner's estimate of a table's size
    leaves out. The forms are therefore sorted and merged, never broadcast, and
    spread over all tasks as they are made.
    """
    parents = dict(FOREIGN_KEY_PARENTS)
    parent = F.coalesce(*[F.when(F.col("child_column") == column, F.lit(table)) for column, table in parents.items()])
    missing = (unresolved_ids(tables).groupBy(parent.alias("parent_table"), F.col("value").alias("id"))
               .agg(F.sum("rows").alias("row_count")))
    existing = None
    for column, table in parents.items():
        ids = tables[table].where(F.col(column).isNotNull()).select(F.lit(table).alias("parent_table"), F.col(column).alias("id"))
        existing = ids if existing is None else existing.unionByName(ids)
    partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    existing = existing.repartition(partitions, "parent_table", "id").distinct()
    asked = _with_forms(missing.select("parent_table", "id"))
    held = _with_forms(existing).select("parent_table", "form", F.col("id").alias("existing_id"), F.col("plain").alias("existing"))
    distance = F.levenshtein("plain", "existing")
    near = (asked.join(held.hint("merge"), ["parent_table", "form"])
            .select("parent_table", "id", "existing_id", distance.alias("distance")).where(F.col("distance") <= MOST_EDITS)
            .distinct().groupBy("parent_table", "id", "distance")
            .agg(F.count(F.lit(1)).alias("ids"), F.min("existing_id").alias("one"))
            .groupBy("parent_table", "id").agg(F.min(F.struct("distance", "ids", "one")).alias("closest")))
    return missing.join(near, ["parent_table", "id"], "left").select(
        "parent_table", F.col("id").alias("unresolved_id"), "row_count",
        F.when(F.col("closest.ids") == 1, F.col("closest.one")).alias("suggested_id"),
        F.col("closest.distance").alias("edit_distance"),
        F.coalesce("closest.ids", F.lit(0)).cast("bigint").alias("candidate_count"))
