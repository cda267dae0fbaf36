"""The text operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.decontamination import scan_leaks
from closebook.llm.hamming_search import nearest_codes, sign_code
from closebook.llm.html_text import page_text
from closebook.llm.language_id import identify, learn_profiles
from closebook.llm.license_scan import scan_licenses
from closebook.llm.mixing import mix_sources
from closebook.llm.repeated_runs import repeated_runs
from closebook.llm.resharding import rebalance
from closebook.llm.secret_scan import KINDS, scan_secrets
from closebook.llm.simhash import near_duplicate_groups
from closebook.llm.spelling import count_words, spelling_variants
from closebook.llm.toxicity import labelled_sample, learn_toxicity, toxicity
from closebook.llm.url_filter import judge_urls, rule_table

# Verdict, host with its subdomains, and beginning of the path.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))
SHARDS = 8
NEIGHBOURS = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document, with the places of the phrases that name them."""
    found = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "n_words", F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random keys in every document, by kind and place."""
    found = scan_secrets(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def visible_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text a reader sees on every page, laid out in lines, lists and columns."""
    return (table(spark, folder, "pages").select("page_id", page_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of sources weighted 1, 2, 3 in turn, three epochs at most."""
    return mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("reads")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of the documents outside the held-out third.

    A document without an id is not held out.
    """
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(F.col("text"), learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten-word windows of benchmark items, and those items."""
    found = scan_leaks(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its address."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(pages, URL_RULES)).select("row.page_id", "host", "path", "rule", "verdict")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal size, moved from its hash shard only where needed."""
    return rebalance(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding among all embeddings."""
    codes = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 100 == 0), NEIGHBOURS).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "distance")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document, the one that repeats most often, and what is left without repetitions."""
    found = docs.select("doc_id", repeated_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def more(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("most", F.aggregate("runs", none, more)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxicity(labelled_sample(docs, labels.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Every word of seven letters or more that occurs twice, with the frequent word it probably stands for."""
    return spelling_variants(count_words(docs))
