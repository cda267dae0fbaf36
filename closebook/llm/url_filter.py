"""Allow and block rules for URLs, looked up by hash like a safe-browsing list.

A rule names a host and the beginning of a path; it fits the host and its
subdomains. Each URL is expanded into every suffix of its host combined with
the beginnings of its path, at the lengths that rules have. Expressions meet
rules on the first digits of a digest; the whole digest confirms the match,
and of several fitting rules the longest decides (of equally long ones the
longer host, then a block before an allow).

Addresses are judged once per different host and path, so a host with a third
of all URLs is not expanded again for each copy. URLs that are missing or
have no ``://`` have an empty host and path and fit no rule.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Hexadecimal digits of a digest by which expressions and rules are joined.
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path up to a query or fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def rule_table(docs: DataFrame, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """(verdict, host, path) triples as a table of the session of ``docs``."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("verdict", "host", "path"))]) for rule in rules]
    return docs.sparkSession.range(1).select(F.inline(F.array(*rows)))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per row of ``pages``: the row itself as ``row``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has (verdict, host, path). ``rule`` is the deciding rule's host
    and path, null where none fits and ``default`` decides.
    """
    host, path = host_and_path(F.col(url))
    located = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    known = rules.where("host is not null and path is not null").select(
        "verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), _digest(F.col("host"), F.col("path")).alias("digest"))
    # Paths have a bounded length, so there are few different lengths however many rules there are.
    lengths = [r[0] for r in known.select("path_length").distinct().collect()]
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.filter(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: F.when(
        F.length("path") >= n, F.substring("path", F.lit(1), n))), lambda p: p.isNotNull())
    addresses = located.select("host", "path").where("host != ''").distinct()
    expressions = (addresses.select("host", "path", F.explode(suffixes).alias("suffix"), beginnings.alias("beginnings"))
                   .select("host", "path", "suffix", F.explode("beginnings").alias("beginning"))
                   .select("host", "path", _digest(F.col("suffix"), F.col("beginning")).alias("full")))
    fitting = expressions.join(known, (F.substring("full", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS))
                               & (F.col("full") == F.col("digest")))
    precedence = F.struct(F.length("rule"), "host_length", (F.col("verdict") == BLOCK).cast("int"), "verdict", "rule")
    decided = fitting.groupBy("host", "path").agg(F.max_by(F.struct("verdict", "rule"), precedence).alias("by"))
    return located.join(decided, ["host", "path"], "left").select(
        "row", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", F.lit(default)).alias("verdict"))
