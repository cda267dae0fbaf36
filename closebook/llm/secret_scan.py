"""Secret scan: known credential forms, and tokens that pass for random keys.

Known forms are found by pattern. Any other token of key characters that
mixes letters and digits is tested for randomness within the encoding its
characters suggest: chi-squared uniformity over the alphabet, the runs test
above and below the alphabet's middle, and the correlation of neighbouring
symbols. A key drawn at random passes all three. No encoding has both + or /
and - or _, so a token with both, such as a path with a dash somewhere, is
taken apart and its pieces are tested as tokens.

Short tokens pass such tests easily, so what remains is held to a false
discovery limit: each token carries the likelihood ratio between a random
key and ordinary writing, which grows with its length, and the tokens of the
whole corpus are reported from the ratio at which, among those reported, the
expected share of ordinary writing stays under the limit (the e-value form
of Benjamini-Hochberg, valid for tokens that depend on each other).

Missing and empty texts hold no secrets, and an empty table gives no rows.
Texts are read whole, however long. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.lineage import reliable_checkpoint
from closebook.llm.expressions import constant, let, running_totals

# Known forms in the order that breaks ties of equal starts, with the least length of the
# match or, for assignments, of the assigned value.
ASSIGNMENT = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_KEY = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
# A whole token without - and _; else what stands between slashes, if it has neither; else what has no + and no /.
KEY_TOKEN = (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{16,}+(?![_-])|(?<![A-Za-z0-9+_-])[A-Za-z0-9+]{16,}+(?![_-])"
             r"|[A-Za-z0-9_-]{16,}+")

FALSE_DISCOVERIES = 0.01
# Each of the three tests may be off by this many standard deviations: a random key fails
# any of them about once in a hundred times.
DEVIATIONS = 3.0

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the narrowest alphabet to the widest.
ENCODINGS = (("[0-9a-f]+", DIGITS + "abcdef"), ("[0-9A-F]+", DIGITS + "ABCDEF"), ("[A-Z2-7]+", UPPER + "234567"),
             ("[0-9a-z]+", DIGITS + LOWER), ("[0-9A-Z]+", DIGITS + UPPER), ("[A-Za-z0-9]+", UPPER + LOWER + DIGITS),
             ("[A-Za-z0-9+/]+", UPPER + LOWER + DIGITS + "+/"), ("[A-Za-z0-9_-]+", UPPER + LOWER + DIGITS + "-_"))
# Per cent of each letter a to z in ordinary English writing.
LETTER_SHARE = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
                6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)
# Share of capitals among letters, and of digits and signs among characters of written tokens.
CAPITALS, DIGIT_SHARE, SIGN_SHARE = 0.05, 0.1, 0.02
# Likelihood ratios are counted in whole bits up to this many.
MOST_BITS = 256

_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, value), in characters, end exclusive."""
    def located(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                           lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
        return F.zip_with(found, running_totals(steps), lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("end"), match.alias("value")))

    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    everything = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                     lambda found: F.when(F.size(found) == 0, none).otherwise(located(found)))
    return F.filter(everything, lambda s: keep(s["value"])) if keep else everything


def _written(symbol: str) -> float:
    """How often ordinary writing has ``symbol`` in a token."""
    if symbol in DIGITS:
        return DIGIT_SHARE / 10
    if not symbol.isalpha():
        return SIGN_SHARE / 4
    share = LETTER_SHARE[LOWER.index(symbol.lower())] / 100 * (1 - DIGIT_SHARE - SIGN_SHARE)
    return share * (CAPITALS if symbol in UPPER else 1 - CAPITALS)


def _count(token: Column, part: str) -> Column:
    return (F.length(token) - F.length(F.replace(token, F.lit(part), F.lit("")))) / len(part)


def _summed(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _is_uniform(counts: Column, size: Column, n: Column) -> Column:
    """Chi-squared test of the symbols' counts; its mean and variance hold for short tokens too."""
    chi_squared = size / n * _summed(F.transform(counts, lambda x: x * x)) - n
    return F.abs(chi_squared - (size - 1)) <= DEVIATIONS * F.sqrt(2 * (size - 1) * (n - 1) / n)


def _has_usual_runs(halves: Column, n: Column) -> Column:
    """Runs test: how often neighbours change between the lower and the upper half of the alphabet."""
    low = _count(halves, "0")
    runs, expected = 1 + _count(halves, "01") + _count(halves, "10"), 2 * low * (n - low) / n + 1
    return F.abs(runs - expected) <= DEVIATIONS * F.sqrt(
        F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.0)))


def _is_uncorrelated(places: Column, n: Column) -> Column:
    """Serial correlation of each symbol's place in the alphabet with the next one's."""
    mean_square = _summed(places) * _summed(places) / n
    following = F.concat(F.slice(places, 2, F.size(places)), F.slice(places, 1, 1))
    products = _summed(F.zip_with(places, following, lambda a, b: a * b))
    spread = _summed(F.transform(places, lambda a: a * a)) - mean_square
    return F.abs(products - mean_square) * F.sqrt(n) <= DEVIATIONS * spread


def key_evidence(token: Column) -> Column:
    """Whole bits of evidence that ``token`` is a random key rather than writing, 0 to MOST_BITS.

    The encoding is the narrowest alphabet that has every character. Since it
    is chosen by the token itself, the evidence is divided by the number of
    encodings. A token of no encoding, or one that fails a randomness test, has 0.
    """
    encodings = constant([{
        "alphabet": alphabet, "symbols": list(alphabet), "size": len(alphabet),
        "halves": "0" * (len(alphabet) // 2) + "1" * (len(alphabet) - len(alphabet) // 2),
        "weights": [math.log2(1 / len(alphabet) / _written(a)) for a in alphabet]} for _, alphabet in ENCODINGS],
        "array<struct<alphabet:string,symbols:array<string>,size:double,halves:string,weights:array<double>>>")
    n = F.length(token).cast("double")

    def evidence(e: Column) -> Column:
        counts = F.transform(e["symbols"], lambda a: F.length(token) - F.length(F.replace(token, a, F.lit(""))))
        places = F.transform(F.split(token, ""), lambda c: F.instr(e["alphabet"], c).cast("double"))
        halves = F.call_function("translate", token, e["alphabet"], e["halves"])
        return let(counts, lambda c: F.when(
            _is_uniform(c, e["size"], n) & let(halves, lambda h: _has_usual_runs(h, n))
            & let(places, lambda p: _is_uncorrelated(p, n)),
            _summed(F.zip_with(c, e["weights"], lambda a, b: a * b))).otherwise(0.0))

    encoding = reduce(lambda rest, i: F.when(token.rlike(f"^{ENCODINGS[i][0]}$"), F.lit(i)).otherwise(rest),
                      reversed(range(len(ENCODINGS))), F.lit(None).cast("int"))
    bits = F.coalesce(let(F.get(encodings, encoding), evidence), F.lit(0.0)) - math.log2(len(ENCODINGS))
    return F.least(F.greatest(F.floor(bits), F.lit(0)), F.lit(MOST_BITS)).cast("int")


def least_evidence(tokens_by_bits: dict[int, int], limit: float = FALSE_DISCOVERIES) -> int:
    """The fewest bits to report, from how many tokens of the corpus have how many bits.

    Tokens of at least b bits are reported when 2^b >= tokens / (limit x tokens of at least b bits).
    """
    tested, reported, least = sum(tokens_by_bits.values()), 0, MOST_BITS + 1
    for bits in sorted(tokens_by_bits, reverse=True):
        reported += tokens_by_bits[bits]
        if bits > 0 and bits >= math.log2(tested / (limit * reported)):
            least = bits
    return least


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """One row per row of ``docs``: ``key``, spans of known forms and of random tokens.

    ``known`` and ``random`` hold (start, kind, end), in characters with the
    end exclusive, ordered by start and kind; a random token that shares
    characters with a known form is left to that form.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    mixed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).select(
        "key",
        F.array_sort(F.concat(
            spans(body, ASSIGNMENT, "assign",
                  lambda v: F.length(F.regexp_extract(v, ASSIGNMENT, 2)) >= 12),
            spans(body, ACCESS_KEY, "access", lambda v: F.length(v) >= 18),
            spans(body, HEX_KEY, "hex"))).cast(
                "array<struct<start:bigint,kind:int,end:bigint,value:string>>").alias("known"),
        spans(body, KEY_TOKEN, "random", lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")).alias("tokens"))
    tokens = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    # One pass over the texts; what it found is small and serves the corpus count and the result.
    scanned = reliable_checkpoint(mixed.select(
        "key", F.transform("known", lambda k: F.struct(k["start"], k["kind"], k["end"])).cast(_SPAN).alias("known"),
        F.transform(tokens, lambda t: F.struct(
            t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end"),
            key_evidence(t["value"]).alias("bits"))).alias("tokens")))
    counted = scanned.select(F.explode("tokens.bits").alias("bits")).groupBy("bits").count()
    least = least_evidence({r["bits"]: r["count"] for r in counted.collect()}, false_discoveries)
    return scanned.select(
        F.col("key").alias(key), "known",
        F.transform(F.filter("tokens", lambda t: t["bits"] >= least),
                    lambda t: F.struct(t["start"], t["kind"], t["end"])).cast(_SPAN).alias("random"))
