"""Find and remove passages of benchmark items in training texts.

Items and documents are normalised to words: A-Z in lower case, everything
but letters, digits and non-ASCII characters separates. Documents stream
through a suffix automaton of the items, which always knows the longest run
of words that any item contains; a run long enough is a leak.

A benchmark of more than ``PART_WORDS`` words is cut into parts of about that
size. Each part's automaton is built by a task of its own and stored in the
shared checkpoint folder, from where the executors fetch it as a file; no item
is collected by the driver. A scanning task holds one automaton at a time. What
the parts find in a text is joined before anything is judged or removed, so
the result does not depend on the cut.

A missing text has no words and is clean. Items without words match nothing.
Documents are judged row by row, so repeated rows get the same result.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.lineage import checkpoint_dir
from closebook.llm.suffix_automaton import WindowAutomaton

WINDOW = 10
# An automaton takes about 800 bytes a word, and every scanning worker holds one.
PART_WORDS = 200_000
# A-Z to lower case and every separator to a blank, byte by byte.
NORMAL = bytes(ord(" ") if c < 128 and not chr(c).isalnum() else c for c in range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))

# Texts that a task reads with one automaton before it loads the next; a longer text stands alone.
SLICE_BYTES = 1 << 23

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def benchmark_parts(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> list[str]:
    """Build the automaton of every part of the benchmark; the names of the files that hold them."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and its separator take two bytes at least; six are usual.
    part = F.pmod(F.xxhash64("name", "text"), F.lit(1 + size // (6 * PART_WORDS))).alias("part")

    def build(own: pa.Table) -> pa.Table:
        texts = zip(own["name"].to_pylist(), own["text"].to_pylist())
        automaton = WindowAutomaton(((name, words_of(text)) for name, text in texts), window)
        return pa.table({"automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    folder = f"{checkpoint_dir(spark)}/tables/{uuid4().hex}"
    (items.select("*", part).groupBy("part").applyInArrow(build, "automaton binary")
     .write.option("maxRecordsPerFile", 1).parquet(folder))
    files = [row["file"] for row in spark.read.schema("automaton binary").parquet(folder)
             .select(F.input_file_name().alias("file")).distinct().collect()]
    for file in files:
        spark.sparkContext.addFile(file)
    return sorted(file.rsplit("/", 1)[1] for file in files)


@lru_cache(maxsize=1)
def _automaton(name: str) -> WindowAutomaton:
    return pickle.loads(pq.read_table(SparkFiles.get(name))["automaton"][0].as_py())


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order and apart."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            start, end = found[-1][0], max(end, found.pop()[1])
        found.append((start, end))
    return found


def find_leaks(texts: list[bytes | None], parts: list[str]) -> list[tuple[int, list[tuple[int, int]], set]]:
    """For each text its number of words, its spans of leaked words and the items they come from.

    Only one text at a time is held as words, which take many times its size.
    """
    sizes = [0] * len(texts)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    names: list[set] = [set() for _ in texts]
    for part in parts:
        automaton = _automaton(part)
        for i, text in enumerate(texts):
            words = words_of(text)
            found, items = automaton.hits(words)
            sizes[i] = len(words)
            spans[i] += found
            names[i] |= items
    return [(size, joined(own), items) for size, own, items in zip(sizes, spans, names)]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in slices of bounded size."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > start and size + length > SLICE_BYTES:
            yield texts[start:i]
            start, size = i, 0
        size += length
    if len(texts):
        yield texts[start:]


def scan_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: the row itself as ``row``, ``n_words``, ``n_hit`` and ``items``."""
    parts = benchmark_parts(benchmark, item, text, window)

    @F.arrow_udf(HITS)
    def leaks(texts: pa.Array) -> pa.Array:
        rows = []
        for own in _slices(texts):
            rows += [{"n_words": size, "n_hit": sum(b - a for a, b in spans), "items": sorted(n for n in names if n is not None)}
                     for size, spans, names in find_leaks(own.to_pylist(), parts)]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))

    return docs.select(F.struct("*").alias("row"), leaks(F.col(text).cast("binary")).alias("found")).select("row", "found.*")


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    kept, last = [], 0
    for a, b in spans:
        kept.append(text[last:places[a][0]])
        last = places[b - 1][1]
    return b"".join(kept + [text[last:]])


def without_leaks(texts: list[bytes], parts: list[str], most_share: float) -> list[bytes | None]:
    """``texts`` without their leaked passages, None where more than ``most_share`` of the words are leaked.

    What stands around a cut may form a new passage, of any part of the
    benchmark, so a text that was cut is read again until it is clean.
    """
    cleaned: list[bytes | None] = list(texts)
    waiting = list(range(len(texts)))
    while waiting:
        changed = []
        for i, (size, spans, _) in zip(waiting, find_leaks([cleaned[i] for i in waiting], parts)):
            if not spans:
                continue
            if sum(b - a for a, b in spans) > most_share * size:
                cleaned[i] = None
            else:
                cleaned[i] = _cut(cleaned[i], spans)
                changed.append(i)
        waiting = changed
    return cleaned


def _cleaned(text: Column, parts: list[str], most_share: float) -> Column:
    """``struct<dropped, text>``; ``text`` is null unless something was cut out of it."""
    @F.arrow_udf("struct<dropped:boolean,text:string>")
    def clean(texts: pa.Array) -> pa.Array:
        dropped, changed = [], []
        for own in _slices(texts):
            before = [value or b"" for value in own.to_pylist()]
            after = without_leaks(before, parts, most_share)
            dropped += [text is None for text in after]
            changed += [None if new is None or new == old else new for old, new in zip(before, after)]
        return pa.StructArray.from_arrays(
            [pa.array(dropped, pa.bool_()), pa.array(changed, pa.binary()).cast(pa.string())], ["dropped", "text"])

    # Otherwise the filter on ``dropped`` would be moved below and read every text a second time.
    return clean.asNondeterministic()(text.cast("binary"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", length: str = "n_chars",
                 item: str = "item_id", window: int = WINDOW, most_share: float = 0.5) -> DataFrame:
    """``docs`` with leaked passages cut out of their texts.

    A document of which more than ``most_share`` is leaked is dropped whole.
    Clean documents, missing and blank texts included, stay as they are. If
    there is a column ``length``, it follows the length of a changed text.
    """
    def column(name: str) -> Column:
        before, after = F.col(f"row.{name}"), F.col("clean.text")
        if name not in (text, length):
            return before
        return F.coalesce(after if name == text else F.length(after).cast(docs.schema[name].dataType), before)

    clean = _cleaned(F.col(text), benchmark_parts(benchmark, item, text, window), most_share)
    return (docs.select(F.struct("*").alias("row"), clean.alias("clean"))
            .where("not clean.dropped").select(*[column(c).alias(c) for c in docs.columns]))
