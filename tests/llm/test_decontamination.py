"""Leak search against every window of every item, and the removal of leaks."""

from __future__ import annotations

import re

from closebook.llm import decontamination
from closebook.llm.decontamination import remove_leaks, scan_leaks
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(UPPER))


def leaks(text, items):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def items_and_texts():
    items = [(i, prose(100 + i, 25)) for i in range(8)]
    items += [(8, "green lamp"), (9, "Stone, river boat"), (10, ""), (11, None), (12, items[0][1]), (13, "old old old")]
    texts = ODD_TEXTS + [prose(50, 60) + " " + items[2][1].upper() + " " + prose(51, 60), items[3][1],
                         " ".join(items[4][1].split()[3:14]), " ".join(items[5][1].split()[:9]), "old " * 30]
    texts += [" ".join([items[i][1].split(" ", 5)[-1], prose(i, 15), items[i + 1][1]]) for i in range(6)]
    return items, texts


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_hits_equal_those_of_all_windows(spark, monkeypatch):
    items, texts = items_and_texts()
    for part_words in (1_000_000, 40):
        monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
        rows = scan_leaks(documents(spark, texts), benchmark(spark, items)).select("row.doc_id", "n_words", "n_hit", "items").collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r["n_words"], r["n_hit"], r["items"]) == leaks(texts[r["doc_id"]], items)


def test_removal_leaves_no_leak_and_no_change_elsewhere(spark):
    items, texts = items_and_texts()
    items = [i for i in items if len(words_of(i[1])) >= 10]
    docs = documents(spark, texts).selectExpr("*", "1 as clean", "2 as row")
    kept = remove_leaks(docs, benchmark(spark, items))
    assert kept.columns == docs.columns and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    rows = {r["doc_id"]: r for r in kept.collect()}
    for i, text in enumerate(texts):
        n_words, hit, _ = leaks(text, items)
        if not hit:
            assert rows[i]["text"] == text
        elif hit > n_words / 2:
            assert i not in rows
        else:
            assert leaks(rows[i]["text"], items)[1] == 0 and rows[i]["n_chars"] == len(rows[i]["text"])


def test_removal_is_the_same_for_a_benchmark_in_parts(spark, monkeypatch):
    own = [[f"{name}{i}" for i in range(60)] for name in "abc"]
    items = [(i, " ".join(words[:40])) for i, words in enumerate(own)]
    # Seven tenths leaked, from two items; and passages that appear only when another one is cut out.
    texts = [" ".join(own[0][:40] + [f"x{i}" for i in range(30)] + own[1][:30])]
    texts += [" ".join([f"x{i}" for i in range(60)] + own[i][:5] + own[j][:20] + own[i][5:10] + [f"y{i}" for i in range(20)])
              for i in range(3) for j in range(3) if i != j]
    clean = " ".join([f"x{i}" for i in range(60)] + [f"y{i}" for i in range(20)])
    for part_words in (1_000_000, 15):
        monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
        kept = remove_leaks(documents(spark, texts), benchmark(spark, items)).collect()
        assert {r["doc_id"]: " ".join(r["text"].split()) for r in kept} == {i: clean for i in range(1, 7)}


def test_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    nothing = benchmark(spark, [(1, "a b")]).where("false")
    assert {r["n_hit"] for r in scan_leaks(docs, nothing).collect()} == {0}
    assert remove_leaks(docs.where("false"), nothing).count() == 0
