"""SimHash groups against all pairs, and the stage that keeps one document of each."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from closebook.llm.components import connected_components
from closebook.llm.simhash import drop_near_duplicates, near_duplicate_groups, within
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(ids, codes, radius):
    smallest = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, codes):
            for b, y in zip(ids, codes):
                if (x ^ y).bit_count() <= radius and smallest[a] > smallest[b]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_groups_equal_those_of_all_pairs(spark):
    long = prose(5, 400).split()
    variants = [" ".join(long[:i * 9] + ["changed"] + long[i * 9 + 1:]) for i in range(25)]
    texts = ODD_TEXTS + variants + [prose(i, 30) for i in range(20)] + variants[:5]
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    codes = [plain_fingerprint(t) for t in texts]
    expected = components(list(range(len(texts))), codes, 2)
    assert len(rows) == len(texts)
    for r in rows:
        assert r["fingerprint"] % (1 << 64) == codes[r["doc_id"]]
        assert r["component"] == expected[r["doc_id"]]


def test_bit_sliced_distances_equal_direct_ones():
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    codes = np.array([b ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(6))) for b in base * 400], np.uint64)
    for radius in (0, 1, 2, 3, 5):
        near = within(codes[:30], codes, radius)
        direct = np.array([[(int(q) ^ int(c)).bit_count() <= radius for c in codes] for q in codes[:30]])
        assert (near == direct).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert all(found.get(i, 0) == 0 for i in range(61)) and all(found[i] == 100 for i in range(101, 160))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD_TEXTS)
    clashing = docs.selectExpr("*", "1 as hash", "2 as id", "3 as `group`", "4 as row")
    kept = drop_near_duplicates(clashing.union(clashing))
    assert kept.columns == clashing.columns
    groups = {r["component"] for r in near_duplicate_groups(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)


def test_rows_without_an_id_keep_one_of_each_group(spark):
    docs = documents(spark, [prose(1, 40), prose(2, 40), prose(2, 40)]).selectExpr(
        "cast(null as bigint) as doc_id", "text", "lang", "source", "n_chars")
    assert drop_near_duplicates(docs).count() == 2


def test_an_empty_table_gives_an_empty_result(spark):
    empty = documents(spark, ODD_TEXTS).where("false")
    assert near_duplicate_groups(empty).count() == 0 and drop_near_duplicates(empty).count() == 0
