import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from drillyard.llm import simhash

LOWER = {c: c + 32 for c in range(65, 91)}


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    parent = {k: k for k in prints}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {k: root(k) for k in prints}


def test_groups_match_comparing_all_pairs(documents, texts):
    prints = {k: expected_fingerprint(t) for k, t in texts.items()}
    wanted = groups(prints, 2)
    rows = simhash.near_duplicate_groups(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["fingerprint"] & (1 << 64) - 1 == prints[r["doc_id"]]
        assert r["component_id"] == wanted[r["doc_id"]]


def test_every_pair_within_the_radius_shares_a_mask():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for bits in combinations(range(0, 64, 1 if radius < 3 else 5), radius):
            assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_links_for_odd_and_even_distances(spark):
    values = [0, 1, 3, 7, 15, 31 << 20, 63 << 20, 1 << 62, (1 << 62) + 5]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for radius in (1, 2, 3):
        linked = simhash.edge_components(simhash.near_links(table, radius), "a", "b")
        found = {v: v for v in values} | {r["node"]: r["component"] for r in linked.collect()}
        assert found == groups({v: v for v in values}, radius)


def test_one_of_each_group_stays(documents, texts):
    wanted = groups({k: expected_fingerprint(t) for k, t in texts.items()}, 2)
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == set(wanted.values())


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents.filter(F.lit(False))).count() == 0
