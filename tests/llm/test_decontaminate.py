import pickle
import random
import re

import pytest
from pyspark.sql import functions as F

from drillyard.llm import decontaminate

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, pattern in items:
        w = words(pattern)
        size = min(10, len(w))
        for p in range(len(w) - size + 1 if w else 0):
            for k in range(len(own) - size + 1):
                if own[k : k + size] == w[p : p + size]:
                    hit.update(range(k, k + size))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    """Passages of some documents, cut at odd places, with short, repeated and empty items."""
    long = [w for t in texts.values() if len(w := words(t)) > 60][:6]
    items = [(k, " ".join(w[5 + k : 30 + k])) for k, w in enumerate(long)]
    items += [(10, "; ".join(long[0][40:50]).upper()), (11, "ein WORT"), (12, None), (13, "?!"), (None, " ".join(long[1][50:60])), (0, items[0][1]), (14, long[2][7])]
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_hits_match_a_plain_search(documents, texts, benchmark, block_bytes):
    items = [tuple(r) for r in benchmark.collect()]
    rows = decontaminate.find_benchmark(documents, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = r["n_words"], sum(x["end"] - x["first"] for x in r["hits"]), r["items"]
        assert got == expected(texts[r["doc_id"]], items)
    clean = {r["doc_id"] for r in rows if not r["hits"]}
    kept = decontaminate.drop_contaminated(documents, benchmark, block_bytes=block_bytes)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == clean


def test_empty_tables(documents, benchmark):
    none = F.lit(False)
    assert decontaminate.find_benchmark(documents.filter(none), benchmark).count() == 0
    assert decontaminate.find_benchmark(documents, benchmark.filter(none)).filter(F.size("hits") > 0).count() == 0


def test_index_of_a_large_benchmark_stays_small():
    """Two megabytes of made-up words in which many items share a passage."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(5_000)]
    shared = " ".join(rng.choices(vocabulary, k=12))
    items = [(str(k), " ".join(rng.choices(vocabulary, k=200)) + (f" {shared}" if k % 3 == 0 else "")) for k in range(2_000)]
    sets = decontaminate.pattern_sets(items)
    assert len(pickle.dumps(sets)) < 20 * sum(len(text) for _, text in items)
    for k in (0, 1, 1_999):
        found, names = decontaminate.search_words(decontaminate.words_of(f"before {items[k][1]} after".encode()), sets)
        assert found == [(1, 1 + len(items[k][1].split()))]
        assert names == ({str(j) for j in range(0, 2_000, 3)} if k % 3 == 0 else {str(k)})
    assert decontaminate.search_words(decontaminate.words_of(shared.encode())[:9], sets) == ([], set())
