"""Shards against their definition: sizes, gapless places, every document once."""

from collections import defaultdict

import pytest

from drillyard.llm.shards import cut_into_shards


def _by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    return shards


@pytest.mark.parametrize("piece_bytes", [1 << 28, 2_000])
def test_shards_are_nearly_equal_and_gapless(documents, texts, piece_bytes):
    clashing = documents.withColumnRenamed("n_chars", "slot")
    rows = cut_into_shards(clashing, shards=7, piece_bytes=piece_bytes).collect()
    size = {i: len((t or "").encode()) + 16 for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == size and len(rows) == len(size)
    share = sum(size.values()) / 7
    for shard in (shards := _by_shard(rows)).values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
        assert abs(sum(r["size"] for r in shard) - share) <= max(size.values()) + 0.002 * share
    assert set(shards) <= set(range(7))


def test_a_text_that_fills_most_of_the_corpus_is_cut(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)]
    shards = _by_shard(cut_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 60
    # Equal texts fill neighbouring shards.
    held = sorted(n for n, s in shards.items() if any(r["text"] == "the same text" for r in s))
    assert held == list(range(held[0], held[-1] + 1)) and len(held) <= 8


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, ""), (2, "")], "doc_id long, text string")
    found = cut_into_shards(rows, shards=2).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert cut_into_shards(rows.limit(0), shards=2).collect() == []
