import numpy as np
import pytest
from pyspark.sql import functions as F

from drillyard.llm import repeats


def expected(texts, length):
    first = {}
    data = {k: (t or "").encode() for k, t in texts.items()}
    for k in sorted(data):
        for p in range(len(data[k]) - length + 1):
            first.setdefault(data[k][p : p + length], k)
    result = {}
    for k, t in data.items():
        gone = np.zeros(len(t) + 1, dtype=bool)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < k:
                gone[p : p + length] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        result[k] = len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone, strict=False) if not g)
    return result


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"aaaaaaaa", b"mississippi" * 5, bytes(range(255, -1, -1)) * 2, b"\x00\x00\x01\x00"])
def test_suffix_order(text):
    data = np.frombuffer(text, np.uint8)
    order = repeats.suffix_order(data, 24).tolist()
    assert sorted(order) == list(range(len(text)))
    keys = [text[p : p + 24].ljust(24, b"\x00") for p in order]
    assert keys == sorted(keys)
    wanted = np.arange(len(text)) % 3 == 1
    some = [p for p in repeats.suffix_order(data, 24, wanted).tolist() if wanted[p]]
    assert sorted(some) == np.flatnonzero(wanted).tolist()
    assert [text[p : p + 24].ljust(24, b"\x00") for p in some] == sorted(text[p : p + 24].ljust(24, b"\x00") for p in some)


@pytest.mark.parametrize("length", [50, 17])
def test_removal_matches_a_plain_search(documents, texts, length, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1 << 16)
    wanted = expected(texts, length)
    rows = repeats.remove_repeats(documents.repartition(5), length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == wanted[r["doc_id"]]
    assert sum(r["n_removed"] > 0 for r in rows) >= 5


def test_no_documents_and_no_repeats(documents, spark):
    assert repeats.remove_repeats(documents.filter(F.lit(False))).count() == 0
    alone = spark.createDataFrame([(1, "x" * 200), (None, "x" * 200)], "doc_id bigint, text string")
    assert [(r["n_removed"], len(r["kept"])) for r in repeats.remove_repeats(alone).collect()] == [(0, 200)]


def test_rows_that_share_an_id(spark):
    passage, other = "".join(map(str, range(100, 140))), "".join(map(str, range(500, 540)))
    rows = spark.createDataFrame([(1, passage), (2, passage), (2, other), (2, other + "!")], "doc_id bigint, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in repeats.remove_repeats(rows.coalesce(1)).collect()) == [(1, 0), (2, 0), (2, 0), (2, 120)]


def test_a_line_in_every_document_does_not_meet_in_one_place(spark, monkeypatch):
    """Invented texts: one line, with other words before and after it each time."""
    line = "All rights reserved. No part of this page may be copied or sold."
    chance = np.random.default_rng(5)

    def words():
        return "".join(chance.choice(list("abcdefghijklmnopqrstuvwxyz "), 90))

    texts = {k: words() + line + words() for k in range(3000)}
    compare, most = repeats.owners, 60_000

    def bounded(data, starts, owner, length):
        if len(data) > most:
            raise MemoryError(f"{len(data)} bytes in one bucket")
        return compare(data, starts, owner, length)

    monkeypatch.setattr(repeats, "owners", bounded)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1 << 14)
    monkeypatch.setattr(repeats, "SAMPLE_EVERY", 8, raising=False)
    wanted = expected(texts, 50)
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    for r in repeats.remove_repeats(documents).collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == wanted[r["doc_id"]]
