import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from drillyard.llm import backoff

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(texts, order):
    words = {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for k, t in texts.items()}
    count = Counter(tuple(w[i - n : i]) for w in words.values() for n in range(1, order + 1) for i in range(n, len(w) + 1))
    total = sum(map(len, words.values()))

    def score(gram):
        if len(gram) == 1:
            return count[gram] / total
        return count[gram] / count[gram[:-1]] if count[gram] >= 2 else 0.4 * score(gram[1:])

    return {k: (len(w), sum(math.log(score(tuple(w[max(0, i - order) : i]))) for i in range(1, len(w) + 1))) for k, w in words.items()}


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_counting_in_one_place(documents, texts, order, monkeypatch):
    monkeypatch.setattr(backoff, "BUCKET_BYTES", 1 << 16)
    wanted = expected(texts, order)
    rows = backoff.backoff_scores(documents.repartition(4), order=order).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, score = wanted[r["doc_id"]]
        assert r["n_words"] == words
        assert r["log_score"] == pytest.approx(score, rel=1e-4)
        assert (r["perplexity"] is None) == (words == 0)


def test_no_documents(documents):
    assert backoff.backoff_scores(documents.filter(F.lit(False))).count() == 0


def test_different_words_have_counts_of_their_own():
    """400,000 different words in one bucket, each once."""
    data = np.frombuffer(" ".join(map(str, range(400_000))).encode(), np.uint8)
    row = {"block": 0, "ids": np.zeros(1, np.int64).tobytes(), "offsets": np.array([0, len(data)]).tobytes(), "data": zstandard.compress(data.tobytes()), "answers": None}
    asked = next(backoff._ask(1, 1, 2)(iter([pa.RecordBatch.from_pylist([row])])))
    counts = backoff._unpacked(backoff._answer(pa.Table.from_batches([asked]))["counts"][0].as_py())
    assert len(counts) == 400_000
    assert counts.max() == 1
