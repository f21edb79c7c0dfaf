"""Toxicity and quality models on texts made up of invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from drillyard.llm import quality, toxicity
from drillyard.llm.labelled import held_out
from drillyard.llm.textbytes import text_buffer

BAD = ["grukfool", "grukhead", "zornling"]


def make(n=900):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for k in range(n):
        sentences = [" ".join(rng.choices(words, k=9)) for _ in range(rng.randint(2, 8))]
        toxic, good = int(k % 5 == 0), int(k % 3 > 0)
        if toxic:
            sentences[rng.randrange(len(sentences))] += f" you {rng.choice(BAD)}"
        if not good:
            sentences = [s.replace(" ", rng.choice([" ### ", " %% "])) for s in sentences]
        text = ". ".join(sentences)
        rows.append((k, text, len(text), "clash", toxic, good))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    table = spark.createDataFrame(make(), "doc_id bigint, text string, n_chars bigint, score string, toxic int, quality int")
    odd = [(10_001, None, None), (10_002, "", 0), (10_003, "?!.\n", 4), (10_004, "ab cd " * 40_000, 240_000), (None, "ab cd", 5), (10_002, "", 0)]
    documents = table.select("doc_id", "text", "n_chars", "score").unionByName(spark.createDataFrame(odd, "doc_id bigint, text string, n_chars bigint"), allowMissingColumns=True)
    return documents.cache(), table.select("doc_id", "toxic", "quality").unionByName(spark.createDataFrame([(10_001, None, None), (None, 1, 1)], "doc_id bigint, toxic int, quality int")).cache()


def accuracy(scores, labels, label, threshold):
    tested = labels.filter(held_out(F.col("doc_id")) & F.col(label).isNotNull())
    rows = scores.join(tested, "doc_id").select("score", label).collect()
    assert len(rows) > 150
    return sum((r["score"] >= threshold) == bool(r[label]) for r in rows) / len(rows)


def test_toxicity_of_held_out_documents(corpus):
    documents, labels = corpus
    model = toxicity.fit_toxicity(documents, labels)
    scores = toxicity.score_toxicity(documents, model).cache()
    assert scores.count() == documents.count()
    assert scores.filter("score is null or score < 0 or score > 1").count() == 0
    assert accuracy(scores, labels, "toxic", 0.3) > 0.95
    assert scores.filter("doc_id in (10001, 10002, 10003) and score = 0").count() == 4
    named = scores.join(labels.filter("toxic = 1"), "doc_id").filter("score >= 0.5").select("offending").collect()
    assert sum(any(b in s for s in r["offending"] for b in BAD) and len(r["offending"]) == 1 for r in named) > 0.9 * len(named)
    kept = toxicity.drop_toxic(documents, model)
    assert kept.columns == documents.columns
    assert kept.count() == scores.filter("score < 0.3").count()


def test_quality_of_held_out_documents(corpus):
    documents, labels = corpus
    scores = quality.score_quality(documents, quality.fit_quality(documents, labels)).cache()
    assert scores.count() == documents.count()
    assert scores.filter("score is null or isnan(score) or score < 0 or score > 1").count() == 0
    assert accuracy(scores, labels, "quality", 0.7) > 0.95


def test_quality_takes_a_missing_value_as_average(corpus):
    documents, labels = corpus
    model = quality.fit_quality(documents, labels)
    average = float(np.expm1(model.centre[-1]))
    text = documents.filter("doc_id < 50").select("doc_id", "text")
    missing, known = (
        {r["doc_id"]: r["score"] for r in quality.score_quality(text.withColumn("n_chars", F.lit(x).cast("double")), model).collect()} for x in (None, average)
    )
    assert missing == pytest.approx(known)


def test_pair_weights_equal_the_sum_over_all_pairs(corpus):
    documents, labels = corpus
    model = quality.fit_quality(documents, labels)
    data, offsets = text_buffer(pa.array([r["text"] for r in documents.filter("doc_id < 5").collect()]))
    text, feature, value = model.rows(data, offsets, np.full((5, 1), 6.0))
    odds, _ = model.odds(text, feature, value, 5)
    for k in range(5):
        i, x = feature[text == k], value[text == k]
        pairs = np.triu((model.vectors[i] @ model.vectors[i].T) * np.outer(x, x), 1).sum()
        assert odds[k] == pytest.approx(model.bias + (model.weights[i] * x).sum() + pairs)


def test_without_labels_or_documents(corpus):
    documents, labels = corpus
    none = F.lit(False)
    few = documents.filter("doc_id < 20")
    assert toxicity.score_toxicity(few, toxicity.fit_toxicity(documents, labels.filter(none))).filter("score >= 0.3").count() == 0
    assert quality.score_quality(few, quality.fit_quality(documents, labels.filter(none))).filter("score = 0.5").count() == 20
    model = toxicity.fit_toxicity(documents.filter(none), labels)
    assert toxicity.score_toxicity(documents.filter(none), model).count() == 0
