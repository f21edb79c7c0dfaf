"""Toxicity by multiple-instance learning.

Labels say only whether a whole document is toxic, not which sentence makes it
so. Every sentence gets its own probability from a logistic model over hashed
words and word beginnings; a document is toxic if any of its sentences is, so
its probability is the noisy-or 1 - prod(1 - p). Training the sentence model
through that formula from document labels teaches it to single out the
offending sentences, which are then returned with the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from drillyard.llm.labelled import telling_features, training_sample
from drillyard.llm.textbytes import (
    LOWER,
    WORD_BYTES,
    FeatureTable,
    SpanHasher,
    mixed,
    rows_of,
    segment_sums,
    slices,
    spans,
    text_slices,
)

#: Documents used for training; more labelled rows than this are sampled.
MAX_TRAINING_DOCS = 8000
THRESHOLD = 0.3

_WHOLE_WORD = 1 << 40
#: Bytes of a word that make a feature, the whole word first.
_BEGINNINGS = (_WHOLE_WORD, 4, 5, 6)
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class _Words:
    """Words of some texts: feature hashes, and the sentence and text of each."""

    hashes: np.ndarray
    sentence: np.ndarray
    text_of_sentence: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> _Words:
    data = LOWER[data]
    starts, ends = spans(WORD_BYTES[data], offsets)
    text = rows_of(starts, offsets)
    hasher = SpanHasher(data)
    hashes = np.empty((len(starts), len(_BEGINNINGS)), dtype=np.uint64)
    for k, size in enumerate(_BEGINNINGS):
        hashes[:, k] = hasher(starts, np.minimum(ends, starts + size), salt=k)
    # Sentence marks before a word plus its text number differ exactly where the sentence does.
    key = np.cumsum(_SENTENCE_ENDS[data])[starts] + text if len(starts) else text
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    return _Words(hashes, np.cumsum(new) - 1, text[new], starts, ends)


@dataclass
class ToxicityModel:
    """Weights of the sentence model."""

    table: FeatureTable
    weights: np.ndarray
    bias: float

    def sentences(self, words: _Words) -> np.ndarray:
        """Log-odds of every sentence."""
        drawn = np.zeros(len(words.hashes))
        for k in range(words.hashes.shape[1]):
            drawn += self.weights[self.table.find(words.hashes[:, k])]
        return segment_sums(drawn, words.sentence, len(words.text_of_sentence)) + self.bias

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, _Words]:
        """Probability of every text, log-odds of every sentence, and the words.
        A text without words scores 0."""
        words = _words(data, offsets)
        odds = self.sentences(words)
        return -np.expm1(-segment_sums(np.logaddexp(0, odds), words.text_of_sentence, len(offsets) - 1)), odds, words


def _feature_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features, their texts), each feature once per text."""
    for done, data, offsets in text_slices(texts):
        words = _words(data, offsets)
        text = words.text_of_sentence[words.sentence]
        for k in range(len(_BEGINNINGS)):
            _, first = np.unique(mixed(words.hashes[:, k] + text.astype(np.uint64)), return_index=True)
            yield words.hashes[first, k], text[first] + done


def train(texts: pa.Array, toxic: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.3) -> ToxicityModel:
    """Fits the sentence model to document labels by adaptive gradient steps on
    the likelihood of the noisy-or. Without both a toxic and a clean example
    nothing is learnt and every text scores near 0."""
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(FeatureTable(np.zeros(0, np.uint64)), np.zeros(1, np.float32), -12.0)
    known = telling_features(_feature_sets(texts), toxic, lambda own, overall: own > overall)
    table = FeatureTable(known)
    numbers, sentence, text_of_sentence = [], [], []
    sentences = 0
    for done, data, offsets in text_slices(texts):
        words = _words(data, offsets)
        own = np.stack([table.find(words.hashes[:, k]) for k in range(len(_BEGINNINGS))], axis=1)
        hit = own.max(axis=1, initial=-1) >= 0
        numbers.append(own[hit])
        sentence.append(words.sentence[hit] + sentences)
        text_of_sentence.append(words.text_of_sentence + done)
        sentences += len(words.text_of_sentence)
    features, owner, text_of = np.concatenate(numbers), np.concatenate(sentence), np.concatenate(text_of_sentence)
    first_sentence = np.searchsorted(text_of, np.arange(len(texts) + 1))
    first_word = np.searchsorted(owner, first_sentence)
    # The last weight stands for unknown features (number -1) and stays 0.
    weights, squares = np.zeros(len(known) + 1), np.full(len(known) + 1, 1e-8)
    bias, bias_square = -6.0, 1e-8
    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for a in rng.permutation(np.arange(0, len(texts), batch)):
            b = min(a + batch, len(texts))
            s0, s1 = first_sentence[a], first_sentence[b]
            own = features[first_word[a] : first_word[b]]
            place = owner[first_word[a] : first_word[b]] - s0
            text = text_of[s0:s1] - a
            odds = segment_sums(weights[own].sum(axis=1), place, s1 - s0) + bias
            clean = segment_sums(np.logaddexp(0, odds), text, b - a)  # -log of the chance that no sentence is toxic
            pull = np.where(toxic[a:b] == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0)
            slope = pull[text] * np.exp(-np.logaddexp(0, -odds)) / (b - a)
            change = np.bincount((own % len(weights)).ravel(), np.repeat(slope[place], len(_BEGINNINGS)), len(weights))
            change[-1] = 0
            squares += change**2
            weights -= rate * change / np.sqrt(squares)
            bias_square += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(bias_square)
    return ToxicityModel(table, weights.astype(np.float32), float(bias))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """A model from the labelled documents (``labels``: doc_id, toxic), fitted
    on a sample of at most about ``max_rows`` of them."""
    texts, toxic, _ = training_sample(documents, labels, "toxic", max_rows)
    return train(texts, toxic)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``offending``, the
    sentences whose own probability reaches the threshold, in text order.

    Whole texts are scored. Null and empty texts score 0; repeated rows are
    scored alike; other columns of ``documents`` play no part."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            score, odds, words = shared.value.score(data, offsets)
            first = np.searchsorted(words.sentence, np.arange(len(odds) + 1))
            offending: list[list[str]] = [[] for _ in range(len(score))]
            for s in np.flatnonzero(odds >= np.log(threshold / (1 - threshold))):
                span = data[words.starts[first[s]] : words.ends[first[s + 1] - 1]]
                offending[words.text_of_sentence[s]].append(span.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(score), pa.array(offending, pa.list_(pa.string()))], names=["id", "score", "offending"]
            )

    kind = documents.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))])
    return documents.select(documents[id_col].alias("id"), documents[text_col].alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, text_col):
            yield rows.filter(pa.array(shared.value.score(data, offsets)[0] < threshold))

    return documents.mapInArrow(run, documents.schema)
