"""Text quality by a factorisation machine.

A document is described by its words and symbol runs (hashed), by structure
statistics of the text (symbols, digits, capitals, repeated words, word and line
lengths) and by numeric metadata columns. The model adds to a logistic
regression one weight for every *pair* of features, kept as the inner product of
two short vectors, so that "many symbols" can mean one thing in a long text and
another in a short one. The sum over all pairs costs only linear time:

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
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
THRESHOLD = 0.7
FACTORS = 4

_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[48:58] = True
_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[65:91] = True
_SYMBOLS = ~WORD_BYTES
_SYMBOLS[:33] = False
_STATISTICS = 9


@dataclass
class _Tokens:
    """Words and symbol runs of some texts, and each text's statistics."""

    hashes: np.ndarray
    text: np.ndarray
    statistics: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> _Tokens:
    n = len(offsets) - 1
    hasher = SpanHasher(LOWER[data])
    starts, ends = spans(WORD_BYTES[data], offsets)
    text, words = rows_of(starts, offsets), hasher(starts, ends)
    marks, mark_ends = spans(_SYMBOLS[data], offsets)
    mark_text = rows_of(marks, offsets)

    def share(inside: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1)
        np.cumsum(inside, out=sums[1:])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)

    count = np.bincount(text, minlength=n)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    _, first = np.unique(mixed(words + text.astype(np.uint64)), return_index=True)
    statistics = np.stack(
        [
            np.log1p(np.diff(offsets)),
            np.log1p(count),
            share(_SYMBOLS[data]),
            share(_DIGITS[data]),
            share(_CAPITALS[data]),
            share(data == 10),
            segment_sums(again, text, n) / np.maximum(count, 1),
            np.bincount(text[first], minlength=n) / np.maximum(count, 1),
            np.bincount(mark_text, minlength=n) / np.maximum(count, 1),
        ],
        axis=1,
    )
    return _Tokens(np.concatenate([words, hasher(marks, mark_ends, salt=1)]), np.concatenate([text, mark_text]), statistics)


@dataclass
class QualityModel:
    """Weights and pair vectors: those of the dense values (statistics, then
    metadata) first, then those of the known words."""

    table: FeatureTable
    centre: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def rows(self, data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, value) of every non-zero feature value."""
        n = len(offsets) - 1
        tokens = _tokens(data, offsets)
        number = self.table.find(tokens.hashes)
        known = number >= 0
        dense = np.clip((np.concatenate([tokens.statistics, metadata], axis=1) - self.centre) / self.scale, -4, 4)
        dense[np.isnan(dense)] = 0  # missing metadata count as average
        length = np.bincount(tokens.text[known], minlength=n)
        return (
            np.concatenate([np.repeat(np.arange(n), dense.shape[1]), tokens.text[known]]),
            np.concatenate([np.tile(np.arange(dense.shape[1]), n), number[known] + dense.shape[1]]),
            np.concatenate([dense.ravel(), 1 / np.sqrt(length[tokens.text[known]])]),
        )

    def odds(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every text, and the sums of its vectors."""
        total = segment_sums(self.weights[feature] * value, text, n) + self.bias
        sums = np.empty((n, self.vectors.shape[1]))
        for f in range(self.vectors.shape[1]):
            drawn = self.vectors[feature, f] * value
            sums[:, f] = segment_sums(drawn, text, n)
            total += (sums[:, f] ** 2 - segment_sums(drawn**2, text, n)) / 2
        return total, sums

    def score(self, data: np.ndarray, offsets: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.odds(*self.rows(data, offsets, metadata), len(offsets) - 1)[0], -500, 500)))


def _feature_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for done, data, offsets in text_slices(texts):
        tokens = _tokens(data, offsets)
        _, first = np.unique(mixed(tokens.hashes + tokens.text.astype(np.uint64)), return_index=True)
        yield tokens.hashes[first], tokens.text[first] + done


def train(texts: pa.Array, good: np.ndarray, metadata: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 0.05) -> QualityModel:
    """Fits the machine by adaptive gradient steps on the logistic loss.
    ``metadata`` has a row for each text. Without both labels among the examples
    the model answers with the share of good ones."""
    share = (good.sum() + 1) / (len(good) + 2)
    dense = _STATISTICS + metadata.shape[1]
    model = QualityModel(FeatureTable(np.zeros(0, np.uint64)), np.zeros(dense), np.ones(dense), float(np.log(share / (1 - share))), np.zeros(dense), np.zeros((dense, FACTORS)))
    if len(good) == 0 or good.min() == good.max():
        return model
    values = np.concatenate([np.concatenate([_tokens(data, offsets).statistics for _, data, offsets in text_slices(texts)]), metadata], axis=1)
    model.centre = np.nan_to_num(np.nanmean(values, axis=0))
    model.scale = np.nan_to_num(np.nanstd(values, axis=0)) + 1e-6
    known = telling_features(_feature_sets(texts), good, lambda own, overall: own != overall)
    model.table = FeatureTable(known)
    rng = np.random.default_rng(3)
    model.weights = np.zeros(dense + len(known))
    model.vectors = rng.normal(0, 0.05, (dense + len(known), FACTORS))
    parts = [
        (text + done, feature, value)
        for done, data, offsets in text_slices(texts)
        for text, feature, value in [model.rows(data, offsets, metadata[done : done + len(offsets) - 1])]
    ]
    text, feature, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(text, kind="stable")
    text, feature, value = text[order], feature[order], value[order]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    squares = [np.full(model.weights.shape, 1e-6), np.full(model.vectors.shape, 1e-6), 1e-6]
    for _ in range(epochs):
        for a in rng.permutation(np.arange(0, len(texts), batch)):
            b = min(a + batch, len(texts))
            own = slice(first[a], first[b])
            t, i, x = text[own] - a, feature[own], value[own]
            odds, sums = model.odds(t, i, x, b - a)
            slope = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - good[a:b]) / (b - a)
            pull = slope[t] * x
            change = np.bincount(i, pull, len(model.weights)) + 1e-5 * model.weights
            squares[0] += change**2
            model.weights -= rate * change / np.sqrt(squares[0])
            for f in range(FACTORS):
                change = np.bincount(i, pull * (sums[t, f] - model.vectors[i, f] * x), len(model.weights)) + 1e-5 * model.vectors[:, f]
                squares[1][:, f] += change**2
                model.vectors[:, f] -= rate * change / np.sqrt(squares[1][:, f])
            squares[2] += slope.sum() ** 2
            model.bias -= float(rate * slope.sum() / np.sqrt(squares[2]))
    return model


def _metadata(documents: DataFrame, columns: Sequence[str]) -> list[Column]:
    numbers = [documents[c].cast("double") for c in columns]
    return [F.when(x.isNotNull(), F.log1p(F.greatest(x, F.lit(0.0)))) for x in numbers]


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), max_rows: int = MAX_TRAINING_DOCS) -> QualityModel:
    """A model from the labelled documents (``labels``: doc_id, quality), fitted
    on a sample of at most about ``max_rows`` of them. ``metadata`` names numeric
    columns of ``documents`` that the model may use besides the text."""
    return train(*training_sample(documents, labels, "quality", max_rows, _metadata(documents, metadata)))


def score_quality(
    documents: DataFrame, model: QualityModel, metadata: Sequence[str] = ("n_chars",), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``score``, the probability (0 to 1) that
    it is good. ``metadata`` must be the columns the model was trained with; a
    missing value counts as average. Whole texts are scored; a null text is scored
    as an empty one, and repeated rows are scored alike."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            values = np.stack([rows.column(k).to_numpy(zero_copy_only=False) for k in range(2, rows.num_columns)], axis=1) if metadata else np.zeros((rows.num_rows, 0))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(shared.value.score(data, offsets, values))], names=["id", "score"])

    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    numbers = [c.alias(f"metadata_{k}") for k, c in enumerate(_metadata(documents, metadata))]
    picked = documents.select(documents[id_col].alias("id"), documents[text_col].alias("text"), *numbers)
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)
