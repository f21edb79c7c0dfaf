"""Labelled rows for training document classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 20


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents whose labels are kept for testing:
    crc32 of the id as text leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_sample(
    documents: DataFrame,
    labels: DataFrame,
    target: str,
    max_rows: int,
    metadata: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts, 0/1 labels and a row of ``metadata`` values of about ``max_rows`` labelled documents at most,
    none of them held out. Rows are taken by a hash of their id, so a rerun takes
    the same ones. Rows without a label or an id are left out; a null text is empty."""
    usable = labels.filter(F.col(id_col).isNotNull() & F.col(target).isin(0, 1) & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("__id"), F.col(target).cast("int").alias("__label")
    )
    share = min(1.0, max_rows / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("__id", F.lit(7)), F.lit(_PARTS)) < int(share * _PARTS))
    texts = documents.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("__text"), *[c.cast("double").alias(f"__{k}") for k, c in enumerate(metadata)])
    # The chosen labels are at most about max_rows rows of twelve bytes.
    rows = texts.join(F.broadcast(chosen), "__id").toArrow()
    rows = rows.sort_by("__id").combine_chunks()
    # Ids in order say nothing about the texts, but training wants any such pattern gone.
    order = np.random.default_rng(7).permutation(rows.num_rows)
    rows = rows.take(pa.array(order)).combine_chunks()
    text = rows.column("__text")
    values = np.array([rows.column(f"__{k}").to_numpy() for k in range(len(metadata))]).reshape(len(metadata), rows.num_rows).T
    return (text.chunk(0) if text.num_chunks else pa.array([], pa.string())), rows.column("__label").to_numpy().astype(np.int8), values


def telling_features(
    sets: Iterable[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, wanted: Callable[[np.ndarray, float], np.ndarray]
) -> np.ndarray:
    """Features that tell the labels more than chance explains, strongest first.

    ``sets`` gives arrays of features (64-bit hashes) and the numbers of their
    texts, each feature once per text. The evidence of a feature found in n texts
    is n * KL(share labelled 1 among them || overall share). It must exceed the
    log of the number of features looked at, so about one in all gets through by
    luck, whatever the size of the sample. ``wanted`` says from a feature's share
    and the overall share whether it may count at all."""
    pairs = [(features, labels[texts]) for features, texts in sets]
    if not pairs:
        return np.zeros(0, np.uint64)
    features, labelled = (np.concatenate(x) for x in zip(*pairs, strict=True))
    del pairs
    overall, seen = labels.mean(), 1
    found, strength = [], []
    for part in range(8):  # by the hash's first bits, so that only an eighth is sorted at a time
        at = features >> np.uint64(61) == part
        feature, place, n = np.unique(features[at], return_inverse=True, return_counts=True)
        own = np.bincount(place, labelled[at], len(feature)) / np.maximum(n, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            evidence = n * (np.where(own > 0, own * np.log(own / overall), 0) + np.where(own < 1, (1 - own) * np.log((1 - own) / (1 - overall)), 0))
        fits = wanted(own, overall)
        seen += len(feature)
        found.append(feature[fits])
        strength.append(evidence[fits])
    feature, evidence = np.concatenate(found), np.concatenate(strength)
    order = np.argsort(-evidence, kind="stable")
    return feature[order][evidence[order] > np.log(seen)]
