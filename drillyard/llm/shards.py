"""Shards of nearly equal size, cut by histogram sort.

Documents are sorted by a key and cut where a shard's share of the bytes ends. Where that
is, is found by counting: candidate keys are spread over the key's range, the exact bytes
below each are added up over all partitions, and new candidates are spread between the two
that enclose a wanted cut, until every cut is within the tolerance or between two
neighbouring documents. Only then are the rows exchanged, once.

The key is a hash of the text, then one of the id. Shards are thus a random sample each,
equal texts lie side by side, and even a text that fills a third of the corpus can be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.session import scratch_table

#: How far a cut may be from its place, as a share of a shard.
TOLERANCE = 0.001
#: A shard larger than this is sorted in several pieces, of which there are MAX_PIECES at most.
PIECE_BYTES = 256 << 20
MAX_PIECES = 1 << 16
#: Candidate keys that one count covers at most, apart from two for each cut.
PROBES = 1 << 16

_KEY, _PIECE = "__shard_key", "__piece"
_KEY_END = (1 << 63) - 1


def _sort_key(id_col: str, text_col: str):
    """31 bits of the text's hash, then 32 of the id's."""
    text, own = F.xxhash64(F.coalesce(text_col, F.lit(""))), F.xxhash64(id_col)
    return F.shiftleft(F.shiftrightunsigned(text, 33), 32).bitwiseOR(F.shiftrightunsigned(own, 32))


def _count(probes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            np.add.at(size, place, batch.column(1).to_numpy())
            rows += np.bincount(place, minlength=len(rows))
        held = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"place": held, "size": size[held], "rows": rows[held]})

    return run


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with keys below each probe."""
    counted = keys.mapInArrow(_count(probes), "place bigint, size bigint, rows bigint")
    found = counted.groupBy("place").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).toPandas()
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    size[found["place"]], rows[found["place"]] = found["size"], found["rows"]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Probes between the bounds of every cut; cuts with the same bounds share theirs."""
    bounds, cuts = np.unique(np.stack([low, high], axis=1), axis=0, return_counts=True)
    made = []
    for (a, b), n in zip(bounds.tolist(), cuts.tolist(), strict=True):
        step = max(1, (b - a) // (2 + n * PROBES // len(low)))
        made.append(np.arange(a + step, b, step, dtype=np.int64))
    return np.unique(np.concatenate(made))


def find_splitters(keys: DataFrame, wanted: np.ndarray, slack: np.ndarray, total: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each number of bytes ``wanted``, in ascending order, a key with about so many
    below it, and the exact number of rows below it. ``keys`` has a key (0 or more) and a
    size; ``total`` is their size and number."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), _KEY_END)
    under = np.zeros((2, len(wanted)), np.int64)  # bytes and rows below low
    over = np.repeat(np.array(total, np.int64)[:, None], len(wanted), axis=1)
    while True:
        still = (np.minimum(wanted - under[0], over[0] - wanted) > slack) & (high - low > 1)
        if not still.any():
            upper = over[0] - wanted < wanted - under[0]
            return np.where(upper, high, low), np.where(upper, over[1], under[1])
        probes = _spread(low[still], high[still])
        below = np.stack(_below(keys, probes))
        place = np.searchsorted(below[0], wanted, side="right")
        for at, bound, counts, closer in ((place - 1, low, under, np.greater), (place, high, over, np.less)):
            inside = np.flatnonzero((at >= 0) & (at < len(probes)))
            inside = inside[closer(probes[at[inside]], bound[inside])]
            bound[inside], counts[:, inside] = probes[at[inside]], below[:, at[inside]]


def cut_into_shards(
    documents: DataFrame, shards: int, overhead: int = 16, tolerance: float = TOLERANCE, piece_bytes: int = PIECE_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with ``size`` (bytes of the text, none if it is null, and ``overhead``),
    ``shard`` (from 0) and ``slot``, their place in the shard, from 0 without gaps. Columns
    of these names are replaced.

    Shards differ in size by the tolerance and one document at most, so a document larger
    than a shard's share leaves its neighbours smaller or empty. Rows alike in id and text
    stay together and are interchangeable."""
    sized = documents.withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + overhead).withColumn(_KEY, _sort_key(id_col, text_col))
    with scratch_table(sized.select(_KEY, "size"), "shard_keys") as keys:
        total = tuple(x or 0 for x in keys.agg(F.sum("size"), F.count("*")).first())
        each = max(1, min(-(-total[0] // (shards * piece_bytes)), MAX_PIECES // shards))
        cuts = np.arange(1, shards * each)
        piece = total[0] / (shards * each)
        slack = np.where(cuts % each == 0, tolerance * each, 0.1) * piece
        splitters, before = find_splitters(keys, (cuts * piece).astype(np.int64), slack, total)
    before = np.concatenate([[0], before])
    first = before - np.repeat(before[::each], each)

    @F.pandas_udf("int")
    def piece_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key, side="right").astype(np.int32))

    pieces = [(i, i // each, int(start)) for i, start in enumerate(first)]
    pieces = F.broadcast(documents.sparkSession.createDataFrame(pieces, f"{_PIECE} int, shard int, __first long"))
    order = Window.partitionBy(_PIECE).orderBy(_KEY, id_col)
    placed = sized.drop("shard", "slot").withColumn(_PIECE, piece_of(_KEY)).withColumn("__row", F.row_number().over(order))
    return placed.join(pieces, _PIECE).withColumn("slot", F.col("__first") + F.col("__row") - 1).drop(_PIECE, _KEY, "__first", "__row")
