"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length whose cosine reaches s are no further apart than
eps = sqrt(2 - 2 s). They are turned onto their leading principal dimensions, where
distances only shrink, cut into grid cells of width eps there, and sorted by cell.
The sorted sequence is stored in blocks, each with its bounding box. Two blocks are
joined only if their boxes lie within eps; the join halves their intervals again and
again and skips halves that are provably too far apart, so only close neighbours in
the order are ever compared.

Identical vectors are counted once, as one vector with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drillyard.operators.graph import edge_components
from drillyard.session import save_table

BLOCK_ROWS = 1024
LEAF_ROWS = 128
GRID_DIMENSIONS = 6
#: Vectors that the principal dimensions are taken from. They only steer what is
#: skipped: any basis gives the same links.
MAX_BASIS_ROWS = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def principal_basis(vectors: DataFrame, dimensions: int = GRID_DIMENSIONS, max_rows: int = MAX_BASIS_ROWS) -> dict[int, np.ndarray]:
    """Leading principal dimensions, as orthonormal columns, for each length of
    vector, from at most about ``max_rows`` rows in all."""
    share = min(1.0, max_rows / max(vectors.count(), 1))
    sample = vectors.filter(F.pmod("k1", F.lit(1 << 20)) < int(share * (1 << 20))).select("size", "vector").toArrow()
    basis = {}
    for size in set(sample.column("size").to_pylist()):
        rows = _unit(_matrix(sample.filter(pa.compute.equal(sample.column("size"), size)).column("vector").combine_chunks()))
        basis[size] = np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :dimensions]
    return basis


def _blocks(vectors: DataFrame, basis: dict[int, np.ndarray], eps: float, dimensions: int) -> DataFrame:
    """The vectors in grid order, a row for each block of one label and length."""
    shared = vectors.sparkSession.sparkContext.broadcast(basis)
    named = ["label", "size", "id", "copies", "vector"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            spots = np.zeros((rows.num_rows, dimensions))
            sizes = rows.column("size").to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                if (turn := shared.value.get(int(size))) is not None:
                    spots[own, : turn.shape[1]] = _unit(_matrix(rows.column("vector").take(pa.array(own)))) @ turn
            cells = np.floor(spots / eps).astype(np.int32)
            columns = [*(rows.column(c) for c in named), pa.array(list(spots)), *(pa.array(cells[:, k]) for k in range(dimensions))]
            yield pa.RecordBatch.from_arrays(columns, names=[*named, "spot", *(f"c{k}" for k in range(dimensions))])

    placed_schema = T.StructType([*(vectors.schema[c] for c in named), T.StructField("spot", T.ArrayType(T.DoubleType())), *(T.StructField(f"c{k}", T.IntegerType()) for k in range(dimensions))])
    order = ["label", "size", *(f"c{k}" for k in range(dimensions)), "id"]
    placed = vectors.select(*named).mapInArrow(place, placed_schema).repartitionByRange(*order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        number = 0
        for rows in batches:
            label, size = rows.column("label").to_numpy(), rows.column("size").to_numpy()
            edges = np.flatnonzero((label[1:] != label[:-1]) | (size[1:] != size[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, rows.num_rows], strict=True):
                for start in range(a, b, BLOCK_ROWS):
                    own = rows.slice(start, min(BLOCK_ROWS, b - start))
                    spots = _matrix(own.column("spot"))
                    values = {
                        "label": int(label[start]), "size": int(size[start]), "block": first + number,
                        "low": spots.min(axis=0).tolist(), "high": spots.max(axis=0).tolist(),
                        "ids": own.column("id").to_numpy().astype(np.int64).tobytes(), "copies": own.column("copies").to_numpy().tobytes(),
                        "spots": spots.tobytes(), "vectors": _unit(_matrix(own.column("vector"))).tobytes(),
                    }
                    number += 1
                    yield pa.RecordBatch.from_pylist([values])

    schema = "label bigint, size bigint, block bigint, low array<double>, high array<double>, ids binary, copies binary, spots binary, vectors binary"
    return save_table(placed.select(F.col("label").cast("long"), F.col("size").cast("long"), "id", "copies", "spot", "vector").mapInArrow(pack, schema), "grid")


def _close_pairs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], eps: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i of a, j of b) with a cosine of ``least`` or more, found by halving
    both intervals and skipping those whose boxes are over ``eps`` apart."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    open_ = [(0, len(a[0]), 0, len(b[0]))]
    while open_:
        i0, i1, j0, j1 = open_.pop()
        x, y = a[0][i0:i1], b[0][j0:j1]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if (gap**2).sum() > eps**2:
            continue
        if max(i1 - i0, j1 - j0) <= LEAF_ROWS:
            i, j = np.nonzero(a[1][i0:i1] @ b[1][j0:j1].T >= least)
            found.append((i + i0, j + j0))
        elif i1 - i0 >= j1 - j0:
            open_ += [(i0, (i0 + i1) // 2, j0, j1), ((i0 + i1) // 2, i1, j0, j1)]
        else:
            open_ += [(i0, i1, j0, (j0 + j1) // 2), (i0, i1, (j0 + j1) // 2, j1)]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest of 0..n-1 that each number is linked to by the pairs (i, j)."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _join_blocks(pairs: DataFrame, eps: float, least: float) -> DataFrame:
    """(id, links, root) of every vector with a link in a pair of blocks; links
    counts the copies of its partners, root is the smallest id it reaches there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                own, other = ({k: np.frombuffer(row[f"{side}_{k}"], kind) for k, kind in (("ids", np.int64), ("copies", np.int64), ("spots", float), ("vectors", float))} for side in "ab")
                n, m = len(own["ids"]), len(other["ids"])
                i, j = _close_pairs(*((x["spots"].reshape(k, -1), x["vectors"].reshape(k, -1)) for x, k in ((own, n), (other, m))), eps, least)
                if row["a_block"] == row["b_block"]:
                    i, j = i[i < j], j[i < j]
                    ids, copies = own["ids"], own["copies"]
                else:
                    ids, copies, j = np.concatenate([own["ids"], other["ids"]]), np.concatenate([own["copies"], other["copies"]]), j + n
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                order = np.argsort(ids, kind="stable")  # roots are the smallest places, so places must follow the ids
                place = np.empty(len(ids), np.int64)
                place[order] = np.arange(len(ids))
                root = ids[order][_roots(len(ids), place[i], place[j])[place]]
                linked = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])], names=["id", "links", "root"])

    return pairs.mapInArrow(run, "id bigint, links bigint, root bigint")


def near_duplicate_vectors(
    embeddings: DataFrame, least_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with the same label
    and a cosine of ``least_cosine`` or more) and ``component_id``, the smallest id
    that links reach, its own if there are none.

    Ids and labels are integers. Vectors without a label, and those that are null, zero
    or hold a null or non-finite number, link with nothing, and neither do vectors of
    different lengths. Repeated rows count as vectors of their own."""
    eps = float(np.sqrt(max(0.0, 2 - 2 * least_cosine))) + 1e-9
    rows = embeddings.select(embeddings[id_col].alias("id"), embeddings[label_col].cast("long").alias("label"), embeddings[vector_col].cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    # Two 64-bit hashes stand for a vector; those of rows that can't link are NULL and match nothing.
    keys = [F.when(sound, F.xxhash64(*([F.lit(1)] * k), "vector")).alias(f"k{k + 1}") for k in (0, 1)]
    rows = rows.select("id", "label", *keys, F.size("vector").cast("long").alias("size"), "vector")
    distinct = save_table(
        rows.filter("k1 is not null").groupBy("label", "k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("vector").alias("vector")), "vectors"
    )
    blocks = _blocks(distinct, principal_basis(distinct), eps, GRID_DIMENSIONS)
    boxes = blocks.select("label", "size", "block", "low", "high")

    def cells(margin: float) -> F.Column:
        return F.explode(F.sequence(F.floor((F.col("low")[0] - margin) / eps), F.floor((F.col("high")[0] + margin) / eps)))

    left = boxes.select("label", "size", F.col("block").alias("a_block"), F.col("low").alias("a_low"), F.col("high").alias("a_high"), cells(0.0).alias("cell"))
    right = boxes.select("label", "size", F.col("block").alias("b_block"), F.col("low").alias("b_low"), F.col("high").alias("b_high"), cells(eps).alias("cell"))
    apart = F.aggregate(
        F.sequence(F.lit(0), F.lit(GRID_DIMENSIONS - 1)), F.lit(0.0),
        lambda total, k: total + F.pow(F.greatest(F.lit(0.0), F.col("a_low")[k] - F.col("b_high")[k], F.col("b_low")[k] - F.col("a_high")[k]), 2),
    )
    near = left.join(right, ["label", "size", "cell"]).filter((F.col("a_block") <= F.col("b_block")) & (apart <= eps**2)).select("a_block", "b_block").distinct()
    for side in "ab":
        near = near.join(blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in ("block", "ids", "copies", "spots", "vectors")]), f"{side}_block")
    links = save_table(_join_blocks(near, eps, least_cosine), "links")
    found = edge_components(links, "id", "root")
    known = distinct.select("label", "k1", "k2", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(found, F.col("id") == F.col("node"), "left")
    known = known.select("label", "k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.drop("vector", "size").join(known, ["label", "k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
