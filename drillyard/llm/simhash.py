"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint: bit i is set if it is set in over half
of the hashes of its word shingles, so texts that share most shingles differ in
few bits. Documents are linked if their fingerprints differ in ``max_bits`` bits
at most, and a group is all that links reach.

Pairs are found without comparing all of them. Each bit position gets a non-zero
code of ``max_bits`` + 1 binary digits, and each non-zero vector v of that length
is a mask: the positions whose code has an odd number of ones in common with v.
Any ``max_bits`` codes leave some v that has an even number in common with all of
them, so two fingerprints within the radius agree on all of that mask: the pair
always meets in one of 2^(max_bits+1) - 1 tables, never merely probably.

Inside a table, rows of one bucket aren't paired up either. Two fingerprints
within the radius share a meeting point half-way between them, and the points
that near a fingerprint are few. So each fingerprint is linked to the smallest one
at each of its meeting points. That gives the same groups in rows proportional to
the fingerprints, however many share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drillyard.llm.textbytes import LOWER, slices
from drillyard.operators.graph import edge_components
from drillyard.session import save_table

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a lower-cased UTF-8 text; 0 if it has no words. A text
    of fewer words than a shingle has one shingle, all of it."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(size) - 1
    starts = ends - size + 1
    last = max(len(words) - shingle, 0) + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist(), strict=True)],
        dtype="<u8",
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 15):
        part = hashes[k : k + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every document, the 64 bits as a bigint. Only A-Z are
    lower-cased and only ASCII white space parts words; null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            lower = LOWER[data].tobytes()
            found = [fingerprint(lower[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return documents.select(documents[id_col].alias("id"), documents[text_col].alias("text")).mapInArrow(run, schema)


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any ``max_bits`` positions are all outside one of them."""
    vectors = range(1, 1 << (max_bits + 1))
    code = [1 + k % len(vectors) for k in range(BITS)]
    return [sum(1 << k for k in range(BITS) if (code[k] & v).bit_count() % 2) for v in vectors]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that differ in ``max_bits`` bits at most, enough
    of them to join every group of such fingerprints."""
    masks = covering_masks(max_bits)
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket")) for t, m in enumerate(masks)]))
    placed = distinct.select("fingerprint", tables.alias("at")).select("fingerprint", "at.table", "at.bucket")
    shared = placed.groupBy("table", "bucket").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).filter("a != z")
    candidates = placed.join(shared.select("table", "bucket"), ["table", "bucket"], "left_semi")
    # Of two fingerprints r bits apart, one lies r // 2 bits from some point (it is
    # inner there) and the other (r + 1) // 2. In a bucket only bits outside its mask differ.
    flips = F.lit(None)
    for t, mask in enumerate(masks):
        free = [k for k in range(BITS) if not mask >> k & 1]
        moves = [
            F.struct(F.lit(_signed(sum(1 << k for k in chosen))).alias("flip"), F.lit(size <= max_bits // 2).alias("inner"))
            for size in range((max_bits + 1) // 2 + 1)
            for chosen in combinations(free, size)
        ]
        flips = F.when(F.col("table") == t, F.array(*moves)).otherwise(flips)
    around = (
        candidates.select("fingerprint", F.explode(flips).alias("move"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("move.flip")).alias("point"), "move.inner")
        .distinct()
    )
    least = around.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"), F.min("fingerprint").alias("y"), F.max("fingerprint").alias("z"))
    return around.join(least.filter("y != z").select("point", "a"), "point").filter("a != fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``,
    the smallest id of its group, its own if nothing is near it.

    Texts without words all have fingerprint 0 and so form a group. Repeated rows
    are kept. An id that is NULL takes part with its text but never names a group."""
    marked = save_table(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = edge_components(near_links(distinct.select("fingerprint"), max_bits), "a", "b")
    group = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        distinct["fingerprint"], "first_id", F.coalesce("component", distinct["fingerprint"]).alias("component")
    )
    first = group.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = group.join(first, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the
    smallest id stays, with all its columns. Rows that repeat that id stay too, and
    so do rows without an id."""
    groups = near_duplicate_groups(documents, id_col, text_col, shingle, max_bits)
    dropped = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__dropped"))
    return documents.join(dropped, documents[id_col] == F.col("__dropped"), "left_anti")
