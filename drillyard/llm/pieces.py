"""Subword encoding by sampled segmentation, and lossless decoding.

A SentencePiece vocabulary allows many segmentations of a text. They form a lattice:
a node for each byte position, an edge for each piece that fits. Forward filtering
sums the weight of all paths up to each node; backward sampling then walks from the
end, choosing each piece in proportion to the weight that arrives through it, which
draws whole segmentations with their exact probabilities. The random numbers are a
hash of the row's key and the position, so a row is always cut the same way, on
whatever machine and in whatever batch.

Pieces never reach over the start of a word, so the lattice falls into words. Equal
words share one filter pass, while every occurrence is sampled on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drillyard.llm.textbytes import FeatureTable, SpanHasher, mixed, rows_of, slices

#: Weight of a single byte against the rarest piece, for characters without a piece.
_BYTE_PENALTY = 5.0
_SPACE = "▁"
#: The lattice takes some hundred times the memory of its text.
_SLICE_BYTES = 1 << 20


@dataclass
class Vocabulary:
    """Pieces as byte strings, with a plain space where the model writes its word
    mark. A piece's number here is its id in the model."""

    pool: np.ndarray
    starts: np.ndarray
    table: FeatureTable
    ids: np.ndarray
    weights: np.ndarray
    lengths: list[int]
    byte_ids: np.ndarray
    byte_weight: float

    def decode(self, ids: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offsets) of the ``n`` texts whose pieces are given in order."""
        size = np.diff(self.starts)[ids]
        ends = np.cumsum(size)
        data = self.pool[np.repeat(self.starts[ids] - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0)]
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row, size, n).astype(np.int64))])
        # The space that encoding put before each text goes again.
        first = offsets[:-1][np.diff(offsets) > 0]
        return np.delete(data, first), offsets - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])


def load_vocabulary(path: str, power: float = 1.0) -> Vocabulary:
    """The pieces of a SentencePiece model file with byte fallback. Models made by
    merging pairs rank their pieces instead of giving probabilities; by Zipf's law the
    piece of rank r then weighs 1/r. ``power`` sharpens (above 1) or flattens the choice."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.vocab_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    byte_ids = np.array([i for i in every if model.is_byte(i)])
    if len(byte_ids) != 256:
        raise ValueError("the model has no piece for every byte, so it can't encode every text")
    text = [b"" for _ in every]
    for i in plain:
        text[i] = model.id_to_piece(i).replace(_SPACE, " ").encode()
    for byte, i in enumerate(byte_ids):
        text[i] = bytes([byte])
    starts = np.concatenate([[0], np.cumsum([len(x) for x in text])])
    pool = np.frombuffer(b"".join(text), np.uint8)
    ids = np.array(plain)
    rank = np.empty(len(plain))
    rank[np.argsort([-model.get_score(i) for i in plain], kind="stable")] = np.arange(1, len(plain) + 1)
    weights = -power * np.log(rank)
    table = FeatureTable(SpanHasher(pool)(starts[ids], starts[ids + 1]))
    return Vocabulary(pool, starts, table, ids, weights, sorted({len(text[i]) for i in plain}), byte_ids, float(weights.min() - power * _BYTE_PENALTY))


def _lattice(v: Vocabulary, data: np.ndarray, depth: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start position, length, piece) of every edge. ``depth`` and ``left`` are the
    bytes of its word before and from each position. Characters that are no piece get
    an edge for each byte, numbered -1 - byte."""
    hasher = SpanHasher(data)
    starts, sizes, pieces = [], [], []
    lead = ((data & 0xC0) != 0x80) | (depth == 0)
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    covered = np.zeros(len(data), dtype=bool)  # characters that are a piece themselves
    place = np.arange(len(data))
    at = place
    for size in v.lengths:
        at = at[left[at] >= size]
        if not len(at):
            break
        found = v.table.find(hasher(at, at + size))
        known = found >= 0
        own = at[known]
        starts.append(own)
        sizes.append(np.full(len(own), size))
        pieces.append(found[known])
        covered[own[width[own] == size]] = True
    owner = np.maximum.accumulate(np.where(lead, place, 0))
    bare = np.flatnonzero(~covered[owner] | (place - owner >= width[owner]))
    starts.append(bare)
    sizes.append(np.ones(len(bare), np.int64))
    pieces.append(-1 - data[bare].astype(np.int64))
    return np.concatenate(starts), np.concatenate(sizes), np.concatenate(pieces)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where words begin, but for the first of a text. No piece reaches across."""
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    return begins


def sample_long_text(v: Vocabulary, data: np.ndarray, key: np.ndarray, part: int) -> np.ndarray:
    """Piece ids of one text, cut at word starts into parts of about ``part`` bytes to bound
    the memory; the pieces are those of the whole text."""
    words = np.flatnonzero(_word_starts(data))
    found, begin = [], 0
    while begin < len(data):
        after = np.searchsorted(words, begin + part)
        end = int(words[after]) if after < len(words) else len(data)
        found.append(sample_pieces(v, data[begin:end], np.array([0, end - begin]), key, begin)[0])
        begin = end
    return np.concatenate(found)


def sample_pieces(v: Vocabulary, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, before: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(piece ids, row of each) of a sampled segmentation of every row, in order. Rows that
    go on with a text have ``before`` bytes of it before them and begin with a word."""
    n = len(offsets) - 1
    filled = (np.diff(offsets) > 0) & (before == 0)
    data = np.insert(data, offsets[:-1][filled], 32)  # the space that marks the first word
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    begins = _word_starts(data)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    word = np.flatnonzero(begins)
    size = np.diff(np.append(word, len(data)))
    _, first, kind = np.unique(SpanHasher(data)(word, word + size), return_index=True, return_inverse=True)

    # The different words, one after another, each with a node more than it has bytes.
    length = size[first]
    base = np.concatenate([[0], np.cumsum(length)])
    letters = data[np.repeat(word[first] - base[:-1], length) + np.arange(base[-1])]
    depth = np.arange(base[-1]) - np.repeat(base[:-1], length)
    owner = np.repeat(np.arange(len(length)), length)
    start, span, piece = _lattice(v, letters, depth, np.repeat(length, length) - depth)
    weight = np.where(piece >= 0, v.weights[piece], v.byte_weight)
    piece = np.where(piece >= 0, v.ids[piece], v.byte_ids[np.clip(-1 - piece, 0, 255)])
    end = start + span + owner[start]  # nodes are positions plus the words before
    reach = depth[start] + span
    order = np.lexsort((end, reach))
    start, span, piece, weight, end, reach = (x[order] for x in (start, span, piece, weight, end, reach))
    source = start + owner[start]

    # Forward filtering, for all words at once, one position further each time.
    new = np.ones(len(end), dtype=bool)
    new[1:] = end[1:] != end[:-1]
    group = np.flatnonzero(new)
    total = np.zeros(base[-1] + len(length))
    arriving = np.empty(len(end))
    steps = np.searchsorted(reach, np.arange(1, reach[-1] + 2))
    groups = np.searchsorted(group, steps)
    for a, b, g, h in zip(steps[:-1], steps[1:], groups[:-1], groups[1:], strict=True):
        arriving[a:b] = total[source[a:b]] + weight[a:b]
        total[end[group[g:h]]] = np.logaddexp.reduceat(arriving[a:b], group[g:h] - a)

    # Backward sampling, for all occurrences at once, one piece further each time.
    rank = np.cumsum(new) - 1
    number = np.zeros(len(total), np.int64)
    number[end[group]] = np.arange(len(group))
    share = np.cumsum(np.exp(arriving - total[end]))
    share -= np.concatenate([[0], share])[group][rank]
    line = rank + np.minimum(share, 1 - 1e-9)
    last = np.append(group[1:], len(end)) - 1
    chosen = np.full(len(data), -1, dtype=np.int32)
    near = np.lexsort((kind, size))  # equal words side by side read the same part of the lattice
    word, size, kind = word[near], size[near], kind[near]
    row = rows_of(word, offsets)
    seed, place = keys[row], word + size
    node = (base[1:] + np.arange(len(length)))[kind]
    home = offsets[row] - (before + 1 if before else 0)
    while len(node):
        own = number[node]
        random = (mixed(seed + (place - home).astype(np.uint64)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        edge = np.minimum(np.searchsorted(line, own + random), last[own])
        place = place - span[edge]
        chosen[place] = piece[edge]
        node = source[edge]
        more = depth[start[edge]] > 0
        node, place, seed, home = node[more], place[more], seed[more], home[more]
    taken = np.flatnonzero(chosen >= 0)
    return chosen[taken], rows_of(taken, offsets)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """One row per document: its id, ``pieces`` (ids of a sampled segmentation, drawn
    anew for another ``seed``) and ``lossless``, whether decoding them gave back the text.

    Null and empty texts have no pieces. Rows with the same id and text are cut alike."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for rows, data, offsets in slices(batches, "text", _SLICE_BYTES):
            keys = rows.column("key").to_numpy().view(np.uint64)
            if rows.num_rows == 1 and len(data) > _SLICE_BYTES:
                ids = sample_long_text(v, data, keys, _SLICE_BYTES)
                row = np.zeros(len(ids), np.int64)
            else:
                ids, row = sample_pieces(v, data, offsets, keys)
            count = np.bincount(row, minlength=rows.num_rows)
            back, at = v.decode(ids, row, rows.num_rows)
            same = [np.array_equal(back[at[k] : at[k + 1]], data[offsets[k] : offsets[k + 1]]) for k in range(rows.num_rows)]
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pieces, pa.array(same)], names=["id", "pieces", "lossless"])

    schema = T.StructType([T.StructField("id", documents.schema[id_col].dataType), T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("lossless", T.BooleanType())])
    picked = documents.select(documents[id_col].alias("id"), documents[text_col].alias("text"), F.xxhash64(documents[id_col], F.lit(seed)).alias("key"))
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """(id, text) from piece ids. A null list gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("pieces")
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            data, offsets = shared.value.decode(ids, pa.compute.list_parent_indices(lists).to_numpy(), rows.num_rows)
            text = pa.StringArray.from_buffers(rows.num_rows, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays([rows.column("id"), text], names=["id", "text"])

    schema = T.StructType([T.StructField("id", encoded.schema[id_col].dataType), T.StructField("text", T.StringType())])
    picked = encoded.select(encoded[id_col].alias("id"), F.coalesce(encoded[pieces_col], F.array().cast("array<int>")).alias("pieces"))
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """Path of a model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
