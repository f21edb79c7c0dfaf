"""Removes passages that an earlier document holds already, byte for byte.

A suffix array puts equal passages next to each other, but one over a whole corpus is
neither sortable in one place nor needed: only text that two documents share matters.

1. Texts are packed into compressed blocks.
2. Every window of ``length`` bytes names an anchor, the 16-byte string in it with the
   smallest hash. Equal windows name equal anchors, so a window can only be repeated if
   its anchor occurs in two documents. Anchors are counted by hash bucket.
   Strings with very many different surroundings, such as the end of a line that most
   documents have, are passed over, as all text around an anchor meets in one bucket. A
   sample finds them. A window of nothing else is its own anchor.
3. Whole copies of a text are found by digest and set aside. Of all others the stretches
   under shared anchors go to their anchor's bucket, equal ones of a block once. Each bucket builds a suffix array of its stretches in two stages:
   suffixes smaller than their successor are sorted directly, all others follow from one
   scan over the buckets of first bytes. Adjacent suffixes with ``length`` bytes in common
   form a group, and the smallest document in it owns the passage.
4. Each block cuts the passages that a smaller document owns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.llm.blocks import text_blocks, unpack
from drillyard.llm.textbytes import FeatureTable, SpanHasher, mixed, rows_of
from drillyard.session import save_table

LENGTH = 50
#: Text for which there is one bucket of anchors.
BUCKET_BYTES = 4 << 20
#: One in so many places is looked at to find strings that are no good as anchors: those
#: seen there in at least so many different surroundings.
SAMPLE_EVERY = 1024
CROWDED = 8

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


# ---- suffix arrays ---------------------------------------------------------------


def _words(data: np.ndarray, length: int) -> np.ndarray:
    """Eight bytes from every position as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8")[:, 0].astype(np.uint64)


def _sorted_by_words(places: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Places by the ``length`` bytes from there on: by their first word, and those that
    are still equal by the next one."""
    order = places[np.argsort(words[places], kind="stable")]
    new = np.ones(len(order), dtype=bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    for k in range(8, length, 8):
        group = np.cumsum(new, dtype=np.int32) - 1
        tied = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
        if not len(tied):
            break
        group, places = group[tied], order[tied]
        by_word = np.argsort(words[places + k], kind="stable")
        by_word = by_word[np.argsort(group[by_word], kind="stable")]
        order[tied] = places = places[by_word]
        new[tied[1:]] |= words[places[1:] + k] != words[places[:-1] + k]
    return order


def suffix_order(data: np.ndarray, length: int, wanted: np.ndarray | None = None, words: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``data``, ordered by at least the first ``length`` bytes from there on:
    all of them, or those marked in ``wanted`` and what their order follows from."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    words = _words(data, length) if words is None else words
    # A suffix compares to the next as the first two different bytes do; the last one is larger than nothing.
    differs = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    falls = np.append(data[1:] < data[:-1], True)[differs]
    larger = np.repeat(falls, np.diff(differs, prepend=-1))
    if wanted is not None:
        # A larger suffix takes its order from those up to the next smaller one.
        place = np.arange(n)
        last = np.minimum.accumulate(np.where(larger, n - 1, place)[::-1])[::-1][wanted]
        needed = np.cumsum(np.bincount(place[wanted], minlength=n + 1) - np.bincount(last + 1, minlength=n + 1))[:-1] > 0
        small, larger = np.flatnonzero(~larger & needed), larger & needed
    else:
        small = np.flatnonzero(~larger)
    small = _sorted_by_words(small, words, length)
    first = np.searchsorted(data[small], np.arange(257))
    waiting: dict[int, list[np.ndarray]] = defaultdict(list)
    if larger[-1]:
        waiting[int(data[-1])].append(np.array([n - 1]))
    order = []

    def scan(done: np.ndarray, byte: int) -> np.ndarray:
        """Files the larger suffixes just before those in ``done``, keeping their order;
        returns the ones that start with the same byte."""
        order.append(done)
        before = done[done > 0] - 1
        before = before[larger[before]]
        start = data[before]
        by_start = np.argsort(start, kind="stable")
        before, start = before[by_start], start[by_start]
        own = before[:0]
        edges = np.flatnonzero(np.diff(start)) + 1
        for part in np.split(before, edges) if len(before) else []:
            if data[part[0]] == byte:
                own = part
            else:
                waiting[int(data[part[0]])].append(part)
        return own

    for byte in range(256):
        wave = np.concatenate(waiting.pop(byte)) if byte in waiting else small[:0]
        while len(wave):
            wave = scan(wave, byte)
        if first[byte] < first[byte + 1]:
            scan(small[first[byte] : first[byte + 1]], byte)
    return np.concatenate(order) if order else small


def owners(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For each start, in order of position, the smallest ``owner`` among the starts that are
    followed by the same ``length`` bytes."""
    words = _words(data, length)
    number = np.full(len(data), -1, np.int64)
    number[starts] = np.arange(len(starts))
    order = suffix_order(data, length, number >= 0, words)
    order = order[number[order] >= 0]
    common = np.ones(max(len(order) - 1, 0), dtype=bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        common &= words[order[1:] + k] == words[order[:-1] + k]
    group = np.concatenate([[0], np.flatnonzero(~common) + 1])
    least = np.minimum.reduceat(owner[number[order]], group)
    found = np.empty_like(owner)
    found[number[order]] = np.repeat(least, np.diff(np.append(group, len(order))))
    return found


# ---- anchors and stretches -------------------------------------------------------


@dataclass
class _Stretches:
    """Runs of windows of one block that name the same anchor."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray

    def pick(self, kept: np.ndarray) -> _Stretches:
        return _Stretches(self.starts[kept], self.counts[kept], self.anchors[kept], self.texts[kept])


def _anchor_size(length: int) -> int:
    return min(16, length // 2)


def _sampled_surroundings(length: int, every: int):
    """Hashes of the strings at some places, and of all text that can share a window with each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = _anchor_size(length)
        for rows in batches:
            for row in rows.to_pylist():
                data, offsets, _ = unpack(row)
                chance = np.random.default_rng(row["block"])
                place = chance.integers(0, max(len(data), 1), chance.binomial(len(data), 1 / every))
                text = rows_of(place, offsets)
                whole = place + gram <= offsets[text + 1]
                place, text = place[whole], text[whole]
                hasher = SpanHasher(data)
                around = hasher(np.maximum(place + gram - length, offsets[text]), np.minimum(place + length, offsets[text + 1]))
                yield pa.RecordBatch.from_arrays([pa.array(hasher(place, place + gram).view(np.int64)), pa.array(around.view(np.int64))], names=["string", "around"])

    return run


def _crowded_strings(blocks: DataFrame, length: int) -> np.ndarray:
    """Hashes of the strings that have very many different surroundings. Which ones the
    sample finds decides where text is compared, not what is found."""
    seen = blocks.mapInArrow(_sampled_surroundings(length, SAMPLE_EVERY), "string bigint, around bigint").distinct()
    crowded = seen.groupBy("string").count().filter(F.col("count") >= CROWDED).select("string")
    return crowded.toArrow().column("string").to_numpy().view(np.uint64)


def _stretches(hasher: SpanHasher, offsets: np.ndarray, length: int, buckets: int, crowded: FeatureTable) -> _Stretches:
    n, gram = int(offsets[-1]), _anchor_size(length)
    if n < length:
        none = np.zeros(0, np.int64)
        return _Stretches(none, none, none.astype(np.uint64), none)
    place = np.arange(n - gram + 1)
    hashes = hasher(place, place + gram)
    least = (hashes & ~_LOW) | place.astype(np.uint64)
    least[crowded.find(hashes) >= 0] |= ~_LOW
    reach, window = 1, length - gram + 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & _LOW).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)  # windows that end within their text
    size = np.diff(offsets)
    long = size >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside)[: len(at)] > 0
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new)
    run = np.cumsum(new)[inside] - 1
    names = hashes[at[starts]]
    alone = np.flatnonzero(least[starts] >> _HALF == _LOW)  # only crowded strings: each window is a run
    names[alone] = hasher(starts[alone], starts[alone] + length)
    spread = mixed(names)  # the bucket above, 32 bits to tell its anchors apart below
    anchors = (((spread >> _HALF) % np.uint64(buckets)) << _HALF) | (spread & _LOW)
    return _Stretches(starts, np.bincount(run, minlength=len(starts)), anchors, rows_of(starts, offsets))


def _by_bucket(anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places) of sorted anchors."""
    bucket = (anchors >> _HALF).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket)) + 1
    for part in np.split(np.arange(len(anchors)), edges) if len(anchors) else []:
        yield int(bucket[part[0]]), part


def _digests(length: int):
    """(digest, id, block, place in it) of every text long enough to be a repeat as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                data, offsets, ids = unpack(row)
                long = np.flatnonzero(np.diff(offsets) >= length)
                made = [hashlib.blake2b(data[offsets[k] : offsets[k + 1]], digest_size=16).digest() for k in long]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary()), pa.array(ids[long]), pa.array(np.full(len(long), row["block"])), pa.array(long)], names=["digest", "id", "block", "place"])

    return run


def _whole_copies(blocks: DataFrame, length: int) -> DataFrame:
    """For each block the places of its texts that a smaller id has in full."""
    texts = blocks.mapInArrow(_digests(length), "digest binary, id bigint, block bigint, place bigint")
    first = texts.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    # Stored, so that the join can split a text with very many copies over several tasks.
    first = save_table(first, "copied_texts")
    return texts.join(first, "digest").filter("id > first").groupBy("block").agg(F.collect_list("place").alias("copies"))


def _count_anchors(length: int, buckets: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        avoided = FeatureTable(crowded)
        for rows in batches:
            for row in rows.to_pylist():
                data, offsets, _ = unpack(row)
                runs = _stretches(SpanHasher(data), offsets, length, buckets, avoided)
                _, first = np.unique(mixed(runs.anchors + (runs.texts.astype(np.uint64) << np.uint64(20))), return_index=True)
                anchors, texts = np.unique(runs.anchors[first], return_counts=True)
                made = [
                    {"bucket": bucket, "block": row["block"], "anchors": (anchors[at] & _LOW).astype(np.uint32).tobytes(), "several": np.packbits(texts[at] > 1).tobytes()}
                    for bucket, at in _by_bucket(anchors)
                ]
                if made:
                    yield pa.RecordBatch.from_pylist(made)

    return run


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """Of one bucket: for each block its anchors that more than one text has."""
    parts = rows.to_pylist()
    each = [np.frombuffer(p["anchors"], np.uint32) for p in parts]
    anchors = np.concatenate(each)
    several = np.concatenate([np.unpackbits(np.frombuffer(p["several"], np.uint8), count=len(x)) for p, x in zip(parts, each, strict=True)])
    _, kind, count = np.unique(anchors, return_inverse=True, return_counts=True)
    shared = (count + np.bincount(kind, several))[kind] > 1
    ends = np.cumsum([len(x) for x in each])
    bucket = np.uint64(parts[0]["bucket"]) << _HALF
    made = []
    for p, x, end in zip(parts, each, ends, strict=True):
        own = x[shared[end - len(x) : end]]
        if len(own):
            made.append({"block": p["block"], "shared": (own.astype(np.uint64) | bucket).tobytes()})
    return pa.Table.from_pylist(made, schema=pa.schema([("block", pa.int64()), ("shared", pa.binary())]))


def _is_copy(row: dict, ids: np.ndarray) -> np.ndarray:
    copy = np.zeros(len(ids), dtype=bool)
    copy[row["copies"] or []] = True
    return copy


def _distinct_stretches(row: dict, length: int, buckets: int, crowded: FeatureTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Stretches, np.ndarray]:
    """A block's bytes, offsets and ids, its stretches under shared anchors in order of anchor,
    and the number of each one's text among the different ones. Whole copies are left out."""
    data, offsets, ids = unpack(row)
    hasher = SpanHasher(data)
    runs = _stretches(hasher, offsets, length, buckets, crowded)
    runs = runs.pick(~_is_copy(row, ids)[runs.texts])
    shared = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in row["shared"]]))
    runs = runs.pick(shared[np.minimum(np.searchsorted(shared, runs.anchors), len(shared) - 1)] == runs.anchors)
    runs = runs.pick(np.argsort(runs.anchors, kind="stable"))
    digest = hasher(runs.starts, runs.starts + runs.counts + length - 1)
    _, first, kind = np.unique(digest, return_index=True, return_inverse=True)
    # Numbered by first appearance, so that numbers follow the anchors too.
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    return data, offsets, ids, runs, number[kind]


def _send_stretches(length: int, buckets: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, avoided = zstandard.ZstdCompressor(level=3), FeatureTable(crowded)
        for rows in batches:
            for row in rows.to_pylist():
                data, _, ids, runs, number = _distinct_stretches(row, length, buckets, avoided)
                _, first = np.unique(number, return_index=True)
                low, high = np.full(len(first), np.iinfo(np.int64).max), np.full(len(first), np.iinfo(np.int64).min)
                np.minimum.at(low, number, ids[runs.texts])
                np.maximum.at(high, number, ids[runs.texts])
                size = runs.counts[first] + length - 1
                ends = np.cumsum(size)
                made = []
                for bucket, at in _by_bucket(runs.anchors[first]):
                    a, b = at[0], at[-1] + 1
                    own = np.repeat(runs.starts[first[a:b]] - (ends[a:b] - size[a:b]), size[a:b]) + np.arange(ends[a] - size[a], ends[b - 1])
                    made.append({
                        "bucket": bucket, "block": row["block"], "first": int(a), "sizes": size[a:b].astype(np.int32).tobytes(),
                        "low": low[a:b].tobytes(), "high": high[a:b].tobytes(), "data": packer.compress(data[own].tobytes()),
                    })
                if made:
                    yield pa.RecordBatch.from_pylist(made)

    return run


def _owned_passages(length: int):
    """Of one bucket: for each block the windows that a smaller document owns than the largest
    that holds them, as (stretch, from, to, owner)."""

    def run(rows: pa.Table) -> pa.Table:
        parts = rows.to_pylist()
        sizes = [np.frombuffer(p["sizes"], np.int32).astype(np.int64) for p in parts]
        size = np.concatenate(sizes)
        low, high = (np.concatenate([np.frombuffer(p[k], np.int64) for p in parts]) for k in ("low", "high"))
        part = np.repeat(np.arange(len(parts)), [len(x) for x in sizes])
        number = np.concatenate([p["first"] + np.arange(len(x)) for p, x in zip(parts, sizes, strict=True)])
        data = np.frombuffer(b"".join(zstandard.decompress(p["data"]) for p in parts), np.uint8)
        begin = np.cumsum(size) - size
        windows = size - length + 1
        stretch = np.repeat(np.arange(len(size)), windows)
        inner = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
        owner = owners(data, begin[stretch] + inner, low[stretch], length)
        cut = np.flatnonzero(owner < high[stretch])
        stretch, inner, owner = stretch[cut], inner[cut], owner[cut]
        new = np.ones(len(cut), dtype=bool)
        new[1:] = (stretch[1:] != stretch[:-1]) | (inner[1:] != inner[:-1] + 1) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(cut)) - 1
        table = np.stack([number[stretch[first]], inner[first], inner[last] + 1, owner[first]], axis=1) if len(cut) else np.zeros((0, 4), np.int64)
        of = part[stretch[first]] if len(cut) else first
        made = [{"block": p["block"], "owned": table[of == k].tobytes()} for k, p in enumerate(parts) if (of == k).any()]
        return pa.Table.from_pylist(made, schema=pa.schema([("block", pa.int64()), ("owned", pa.binary())]))

    return run


def _removed(row: dict, length: int, buckets: int, crowded: FeatureTable) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's bytes, offsets and ids, and which bytes to remove."""
    if not row["owned"]:
        data, offsets, ids = unpack(row)
        return data, offsets, ids, np.repeat(_is_copy(row, ids), np.diff(offsets))
    data, offsets, ids, runs, number = _distinct_stretches(row, length, buckets, crowded)
    owned = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 4) for x in row["owned"]])
    owned = owned[np.argsort(owned[:, 0], kind="stable")]
    # Every stretch meets all entries for its text.
    a, b = np.searchsorted(owned[:, 0], number), np.searchsorted(owned[:, 0], number, side="right")
    stretch = np.repeat(np.arange(len(number)), b - a)
    entry = owned[np.arange(len(stretch)) - np.repeat(np.cumsum(b - a) - b, b - a)]
    later = ids[runs.texts[stretch]] > entry[:, 3]
    start = runs.starts[stretch[later]]
    change = np.bincount(start + entry[later, 1], minlength=len(data) + 1) - np.bincount(start + entry[later, 2] + length - 1, minlength=len(data) + 1)
    return data, offsets, ids, (np.cumsum(change)[:-1] > 0) | np.repeat(_is_copy(row, ids), np.diff(offsets))


def _cut(length: int, buckets: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        avoided = FeatureTable(crowded)
        for rows in batches:
            for row in rows.to_pylist():
                data, offsets, ids, gone = _removed(row, length, buckets, avoided)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
                removed, spans, left = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins, ~gone))
                kept = data[~gone].tobytes()
                at = left[offsets]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids), pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])), pa.array(np.diff(spans[offsets])),
                        pa.array([kept[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary()),
                    ],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` of its text, ``n_removed`` of them, in
    ``n_spans`` runs, and ``kept``, the bytes that are left.

    A byte goes if it lies in ``length`` bytes that also stand in a document with a smaller
    id; all is judged on the texts as given. Ids are integers. Null texts are empty. Rows that
    share an id count as one document and keep what they share; rows without an id are left
    out. What is left may begin or end inside a character."""
    if length < 16:
        raise ValueError("passages must have 16 bytes or more")
    blocks = text_blocks(documents, id_col, text_col)
    buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    crowded = _crowded_strings(blocks, length)
    counted = blocks.mapInArrow(_count_anchors(length, buckets, crowded), "bucket bigint, block bigint, anchors binary, several binary")
    shared = counted.groupBy("bucket").applyInArrow(_shared_anchors, "block bigint, shared binary")
    shared = shared.groupBy("block").agg(F.collect_list("shared").alias("shared")).join(_whole_copies(blocks, length), "block", "left")
    shared = save_table(shared, "shared_anchors")
    sent = blocks.join(shared, "block").mapInArrow(
        _send_stretches(length, buckets, crowded), "bucket bigint, block bigint, first bigint, sizes binary, low binary, high binary, data binary"
    )
    owned = sent.groupBy("bucket").applyInArrow(_owned_passages(length), "block bigint, owned binary")
    owned = owned.groupBy("block").agg(F.collect_list("owned").alias("owned"))
    found = blocks.join(shared.join(owned, "block", "left"), "block", "left")
    return found.mapInArrow(_cut(length, buckets, crowded), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
