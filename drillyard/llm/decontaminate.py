"""Finds benchmark texts inside documents by Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item with fewer words is one pattern as a whole). All patterns of one length are
searched at once: a table says, for the last two words under the search position,
how far the search may move on because no pattern can end sooner. Only where the
answer is "not at all" are the patterns that end in those two words looked up and
compared word by word. Clean text is passed over nine words at a time.

The benchmark is a stated set of queries: it is cut into blocks of bounded size,
and each block is sent to the tasks that read the documents.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drillyard.llm.textbytes import LOWER, WORD_BYTES, slices

WINDOW = 10
#: Text of the benchmark that one pass holds in memory.
BLOCK_BYTES = 16 << 20

#: Lower-cases A-Z and turns all that isn't part of a word into a space.
_TO_WORDS = np.where(WORD_BYTES, LOWER, 32).astype(np.uint8).tobytes()


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and other alphabets."""
    return text.translate(_TO_WORDS).split()


class PatternSet:
    """Word sequences of one length, ready to be searched for together.

    ``shift`` has a byte for each hash of the last two words under the search position;
    words that share a hash can only make the search move less. Patterns are places in one
    text, in buckets by the hash of their words: about ten bytes of index for each byte of
    text, however many patterns there are."""

    def __init__(self, length: int, items: list[tuple[str | None, list[bytes]]]):
        self.length = length
        self.names = [name for name, _ in items]
        self.text = b"".join(word + b" " for _, words in items for word in words)
        blocks, moves, patterns, places, owners = array("I"), array("B"), array("I"), array("I"), array("I")
        start = 0
        for owner, (_, words) in enumerate(items):
            for end in range(min(2, length), len(words) + 1):
                blocks.append(self._block(words, end))
                # The pattern that starts first holds these words furthest to its end.
                moves.append(min(255, max(0, length - end)))
            for first in range(len(words) - length + 1):
                patterns.append(crc32(_spaced(words[first : first + length])))
                places.append(start)
                owners.append(owner)
                start += len(words[first]) + 1
            start += sum(len(word) + 1 for word in words[len(words) - length + 1 :])
        self.blocks = (1 << max(12, (8 * len(blocks)).bit_length())) - 1
        shift = np.full(self.blocks + 1, min(255, length - min(2, length) + 1), np.uint8)
        np.minimum.at(shift, np.asarray(blocks) & np.uint32(self.blocks), np.asarray(moves))
        self.shift = shift.tobytes()
        self.buckets = (1 << len(patterns).bit_length()) - 1
        bucket = np.asarray(patterns) & np.uint32(self.buckets)
        order = np.argsort(bucket, kind="stable")
        self.first = array("I", np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=self.buckets + 1))]).astype(np.uint32).tobytes())
        self.places = array("I", np.asarray(places)[order].tobytes())
        self.owners = array("I", np.asarray(owners)[order].tobytes())

    def _block(self, words: list[bytes], end: int) -> int:
        return crc32(words[end - 1], crc32(words[end - 2]) if self.length > 1 else 0)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str | None]]]:
        """(end, names of the items) of every place where a pattern ends."""
        at = self.length
        while at <= len(words):
            if move := self.shift[self._block(words, at) & self.blocks]:
                at += move
                continue
            own = _spaced(words[at - self.length : at])
            bucket = crc32(own) & self.buckets
            names = {self.names[self.owners[k]] for k in range(self.first[bucket], self.first[bucket + 1]) if self.text.startswith(own, self.places[k])}
            if names:
                yield at, names
            at += 1


def _spaced(words: list[bytes]) -> bytes:
    return b" ".join(words) + b" "


def pattern_sets(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[PatternSet]:
    """Patterns of (id, text) pairs by length. A pattern of an item without an id
    is found but names no item."""
    by_length: dict[int, list[tuple[str | None, list[bytes]]]] = defaultdict(list)
    for item, text in items:
        if words := words_of((text or "").encode()):
            by_length[min(window, len(words))].append((item, words))
    return [PatternSet(length, own) for length, own in by_length.items()]


def search_words(words: list[bytes], sets: list[PatternSet]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges covered by patterns, merged and in order, and the items found."""
    found: list[tuple[int, int]] = []
    items: set[str] = set()
    for patterns in sets:
        for end, names in patterns.search(words):
            items |= names - {None}
            found.append((end - patterns.length, end))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged, items


_RANGES = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _one_block(documents: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(pattern_sets(items, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, "text"):
            text = data.tobytes()
            count, hits, names = [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                words = words_of(text[a:b])
                found, items = search_words(words, shared.value)
                count.append(len(words))
                hits.append([{"first": x, "end": y} for x, y in found])
                names.append(sorted(items))
            made = [rows.column(0), pa.array(count, pa.int64()), pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), pa.array(names, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(made, names=["id", "n_words", "hits", "items"])

    schema = T.StructType([documents.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("hits", _RANGES), T.StructField("items", T.ArrayType(T.StringType()))])
    return documents.mapInArrow(run, schema)


def _merged(hits: str) -> str:
    """SQL that joins overlapping and touching ranges of a sorted array."""
    last = "element_at(done, -1)"
    return f"""aggregate(array_sort({hits}), cast(array() as array<struct<first:int,end:int>>), (done, x) ->
        case when size(done) > 0 and x.first <= {last}.end
             then concat(slice(done, 1, size(done) - 1), array(named_struct('first', {last}.first, 'end', greatest(x.end, {last}.end))))
             else concat(done, array(x)) end)"""


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` (word ranges, first and
    end, that lie in an occurrence of a pattern) and ``items``, the ids as sorted
    strings of the items with an occurrence.

    Null and empty texts have no words and no hits. Repeated documents are all
    reported; repeated items count once; an item without an id still makes hits."""
    items, blocks = _blocks(benchmark, item_col, item_text_col, block_bytes)
    # With several blocks a document has a row from each; its text's hash tells repeated ids apart.
    own = F.struct(documents[id_col].alias("id"), F.xxhash64(documents[text_col]).alias("text")) if blocks > 1 else documents[id_col]
    documents = documents.select(own.alias("id"), documents[text_col].alias("text"))
    union = _one_block(documents, _block(items, 0, blocks), window)
    if blocks == 1:
        return union.withColumnRenamed("id", id_col)
    for k in range(1, blocks):
        union = union.unionByName(_one_block(documents, _block(items, k, blocks), window))
    whole = union.groupBy("id", "n_words").agg(
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("copies"),
    )
    return whole.select("id.id", "n_words", F.expr(_merged("hits")).alias("hits"), "items", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("id").alias(id_col), "n_words", "hits", "items"
    )


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """The items as (item, text), and in how many blocks they are searched for."""
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[text_col].alias("text"))
    return items, 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes


def _block(items: DataFrame, k: int, blocks: int) -> list[tuple[str | None, str | None]]:
    return [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that hold no benchmark pattern, with all their columns."""
    items, blocks = _blocks(benchmark, item_col, item_text_col, block_bytes)
    for k in range(blocks):
        shared = documents.sparkSession.sparkContext.broadcast(pattern_sets(_block(items, k, blocks), window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in slices(batches, text_col):
                text = data.tobytes()
                clean = [not search_words(words_of(text[a:b]), shared.value)[0] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield rows.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
