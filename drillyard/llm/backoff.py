"""Language-model scores by stupid backoff, with n-gram counts from the corpus itself.

A word after its context scores count(context, word) / count(context) if that n-gram is
frequent enough, else a constant times its score after the context without its first
word, down to the word's share of all words. A document's score is the sum of logarithms.

Counts are relational: the n-grams of the texts are hashed to buckets, each bucket adds up
its part of the count table, and the counts are joined back to the texts that asked for
them. N-grams are counted within a block of texts before they are shuffled, and travel as
packed arrays, so a word in every document costs one entry a block. Longer n-grams are
counted last, and only where both parts of them are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.llm.blocks import packed_texts, unpack
from drillyard.llm.textbytes import LOWER, WORD_BYTES, SpanHasher, mixed, rows_of, segment_sums, spans
from drillyard.session import save_table, scratch_table

ORDER = 3
BACKOFF = 0.4
#: Longer n-grams seen less often than this back off, as in tables made for large corpora.
MIN_COUNT = 2
#: Text for which there is one bucket of the count table.
BUCKET_BYTES = 8 << 20

#: Bits of hash that tell n-grams apart: among billions of them a few pairs meet at most.
KEY_BITS = 62

_ANSWERS = "array<struct<length int, bucket bigint, counts binary>>"

_packer = zstandard.ZstdCompressor(level=1)


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the 1-grams to n-grams that end at each word (0 where the text has too few
    words before it), and each word's text."""
    data = LOWER[data]
    starts, ends = spans(WORD_BYTES[data], offsets)
    text, word = rows_of(starts, offsets), SpanHasher(data)(starts, ends)
    keys, run = [], np.zeros(len(word), np.uint64)
    for n in range(1, order + 1):
        # The n-gram ending here is the shorter one that ends at the word before, and this word.
        longer = mixed(np.concatenate([[0], run[:-1]]).astype(np.uint64) + np.uint64(n) + word * np.uint64(3)) if n > 1 else mixed(word)
        whole = np.zeros(len(word), dtype=bool)
        whole[n - 1 :] = text[n - 1 :] == text[: len(text) - n + 1]
        run = np.where(whole, longer, 0)
        keys.append(np.where(whole, np.maximum(run >> np.uint64(64 - KEY_BITS), 1), 0))
    return keys, text


def _packed(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, only as many as the largest number needs."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + _packer.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, : packed[0]] = planes.T
    return numbers.view("<u8")[:, 0]


def _asked(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, in order, and how often each occurs."""
    every = np.concatenate(keys)
    return np.unique(every[every > 0], return_counts=True)


def _open(keys: list[np.ndarray], counts: list[np.ndarray], min_count: int) -> list[np.ndarray]:
    """Keys still to be counted: words and pairs at first, then the n-grams of the next length
    whose two parts, each a word shorter, are frequent. No other can be frequent itself."""
    if not counts:
        return keys[:2]
    frequent = counts[-1] >= min_count
    frequent[1:] &= frequent[:-1].copy()
    return [np.where(frequent, keys[len(counts)], 0)]


def _counts(keys: list[np.ndarray], answers: list[dict], min_count: int) -> list[np.ndarray]:
    """Counts of the n-grams that end at each word, as far as they are known; 0 for those
    that never had to be counted."""
    counts: list[np.ndarray] = []
    for _, parts in groupby(sorted(answers, key=lambda x: (x["length"], x["bucket"])), lambda x: x["length"]):
        wanted = _open(keys, counts, min_count)
        known = np.concatenate([np.zeros(1), *(_unpacked(x["counts"]) for x in parts)])
        asked, _ = _asked(wanted)
        counts += [known[np.where(k > 0, np.searchsorted(asked, k) + 1, 0)] for k in wanted]
    return counts


def _ask(order: int, buckets: int, min_count: int):
    # Each bucket has an equal range of keys.
    least = np.array([(k << KEY_BITS) // buckets for k in range(buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                data, offsets, _ = unpack(row)
                grams, _ = _grams(data, offsets, order)
                keys, counts = _asked(_open(grams, _counts(grams, row["answers"] or [], min_count), min_count))
                edges = np.append(np.searchsorted(keys, least), len(keys))
                made = [
                    {"bucket": bucket, "block": row["block"], "keys": _packed(np.diff(keys[a:b], prepend=least[bucket])), "counts": _packed(counts[a:b])}
                    for bucket, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
                    if a < b
                ]
                if made:
                    yield pa.RecordBatch.from_pylist(made)

    return run


def _answer(rows: pa.Table) -> pa.Table:
    """Adds up one bucket's counts and gives each block those of its own n-grams."""
    parts = rows.to_pylist()
    keys = [np.cumsum(_unpacked(p["keys"])) for p in parts]
    _, kind = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(kind, np.concatenate([_unpacked(p["counts"]) for p in parts])).astype(np.uint64)[kind]
    ends = np.cumsum([len(k) for k in keys])
    made = [{"block": p["block"], "bucket": p["bucket"], "counts": _packed(total[end - len(k) : end])} for p, k, end in zip(parts, keys, ends, strict=True)]
    return pa.Table.from_pylist(made)


def _score(order: int, words: int, backoff: float, min_count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                data, offsets, ids = unpack(row)
                keys, text = _grams(data, offsets, order)
                count = _counts(keys, row["answers"] or [], min_count)
                count += [np.zeros(len(text))] * (order - len(count))  # where a block had nothing left to ask
                score = np.log(count[0] / words)
                for n in range(1, order):
                    context = np.concatenate([[1.0], count[n - 1][:-1]])[: len(score)]
                    seen = count[n] >= min_count
                    fallen = np.where(keys[n] > 0, np.log(backoff), 0.0) + score  # at the start of a text there is nothing to back off from
                    score = np.where(seen, np.log(np.where(seen, count[n], 1) / np.where(seen, context, 1)), fallen)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.bincount(text, minlength=len(ids))), pa.array(segment_sums(score, text, len(ids)))], names=["id", "n_words", "log_score"])

    return run


def backoff_scores(
    documents: DataFrame, order: int = ORDER, backoff: float = BACKOFF, min_count: int = MIN_COUNT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``log_score`` (sum of natural logarithms
    over its words) and ``perplexity`` (null for a text without words).

    Counts cover all documents. Words are runs of letters and digits, A-Z in lower case.
    Ids are integers; rows without one are left out. Null texts have no words; repeated rows
    are counted and scored each."""
    with scratch_table(packed_texts(documents, id_col, text_col), "text_blocks") as blocks, ExitStack() as stack:
        buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
        known = blocks.withColumn("answers", F.lit(None).cast(_ANSWERS))
        answers = None
        for length in range(min(order, 2), order + 1):
            asked = known.mapInArrow(_ask(length, buckets, min_count), "bucket bigint, block bigint, keys binary, counts binary")
            found = asked.groupBy("bucket").applyInArrow(_answer, "block bigint, bucket bigint, counts binary")
            found = found.groupBy("block").agg(F.collect_list(F.struct(F.lit(length).alias("length"), "bucket", "counts")).alias("answers"))
            found = stack.enter_context(scratch_table(found, "ngram_counts"))
            answers = found if answers is None else answers.unionByName(found)
            known = blocks.join(answers.groupBy("block").agg(F.flatten(F.collect_list("answers")).alias("answers")), "block", "left")
        scored = known.mapInArrow(_score(order, word_count(blocks), backoff, min_count), "id bigint, n_words bigint, log_score double")
        scored = save_table(scored, "language_model")
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"))


def word_count(blocks: DataFrame) -> int:
    """Words in all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            total = 0
            for row in rows.to_pylist():
                data, offsets, _ = unpack(row)
                total += len(spans(WORD_BYTES[data], offsets)[0])
            yield pa.RecordBatch.from_pydict({"words": [total]})

    return blocks.mapInArrow(run, "words bigint").agg(F.sum("words")).first()[0] or 0
