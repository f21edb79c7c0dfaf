"""Collocations: word sequences that occur more often together than their parts suggest.

Phrases are counted by sorting suffix pointers. Every word position points to the words
that follow it in its piece of text, up to the longest phrase. A multikey three-way
quicksort splits the pointers by their first word into smaller, equal and larger ones, and
goes on with the equal ones at the next word. The equal part at a depth is all occurrences
of one phrase, so its size is the phrase's count, and a part that is too small for a
frequent phrase is abandoned.

No task sorts everything. Pointers are routed by their leading words, two at first. How
often each pair of frequent words occurs is counted beforehand: pointers with a rare leading pair are
dropped where they are, and those under a pair that would fill a task by itself are routed
by three words, then four, then all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillyard.llm.textbytes import LOWER, SpanHasher, mixed, rows_of, slices, spans, text_slices
from drillyard.operators.joins import skew_split_join
from drillyard.session import save_table

MAX_WORDS = 5
MIN_COUNT = 100
#: Pointers that one task sorts, about. A prefix with more is routed by one more word.
TASK_POINTERS = 1 << 18
#: Text worked on at a time; equal pointers in it travel as one.
SLICE_BYTES = 1 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_BREAK
_IN_WORD[list(b" \t")] = False


class KeySet:
    """A set of 64-bit keys as a bitmap of fixed size, whatever their number. It may claim
    to hold a key that it doesn't, never the reverse."""

    BITS = 24

    def __init__(self, keys: DataFrame):
        slot = F.shiftrightunsigned("key", 64 - self.BITS)
        word = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - self.BITS}) & 63 as int))")).alias("bits"))
        found = word.toPandas()
        self.empty = not len(found)
        self._words = np.zeros(1 << self.BITS - 6, np.uint64)
        self._words[found["word"]] = found["bits"].to_numpy(np.int64).view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.BITS)
        return self._words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) > 0


class _Words:
    """The words of a slice of texts: ``text`` has them in order with one space after
    each, from ``starts`` to ``ends``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: list):
        data = LOWER[data]
        first, last = spans(_IN_WORD[data], offsets)
        row = rows_of(first, offsets)
        # Words are in one piece if no break and no new text lies between them.
        piece = np.searchsorted(np.flatnonzero(_BREAK[data]), first) + row
        self.follows = piece[1:] == piece[:-1]
        self.names, code = np.unique([x or "" for x in languages], return_inverse=True)
        self.language = code[row]
        salt = np.array([xxhash.xxh64_intdigest(n) for n in self.names], np.uint64)
        self.hash = mixed(SpanHasher(data)(first, last) + salt[self.language])
        size = last - first + 1
        self.ends = np.cumsum(size) - 1
        self.starts = self.ends - size + 1
        self.text = np.append(data, np.uint8(32))[np.repeat(first - self.starts, size) + np.arange(size.sum())]
        self.text[self.ends] = 32

    def prefixes(self, words: int) -> Iterator[np.ndarray]:
        """Keys of the sequences of 1, 2, ... words that start at each word, 0 where the
        piece is too short."""
        key, length = self.hash, 1
        yield key
        while length < words:
            fits = np.zeros(len(key), dtype=bool)
            fits[: len(key) - length] = self.follows[length - 1 :] & (key[: len(key) - length] > 0)
            following = np.zeros(len(key), np.uint64)
            following[: len(key) - length] = self.hash[length:]
            key = np.where(fits, mixed(key + following * np.uint64(3) + np.uint64(length)), 0).astype(np.uint64)
            length += 1
            yield key

    def phrases(self, at: np.ndarray, words: np.ndarray | int) -> pa.Array:
        """The text of ``words`` words from each place."""
        starts, ends = self.starts[at], self.ends[at + words - 1]
        size = ends - starts
        offsets = np.concatenate([[0], np.cumsum(size)])
        data = self.text[np.repeat(starts - offsets[:-1], size) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())

    def languages(self, at: np.ndarray) -> pa.Array:
        return pa.array(self.names).take(pa.array(self.language[at]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for rows, data, offsets in slices(batches, "text", SLICE_BYTES):
        found = _Words(data, offsets, rows.column("lang").to_pylist())
        if len(found.hash):
            yield found


_COUNTED = "lang string, word string, key bigint, n bigint"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, with their keys, and of all words of a language, without a word."""
    for words in _read(batches):
        keys, at, n = np.unique(words.hash, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([words.languages(at), words.phrases(at, 1), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "word", "key", "n"])
        total = np.bincount(words.language)
        yield pa.RecordBatch.from_arrays([pa.array(words.names), pa.nulls(len(total), pa.string()), pa.nulls(len(total), pa.int64()), pa.array(total)], names=["lang", "word", "key", "n"])


def _count_sequences(length: int, frequent: KeySet, leading: KeySet):
    """Counts of the sequences of ``length`` words that end with a frequent word after
    ``leading`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            *_, shorter, whole = words.prefixes(length)
            last = np.append(words.hash[length - 1 :], np.zeros(min(length - 1, len(whole)), np.uint64))
            keys, n = np.unique(whole[(whole > 0) & leading.holds(shorter) & frequent.holds(last)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

    return run


def _send(max_words: int, frequent: KeySet, crowded: list[KeySet], tasks: int):
    """Suffix pointers with a frequent leading pair, up to the first pair that isn't.
    ``route`` is the least number of leading words that aren't crowded; they name the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _read(batches):
            keys = np.stack(list(words.prefixes(max_words)))
            goes_on = (keys[1] > 0) & frequent.holds(keys[1])
            length = np.ones(len(goes_on), np.int64)
            for _ in range(max_words - 1):
                length = np.where(goes_on, 1 + np.append(length[1:], 0), 1)
            at = np.flatnonzero(length > 1)
            _, one, n = np.unique(keys[length[at] - 1, at], return_index=True, return_counts=True)
            at = at[one]
            length = length[at]
            route, leading = np.full(len(at), 2), keys[1, at]
            for size, full in enumerate(crowded, start=2):
                deeper = (route == size) & (length >= size) & full.holds(leading)
                route[deeper] += 1
                leading = np.where(deeper & (length > size), keys[min(size, max_words - 1), at], leading)
            task = (leading % np.uint64(tasks)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(task), words.languages(at), words.phrases(at, length), pa.array(route), pa.array(n)], names=["task", "lang", "phrase", "route", "n"]
            )

    return run


def sorted_prefixes(words: np.ndarray, n: np.ndarray, route: np.ndarray, min_count: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort. Column i of ``words`` holds the words of pointer i as
    numbers, 0 after its last; it stands for ``n[i]`` equal ones. Gives (a pointer, number
    of words, count) for each sequence of two words or more with at least ``min_count``,
    and for those that other tasks count as well, as ``route`` tells."""

    def worth(part: np.ndarray, depth: int) -> bool:
        return len(part) > 0 and (n[part].sum() >= min_count or route[part].max() > max(depth + 1, 2))

    parts = [(np.arange(len(n)), 0)]
    while parts:
        part, depth = parts.pop()
        if not worth(part, depth):
            continue
        word = words[depth][part]
        pivot = word[len(word) // 2]
        parts += [(part[word < pivot], depth), (part[word > pivot], depth)]
        equal = part[word == pivot]
        if pivot and worth(equal, depth):
            if depth:
                yield int(equal[0]), depth + 1, int(n[equal].sum())
            if depth + 1 < len(words):
                parts.append((equal, depth + 1))


def _sort(max_words: int, min_count: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        phrases, names = rows.column("phrase"), rows.column("lang").to_pandas()
        words = np.zeros((max_words, len(rows)), np.uint64)
        done = 0
        for chunk in phrases.chunks:
            for start, data, offsets in text_slices(chunk):
                first, last = spans(data != 32, offsets)
                row = rows_of(first, offsets)
                place = np.arange(len(row)) - np.searchsorted(row, row)
                words[place, done + start + row] = np.maximum(SpanHasher(data)(first, last), 1)
            done += len(chunk)
        codes, salts = names.factorize()
        words[0] = np.maximum(mixed(words[0] + np.array([xxhash.xxh64_intdigest(x) for x in salts], np.uint64)[codes]), 1)
        found = list(sorted_prefixes(words, rows.column("n").to_numpy(), rows.column("route").to_numpy(), min_count))
        text = [" ".join(phrases[at].as_py().split(" ")[:size]) for at, size, _ in found]
        return pa.table(
            {"lang": pa.array([names[at] for at, _, _ in found], pa.string()), "phrase": pa.array(text, pa.string()), "words": pa.array([x[1] for x in found], pa.int32()), "n": pa.array([x[2] for x in found], pa.int64())}
        )

    return run


def count_phrases(
    documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, lang_col: str = "lang", text_col: str = "text", task_pointers: int = TASK_POINTERS
) -> DataFrame:
    """Every phrase of up to ``max_words`` (2 or more) words with at least ``min_count``
    occurrences in its language: lang, phrase, words (their number) and n. The empty phrase
    counts all words of a language.

    Texts are read in lower case (A-Z) and cut into pieces at punctuation and line ends;
    phrases never go across. Overlapping occurrences count. A null text has no words, a null
    language is ``und``, and repeated rows count each. Words are told apart by 64 bits of hash."""
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    single = texts.mapInArrow(_count_words, _COUNTED).groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    single = save_table(single.filter((F.col("n") >= min_count) | F.col("word").isNull()), "phrases/words")
    frequent = KeySet(single.filter("word IS NOT NULL"))

    def sequences(length: int, leading: KeySet, least: int) -> DataFrame:
        """Keys and counts of the sequences with ``least`` occurrences or more."""
        found = texts.mapInArrow(_count_sequences(length, frequent, leading), "key bigint, n bigint")
        return found.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)

    pairs = save_table(sequences(2, frequent, min_count), "phrases/pairs")
    tasks = 1 + (pairs.agg(F.sum("n")).first()[0] or 0) // task_pointers
    crowded = []
    full = KeySet(pairs.filter(F.col("n") > task_pointers))
    while not full.empty:
        crowded.append(full)
        if len(crowded) == max_words - 1:
            break
        full = KeySet(sequences(len(crowded) + 2, full, task_pointers + 1))
    pointers = texts.mapInArrow(_send(max_words, KeySet(pairs), crowded, tasks), "task bigint, lang string, phrase string, route bigint, n bigint")
    phrases = pointers.groupBy("task").applyInArrow(_sort(max_words, min_count), "lang string, phrase string, words int, n bigint")
    phrases = phrases.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    single = single.select("lang", F.coalesce("word", F.lit("")).alias("phrase"), F.col("word").isNotNull().cast("int").alias("words"), "n")
    return save_table(single.unionByName(phrases), "phrases/counts")


def _scored(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the counts around its weakest cut."""
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("n_part"))
    cuts = counts.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(part.withColumnsRenamed({"part": "first", "n_part": "l"}), ["lang", "first"]).join(part.withColumnsRenamed({"part": "rest", "n_part": "r"}), ["lang", "rest"])
    # One language may hold most phrases.
    cuts = skew_split_join(cuts, part.filter("part = ''").select("lang", F.col("n_part").alias("n")), ["lang"])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumns({"above": exact["a"] * exact["n"] * 1000, "below": exact["l"] * exact["r"]}).withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "n", "a")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def _contained(counts: DataFrame) -> DataFrame:
    """Phrases inside longer ones, with the largest count of those."""

    def inside(word: Column, size: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word) - size + 1)
        return F.transform(starts, lambda i: F.array_join(F.slice(word, i, size), " "))

    longer = counts.filter("words > 2").withColumn("word", F.split("phrase", " "))
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: inside(F.col("word"), size)))
    return longer.select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("n_longer"))


def collocations(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` strongest phrases of each language from ``count_phrases``: lang, rank,
    phrase, a (its count), l and r (those of its two parts), n (all words) and score, how many
    thousandths as often as by chance the parts meet, rounded down: 1000 a n / (l r).

    Of the cuts into two parts the one with the lowest score counts, then the first. A phrase
    that only occurs inside a longer frequent one is left out. Equal scores are ranked by
    count, then by phrase."""
    own = _scored(counts).join(_contained(counts), ["lang", "phrase"], "left").filter("n_longer IS NULL OR n_longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
