"""Groups spelling variants: words one edit apart, each led to its common form.

Pairs of words one edit apart are what a composition of three automata accepts: the
minimised acceptor of the vocabulary, a transducer that replaces or deletes one letter, and
the acceptor again. It is enumerated by initial states. An edit lies in one half of a word,
so both words agree in the other half; the words that share a half are the words accepted
from the state that this half leads to, and those few are all that a task needs at a time.
A state with very many words is split by halves again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillyard.session import save_table

#: A state with more words, or with longer ones between its halves, is split again.
STATE_WORDS = 20_000
STATE_LETTERS = 100

LEAST_LETTERS = 7
#: How many times as frequent as a variant its form must be.
RATIO = 10


class Acceptor:
    """Minimised acceptors of sets of words. A state is a number, and equal sets have the
    same one; ``arcs[state]`` leads from letters to states, with "" for an accepted end."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        self.words = lru_cache(1 << 16)(self._words)
        self.common = lru_cache(1 << 16)(self._common)

    def state(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts what follows ``depth`` letters of the sorted ``words``."""
        arcs = {}
        for letter, group in groupby(words, key=lambda w: w[depth : depth + 1]):
            arcs[letter] = self.state(list(group), depth + 1) if letter else -1
        key = tuple(arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
        return self._known[key]

    def _words(self, state: int) -> list[str]:
        return [letter + rest for letter, to in self.arcs[state].items() for rest in (self.words(to) if letter else [""])]

    def _common(self, one: int, other: int) -> list[str]:
        """Words that both states accept."""
        if one == other:
            return self.words(one)
        a, b = self.arcs[one], self.arcs[other]
        return [letter + rest for letter in a if letter in b for rest in (self.common(a[letter], b[letter]) if letter else [""])]

    def replaced(self, one: int, other: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word from each state that differ in one letter, the smaller first."""
        a, b = self.arcs[one], self.arcs[other]
        for x in filter(None, a):
            if x in b:
                yield from ((x + v, x + w) for v, w in self.replaced(a[x], b[x]))
            for y in b:
                if x < y:
                    yield from ((x + w, y + w) for w in self.common(a[x], b[y]))

    def deleted(self, one: int, other: int, after: str) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``one`` and what is left of it without one letter, if
        ``other`` accepts that. Of equal letters in a row only the last is deleted, so no
        pair comes twice; ``after`` is the letter that follows the words."""
        a, b = self.arcs[one], self.arcs[other]
        for x in filter(None, a):
            if x in b:
                yield from ((x + v, x + w) for v, w in self.deleted(a[x], b[x], after))
            yield from ((x + w, w) for w in self.common(a[x], other) if (w or after)[:1] != x)


def _halved(groups: DataFrame) -> DataFrame:
    """Splits every group of words that share ``head`` and ``tail`` into one that also
    shares the first half of what lies between, ``middle``, and one that shares the rest.
    ``size`` is the length of the middle in a full word; in those to be reached by deleting
    a letter it is one less."""
    half, size = F.floor(F.col("size") / 2).cast("int"), F.col("size")
    short = size - F.length("middle")

    def part(start: Column, length: Column) -> Column:
        return F.substring("middle", start, length)

    first = F.struct(F.concat("head", part(F.lit(1), half)).alias("head"), F.col("tail"), part(half + 1, size).alias("middle"), (size - half).alias("size"))
    kept = half - short
    second = F.struct(F.col("head"), F.concat(part(kept + 1, size), F.col("tail")).alias("tail"), part(F.lit(1), kept).alias("middle"), half.alias("size"))
    return groups.select(F.explode(F.array(first, second)).alias("part")).select("part.*")


_STATE = ["head", "tail", "size"]


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, others = [], []
        automaton = Acceptor()
        for row in batch.to_pylist():
            full = sorted(m for m in row["middles"] if len(m) == row["size"])
            short = sorted(m for m in row["middles"] if len(m) < row["size"])
            if not full:
                continue
            start = automaton.state(full)
            found = list(automaton.replaced(start, start))
            if short:
                found += automaton.deleted(start, automaton.state(short), row["tail"])
            words += [row["head"] + w + row["tail"] for w, _ in found]
            others += [row["head"] + w + row["tail"] for _, w in found]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(others, pa.string())], names=["word", "other"])


def near_words(words: DataFrame, state_words: int = STATE_WORDS) -> DataFrame:
    """All pairs of different ``word`` values that one replaced, inserted or deleted letter
    turns into each other, each pair both ways: word, other. Words must be distinct."""
    size = F.length("word")
    # A word meets those of its own length, and those one letter longer.
    sizes = F.explode(F.array(size, size + 1)).alias("size")
    groups = _halved(words.filter(size > 0).select(F.lit("").alias("head"), F.lit("").alias("tail"), F.col("word").alias("middle"), sizes))
    done = []
    while True:
        crowded = groups.groupBy(*_STATE).count().filter((F.col("size") > 1) & ((F.col("count") > state_words) | (F.col("count") > 1) & (F.col("size") > STATE_LETTERS)))
        crowded = save_table(crowded.select(*_STATE), "spelling/crowded")
        if crowded.isEmpty():
            break
        done.append(groups.join(crowded, _STATE, "left_anti"))
        groups = save_table(_halved(groups.join(crowded, _STATE, "left_semi")), "spelling/halves")
    for part in done:
        groups = groups.unionByName(part)
    states = groups.groupBy(*_STATE).agg(F.collect_list("middle").alias("middles")).filter(F.size("middles") > 1)
    pairs = states.mapInArrow(_compose, "word string, other string")
    return pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("pair")).select("pair.*")


def letter_runs(documents: DataFrame, least: int = LEAST_LETTERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of ``least`` or more letters (A-Z and Latin-1) in every text, as often as it
    occurs: the document's id and ``word``, with A-Z in lower case. A null text has none."""
    runs = F.explode(F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\u00C0-\u00FF]{{{least},}}"), F.lit(0)))
    return documents.select(F.col(id_col), runs.alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def variant_forms(words: DataFrame, least: int = LEAST_LETTERS, min_count: int = 2, ratio: int = RATIO) -> DataFrame:
    """Leads spelling variants to their common form.

    ``words`` has one row per occurrence of a ``word``. For each word of ``least`` letters
    and ``min_count`` occurrences: n (occurrences), n_near (such words one edit apart), form
    (the most frequent of these, if it is ``ratio`` times as frequent; the first of equals)
    and form_n, else null, and root, where following the forms ends. Nulls are left out."""
    counts = words.filter(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    counts = save_table(counts, "spelling/words")
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(counts.select("word")).join(other, "other")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.rank")).alias("form_n")
    )
    found = save_table(found, "spelling/forms")
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """The last form of each word that has one. Counts grow tenfold with each form, so a few
    doublings of the way reach the end."""
    ways = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = save_table(ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling/roots")
        if ways.filter("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")
