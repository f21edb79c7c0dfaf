"""Secrets in text: fixed rules, and random strings by character Markov models.

Rules find assignments to names like ``password``, access keys and long hex
strings. Secrets without such a shape are told by their letters: two first-order
Markov models, one of random strings and one of ordinary identifiers, give each
long token a log-likelihood ratio. Both are counted from labelled samples, so the
ratio table follows the text at hand. All of it is built-in column functions: text
never leaves the JVM.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of span in order of precedence. Rule patterns keep only matches long enough.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 6

#: Documents whose rule matches and words train the models, at most about this many.
MAX_TRAINING_DOCS = 10_000
#: Log-likelihood ratio from which a token counts as random: odds of about 1 to 20,000 before looking at it.
MIN_RATIO = 10.0

_FIRST, _LETTERS = 33, 94
_LIST_SPANS = 128
_NO_SPANS = "cast(array() as array<struct<start:int,kind:int,end:int>>)"


def _matches(text: str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _assigned(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 2)


def _placed(matches: str, pattern: str, kind: int, keep: Callable[[Column], Column]) -> Column:
    """Spans, in code points, of those ``matches`` of a pattern in ``text`` that ``keep``
    accepts: the text between matches gives the gaps. Spans are appended to a short list that
    is set aside when full, so that a text with very many secrets costs no more for each."""
    none = F.expr(_NO_SPANS)
    pieces = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.col(matches).alias("match"))

    def step(done: Column, piece: Column) -> Column:
        match = piece["match"]
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(match), F.lit(0))
        full = F.size(done["last"]) == _LIST_SPANS
        last = F.when(full, none).otherwise(done["last"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(done["lists"], F.array(done["last"]))).otherwise(done["lists"]).alias("lists"),
            F.when(match.isNotNull() & keep(match), F.concat(last, span)).otherwise(last).alias("last"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("lists"), none.alias("last"))
    found = F.aggregate(pieces, begin, step, lambda done: F.concat(F.flatten(done["lists"]), done["last"]))
    return F.when(F.size(matches) > 0, found).otherwise(none)


def train_ratios(samples: DataFrame, token_col: str = "token", random_col: str = "random") -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, random over
    ordinary, from tokens labelled as random (true) or ordinary (false).

    The table has a fixed size, the square of the printable ASCII characters.
    Unseen pairs get the weight of half a sighting; other characters are skipped."""
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    pairs = (
        samples.select(F.col(token_col).alias("token"), F.col(random_col).alias("random"))
        .filter(F.length("token") > 1)
        .groupBy("random", "token")  # ordinary names are few but frequent: each is taken apart once
        .count()
        .select("random", "token", "count", at.alias("at"))
        .select("random", "count", F.ascii(F.substring("token", F.col("at"), F.lit(1))).alias("a"), F.ascii(F.substring("token", F.col("at") + 1, F.lit(1))).alias("b"))
        .filter(F.col("a").between(_FIRST, _FIRST + _LETTERS - 1) & F.col("b").between(_FIRST, _FIRST + _LETTERS - 1))
    )
    counts = {True: [0.5] * _LETTERS**2, False: [0.5] * _LETTERS**2}
    for row in pairs.groupBy("random", "a", "b").agg(F.sum("count").alias("count")).collect():
        counts[row["random"]][(row["a"] - _FIRST) * _LETTERS + row["b"] - _FIRST] += row["count"]
    ratios = []
    for a in range(_LETTERS):
        random, ordinary = (counts[kind][a * _LETTERS : (a + 1) * _LETTERS] for kind in (True, False))
        ratios += [round(math.log(x / sum(random)) - math.log(y / sum(ordinary)), 4) for x, y in zip(random, ordinary, strict=True)]
    return ratios


def _names(word: Column) -> Column:
    """The word and names made from it."""
    at = F.pmod(F.crc32(word), F.lit(4)).cast("int") + 2
    start, rest = F.lower(F.substring(word, F.lit(1), at)), F.lower(F.substring(word, at + 1, F.length(word)))
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.crc32(word), F.lit(12_000)).cast("int")).cast("string")
    joined = F.concat_ws("_", start, rest)
    return F.array(word, joined, F.upper(word), F.upper(joined), F.concat(F.initcap(start), F.initcap(rest)), F.concat(F.lit("/"), start, F.lit("/"), rest, F.lit("/")), F.concat(day, F.lit("/"), start, F.lit("-"), day))


def samples_by_rules(documents: DataFrame, text_col: str = "text", max_rows: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Labelled tokens from the documents themselves: what the rules match is random.
    Ordinary are words of eight letters or more, and names as programs and file systems
    make them from such words: joined by underscores, slashes or capitals, in capitals,
    with a date. Of more than ``max_rows`` documents a sample by text hash is read."""
    share = min(1.0, max_rows / max(documents.count(), 1))
    texts = documents.select(documents[text_col].alias("text")).filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    secrets = F.concat(F.transform(_matches("text", ASSIGN), _assigned), _matches("text", ACCESS), _matches("text", HEX))
    words = F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]{7,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    labelled = F.concat(
        F.transform(F.filter(secrets, lambda x: F.length(x) >= 12), lambda x: F.struct(x.alias("token"), F.lit(True).alias("random"))),
        F.flatten(F.transform(words, lambda x: F.transform(_names(x), lambda name: F.struct(name.alias("token"), F.lit(False).alias("random"))))),
    )
    return texts.select(F.explode(labelled).alias("sample")).select("sample.*")


def _ratio(token: Column, ratios: list[float]) -> Column:
    """Sum of the ratios of all neighbouring characters, in one pass."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def step(done: Column, letter: Column) -> Column:
        code = F.ascii(letter) - _FIRST
        return F.struct(code.alias("last"), (done["total"] + F.coalesce(F.get(table, done["last"] * _LETTERS + code), F.lit(0.0))).alias("total"))

    # Before the first character stands one that no pair of the table has.
    begin = F.struct(F.lit(-_LETTERS).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(F.regexp_extract_all(token, F.lit("."), F.lit(0)), begin, step, lambda done: done["total"])


def with_secrets(documents: DataFrame, ratios: list[float], text_col: str = "text", out: str = "secrets", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``documents`` with a column ``out``: every secret as (start, kind, end), in
    order, in code points with the end exclusive; kind is an index into ``KINDS``.

    Matches of one rule never overlap. A random token is added only where no rule
    found anything. Null and empty texts have no secrets."""
    own = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), F.coalesce(documents[text_col], F.lit("")).alias("text"))
    matched = own.select("row", "text", *[_matches("text", p).alias(f"m{k}") for k, p in enumerate((ASSIGN, ACCESS, HEX, TOKEN))])
    rules = F.concat(
        _placed("m0", ASSIGN, 0, lambda match: F.length(_assigned(match)) >= MIN_ASSIGNED),
        _placed("m1", ACCESS, 1, lambda match: F.lit(True)),
        _placed("m2", HEX, 2, lambda match: F.lit(True)),
    )
    rules = matched.select("row", rules.alias("rules"), _placed("m3", TOKEN, 3, lambda match: _ratio(match, ratios) >= min_ratio).alias("tokens"))

    def stands_alone(span: Column) -> Column:
        return ~F.exists("rules", lambda x: (x["start"] < span["end"]) & (x["end"] > span["start"]))

    random = F.when(F.size("tokens") > 0, F.filter("tokens", stands_alone)).otherwise(F.col("tokens"))
    found = rules.select("row", F.array_sort(F.concat("rules", random)).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != out], F.col("found").alias(out))


def redact_secrets(documents: DataFrame, ratios: list[float], text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mask``; overlapping
    ones by a single mask. Rows, columns and texts without secrets stay as they are."""
    found = with_secrets(documents, ratios, text_col, "__secrets")

    def step(done: Column, span: Column) -> Column:
        text = F.col(text_col)
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        apart = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(apart, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("__secrets", begin, step, lambda done: F.concat(done["text"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col))))
    text = F.when(F.size("__secrets") > 0, clean).otherwise(F.col(text_col)).alias(text_col)
    return found.select(*[text if c == text_col else F.col(c) for c in documents.columns])
