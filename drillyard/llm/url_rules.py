"""URL filtering with many pattern rules.

Running every rule on every URL costs rules times URLs. Instead each rule is filed
under the rarest of the literal tokens that any URL it fits must hold. A URL looks up
its own tokens, which gives a few candidate rules, and only those run their regular
expression. All of it is joins and built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host words of sites that are blocked where no rule for the host decides.
BLOCKED_WORDS = ("adult", "bet", "bets", "betting", "casino", "gambling", "jackpot", "pills", "poker", "porn", "slots", "spam", "viagra", "xxx")


@dataclass(frozen=True)
class Rule:
    """A regular expression over host and path joined, what it decides, and the
    literal tokens (lower-case letters and digits) that a URL must hold to fit. Of the
    rules that fit, the one with the highest rank decides, then the longest name."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...] = ()
    rank: int = 0


def host_rule(verdict: str, place: str) -> Rule:
    """A rule like ``example.com/en/``: the host and all its subdomains, where the
    path starts with the rule's. Ranks above word rules."""
    host, slash, path = place.partition("/")
    # The last piece of a path may go on in the URL, so only whole pieces are literals.
    whole = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+", "/".join(path.split("/")[:-1]).lower())
    return Rule(place, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), 1)


def word_rule(verdict: str, word: str) -> Rule:
    """A word that is a whole part of the host."""
    return Rule(word, verdict, rf"^([^/]*[^a-z0-9/])?{re.escape(word)}([^a-z0-9]|$)", (word,))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(place: Column) -> Column:
    """Distinct tokens of a host and path, and the empty one, which all of them have."""
    return F.array_distinct(F.concat(F.split(F.lower(place), "[^a-z0-9]+"), F.array(F.lit(""))))


def rule_index(rules: Sequence[Rule], places: DataFrame) -> DataFrame:
    """The rules by their rarest literal among the tokens of ``places``."""
    spark = places.sparkSession
    schema = "name string, verdict string, pattern string, rank int, literals array<string>"
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, r.rank, list(r.literals) or [""]) for r in rules], schema)
    literals = table.select(F.explode("literals").alias("token")).distinct()
    seen = places.select(F.explode(_tokens(F.col("place"))).alias("token")).join(literals, "token").groupBy("token").count()
    filed = table.select("*", F.explode("literals").alias("token")).join(seen, "token", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"]
    return filed.groupBy("name", "verdict", "pattern", "rank").agg(rarest.alias("token"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` (the name of the rule that
    decides, null if none fits), ``rank`` of that rule and ``verdict`` (its own, else
    ``default``). Each different host and path is judged once; repeated pages and pages
    without a URL keep their rows."""
    host, path = host_and_path(pages[url_col])
    pages = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    places = pages.select("host", "path").distinct().withColumn("place", F.concat("host", "path"))
    fetched = places.select("*", F.explode(_tokens(F.col("place"))).alias("token")).join(rule_index(rules, places), "token")
    best = F.max(F.struct("rank", F.length("name"), "name", "verdict"))
    decided = fetched.filter(F.expr("place rlike pattern")).groupBy("host", "path").agg(best.alias("best"))
    return pages.join(decided, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.name").alias("rule"), F.col("best.rank").alias("rank"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
