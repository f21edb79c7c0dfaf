"""Scoring, percent ranks and grade bands.

``percent_rank_desc`` is exact and scale-safe: instead of one window per
group (a handful of passing years would mean a handful of tasks), it counts
rows per (group, score) with map-side combining, turns the counts into
"rows ranked above" with a chunked running sum, and joins the result back with
a heavy-key split so a very common score does not overload one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillyard.functions.text import ColumnOrName, _col
from drillyard.operators.joins import skew_split_join
from drillyard.operators.scan import running


def percent_rank_desc(df: DataFrame, group: str, score: str, out: str) -> DataFrame:
    """Add ``out``: ``(r - 1) / (n - 1)`` where ``r`` is the row's rank within
    ``group`` by ``score`` descending (NULL scores last, ties share the lowest
    rank) and ``n`` the group's size; 0 when ``n`` is 1. NULL groups form one
    group."""
    keyed = df.withColumns(
        {
            "__g_null": F.col(group).isNull(),
            "__g": F.coalesce(F.col(group), F.lit(0).cast(df.schema[group].dataType)),
            "__s_null": F.col(score).isNull(),
            "__s": F.coalesce(F.col(score), F.lit(0).cast(df.schema[score].dataType)),
        }
    )
    keys = ["__g_null", "__g", "__s_null", "__s"]
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__cnt")).withColumn(
        "__neg", -F.col("__s")
    )
    ranked = running(
        counts,
        ["__g_null", "__g"],
        ["__s_null", "__neg"],
        {"__above": ("sum", F.col("__cnt"))},
        exclusive=True,
    )
    sizes = counts.groupBy("__g_null", "__g").agg(F.sum("__cnt").alias("__n"))
    scored = ranked.join(sizes, ["__g_null", "__g"]).select(
        *keys,
        F.when(F.col("__n") <= 1, F.lit(0.0))
        .otherwise(F.col("__above").cast("double") / (F.col("__n") - 1).cast("double"))
        .alias(out),
    )
    return skew_split_join(keyed, scored, keys, "inner").drop(*keys)


def band_by_group(
    pct: ColumnOrName,
    group: ColumnOrName,
    cuts: Mapping[int, Sequence[float]],
    default_cuts: Sequence[float],
    labels: Sequence[str],
    fail: str,
) -> Column:
    """Grade from a percent rank: the first label whose cut point (chosen by
    ``group``) is at least the value, otherwise ``fail``. Comparisons are
    inclusive, so a value exactly on a cut point takes the better grade."""
    p, g = _col(pct), _col(group)

    def cut(i: int) -> Column:
        expr = None
        for year, points in cuts.items():
            cond = g == F.lit(year)
            expr = F.when(cond, F.lit(points[i])) if expr is None else expr.when(cond, F.lit(points[i]))
        base = F.lit(default_cuts[i])
        return base if expr is None else expr.otherwise(base)

    expr = None
    for i, label in enumerate(labels):
        cond = p <= cut(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fail))


def score_with_fallback(rate: ColumnOrName, ident: ColumnOrName, scale: int = 6) -> Column:
    """The rate when present, else all digits of ``ident`` read as a number and
    divided by 10**scale, exact to ``scale`` decimals (no digits gives 0, NULL
    stays NULL). As decimal(20, scale)."""
    digits = F.regexp_replace(_col(ident), "[^0-9]", "")
    whole = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast("decimal(38,0)")
    fallback = F.try_divide(whole, F.lit(10**scale).cast("decimal(38,0)"))
    return F.coalesce(
        _col(rate).try_cast(f"decimal(20,{scale})"),
        fallback.try_cast(f"decimal(20,{scale})"),
    )


def bucket_by_last_digit(ident: ColumnOrName, mapping: Mapping[int, str], default: str) -> Column:
    """Label from the last digit of the number formed by all digits of
    ``ident`` (no digits counts as 0); a NULL ``ident`` gives ``default``."""
    last = F.regexp_extract(_col(ident), r"([0-9])[^0-9]*$", 1)
    digit = F.when(last == "", F.lit(0)).otherwise(last.cast("int"))
    expr = F.when(_col(ident).isNull(), F.lit(default))
    for d, label in mapping.items():
        expr = expr.when(digit == F.lit(d), F.lit(label))
    return expr.otherwise(F.lit(default))
