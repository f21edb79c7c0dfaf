"""Joins that stay balanced when one key holds a large share of the rows.

Attendance has a placeholder roll-call account that owns a tenth of all marks.
A plain shuffle join sends all of that account's rows to one task, and because
later aggregations reuse the join's partitioning, Spark's adaptive skew
handling backs off. ``skew_split_join`` detects heavy keys on a sample, joins
them against a broadcast of the matching (bounded) rows of the other side and
joins everything else with an ordinary shuffle. The two results are unioned, so
no row is dropped or duplicated.

The union computes the large side twice. Where that side is costly, ``spread_join``
deals the rows of heavy keys out over many tasks instead and computes it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds at least this share of the sampled rows. At most
# 1 / HOT_KEY_SHARE keys can qualify, which bounds what is broadcast.
HOT_KEY_SHARE = 0.002
HOT_KEY_SAMPLE = 0.02
HOT_KEY_MIN_SAMPLED = 20

# Tasks over which ``spread_join`` deals the rows of a heavy key.
SPREAD = 64

# Rows that one task of a large shuffle should get at most.
TASK_ROWS = 1_000_000


def more_tasks(df: DataFrame, rows: int | None) -> list[int]:
    """The number of partitions for a shuffle of so many ``rows``, if the session's are too few:
    a task's memory then does not grow with the table."""
    tasks = -(-(rows or 0) // TASK_ROWS)
    return [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    share: float = HOT_KEY_SHARE,
    fraction: float = HOT_KEY_SAMPLE,
    seed: int = 17,
) -> list[tuple]:
    """Keys holding at least ``share`` of a ``fraction`` sample of ``df``.

    The sample only chooses the join strategy for each key; it never drops
    rows. The result has at most ``1 / share`` entries.
    """
    sampled = df.select(*keys).sample(fraction=fraction, seed=seed)
    counts = sampled.groupBy(*keys).count()
    total = sampled.count()
    if total == 0:
        return []
    floor = max(HOT_KEY_MIN_SAMPLED, int(share * total))
    rows = (
        counts.filter(F.col("count") >= floor)
        .filter(F.coalesce(*[F.col(k).isNotNull() for k in keys]))
        .collect()
    )
    return [tuple(r[k] for k in keys) for r in rows]


def key_in(df: DataFrame, keys: Sequence[str], values: Sequence[tuple]) -> Column:
    """Membership of the row's key in ``values``; literals take the key
    columns' types so composite keys compare as equal structs."""
    if len(keys) == 1:
        return F.col(keys[0]).isin([v[0] for v in values])
    types = [df.schema[k].dataType for k in keys]
    return F.struct(*[F.col(k) for k in keys]).isin(
        [F.struct(*[F.lit(x).cast(t).alias(k) for x, t, k in zip(v, types, keys)]) for v in values]
    )


def skew_split_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: Sequence[tuple] | None = None,
) -> DataFrame:
    """``big.join(small, on, how)`` that splits heavy keys of ``big`` off to a
    broadcast join.

    ``small`` should hold few rows per key (for example one row per cadet);
    its rows for the heavy keys are then bounded by the number of heavy keys.
    ``how`` is ``inner``, ``left`` or ``left_semi``/``left_anti``.
    """
    on = list(on)
    if hot is None:
        hot = detect_hot_keys(big, on)
    if how == "left" and not hot:
        return join_known(big, small, *on)
    if not hot:
        return big.join(small, on, how)
    big_hot = F.coalesce(key_in(big, on, hot), F.lit(False))
    small_hot = F.coalesce(key_in(small, on, hot), F.lit(False))
    hot_part = big.filter(big_hot).join(F.broadcast(small.filter(small_hot)), on, how)
    cold, few = big.filter(~big_hot), small.filter(~small_hot)
    cold_part = join_known(cold, few, *on) if how == "left" else cold.join(few, on, how)
    return hot_part.unionByName(cold_part)


def spread_join(
    big: DataFrame, small: DataFrame, on: Sequence[str], by: Sequence[str], hot: Sequence[tuple] | None = None, rows: int | None = None
) -> DataFrame:
    """``big.join(small, on)`` in one pass over ``big``. Rows of heavy keys are dealt out by
    the columns ``by``, which should tell them apart, and the rows of ``small`` with these
    keys are repeated for each share. ``rows`` tells the size of a large ``big``."""
    on = list(on)
    if hot is None:
        hot = detect_hot_keys(big, on)
    tasks = more_tasks(big, rows)
    if not hot:
        return (big.repartition(*tasks, *on) if tasks else big).join(small, on)
    share = F.when(key_in(big, on, hot), F.pmod(F.xxhash64(*by), F.lit(SPREAD)).cast("int")).otherwise(0)
    shares = F.when(key_in(small, on, hot), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    big = big.withColumn("__share", share)
    return (big.repartition(*tasks, *on, "__share") if tasks else big).join(small.withColumn("__share", F.explode(shares)), [*on, "__share"]).drop("__share")


def join_known(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """``df.join(other, on, "left")`` where rows with a NULL key, which match
    nothing, skip the join instead of all going to the task for NULL."""
    known = F.lit(True)
    for key in on:
        known = known & F.col(key).isNotNull()
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema if f.name not in on]
    joined = df.filter(known).join(other, list(on), "left")
    return joined.select(*df.columns, *[c for c in other.columns if c not in on]).unionByName(df.filter(~known).select("*", *missing))


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    id_col: str,
    out: str,
    broadcast: bool = True,
) -> DataFrame:
    """Resolve ``fact_col`` to ``dim``'s ``id_col`` by exact equality with
    ``dim_col``; a miss (or a NULL) gives NULL. Broadcast only seed-sized
    dimensions."""
    right = dim.select(F.col(dim_col).alias("__lk_val"), F.col(id_col).alias(out))
    if broadcast:
        right = F.broadcast(right)
    return (
        fact.join(right, F.col(fact_col) == F.col("__lk_val"), "left")
        .drop("__lk_val")
    )
