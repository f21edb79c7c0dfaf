"""Survivorship deduplication: keep one row per key by an explicit ordering.

The top-1 is a ``row_number() = 1`` window. Spark plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a key with
millions of copies sends at most one row per map task across the network; a
hot key never piles up in one reducer.

The partial step sorts all rows of a map task. Where a task reads millions of rows, that
sort spills to disk and drops few copies. Large tables are therefore dealt out by key
first and sorted once, in smaller partitions; only their heavy keys take the partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillyard.operators.joins import key_in, more_tasks

_RN = "__dedup_rn"


def dedup_by_order(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column], hot: Sequence[tuple] | None = None, rows: int | None = None
) -> DataFrame:
    """Keep the first row of each key under ``order_by``.

    The caller makes ``order_by`` total (ending with every raw column) so the
    survivor does not depend on input order or partitioning. For a large table ``hot``
    lists the heavy keys, if any; all others are then sorted after the shuffle only,
    in as many tasks as its ``rows`` need.
    """
    if hot:
        heavy = F.coalesce(key_in(df, keys, hot), F.lit(False))
        return dedup_by_order(df.filter(~heavy), keys, order_by, [], rows).unionByName(dedup_by_order(df.filter(heavy), keys, order_by))
    if hot is not None:
        df = df.repartition(*more_tasks(df, rows), *keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def raw_tiebreak(columns: Sequence[str], compared: str | None = None) -> list[Column]:
    """Ascending, NULL-first ordering on raw columns in file order: the final
    tie-break that makes every survivor choice deterministic. The column that was
    ``compared`` before comes last, so its raw spelling decides only between rows
    that agree in everything else."""
    others = [c for c in columns if c != compared]
    return [F.col(c).asc_nulls_first() for c in [*others, *([compared] if compared else [])]]
