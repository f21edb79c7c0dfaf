"""Ordered scans that never put one group into one task.

A window such as ``sum(x) OVER (PARTITION BY cadet ORDER BY date)`` sends every
row of a cadet to a single task. With a placeholder account owning a tenth of
all attendance, or a whole-table numbering with no partition at all, that task
becomes the job. The operators here split the ordered rows into range chunks
instead:

1. ``repartitionByRange`` on (group, order) cuts the rows into ``chunks``
   balanced ranges; a heavy group spans many consecutive chunks.
2. Each (chunk, group) piece is scanned with an ordinary window - its size is
   bounded by the chunk size.
3. A piece only needs a carry-in when its group started in an earlier chunk,
   which can happen only for the first group of a chunk. The carries come from
   a table of at most ``2 * chunks`` boundary pieces, so they are broadcast with
   a proven size bound and added back.

Only associative aggregates (sum, min, max) and "next value" are supported,
which is what the warehouse needs: positions, running counts, running minima
and the following row's date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillyard.session import ensure_checkpoint_dir, save_table

CHUNK = "__chunk"

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def default_chunks(spark: SparkSession) -> int:
    """Chunk count: the session's shuffle partition count (sized by whoever
    runs the job for the data at hand)."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _chunked(df: DataFrame, cols: Sequence[str], chunks: int) -> DataFrame:
    """Rows cut into range chunks, with the chunk number in ``__chunk``.

    Range bounds come from a sample of the input, and adaptive execution may
    deliver the input with different partitioning to different branches of a
    plan, so two evaluations could disagree on chunk numbers. The chunked rows
    are therefore checkpointed (to the shared checkpoint folder) once, and
    every branch reads the same chunk numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.repartitionByRange(chunks, *[F.col(c).asc_nulls_first() for c in cols]).withColumn(
        CHUNK, F.spark_partition_id()
    )
    return staged.checkpoint(eager=True)


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if fn == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def _boundary_pieces(totals: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """(chunk, group) pieces that are the first or last group of their chunk:
    at most two per chunk."""
    g = F.struct(*[F.col(c) for c in partition_by])
    bounds = totals.groupBy(CHUNK).agg(F.min(g).alias("__first"), F.max(g).alias("__last"))
    return (
        totals.join(F.broadcast(bounds), CHUNK)
        .withColumn("__is_first", g.eqNullSafe(F.col("__first")))
        .filter(F.col("__is_first") | g.eqNullSafe(F.col("__last")))
        .drop("__first", "__last")
    )


def _attach(local: DataFrame, carry: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Left-join the (bounded) carry table onto every row of its piece."""
    renamed = carry.select(
        F.col(CHUNK).alias("__c_chunk"),
        *[F.col(c).alias(f"__c_{c}") for c in partition_by],
        *[F.col(c) for c in carry.columns if c.startswith("__carry_")],
    )
    cond = F.col(CHUNK) == F.col("__c_chunk")
    for c in partition_by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__c_{c}"))
    out = local.join(F.broadcast(renamed), cond, "left")
    return out.drop("__c_chunk", *[f"__c_{c}" for c in partition_by])


def running(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    exclusive: bool = False,
    chunks: int | None = None,
) -> DataFrame:
    """Add running aggregates over rows of each ``partition_by`` group ordered
    ascending (NULL first) by ``order_by``.

    ``aggs`` maps an output name to ``(fn, value)`` with ``fn`` in sum, min,
    max. ``exclusive`` leaves the current row out (a running sum then starts at
    0 and a running min or max at NULL). ``order_by`` must order rows totally
    within a group.
    """
    chunks = chunks or default_chunks(df.sparkSession)
    partition_by, order_by = list(partition_by), list(order_by)
    staged = _chunked(df, partition_by + order_by, chunks)
    end = -1 if exclusive else Window.currentRow
    w_local = (
        Window.partitionBy(CHUNK, *partition_by)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        .rowsBetween(Window.unboundedPreceding, end)
    )
    local = staged.withColumns(
        {f"__loc_{name}": _AGG[fn](v).over(w_local) for name, (fn, v) in aggs.items()}
    )
    totals = staged.groupBy(CHUNK, *partition_by).agg(
        *[_AGG[fn](v).alias(f"__tot_{name}") for name, (fn, v) in aggs.items()]
    )
    if partition_by:
        # Every piece of a group that spans chunks is a boundary piece, so the
        # running total over boundary pieces is the group's carry-in.
        pieces = _boundary_pieces(totals, partition_by)
        w_carry = Window.partitionBy(*partition_by).orderBy(CHUNK).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = (
            pieces.select(
                CHUNK,
                *partition_by,
                "__is_first",
                *[
                    _AGG[fn](F.col(f"__tot_{name}")).over(w_carry).alias(f"__carry_{name}")
                    for name, (fn, _) in aggs.items()
                ],
            )
            .filter("__is_first")
            .drop("__is_first")
        )
    else:
        w_carry = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(
            CHUNK,
            *[
                _AGG[fn](F.col(f"__tot_{name}")).over(w_carry).alias(f"__carry_{name}")
                for name, (fn, _) in aggs.items()
            ],
        )
    out = _attach(local, carry, partition_by)
    out = out.withColumns(
        {
            name: _combine(fn, F.col(f"__carry_{name}"), F.col(f"__loc_{name}"))
            for name, (fn, _) in aggs.items()
        }
    )
    drop = [CHUNK] + [f"__loc_{n}" for n in aggs] + [f"__carry_{n}" for n in aggs]
    return out.drop(*drop)


def dense_index(df: DataFrame, order_by: Sequence[str], name: str, chunks: int | None = None) -> DataFrame:
    """Number rows 1..n by ``order_by`` (ascending, NULL first) without moving
    the table into one task. The rows are shuffled once, by range, sorted and stored
    with their place in their range; adding the size of all earlier ranges, one
    broadcast row each, makes that the number. ``order_by`` must be unique for stable
    numbers."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranges = df.repartitionByRange(chunks, *order) if chunks else df.repartitionByRange(*order)
    # The generated id holds the range's number in its upper bits and the row's below.
    placed = save_table(ranges.sortWithinPartitions(*order).withColumn("__place", F.monotonically_increasing_id()), "numbered")
    chunk = F.shiftright("__place", 33)
    sizes = placed.groupBy(chunk.alias(CHUNK)).agg(F.count("*").alias("__size"))
    earlier = F.coalesce(F.sum("__size").over(Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select(CHUNK, earlier.alias("__start")))
    number = F.col("__start") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn(CHUNK, chunk).join(starts, CHUNK).withColumn(name, number.cast("long")).drop(CHUNK, "__place", "__start")


def next_value(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    name: str,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the following row in the group's order
    (NULL for the last row), i.e. ``lead(value)`` computed chunk-wise."""
    chunks = chunks or default_chunks(df.sparkSession)
    partition_by, order_by = list(partition_by), list(order_by)
    staged = _chunked(df, partition_by + order_by, chunks)
    w_local = Window.partitionBy(CHUNK, *partition_by).orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by]
    )
    local = staged.withColumn("__loc_next", F.lead(F.col(value)).over(w_local)).withColumn(
        "__is_last_in_piece", F.lead(F.lit(1)).over(w_local).isNull()
    )
    # Head of each piece: its first row's value, found with an aggregate over
    # (order..., value) structs.
    head = F.min(F.struct(*[F.col(c) for c in order_by], F.col(value).alias("__v")))
    totals = staged.groupBy(CHUNK, *partition_by).agg(head.alias("__head"))
    if partition_by:
        pieces = _boundary_pieces(totals, partition_by)
        w_next = Window.partitionBy(*partition_by).orderBy(CHUNK)
    else:
        pieces = totals
        w_next = Window.orderBy(CHUNK)
    follow = pieces.select(
        CHUNK, *partition_by, F.lead(F.col("__head.__v")).over(w_next).alias("__carry_next")
    )
    out = _attach(local, follow, partition_by)
    out = out.withColumn(
        name,
        F.when(F.col("__is_last_in_piece"), F.col("__carry_next")).otherwise(F.col("__loc_next")),
    )
    return out.drop(CHUNK, "__loc_next", "__is_last_in_piece", "__carry_next")
