"""Connected components of a graph whose edges are rows.

The edges are rewritten until every component is a star around its smallest
node, by turns: *large-star* points each node's larger neighbours at the smallest
node next to it, *small-star* does the same with its smaller neighbours. Chains
shrink by a constant factor a turn, so even very long ones need few turns, and no
turn makes more edges than there were. Each turn is written as a table, which
keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.session import save_table


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.min("low").alias("least"))
    return (
        both.join(nearest, "high")
        .filter(F.col("low") > F.col("high"))
        .select(F.col("low").alias("__high"), F.least("high", "least").alias("__low"))
        .toDF("high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(nearest, "high").filter(F.col("low") != F.col("least"))
    return moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
        nearest.select("high", F.col("least").alias("low"))
    ).distinct()


def edge_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that an edge (a, b) joins to another one;
    the component is its smallest node. Nodes may be of any orderable type. Edges
    with a NULL end and loops are ignored."""
    edges = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = save_table(edges, "components")
    state = None
    while True:
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        edges = save_table(_small_star(_large_star(edges)), "components")


def connected_components(links: DataFrame, entity: str, value_cols: list[str]) -> DataFrame:
    """(entity, component) for every entity in ``links``; the component is the
    smallest entity id reachable through shared values. Values are nodes of their own,
    so one shared by millions of entities costs millions of rows, not pairs."""
    links = save_table(links.filter(F.col(entity).isNotNull()).select(entity, *value_cols).distinct(), "links")
    entities = links.select(F.col(entity).alias("node")).distinct()
    value = F.to_json(F.struct(*value_cols))
    # Entities sort before values, so the smallest node of a component is an entity.
    ends = links.select(F.struct(F.lit(0).alias("kind"), F.col(entity).cast("string").alias("key")).alias("a"), F.struct(F.lit(1).alias("kind"), value.alias("key")).alias("b"))
    found = edge_components(ends, "a", "b").filter("node.kind = 0").select(F.col("node.key").alias("node"), F.col("component.key").alias("component"))
    return entities.join(found, "node", "left").select(F.col("node").alias(entity), F.coalesce("component", "node").alias("component"))
