"""Operators checked against brute-force versions on small hand-built rows
that include a heavy key, NULL keys, ties and single-row groups."""

import random
import re
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from drillyard.operators import joins
from drillyard.operators.dedup import dedup_by_order
from drillyard.operators.graph import connected_components
from drillyard.operators.grading import percent_rank_desc
from drillyard.operators.joins import join_known, skew_split_join, spread_join
from drillyard.operators.metrics import distinct_days
from drillyard.operators.scan import dense_index, next_value, running
from drillyard.plans.warehouse import CadetWarehouse


def events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # a third of the rows belong to one heavy key; some keys are NULL
        key = "HOT" if i % 3 == 0 else (None if i % 37 == 0 else f"K{rnd.randint(0, 30)}")
        rows.append((key, rnd.randint(0, 50), f"id{i:05d}", rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "k string, d int, id string, v int")


def as_set(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_running_matches_window(spark):
    df = events(spark)
    for chunks in (1, 3, 7):
        got = running(
            df, ["k"], ["d", "id"],
            {"s": ("sum", F.col("v")), "m": ("min", F.col("v")), "x": ("max", F.col("v"))},
            exclusive=False, chunks=chunks,
        )
        w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ref = df.select("id", F.sum("v").over(w).alias("s"), F.min("v").over(w).alias("m"), F.max("v").over(w).alias("x"))
        assert as_set(got, ["id", "s", "m", "x"]) == as_set(ref, ["id", "s", "m", "x"])


def test_exclusive_running_min(spark):
    df = events(spark, seed=5)
    got = running(df, ["k"], ["d", "id"], {"m": ("min", F.col("v"))}, exclusive=True, chunks=5)
    w = Window.partitionBy("k").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, -1)
    ref = df.select("id", F.min("v").over(w).alias("m"))
    assert as_set(got, ["id", "m"]) == as_set(ref, ["id", "m"])


def test_dense_index_numbers_one_to_n(spark):
    df = events(spark)
    got = dense_index(df, ["id"], "n", chunks=6)
    ids = sorted(r["id"] for r in df.collect())
    assert as_set(got, ["id", "n"]) == sorted((i, pos + 1) for pos, i in enumerate(ids))


def test_next_value_matches_lead(spark):
    df = events(spark, seed=11)
    got = next_value(df, ["k"], ["d", "id"], "d", "nd", chunks=4)
    ref = df.select("id", F.lead("d").over(Window.partitionBy("k").orderBy("d", "id")).alias("nd"))
    assert as_set(got, ["id", "nd"]) == as_set(ref, ["id", "nd"])


def test_percent_rank_matches_window(spark):
    rows = [(2024, Decimal("9")), (2024, Decimal("9")), (2024, Decimal("1")), (2025, Decimal("3")),
            (None, Decimal("2")), (None, None), (None, Decimal("2")), (2024, None)]
    rows += [(2023, Decimal(i % 7)) for i in range(50)]
    df = spark.createDataFrame([(f"c{i}", y, s) for i, (y, s) in enumerate(rows)], "id string, y int, s decimal(20,6)")
    got = percent_rank_desc(df, "y", "s", "p")
    ref = df.select("id", F.percent_rank().over(Window.partitionBy("y").orderBy(F.col("s").desc_nulls_last())).alias("p"))
    assert as_set(got, ["id", "p"]) == as_set(ref, ["id", "p"])
    by_id = {r["id"]: r["p"] for r in got.collect()}
    assert (by_id["c0"], by_id["c1"], by_id["c2"], by_id["c3"]) == (0.0, 0.0, 2 / 3, 0.0)


def test_skew_split_join_equals_plain_join(spark):
    big = events(spark)
    small = spark.createDataFrame([("HOT", "h"), ("K1", "a"), ("K2", "b"), (None, "n")], "k string, label string")
    for how in ("inner", "left"):
        got = skew_split_join(big, small, ["k"], how, hot=[("HOT",)])
        ref = big.join(small, ["k"], how)
        assert as_set(got, ["id", "label"]) == as_set(ref, ["id", "label"])


def test_spread_join_equals_plain_join_in_one_pass(spark, small_dir):
    big = events(spark)
    small = spark.createDataFrame([("HOT", "h"), ("K1", "a"), ("K1", "b"), (None, "n")], "k string, label string")
    for hot in ([], [("HOT",)]):
        assert as_set(spread_join(big, small, ["k"], ["id"], hot), ["id", "label"]) == as_set(big.join(small, ["k"]), ["id", "label"])
    w = CadetWarehouse.from_source(spark, small_dir)
    w.hot_cadets = [("HOT",)]
    assert "Union" not in w.attendance._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_of_large_shuffles_follow_the_rows(spark, monkeypatch):
    big, small = events(spark), spark.createDataFrame([("HOT", "h"), ("K1", "a")], "k string, label string")
    rows, order = big.count(), [F.col("v").desc(), F.col("id").asc()]
    monkeypatch.setattr(joins, "TASK_ROWS", rows // 40)

    def tasks(df):
        return {int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())}

    for hot in ([], [("HOT",)]):
        joined = spread_join(big, small, ["k"], ["id"], hot, rows)
        assert tasks(joined) == {40}
        assert as_set(joined, ["id", "label"]) == as_set(big.join(small, ["k"]), ["id", "label"])
    best = dedup_by_order(big, ["k"], order, [], rows)
    assert tasks(best) == {40}
    assert as_set(best, ["k", "id"]) == as_set(dedup_by_order(big, ["k"], order), ["k", "id"])


def test_dedup_is_order_independent(spark):
    df = events(spark)
    a = dedup_by_order(df, ["k"], [F.col("v").desc(), F.col("id").asc()])
    b = dedup_by_order(df.repartition(7).orderBy(F.rand(1)), ["k"], [F.col("v").desc(), F.col("id").asc()])
    assert as_set(a, ["k", "id"]) == as_set(b, ["k", "id"])
    assert a.count() == df.select("k").distinct().count()


def test_dedup_of_a_large_table_sorts_only_after_the_shuffle(spark, small_dir):
    df, order = events(spark), [F.col("v").desc(), F.col("id").asc()]
    want = as_set(dedup_by_order(df, ["k"], order), ["k", "id"])
    for hot in ([], [("HOT",)]):
        assert as_set(dedup_by_order(df, ["k"], order, hot), ["k", "id"]) == want
    marks = CadetWarehouse.from_source(spark, small_dir).attendance_marks
    above, below = marks._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning", 1)
    assert "Sort [" in above and "Sort [" not in below


def test_connected_components_match_union_find(spark):
    # made-up contact values shared between ids; chains link transitively
    links = [("a", "e1"), ("b", "e1"), ("b", "e2"), ("c", "e2"), ("d", "e3"), ("e", "e3"), ("f", "e4")]
    links += [(f"h{i}", "shared") for i in range(30)] + [("h5", "e9"), ("z", "e9")]
    df = spark.createDataFrame(links, "id string, value string")
    got = {r["id"]: r["component"] for r in connected_components(df, "id", ["value"]).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_value = {}
    for i, v in links:
        by_value.setdefault(v, []).append(i)
    for ids in by_value.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i, _ in links:
        groups.setdefault(find(i), set()).add(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    assert got == expected


def test_long_chains_are_one_component(spark):
    rows = [(f"c{k:03d}", f"v{k + d}") for k in range(500) for d in (0, 1)]
    got = connected_components(spark.createDataFrame(rows, "id string, value string"), "id", ["value"])
    assert got.groupBy("component").count().collect() == [("c000", 500)]


def test_join_known_equals_left_join(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", None), ("c", 3)], "k string, n int")
    right = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), (None, 2, "z")], "k string, n int, v string")
    assert as_set(join_known(left, right, "k", "n"), ["k", "n", "v"]) == as_set(left.join(right, ["k", "n"], "left"), ["k", "n", "v"])


def test_distinct_days_are_counted_with_one_shuffle(spark, capsys):
    days = [date(2024, 1, 1), date(2024, 1, 1), date(2024, 3, 4), date(2024, 12, 31), None]
    rows = [("C1", d) for d in days] + [("C2", date(2023, 1, 1) + timedelta(days=i)) for i in range(365)] + [("C3", None)]
    counted = spark.createDataFrame(rows, "cadet string, day date").groupBy("cadet").agg(distinct_days("day").alias("n"))
    capsys.readouterr()
    counted.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert {tuple(r) for r in counted.collect()} == {("C1", 3), ("C2", 365), ("C3", 0)}
