"""Rollups, rankings and statistics against plain counts over made-up records."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from drillyard.plans import standings


def test_rollup_is_near_exact_counts_on_every_level(spark):
    rng = random.Random(1)
    units = [(f"C{i}", rng.choice(["1 Bn", "2 Bn", None]), rng.choice(["North", "South", None])) for i in range(3000)]
    marks = [(rng.choice(units)[0], date(2024, 1, 1) + timedelta(days=rng.randrange(500))) for _ in range(12000)]
    unit = spark.createDataFrame(units, "dli_number string, unit string, directorate string")
    summary = standings.turnout_summary(spark.createDataFrame(marks, "dli_number string, parade_date date"), unit)
    exact = defaultdict(list)
    of = {c: (u, d) for c, u, d in units}
    for cadet, day in marks:
        periods = {"month": day.replace(day=1), "quarter": date(day.year, (day.month - 1) // 3 * 3 + 1, 1), "year": date(day.year, 1, 1)}
        for level, area in zip(("unit", "directorate", "corps"), (*of[cadet], None), strict=True):
            for period, start in periods.items():
                exact[level, area, period, start].append(cadet)
    found = {tuple(r)[:4]: r for r in standings.turnout_rollup(summary).collect()}
    assert set(found) == set(exact)
    for key, cadets in exact.items():
        assert found[key]["marks"] == len(cadets)
        assert found[key]["approx_cadets"] == pytest.approx(len(set(cadets)), rel=0.05)


def test_honour_roll_shares_places(spark):
    rng = random.Random(2)
    unit = {f"C{i}": rng.choice(["1 Bn", "1 Bn", None]) for i in range(80)}
    rates = [(c, year, Decimal(rng.randrange(5)) / 4, rng.randrange(1, 4)) for c in unit for year in (2023, 2024)]
    rolled = standings.honour_roll(
        spark.createDataFrame(rates, "dli_number string, year int, att_rate decimal(10,4), present_rows long"), spark.createDataFrame(list(unit.items()), "dli_number string, unit string"), places=4
    )
    expected = set()
    for c, year, rate, present in rates:
        place = 1 + sum(unit[d] == unit[c] and y == year and (r, p) > (rate, present) for d, y, r, p in rates)
        if place <= 4:
            expected.add((unit[c], year, place, c, rate, present))
    assert {tuple(r) for r in rolled.collect()} == expected


def test_unbeaten_candidates_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = [(f"C{i}", "1 Bn", Decimal(rng.randrange(20)) / 20, rng.randrange(15), rng.randrange(1, 9), rng.randrange(4), rng.randrange(5)) for i in range(600)]
    rows += [(f"D{i}", *rows[i][1:]) for i in range(600)]
    merits = {r[0]: (r[2], r[3], -r[4], r[5], r[6]) for r in rows}
    best = {a for a, x in merits.items() if not any(x != y and all(p >= q for p, q in zip(y, x, strict=True)) for y in merits.values())}
    candidates = spark.createDataFrame(rows, "dli_number string, unit string, present_share decimal(10,4), present_days long, rank_level int, certificates long, camps long")
    found = standings.unbeaten(candidates.repartition(5)).collect()
    assert sorted(tuple(r) for r in found) == sorted(r for r in rows if r[0] in best)
    assert standings.unbeaten(candidates.limit(0)).collect() == []
    # What the candidates are made from is not computed again for the result.
    merged = standings.unbeaten(candidates.dropDuplicates(["dli_number"]))
    assert "Aggregate" not in merged._jdf.queryExecution().optimizedPlan().toString()


def test_published_groups_are_never_small(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["North", "North", "South", None]), rng.choice(["1 Bn", "2 Bn", None]), rng.choice(["F", "M", "M", None]), date(2000 + rng.randrange(4), 5, 1) if rng.random() < 0.9 else None, rng.randrange(3), rng.randrange(9))
        for _ in range(200)
    ] + [("East", "9 Bn", "F", None, 1, 1)]
    left, expected = rows, []
    for level, size in enumerate((4, 3, None, 1, 0), start=1):
        groups = defaultdict(list)
        for r in left:
            key = (r[0], r[1], r[2], r[3] and r[3].year)
            key = (r[0], None, r[2], None) if size is None else key[:size] + (None,) * (4 - size)
            groups[key].append(r)
        expected += [(level, *k, len(g), sum(r[4] for r in g), sum(r[5] for r in g)) for k, g in groups.items() if len(g) >= 5]
        left = [r for g in groups.values() if len(g) < 5 for r in g]
    cadets = spark.createDataFrame(rows, "directorate string, unit string, gender string, date_of_birth date, total_camp_count int, total_attendance_records int")
    assert {tuple(r) for r in standings.public_statistics(cadets, minimum=5).collect()} == set(expected)
