"""The risk of staying away, over made-up marks."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from drillyard.plans import forecast

AS_OF = date(2026, 6, 30)
MARKS = "dli_number string, parade_date date"


@pytest.fixture(scope="module")
def marks():
    """Cadets who attend every two weeks or so until some day, and an account with many marks a day."""
    rng = random.Random(4)
    rows = [("ROLLCALL", AS_OF - timedelta(days=rng.randrange(-300, 900))) for _ in range(3000)]
    for i in range(600):
        day = AS_OF - timedelta(days=rng.randrange(900))
        end = day + timedelta(days=rng.randrange(1200))
        while day <= end:
            rows.append((f"C{i}", day))
            day += timedelta(days=rng.randrange(1, 30))
    return rows


def test_periods_equal_a_search_per_cadet(spark, marks):
    ago = defaultdict(list)
    for cadet, day in marks:
        if day <= AS_OF:
            ago[cadet].append((AS_OF - day).days)
    expected = {}
    for cadet, days in ago.items():
        for period in {d // 180 for d in days}:
            own = [d - period * 180 for d in days if d // 180 == period]
            left = not any(d // 180 == period - 1 for d in days)
            expected[cadet, period] = (len(own), min(own) // 15, min((max(days) - period * 180) // 90, 15), min(len(own), 12) - 1, float(left))
    found = forecast._periods(spark.createDataFrame(marks, MARKS), AS_OF).collect()
    assert len(found) == len(expected)
    assert {(r["dli_number"], r["period"]): (r["marks"], r["quiet"], r["served"], r["marks_seen"], r["left"]) for r in found} == expected


def test_risk_tells_who_stays_away_without_seeing_later_marks(spark, marks):
    known = [(c, d) for c, d in marks if d <= AS_OF]
    found = {r["dli_number"]: r for r in forecast.dropout_forecast(spark.createDataFrame(marks, MARKS).repartition(5), AS_OF).collect()}
    again = {r["dli_number"]: r["risk"] for r in forecast.dropout_forecast(spark.createDataFrame(known, MARKS), AS_OF).collect()}
    assert {c: r["risk"] for c, r in found.items()} == pytest.approx(again, abs=1e-6)

    recent = [c for c, d in known if (AS_OF - d).days < 180]
    assert {c: r["marks"] for c, r in found.items()} == {c: recent.count(c) for c in recent}
    stayed = {c for c, d in marks if 0 < (d - AS_OF).days <= 180}
    outcome = {c: float(c not in stayed) for c in found}
    mean = sum(outcome.values()) / len(outcome)
    assert sum((found[c]["risk"] - o) ** 2 for c, o in outcome.items()) < 0.8 * sum((mean - o) ** 2 for o in outcome.values())


def test_no_marks_and_no_history(spark):
    assert forecast.dropout_forecast(spark.createDataFrame([], MARKS), AS_OF).count() == 0
    rows = [("C1", AS_OF), ("C1", None), ("C2", AS_OF + timedelta(days=1))]
    (only,) = forecast.dropout_forecast(spark.createDataFrame(rows, MARKS), AS_OF).collect()
    assert (only["dli_number"], only["marks"]) == ("C1", 1)
    assert only["risk"] == pytest.approx(0.5)
