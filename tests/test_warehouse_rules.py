"""Cleaning and modelling rules on small hand-built feeds (all values are
made up for the tests)."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from drillyard.operators.metrics import rounded_ratio
from drillyard.plans import gold, reports, silver
from drillyard.sources.feeds import FEEDS

TS = datetime(2027, 1, 1)


def feed(spark, name, rows):
    return spark.createDataFrame(rows, FEEDS[name].schema)


def unit_rows():
    # dli, unit, group, directorate, squadron, year, joining, status
    return [
        ("DLI22SDA000001", "U1", "G", "D1", "Charlie Sq", 2, "2022-07-01", "Inactive"),
        ("DLI22SDA000001 ", "U1", "G", "D1", "charlie", 2, "2022-07-01", " active "),
        ("DLI22SDA000002", "U1", "G", "D1", "ALPHA", 2, "01/07/2022", "Enrolled"),
        ("DLI22SDA000002", "U1", "G", "D1", "ALPHA", 3, "01/07/2022", "Enrolled"),
        ("DLI22SDA000003", "U2", "G", "D2", "Echo", 1, "2022-7-1", "Withdrawn"),
        (None, "U9", "G", "D9", None, 1, None, None),
    ]


def test_unit_survivors_and_cleaning(spark):
    unit = silver.clean_unit(feed(spark, "ncc_unit", unit_rows()), TS)
    got = {r["dli_number"]: r for r in unit.collect()}
    assert set(got) == {"DLI22SDA000001", "DLI22SDA000002", "DLI22SDA000003"}
    assert got["DLI22SDA000001"]["enrollment_status"] == "Active"
    assert got["DLI22SDA000001"]["squadron"] == "Charlie"
    assert got["DLI22SDA000002"]["cadet_year"] == 3
    assert got["DLI22SDA000002"]["joining_date"] == date(2022, 7, 1)
    assert got["DLI22SDA000003"]["joining_date"] is None
    assert got["DLI22SDA000003"]["enrollment_status"] == "Withdrawn"


def test_attendance_rules(spark):
    unit = silver.clean_unit(feed(spark, "ncc_unit", unit_rows()), TS)
    raw = feed(spark, "attendance", [
        ("A1", "DLI22SDA000001", "2022-06-30", "Present", "y", "1"),   # before joining
        ("A2", "DLI22SDA000001", "2022-07-01", "absent", "Y", "No"),   # joining day
        ("A2", "DLI22SDA000001", "2022-07-01", "Present", "N", "No"),  # same id: Present wins
        ("A3", "DLI22SDA000001", None, "P", None, None),               # no date
        ("A4", "DLI99SDA000009", "2023-01-01", "P", None, None),       # orphan
        ("A5", "DLI22SDA000003", "2023-01-01", "P", None, None),       # unit without joining date
        (" A6", "DLI22SDA000001 ", "02/07/2022", " p ", "yes", "Y"),
    ])
    att = {r["attendance_id"]: r for r in silver.clean_attendance(silver.standardize_attendance(silver.attendance_survivors(raw)), unit, TS).collect()}
    assert set(att) == {"A2", "A6"}
    assert att["A2"]["attendance_status"] == "Present" and att["A2"]["late"] == "No"
    assert att["A6"]["parade_date"] == date(2022, 7, 2) and att["A6"]["excused"] == "Yes"


def test_promotion_only_timeline(spark):
    unit = silver.clean_unit(feed(spark, "ncc_unit", unit_rows()), TS)
    levels = ["CDT", "SGT", "CDT", "SGT", "JUO"]  # levels 8, 5, 8, 5, 2
    rows = [(f"R{i}", "DLI22SDA000002", r, f"2023-0{i + 1}-01") for i, r in enumerate(levels)]
    rows.append(("R9", "DLI22SDA000002", "Cadet", "2021-01-01"))  # early: moved to joining
    ranks = silver.clean_ranks(feed(spark, "rank_details", rows), unit, TS)
    got = sorted((r["rank_id"], r["assigned_date"]) for r in ranks.collect())
    assert [g[0] for g in got] == ["R1", "R4", "R9"]
    assert dict(got)["R9"] == date(2022, 7, 1)
    cur = reports.cadet_current_rank(ranks).first()
    assert (cur["current_rank"], cur["current_level"], cur["ranks_held"]) == ("JUO", 2, 3)


def test_certificate_year_repair(spark):
    unit = spark.createDataFrame(
        [("J1", date(2022, 7, 1)), ("J2", date(2022, 7, 1))], "dli_number string, joining_date date"
    )
    raw = feed(spark, "certificate_results", [
        ("C1", "J1", "A Cert", "B", 2025),
        ("C2", "J1", "b", "A", 2022),
        ("C3", "J1", "C", "A", 2023),
        ("C4", "J2", " c cert ", None, 2023),
        ("C5", "X9", "D", "A", 2024),
        ("C6", None, "B", "A", None),
    ])
    rep = {r["certificate_id"]: r for r in silver.certificate_year_repair(raw, unit).collect()}
    assert (rep["C1"]["passing_year"], rep["C2"]["passing_year"], rep["C3"]["passing_year"]) == (2022, 2023, 2024)
    assert rep["C4"]["passing_year"] == 2024
    assert (rep["C5"]["certificate_type"], rep["C5"]["passing_year"]) == ("D", 2024)
    assert rep["C6"]["passing_year"] is None


def test_grades_and_retries(spark):
    scored = spark.createDataFrame(
        [("X1", "DLI20", 2024, Decimal("9"), 0.0), ("X2", "DLI22", 2024, Decimal("9"), 0.0),
         ("X3", "DLI27", 2024, Decimal("1"), 1.0), ("X4", "DLI10", 2024, Decimal("1"), 1.0)],
        "certificate_id string, dli_number string, passing_year int, score decimal(20,6), pct_rank double",
    )
    repaired = scored.select("certificate_id", F.lit("B").alias("certificate_type"))
    grades = silver.certificate_grades(scored, repaired)
    assert {r["certificate_id"]: r["grade"] for r in grades.collect()} == {"X1": "A", "X2": "A", "X3": "F", "X4": "F"}
    retries = {r["certificate_id"]: (r["passing_year"], r["grade"]) for r in silver.certificate_retries(grades).collect()}
    assert retries == {"X3-R": (2025, "A"), "X4-R": (2025, "C")}


def test_unit_mean_counts_cadets_without_attendance(spark):
    dim = spark.createDataFrame(
        [(1, "U1", "D1", "Alpha", 1), (2, "U1", "D1", "Alpha", 0)],
        "cadet_id long, unit string, directorate string, squadron string, is_active int",
    )
    annual = spark.createDataFrame([(1, 2024, Decimal("80.00"))], "cadet_id long, year int, attendance_percentage decimal(5,2)")
    ranks = spark.createDataFrame([(1,)], "cadet_id long")
    row = gold.build_agg_unit_summary(dim, annual, ranks, TS).first()
    assert row["avg_attendance_percentage"] == Decimal("40.00")
    assert (row["total_cadets"], row["active_cadets"], row["completed_cadets"], row["total_ranks_assigned"]) == (2, 1, 1, 1)


def test_absence_streaks(spark):
    rows = [("C1", date(2024, 1, d), f"A{d:02d}", s) for d, s in
            enumerate(["Absent", "Absent", "Present", "Absent", "Absent", "Absent", "Present", "Absent"], start=1)]
    rows += [("C2", date(2024, 1, 1), "B1", "Present")]
    att = spark.createDataFrame(rows, "dli_number string, parade_date date, attendance_id string, attendance_status string")
    got = {r["dli_number"]: r for r in reports.absence_streaks(att).collect()}
    assert (got["C1"]["longest_absent_streak"], got["C1"]["current_absent_streak"], got["C1"]["marks"]) == (3, 1, 8)
    assert (got["C2"]["longest_absent_streak"], got["C2"]["current_absent_streak"]) == (0, 0)


def test_raw_spelling_of_the_compared_column_decides_last(spark):
    """Versions that differ in the case of the compared column and in one later column:
    the later column decides, though the other spelling is smaller as text."""
    people = [("D1", n, *[None] * 5, p, *[None] * 8) for n, p in (("ANN LEE", "9000000002"), ("Ann Lee", "9000000001"))]
    got = silver.clean_registration(feed(spark, "registration", people), TS).collect()
    assert [(r["full_name"], r["alternate_mobile_number"]) for r in got] == [("Ann Lee", "9000000001")]
    marks = [("A1", "D1", "2024-01-01", "PRESENT", "Yes", None), ("A1", "D1", "2024-01-01", "Present", "No", None)]
    assert [r["late_status"] for r in silver.attendance_survivors(feed(spark, "attendance", marks)).collect()] == ["No"]
    camps = [("C1", "D1", "CATC", "Goa", 2024), ("C1", "D1", "catc", "Goa", 2023)]
    assert [r["camp_year"] for r in silver.camp_survivors(feed(spark, "camp_details", camps)).collect()] == [2023]


def test_rounding_is_exact_for_large_groups(spark):
    row = spark.createDataFrame([(3000, 20_000_003, 0)], "n long, d long, z long").select(
        rounded_ratio("n", "d", 4).alias("down"), rounded_ratio("d", "d", 2, factor=100).alias("whole"), rounded_ratio("n", "z", 4).alias("none")
    ).first()
    assert (row["down"], row["whole"], row["none"]) == (Decimal("0.0001"), Decimal("100.00"), None)
