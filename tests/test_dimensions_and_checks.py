"""Seed dimensions, the calendar, certificate facts and quality checks against values
worked out by hand or by the standard library. All records are made up."""

import calendar
from datetime import date, datetime, timedelta

from drillyard import jobs
from drillyard.operators.scan import dense_index
from drillyard.plans import gold, reports
from drillyard.plans.warehouse import CadetWarehouse
from drillyard.sources.feeds import FEEDS


def test_seed_dimensions(spark):
    ranks = [tuple(r) for r in gold.dim_rank(spark).orderBy("rank_id").collect()]
    assert [r[:3] for r in ranks] == [(i, name, i) for i, name in enumerate("SUO JUO CQMS CSM SGT CPL LCPL CDT".split(), 1)]
    assert ranks[0][3] == "Senior Under Officer" and ranks[7][3] == "Cadet"
    stages = [(r["certificate_id"], r["certificate_name"], r["certificate_level"], r["typical_year"]) for r in gold.dim_certificate(spark).collect()]
    assert sorted(stages) == [(1, "A", 1, 3), (2, "B", 2, 2), (3, "C", 3, 1)]
    camps = [(r["camp_id"], r["camp_type"], r["is_mandatory"], r["typical_duration_days"]) for r in gold.dim_camp(spark).collect()]
    assert sorted(camps) == [(1, "CATC", 1, 14), (2, "NIC", 0, 12), (3, "TSC", 0, 12), (4, "Army Attachment", 0, 15), (5, "ALC", 0, 12), (6, "RDC", 0, 30), (7, "EBSB", 0, 10)]


def test_calendar_has_every_day_with_its_attributes(spark):
    rows = sorted(tuple(r) for r in gold.dim_date(spark).collect())
    days = [date(2020, 1, 1) + timedelta(days=i) for i in range(4018)]
    assert days[-1] == date(2030, 12, 31)
    expected = [
        (
            int(d.strftime("%Y%m%d")), d, d.isoweekday() % 7 + 1, calendar.day_name[d.weekday()], int(d.strftime("%U")),
            d.month, calendar.month_name[d.month], (d.month + 2) // 3, d.year, int(d.weekday() >= 5),
        )
        for d in days
    ]
    assert rows == expected


def test_certificate_facts_and_rank_counts(spark):
    certificates = [("X1", "C1", "A", "B", 2024), ("X2", "C1", "B", "F", 2025), ("X2-R", "C1", "B", "C", 2026), ("X3", "C9", "D", None, None), ("X4", None, "A", "A", 2024)]
    cadets = spark.createDataFrame([("C1", 7, "1 Bn", None), ("C2", 8, "1 Bn", None), ("C3", 9, None, "Alpha")], "dli_number string, cadet_id long, unit string, squadron string")
    attempts = spark.createDataFrame(certificates, "certificate_id string, dli_number string, certificate_type string, grade string, passing_year int")
    facts = gold.build_fct_certificate_achievement(attempts, cadets, gold.dim_certificate(spark), datetime(2027, 1, 1)).drop("created_date")
    assert sorted(tuple(r) for r in facts.collect()) == [
        (1, "C1", 7, "A", 1, "B", 2024, 1), (2, "C1", 7, "B", 2, "F", 2025, 0), (3, "C1", 7, "B", 2, "C", 2026, 1), (4, "C9", None, "D", None, None, None, 0),
    ]
    held = spark.createDataFrame([(7,), (7,), (8,), (9,), (None,)], "cadet_id long")
    assert {tuple(r) for r in reports.unit_rank_counts(held, cadets).collect()} == {("1 Bn", None, 3, 2), (None, "Alpha", 1, 1)}


def test_cadets_are_numbered_by_their_ids_alone(spark, small_dir, monkeypatch):
    sorted_columns = []
    monkeypatch.setattr(gold, "dense_index", lambda df, *a: sorted_columns.append(df.columns) or dense_index(df, *a))
    cadets = CadetWarehouse.from_source(spark, small_dir).dim_cadet.orderBy("dli_number").select("cadet_id").collect()
    assert sorted_columns == [["dli_number"]]
    assert [r[0] for r in cadets] == list(range(1, len(cadets) + 1))


def test_marks_are_numbered_before_they_meet_their_cadets(spark, monkeypatch):
    sorted_columns = []
    monkeypatch.setattr(gold, "dense_index", lambda df, *a: sorted_columns.append(df.columns) or dense_index(df, *a))
    day = date(2024, 5, 6)
    marks = [("M3", "C1", day, "Present", "Yes", "No"), ("M1", "C9", day, "Absent", "No", "Yes"), ("M2", "C1", day, "Absent", "No", "No")]
    attendance = spark.createDataFrame(marks, "attendance_id string, dli_number string, parade_date date, attendance_status string, late string, excused string")
    cadets = spark.createDataFrame([("C1", 7)], "dli_number string, cadet_id long")
    for hot in ([], [("C1",)]):
        facts = gold.build_fct_attendance(attendance, cadets, datetime(2027, 1, 1), hot).drop("created_date", "parade_date")
        assert sorted(tuple(r) for r in facts.collect()) == [
            (1, "C9", None, 20240506, "Absent", 0, 1), (2, "C1", 7, 20240506, "Absent", 0, 0), (3, "C1", 7, 20240506, "Present", 1, 0),
        ]
    assert all("cadet_id" not in columns for columns in sorted_columns)


def test_a_stream_starts_afresh_when_its_file_is_replaced(spark, tmp_path):
    def feed(*ids):
        rows = [(i, "1 Bn", None, None, None, 1, "2024-01-01", "Active") for i in ids]
        spark.createDataFrame(rows, FEEDS["ncc_unit"].schema).write.mode("overwrite").parquet(f"{tmp_path}/ncc_unit.parquet")
        return sorted(r["dli_number"] for r in jobs.unit_stream_upsert(spark, str(tmp_path)).collect())

    assert feed("C1") == ["C1"]
    assert feed("C2", "C3") == ["C2", "C3"]
