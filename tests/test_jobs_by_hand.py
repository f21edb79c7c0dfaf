"""Jobs on a world small enough to work out by hand. All people and values are made up."""

import tempfile
from datetime import date
from decimal import Decimal

import pytest

from drillyard import jobs
from drillyard.sources.feeds import FEEDS

_NO = None
FEED_ROWS = {
    "ncc_unit": [
        ("D1", "U1", "G1", "North", "Alpha Sq", 2, "2022-07-01", "active"),
        ("D2", "U1", "G1", "North", "bravo", 3, "01/07/2021", "Completed"),
        ("D2 ", "U9", "G9", "West", "bravo", 3, "01/07/2021", "Withdrawn"),
        ("D3", "U2", "G2", "South", _NO, 1, "2023-07-01", _NO),
        (_NO, "U7", "G7", "East", _NO, 1, "2023-07-01", "Active"),
    ],
    "registration": [
        # id, name, gender, birth, aadhaar, email, mobile, other mobile, city, state, pin, father, mother, college, course, roll
        ("D1", " Asha Rao ", "female", "2004-01-15", "1234 5678 9012", " A@x.in ", "+91 90000-00001", _NO, "Agra", "UP", "1", _NO, _NO, "dtu", "BA", "7"),
        ("D2", "Ben Das", "M", "15/05/2003", "12", "a@x.in", "5", "n/a", "x" * 60, "UP", "1", _NO, _NO, "Other", "BA", "8"),
        ("D4", "Cy", "Male", "2004-02-30", _NO, _NO, "9000000001", _NO, _NO, _NO, _NO, _NO, _NO, _NO, _NO, _NO),
    ],
    "attendance": [
        ("A1", "D1", "2023-01-02", "Present", "Yes", "No"),
        ("A2", "D1 ", "2023-01-02", " p ", "0", _NO),
        ("A3", "D1", "2023-02-06", "Leave", _NO, "y "),
        ("A4", "D1", "2024-01-08", "absent", "N", "N"),
        ("A5", "D2", "2023-01-02", "Absent", "N", "N"),
        ("A5", "D2", "2023-01-02", "Present", "N", "N"),
        ("A6", "D3", "2023-01-02", "P", _NO, _NO),  # before joining
        ("A7", "D9", "2023-01-02", "P", _NO, _NO),  # unknown cadet
        ("A8", "D1", "2023-13-01", "P", _NO, _NO),  # no such date
        (_NO, "D1", "2023-01-03", "P", _NO, _NO),
    ],
    "rank_details": [
        ("R1", "D1", "Cadet", "2022-01-01"),  # moved to the joining date
        ("R2", "D1", "Sergeant", "2023-03-01"),
        ("R3", "D1", "Cadet", "2023-06-01"),  # demotion
        ("R4", "D9", "Cadet", "2023-06-01"),
    ],
    "camp_details": [
        ("C1", "D1", "CAT Camp", "Dehli", 2023),
        ("C2", "D9", "Moon Camp", " goa ", 2023),
        ("C3", _NO, "catc", "Goa", 2024),
    ],
    "certificate_results": [
        ("X1", "D1", "B Cert", "A", 2023),
        ("X2", "D9", "A", "B", 2023),
    ],
    "registration_versions": [
        (1, "2024-03-01", "D1", "ASHA RAO", "F", "2004-01-15", "1234 5678 9012", "a@x.in", "9000000001", _NO, "Agra", "UP", "1", _NO, _NO, "D.T.U.", "BA", "7"),
        (2, "2024-04-01", "D1", "Asha Rao", "F", "2004-01-15", "1234 5678 9012", "b@x.in", "9000000001", _NO, "Agra", "UP", "1", _NO, _NO, "DTU", "BA", "7"),
        (3, "2024-04-01", "D1", "Asha Rao", "Female", "2004-01-15", "1234 5678 9012", "c@x.in", "9000000001", _NO, "Agra", "UP", "1", _NO, _NO, "DTU", "BA", "7"),
        (4, "someday", "D1", "Asha", *[_NO] * 14),
        (5, "2024-05-01", "D5", "Dee", *[_NO] * 14),
    ],
}

EXPECTED = {
    "silver_registration": (
        "dli_number full_name gender date_of_birth email mobile_number college",
        [
            ("D1", "Asha Rao", "Female", date(2004, 1, 15), "a@x.in", "9000000001", "Delhi Technological University (DTU)"),
            ("D2", "Ben Das", "M", date(2003, 5, 15), "a@x.in", "5", "Other"),
            ("D4", "Cy", "Male", None, None, "9000000001", None),
        ],
    ),
    "silver_camp_details": ("camp_id dli_number camp_location camp_year", [("C1", "D1", "Delhi", 2023), ("C2", "D9", "goa", 2023), ("C3", None, "Goa", 2024)]),
    "dim_cadet": (
        "cadet_id dli_number unit age_at_enrollment current_rank latest_rank_date total_camp_count total_attendance_records is_active",
        [
            (1, "D1", "U1", 18, "SGT", date(2023, 3, 1), 1, 4, 1),
            (2, "D2", "U1", 18, "CDT", None, 0, 1, 0),
            (3, "D4", None, None, "CDT", None, 0, 0, 1),
        ],
    ),
    "fct_attendance": (
        "attendance_id dli_number cadet_id parade_date_id attendance_status is_late is_excused",
        [
            (1, "D1", 1, 20230102, "Present", 1, 0),
            (2, "D1", 1, 20230102, "Present", 0, 0),
            (3, "D1", 1, 20230206, "Absent", 0, 1),
            (4, "D1", 1, 20240108, "Absent", 0, 0),
            (5, "D2", 2, 20230102, "Present", 0, 0),
        ],
    ),
    "fct_camp_participation": ("camp_participation_id cadet_id camp_year", [(1, 1, 2023), (2, None, 2023)]),
    "fct_rank_assignment": ("rank_assignment_id cadet_id assigned_date is_current_rank", [(1, 1, date(2022, 7, 1), 0), (2, 1, date(2023, 3, 1), 1)]),
    "agg_cadet_annual_metrics": (
        "cadet_metric_id cadet_id year total_parades present_count absent_count attendance_percentage camps_attended ranks_held",
        [
            (1, 1, 2023, 2, 2, 1, Decimal("100.00"), 1, 1),
            (2, 1, 2024, 1, 0, 1, Decimal("0.00"), 0, 0),
            (3, 2, 2023, 1, 1, 0, Decimal("100.00"), 0, 0),
        ],
    ),
    "feed_key_duplicates": ("feed key_value copies versions", [("ncc_unit", "D2", 2, 2), ("attendance", "A5", 2, 2)]),
    "feed_orphans": (
        "feed dli_number rows",
        [("registration", "D4", 1), ("attendance", "D9", 1), ("rank_details", "D9", 1), ("camp_details", "D9", 1), ("certificate_results", "D9", 1)],
    ),
    "silver_reject_counts": (
        "feed reason rows",
        [
            ("ncc_unit", "null_key", 1), ("ncc_unit", "duplicate", 1), ("attendance", "null_key", 1), ("attendance", "duplicate", 1),
            ("attendance", "orphan", 1), ("attendance", "no_date", 1), ("attendance", "before_joining", 1), ("rank_details", "orphan", 1), ("rank_details", "not_promotion", 1),
        ],
    ),
    "rank_timeline_drops": ("rank_id", [("R3",)]),
    "cadet_activity_counts": (None, 3),
    "absence_streaks": ("dli_number marks longest_absent_streak current_absent_streak", [("D1", 4, 2, 2), ("D2", 1, 0, 0)]),
    "attendance_by_weekday": ("day_name marks present_marks", [("Monday", 5, 3)]),
    "unit_monthly_turnout": (
        "unit month marks present_marks",
        [("U1", date(2023, 1, 1), 3, 3), ("U1", date(2023, 2, 1), 1, 0), ("U1", date(2024, 1, 1), 1, 0)],
    ),
    "unit_attendance_trend": (
        "unit month previous_share share_change is_falling",
        [("U1", date(2023, 1, 1), None, None, 0), ("U1", date(2023, 2, 1), 1.0, -1.0, 1), ("U1", date(2024, 1, 1), None, None, 0)],
    ),
    "approx_unit_distinct_cadets": ("unit year approx_cadets marks", [("U1", 2023, 2.0, 4), ("U1", 2024, 1.0, 1)]),
    "shared_contact_report": ("kind value cadets", [("email", "a@x.in", 2), ("mobile", "9000000001", 2)]),
    "cadet_identity_clusters": ("dli_number cluster_id cluster_size", [("D1", "D1", 3), ("D2", "D1", 3), ("D4", "D1", 3)]),
    "cadet_profile_changes": ("dli_number kind value_count first_value last_value", [("D1", "email", 3, "a@x.in", "c@x.in")]),
    "dim_cadet_history": (
        "dli_number version valid_from valid_to is_current email",
        [
            ("D1", 1, None, date(2024, 3, 1), 0, "a@x.in"),  # the first form writes gender differently: F is kept as it is
            ("D1", 2, date(2024, 3, 1), date(2024, 4, 1), 0, "a@x.in"),
            ("D1", 3, date(2024, 4, 1), None, 1, "c@x.in"),
            ("D2", 1, None, None, 1, "a@x.in"),
            ("D4", 1, None, None, 1, None),
            ("D5", 1, date(2024, 5, 1), None, 1, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def feeds(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, rows in FEED_ROWS.items():
        later = name == "registration_versions"
        text = ", ".join(f"{c} string" for c in FEEDS["registration"].names)
        schema = f"form_id bigint, submitted_on string, {text}" if later else FEEDS[name].schema
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, feeds, name):
    columns, rows = EXPECTED[name]
    got = getattr(jobs, name)(spark, feeds)
    if columns is None:
        assert got.count() == rows
    else:
        assert sorted(map(repr, map(tuple, got.select(*columns.split()).collect()))) == sorted(map(repr, rows))
