from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from drillyard.functions import (
    age_in_years,
    calendar_attributes,
    map_closed,
    map_synonyms,
    normalize_phone,
    parse_date,
    yes_no,
)
from drillyard.operators.grading import band_by_group, bucket_by_last_digit, score_with_fallback
from drillyard.operators.metrics import rounded_ratio
from drillyard.plans import rules
from drillyard.plans.gold import is_active


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_date_accepts_only_exact_shapes(spark):
    got = one_col(spark, ["05/07/2024", "2024-07-05", "2024-7-5", " 2024-07-05", "2024-02-30", "07/05/24", None, "2024-07-05\r"], parse_date)
    assert got == [date(2024, 7, 5), date(2024, 7, 5), None, None, None, None, None, None]


def test_phone_keeps_last_ten_digits(spark):
    got = one_col(spark, ["+91 00000-12345", "12345", "n/a", None, "(+91) 98765.43210"], normalize_phone)
    assert got == ["0000012345", "12345", "", None, "9876543210"]


def test_locations_and_codes(spark):
    loc = one_col(spark, [" dehli ", " goa ", "Kerla", None], lambda c: map_synonyms(c, rules.CAMP_LOCATION))
    assert loc == ["Delhi", "goa", "Kerala", None]
    rank = one_col(spark, [" wo ", "Cadet", "l/cpl", "J.U.O."], lambda c: map_synonyms(c, rules.RANK_NAME, fallback="upper"))
    assert rank == ["WO", "CDT", "LCPL", "J.U.O."]


def test_closed_vocabularies(spark):
    status = one_col(spark, ["p", " p ", "Leave", None, "Présent", "PRESENT"], lambda c: map_closed(c, rules.ATTENDANCE_STATUS, "Absent"))
    assert status == ["Present", "Present", "Absent", "Absent", "Absent", "Present"]
    assert one_col(spark, ["y", "y ", "1", "YES", None, "No"], yes_no) == ["Yes", "Yes", "No", "Yes", "No", "No"]


def test_active_flag_counts_inactive_and_null_as_active(spark):
    assert one_col(spark, ["Inactive", None, "withdrawn", " Passed Out ", "Completed"], is_active) == [1, 1, 0, 0, 0]


def test_calendar_weeks_and_names(spark):
    df = spark.createDataFrame([(date(2020, 1, 1),), (date(2020, 1, 5),)], "d date")
    rows = calendar_attributes(df, "d").orderBy("d").collect()
    assert (rows[0]["week_of_year"], rows[0]["day_name"], rows[0]["is_weekend"]) == (0, "Wednesday", 0)
    assert (rows[1]["week_of_year"], rows[1]["day_name"], rows[1]["is_weekend"]) == (1, "Sunday", 1)
    assert rows[0]["date_id"] == 20200101 and rows[0]["month_name"] == "January"


def test_age_ignores_birthdays(spark):
    df = spark.createDataFrame([(date(2004, 12, 31), date(2022, 1, 1)), (date(2004, 1, 1), None), (None, date(2022, 1, 1))], "b date, j date")
    assert [r[0] for r in df.select(age_in_years("b", "j", 2027)).collect()] == [18, 23, None]


def test_score_fallback_outranks_rates(spark):
    df = spark.createDataFrame([(None, "DLI25SDA000046"), (Decimal("0.5"), "DLI25SDA000046"), (None, "XYZ"), (None, None)], "r decimal(10,4), d string")
    got = [r[0] for r in df.select(score_with_fallback("r", "d")).collect()]
    assert got == [Decimal("25.000046"), Decimal("0.500000"), Decimal("0.000000"), None]


def test_retry_grade_from_last_digit(spark):
    got = one_col(spark, ["DLI20", "DLI21", "DLI22", "DLI27", "none", None], lambda c: bucket_by_last_digit(c, rules.RETRY_GRADE_BY_DIGIT, "A"))
    assert got == ["C", "B", "B", "A", "C", "A"]


def test_grade_cut_points_are_inclusive(spark):
    df = spark.createDataFrame([(0.80, 2023), (0.81, 2023), (0.0, 1999), (0.97, None), (0.99, 2026)], "p double, y int")
    band = band_by_group("p", "y", rules.GRADE_CUTS, rules.DEFAULT_GRADE_CUTS, rules.GRADE_LABELS, "F")
    assert [r[0] for r in df.select(band).collect()] == ["A", "B", "A", "C", "F"]


def test_rounded_ratio_half_up(spark):
    df = spark.createDataFrame([(1, 32), (2, 1), (1, 8), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2, factor=100, precision=12)).collect()]
    assert got == [Decimal("3.13"), Decimal("200.00"), Decimal("12.50"), None]


def test_run_time_is_a_literal_timestamp(spark):
    ts = datetime(2027, 1, 1)
    assert spark.range(1).select(F.lit(ts).cast("timestamp")).first()[0] == ts
