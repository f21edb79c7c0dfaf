"""The cleaned layer: one keyed, standardized table per raw feed.

Each function takes raw DataFrames (bound to the feed schemas) and returns the
cleaned DataFrame. Survivors are chosen per trimmed key by an explicit, total
ordering that ends with every raw column in file order, so results never
depend on row order or partitioning.

Attendance, ranks and certificates read the *cleaned* unit table, and
certificate grades read the *cleaned* attendance table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions import (
    map_closed,
    map_prefix,
    map_synonyms,
    normalize_email,
    normalize_phone,
    normalized,
    ordinal_level,
    parse_date,
    trimmed,
    yes_no,
)
from drillyard.operators.dedup import dedup_by_order, raw_tiebreak
from drillyard.operators.grading import (
    band_by_group,
    bucket_by_last_digit,
    percent_rank_desc,
    score_with_fallback,
)
from drillyard.operators.joins import join_known, more_tasks, spread_join
from drillyard.operators.metrics import rounded_ratio
from drillyard.operators.scan import running
from drillyard.plans import rules

KEY = "__key"


def _stamp(run_ts: datetime):
    return F.lit(run_ts).cast("timestamp").alias("dwh_create_date")


def _keyed(raw: DataFrame, key: str) -> DataFrame:
    """Raw rows with a non-NULL trimmed key in ``__key``."""
    return raw.withColumn(KEY, trimmed(key)).filter(F.col(KEY).isNotNull())


def registration_survivors(raw: DataFrame) -> DataFrame:
    """One raw registration row per trimmed id: the smallest normalized
    full_name (NULL first), then the smallest raw values of the other columns in
    file order."""
    return dedup_by_order(
        _keyed(raw, "dli_number"),
        [KEY],
        [normalized("full_name").asc_nulls_first(), *raw_tiebreak(raw.columns, "full_name")],
    )


def clean_registration_columns() -> list:
    """The cleaned values of a raw registration row."""
    return [
        F.col(KEY).alias("dli_number"),
        trimmed("full_name").alias("full_name"),
        map_synonyms("gender", rules.GENDER).alias("gender"),
        parse_date("date_of_birth").alias("date_of_birth"),
        trimmed("aadhaar_number").alias("aadhaar_number"),
        normalize_email("email").alias("email"),
        normalize_phone("mobile_number").alias("mobile_number"),
        normalize_phone("alternate_mobile_number").alias("alternate_mobile_number"),
        trimmed("city").alias("city"),
        trimmed("state").alias("state"),
        trimmed("pincode").alias("pincode"),
        trimmed("father_name").alias("father_name"),
        trimmed("mother_name").alias("mother_name"),
        map_synonyms("college", rules.COLLEGE).alias("college"),
        trimmed("course").alias("course"),
        trimmed("college_roll_number").alias("college_roll_number"),
    ]


def clean_registration(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """One cleaned registration per cadet id: gender and college spellings
    merged, dates parsed, phones reduced to their last ten digits, emails
    lower-cased, other text trimmed."""
    return registration_survivors(raw).select(*clean_registration_columns(), _stamp(run_ts))


def enrollment_priority(status: str = "enrollment_status"):
    """Survivorship priority of an enrolment status: Active 1 ... Inactive 5,
    anything else (NULL included) 6."""
    return ordinal_level(
        normalized(status),
        [s.upper() for s in rules.ENROLLMENT_STATUS],
        rules.ENROLLMENT_OTHER_PRIORITY,
    )


def unit_survivors(raw: DataFrame) -> DataFrame:
    """One raw unit row per trimmed id: best enrolment status, then highest
    cadet_year (NULL last), then the smallest raw values in file order."""
    return dedup_by_order(
        _keyed(raw, "dli_number"),
        [KEY],
        [
            enrollment_priority().asc(),
            F.col("cadet_year").desc_nulls_last(),
            *raw_tiebreak(raw.columns),
        ],
    )


def clean_unit_columns(s: DataFrame) -> list:
    return [
        F.col(KEY).alias("dli_number"),
        trimmed("unit").alias("unit"),
        trimmed("directorate").alias("directorate"),
        trimmed("group_name").alias("group_name"),
        map_prefix("squadron", rules.SQUADRON_PREFIXES).alias("squadron"),
        F.col("cadet_year"),
        parse_date("joining_date").alias("joining_date"),
        map_synonyms(
            "enrollment_status", {s: [s.upper()] for s in rules.ENROLLMENT_STATUS}
        ).alias("enrollment_status"),
    ]


def clean_unit(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """One cleaned unit enrolment per cadet id."""
    s = unit_survivors(raw)
    return s.select(*clean_unit_columns(s), _stamp(run_ts))


def attendance_order(raw_columns) -> list:
    """Survivor order among versions of one attendance id: the largest
    normalized status by code point (NULL last), then the smallest raw values of
    the other columns."""
    return [normalized("attendance_status").desc_nulls_last(), *raw_tiebreak(raw_columns, "attendance_status")]


def attendance_survivors(raw: DataFrame, hot=None, rows: int | None = None) -> DataFrame:
    """One raw row per trimmed attendance id. ``hot`` lists the ids with very many rows
    in a large feed of so many ``rows``."""
    if hot is not None and not hot:
        # Dealt out before the key is added, so that no row carries its id twice.
        key = trimmed("attendance_id")
        raw, hot = raw.filter(key.isNotNull()).repartition(*more_tasks(raw, rows), key), None
    return dedup_by_order(_keyed(raw, "attendance_id"), [KEY], attendance_order(raw.columns), hot, rows)


def standardize_attendance(s: DataFrame, keep=()) -> DataFrame:
    """Cleaned columns of surviving attendance rows (before the unit rule), and those
    named in ``keep``."""
    return s.select(
        F.col(KEY).alias("attendance_id"),
        trimmed("dli_number").alias("dli_number"),
        parse_date("parade_date").alias("parade_date"),
        map_closed("attendance_status", rules.ATTENDANCE_STATUS, rules.ATTENDANCE_DEFAULT).alias(
            "attendance_status"
        ),
        yes_no("late_status").alias("late"),
        yes_no("excused_leave").alias("excused"),
        *keep,
    )


def apply_joining_rule(marks: DataFrame, unit: DataFrame, hot=None, rows: int | None = None) -> DataFrame:
    """Keep marks of cadets with a cleaned unit row and a joining date, dated
    on or after joining. ``hot`` optionally names heavy cadet ids, ``rows`` the number of marks."""
    joined_units = unit.filter(F.col("joining_date").isNotNull()).select(
        "dli_number", "joining_date"
    )
    kept = spread_join(
        marks.filter(F.col("parade_date").isNotNull()), joined_units, ["dli_number"], ["attendance_id"], hot, rows
    )
    return kept.filter(F.col("parade_date") >= F.col("joining_date")).drop("joining_date")


def clean_attendance(marks: DataFrame, unit: DataFrame, run_ts: datetime, hot=None, rows: int | None = None) -> DataFrame:
    """The standardized surviving ``marks`` of enrolled cadets that are dated on
    or after their joining date."""
    # The flags are joined as truth values, which take less room in a shuffle than words.
    kept = apply_joining_rule(marks.withColumns({c: F.col(c) == "Yes" for c in ("late", "excused")}), unit, hot, rows)
    late, excused = (F.when(F.col(c), "Yes").otherwise("No").alias(c) for c in ("late", "excused"))
    return kept.select("attendance_id", "dli_number", "parade_date", "attendance_status", late, excused, _stamp(run_ts))


def camp_survivors(raw: DataFrame) -> DataFrame:
    return dedup_by_order(
        _keyed(raw, "camp_id"),
        [KEY],
        [normalized("camp_type").desc_nulls_last(), *raw_tiebreak(raw.columns, "camp_type")],
    )


def clean_camps(raw: DataFrame, run_ts: datetime) -> DataFrame:
    """Deduplicated camps with conformed types and corrected locations; camps
    of unknown cadets (and NULL cadet ids) are kept."""
    s = camp_survivors(raw)
    return s.select(
        F.col(KEY).alias("camp_id"),
        trimmed("dli_number").alias("dli_number"),
        map_synonyms("camp_type", rules.CAMP_TYPE).alias("camp_type"),
        map_synonyms("camp_location", rules.CAMP_LOCATION).alias("camp_location"),
        F.col("camp_year"),
        _stamp(run_ts),
    )


def rank_level(c: str = "rank_name"):
    """Rank level: SUO 1 (highest) to CDT 8; unknown codes 8."""
    return ordinal_level(c, rules.RANK_LEVELS, rules.RANK_DEFAULT_LEVEL)


def rank_survivors(raw: DataFrame) -> DataFrame:
    return dedup_by_order(
        _keyed(raw, "rank_id"),
        [KEY],
        [F.col("assigned_date").desc_nulls_last(), *raw_tiebreak(raw.columns)],
    )


def rank_candidates(raw: DataFrame, unit: DataFrame) -> DataFrame:
    """Surviving rank rows of enrolled cadets with conformed codes, early dates
    moved up to the joining date (NULL dates stay NULL) and their level: the
    input of the promotion-only rule."""
    return rank_candidates_from_survivors(rank_survivors(raw), unit)


def rank_candidates_from_survivors(survivors: DataFrame, unit: DataFrame) -> DataFrame:
    """As ``rank_candidates``, from already deduplicated raw rank rows."""
    s = survivors.select(
        F.col(KEY).alias("rank_id"),
        trimmed("dli_number").alias("dli_number"),
        map_synonyms("rank_name", rules.RANK_NAME, fallback="upper").alias("rank_name"),
        parse_date("assigned_date").alias("__date"),
    )
    joined = s.join(unit.select("dli_number", "joining_date"), "dli_number", "inner")
    return joined.select(
        "rank_id",
        "dli_number",
        "rank_name",
        F.when(F.col("__date") < F.col("joining_date"), F.col("joining_date"))
        .otherwise(F.col("__date"))
        .alias("assigned_date"),
        rank_level().alias("level"),
    )


def with_best_previous_level(candidates: DataFrame) -> DataFrame:
    """Add ``best_previous_level``: the smallest level among the cadet's
    earlier rows, ordered by assigned_date (NULL first) then rank_id."""
    return running(
        candidates,
        ["dli_number"],
        ["assigned_date", "rank_id"],
        {"best_previous_level": ("min", F.col("level"))},
        exclusive=True,
    )


def clean_ranks(raw: DataFrame, unit: DataFrame, run_ts: datetime) -> DataFrame:
    """Promotion-only rank timeline of the cleaned enrolled cadets."""
    return promotion_only(rank_candidates(raw, unit), run_ts)


def promotion_only(candidates: DataFrame, run_ts: datetime) -> DataFrame:
    """Keep a rank row when it is the cadet's first or strictly better than
    every earlier row, so demotions and repeats are removed."""
    scanned = with_best_previous_level(candidates)
    kept = scanned.filter(
        F.col("best_previous_level").isNull() | (F.col("level") < F.col("best_previous_level"))
    )
    return kept.select("rank_id", "dli_number", "rank_name", "assigned_date", _stamp(run_ts))


def certificate_survivors(raw: DataFrame) -> DataFrame:
    return dedup_by_order(
        _keyed(raw, "certificate_id"),
        [KEY],
        [F.col("passing_year").desc_nulls_last(), *raw_tiebreak(raw.columns)],
    )


def certificate_year_repair(raw: DataFrame, unit: DataFrame) -> DataFrame:
    """Deduplicated attempts with conformed stage codes and passing years
    forced into joining, A, B, C order.

    A takes the joining year; B moves to joining+1 when not after joining; C
    moves to one after the cadet's latest repaired B (or joining+1 without a
    B) when not after it. Other stages keep their year, and so does any row
    whose comparison involves a NULL. Unknown and NULL cadet ids stay.
    """
    s = certificate_survivors(raw).select(
        F.col(KEY).alias("certificate_id"),
        trimmed("dli_number").alias("dli_number"),
        map_synonyms("certificate_type", rules.CERTIFICATE_TYPE, fallback="upper").alias(
            "certificate_type"
        ),
        F.col("passing_year").alias("raw_year"),
    )
    years = unit.select("dli_number", F.year("joining_date").alias("join_year"))
    j = join_known(s, years, "dli_number")
    t, raw_year, join_year = F.col("certificate_type"), F.col("raw_year"), F.col("join_year")
    b_year = F.when(raw_year <= join_year, join_year + 1).otherwise(raw_year)
    j = j.withColumn("__b_year", F.when(t == "B", b_year))
    latest_b = (
        j.filter((t == "B") & F.col("dli_number").isNotNull())
        .groupBy("dli_number")
        .agg(F.max("__b_year").alias("__latest_b"))
    )
    j = join_known(j, latest_b, "dli_number")
    b = F.coalesce(F.col("__latest_b"), join_year + 1)
    c_year = F.when(raw_year <= b, b + 1).otherwise(raw_year)
    repaired = (
        F.when(t == "A", join_year)
        .when(t == "B", F.col("__b_year"))
        .when(t == "C", c_year)
        .otherwise(raw_year)
    )
    return j.select(
        "certificate_id", "dli_number", "certificate_type", "raw_year", "join_year",
        repaired.cast("int").alias("passing_year"),
    )


def attendance_rate(attendance: DataFrame) -> DataFrame:
    """Per cadet and year: Present rows over all rows (repeated marks on one
    day all count), rounded half up to four decimals."""
    agg = attendance.groupBy("dli_number", F.year("parade_date").alias("year")).agg(
        F.count_if(F.col("attendance_status") == "Present").alias("present_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return agg.withColumn("att_rate", rounded_ratio("present_rows", "total_rows", 4, precision=10))


def certificate_scores(repaired: DataFrame, rates: DataFrame) -> DataFrame:
    """Score each repaired attempt by the cadet's attendance rate in its
    passing year (or the id-digit fallback, which outranks every real rate)."""
    r = rates.select(
        "dli_number", F.col("year").alias("passing_year"), F.col("att_rate").alias("__rate")
    )
    scored = join_known(repaired, r, "dli_number", "passing_year")
    return scored.select("certificate_id", "dli_number", "passing_year", score_with_fallback("__rate", "dli_number").alias("score"))


def certificate_score_rank(scored: DataFrame) -> DataFrame:
    """Percent-rank scored attempts within their passing year, all stages together."""
    ranked = percent_rank_desc(scored, "passing_year", "score", "pct_rank")
    return ranked.select("certificate_id", "dli_number", "passing_year", "score", "pct_rank")


def certificate_grades(scored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Grade each attempt from its yearly percent rank and that year's
    inclusive cut points; the source grade is never used."""
    grade = band_by_group(
        "pct_rank", "passing_year", rules.GRADE_CUTS, rules.DEFAULT_GRADE_CUTS,
        rules.GRADE_LABELS, rules.FAIL_GRADE,
    )
    return scored.join(repaired.select("certificate_id", "certificate_type"), "certificate_id").select(
        "certificate_id", "dli_number", "certificate_type", "passing_year", grade.alias("grade")
    )


def certificate_retries(grades: DataFrame) -> DataFrame:
    """One passing retry in the following year for every failed attempt,
    graded from the last digit of the cadet id."""
    return grades.filter(F.col("grade") == rules.FAIL_GRADE).select(
        F.concat(F.col("certificate_id"), F.lit(rules.RETRY_SUFFIX)).alias("certificate_id"),
        "dli_number",
        "certificate_type",
        (F.col("passing_year") + 1).alias("passing_year"),
        bucket_by_last_digit("dli_number", rules.RETRY_GRADE_BY_DIGIT, rules.RETRY_DEFAULT_GRADE).alias(
            "grade"
        ),
    )


def clean_certificates(grades: DataFrame, retries: DataFrame, run_ts: datetime) -> DataFrame:
    """The cleaned certificate table: graded attempts plus their retries."""
    return grades.unionByName(retries).withColumn("dwh_create_date", _stamp(run_ts))
