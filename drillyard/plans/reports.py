"""Analytic reports over the cleaned and star-schema tables.

Reports that combine attendance with unit attributes aggregate attendance per
cadet first (map-side combined), and only then join the small per-cadet result
to the unit table. That keeps the heavy placeholder account from dragging its
marks through a join, and shuffles one row per cadet and period instead of one
row per mark.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.operators.joins import more_tasks, skew_split_join
from drillyard.operators.metrics import distinct_days, rounded_ratio, share
from drillyard.operators.scan import next_value, running
from drillyard.plans import rules
from drillyard.plans.gold import current_rank, is_active

def _present():
    return F.col("attendance_status") == "Present"


def _absent():
    return F.col("attendance_status") == "Absent"


def _passed(grade: str = "grade"):
    return F.col(grade).isNotNull() & ~F.col(grade).isin(rules.NOT_PASSED)


# ---- attendance ---------------------------------------------------------------


def cadet_year_attendance_rate(attendance: DataFrame) -> DataFrame:
    """Per cadet and year: Present rows over all rows (four decimals)."""
    from drillyard.plans.silver import attendance_rate

    return attendance_rate(attendance)


def cadet_year_attendance_percentage(attendance: DataFrame) -> DataFrame:
    """Per cadet and year: distinct parade days, Present and Absent marks and
    Present marks per parade day as a percentage (two decimals, uncapped)."""
    agg = attendance.groupBy("dli_number", F.year("parade_date").alias("year")).agg(
        distinct_days("parade_date").alias("total_parades"),
        F.count_if(_present()).alias("present_count"),
        F.count_if(_absent()).alias("absent_count"),
    )
    return agg.withColumn(
        "attendance_percentage",
        rounded_ratio("present_count", "total_parades", 2, factor=100, precision=12),
    )


def cadet_latest_attendance(percentages: DataFrame) -> DataFrame:
    """Per cadet: percentage and parades of the cadet's latest year with
    attendance, and how many years have attendance."""
    return percentages.groupBy("dli_number").agg(
        F.max("year").alias("latest_year"),
        F.max_by("attendance_percentage", "year").alias("latest_percentage"),
        F.max_by("total_parades", "year").alias("latest_parades"),
        F.count(F.lit(1)).alias("years_attended"),
    )


def low_attendance_cadets(latest: DataFrame, unit: DataFrame, threshold: float = 75.0) -> DataFrame:
    """Active enrolled cadets whose latest-year percentage is below
    ``threshold``."""
    active = unit.filter(is_active() == 1).select("dli_number", "unit", "squadron", "enrollment_status")
    low = latest.filter(F.col("latest_percentage") < F.lit(threshold))
    return low.join(active, "dli_number").select(
        "dli_number", "unit", "squadron", "enrollment_status", "latest_year", "latest_percentage"
    )


def absence_streaks(attendance: DataFrame) -> DataFrame:
    """Per cadet: marks, the longest and the current run of consecutive
    Absent marks (ordered by parade date, then attendance id) and the last
    parade date.

    Positions come from chunked running counts, so even an account with a
    large share of all marks is scanned in parallel. For an Absent row,
    ``position - absent_position`` is constant along a run of consecutive
    Absent rows, which turns runs into ordinary groups.
    """
    marks = attendance.select(
        "dli_number", "parade_date", "attendance_id", _absent().cast("int").alias("__absent")
    )
    pos = running(
        marks,
        ["dli_number"],
        ["parade_date", "attendance_id"],
        {"__pos": ("sum", F.lit(1)), "__apos": ("sum", F.col("__absent"))},
    )
    runs = (
        pos.filter(F.col("__absent") == 1)
        .groupBy("dli_number", (F.col("__pos") - F.col("__apos")).alias("__run"))
        .agg(F.count(F.lit(1)).alias("__len"), F.max("__pos").alias("__end"))
    )
    totals = attendance.groupBy("dli_number").agg(
        F.count(F.lit(1)).alias("marks"), F.max("parade_date").alias("last_parade_date")
    )
    # Only a cadet's last run can reach its last mark, so one row per cadet is joined.
    streaks = runs.groupBy("dli_number").agg(
        F.max("__len").alias("__longest"), F.max(F.struct("__end", "__len")).alias("__last")
    )
    current = F.when(F.col("__last.__end") == F.col("marks"), F.col("__last.__len"))
    return totals.join(streaks, "dli_number", "left").withColumn("__current", current).select(
        "dli_number",
        "marks",
        F.coalesce("__longest", F.lit(0)).cast("long").alias("longest_absent_streak"),
        F.coalesce("__current", F.lit(0)).cast("long").alias("current_absent_streak"),
        "last_parade_date",
    )


def attendance_percentage_anomalies(attendance: DataFrame) -> DataFrame:
    """Cadet-years with more Present rows than distinct parade days, with the
    exact percentage and the busiest day's number of marks."""
    # Nearly every mark has a day of its own, so adding up before the shuffle would only fill memory.
    marks = attendance.select("dli_number", "parade_date", _present().alias("__is_present"))
    dealt = marks.repartition(*more_tasks(marks, marks.count()), "dli_number", "parade_date")
    days = dealt.groupBy("dli_number", "parade_date").agg(
        F.count(F.lit(1)).alias("__marks"), F.count_if("__is_present").alias("__present")
    )
    years = days.groupBy("dli_number", F.year("parade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_parades"),
        F.sum("__present").alias("present_count"),
        F.max("__marks").alias("max_marks_per_day"),
    )
    return years.filter(F.col("present_count") > F.col("total_parades")).select(
        "dli_number", "year", "total_parades", "present_count",
        (F.col("present_count") * 100.0 / F.col("total_parades")).alias("percentage"),
        "max_marks_per_day",
    )


def _cadet_period_marks(attendance: DataFrame, period) -> DataFrame:
    """Attendance pre-aggregated per cadet and period: marks, Present, late
    and excused counts (one row per cadet-period)."""
    return attendance.groupBy("dli_number", period.alias("period")).agg(
        F.count(F.lit(1)).alias("marks"),
        F.count_if(_present()).alias("present_marks"),
        F.count_if(F.col("late") == "Yes").alias("late_marks"),
        F.count_if(F.col("excused") == "Yes").alias("excused_marks"),
    )


def unit_monthly_turnout(attendance: DataFrame, unit: DataFrame) -> DataFrame:
    """Per unit and month: marks, Present marks, distinct cadets marked and
    the Present share."""
    per = _cadet_period_marks(attendance, F.trunc("parade_date", "month"))
    j = per.join(unit.select("dli_number", "unit"), "dli_number")
    return j.groupBy("unit", F.col("period").alias("month")).agg(
        F.sum("marks").alias("marks"),
        F.sum("present_marks").alias("present_marks"),
        F.count(F.lit(1)).alias("cadets"),
    ).withColumn("present_share", share("present_marks", "marks"))


def unit_attendance_trend(turnout: DataFrame) -> DataFrame:
    """``unit_monthly_turnout`` with the Present share of the calendar month before, the
    change since then, and 1 in ``is_falling`` where it fell. Without marks in the month
    before there is nothing to compare with."""
    before = Window.partitionBy("unit").orderBy("month")
    last = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("present_share").over(before))
    return turnout.select("unit", "month", "marks", "present_share", last.alias("previous_share")).withColumns(
        {
            "share_change": F.col("present_share") - F.col("previous_share"),
            "is_falling": F.coalesce(F.col("present_share") < F.col("previous_share"), F.lit(False)).cast("int"),
        }
    )


def unit_punctuality(attendance: DataFrame, unit: DataFrame) -> DataFrame:
    """Per unit and year: marks and the shares flagged late and excused."""
    per = _cadet_period_marks(attendance, F.year("parade_date"))
    j = per.join(unit.select("dli_number", "unit"), "dli_number")
    return j.groupBy("unit", F.col("period").alias("year")).agg(
        F.sum("marks").alias("marks"),
        F.sum("late_marks").alias("late_marks"),
        F.sum("excused_marks").alias("excused_marks"),
    ).withColumns(
        {"late_share": share("late_marks", "marks"), "excused_share": share("excused_marks", "marks")}
    )


def attendance_by_weekday(attendance: DataFrame) -> DataFrame:
    """Marks and Present share by weekday (1 Sunday to 7 Saturday)."""
    return attendance.groupBy(F.dayofweek("parade_date").alias("day_of_week")).agg(
        F.first(F.date_format("parade_date", "EEEE")).alias("day_name"),
        F.count(F.lit(1)).alias("marks"),
        F.count_if(_present()).alias("present_marks"),
    ).withColumn("present_share", share("present_marks", "marks"))


def cohort_attendance_retention(attendance: DataFrame, unit: DataFrame) -> DataFrame:
    """Per joining-year cohort and calendar year: cohort members with any
    attendance that year, and their share of the cohort."""
    cohorts = unit.filter(F.col("joining_date").isNotNull()).select(
        "dli_number", F.year("joining_date").alias("cohort_year")
    )
    sizes = cohorts.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    years = attendance.select("dli_number", F.year("parade_date").alias("year")).distinct()
    attending = years.join(cohorts, "dli_number").groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("attending_cadets")
    )
    return attending.join(sizes, "cohort_year").select(
        "cohort_year", "year", "cohort_size", "attending_cadets",
        share("attending_cadets", "cohort_size").alias("retention"),
    )


def _null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    j = left.alias("l").join(right.alias("r"), cond, "full")
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return j.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        *[F.col(c) for c in others],
    )


def directorate_year_summary(attendance: DataFrame, camps: DataFrame, unit: DataFrame) -> DataFrame:
    """Per directorate and year: cadets marked, marks, Present marks and camp
    records (camps of cadets without a unit row are left out)."""
    dirs = unit.select("dli_number", "directorate")
    per = _cadet_period_marks(attendance, F.year("parade_date")).join(dirs, "dli_number")
    att = per.groupBy("directorate", F.col("period").alias("year")).agg(
        F.count(F.lit(1)).alias("cadets_marked"),
        F.sum("marks").alias("marks"),
        F.sum("present_marks").alias("present_marks"),
    )
    camp = (
        camps.join(dirs, "dli_number")
        .groupBy("directorate", F.col("camp_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("camps"))
    )
    j = _null_safe_full_join(att, camp, ["directorate", "year"])
    return j.select(
        "directorate",
        F.col("year").cast("int").alias("year"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cadets_marked", "marks", "present_marks", "camps")],
    )


def approx_unit_distinct_cadets(attendance: DataFrame, unit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per unit and year: a HyperLogLog estimate of distinct cadets marked
    (relative standard deviation ``rsd``) and the exact number of marks."""
    marks = attendance.select("dli_number", F.year("parade_date").alias("year"))
    j = skew_split_join(marks, unit.select("dli_number", "unit"), ["dli_number"])
    return j.groupBy("unit", "year").agg(
        F.approx_count_distinct("dli_number", rsd).cast("double").alias("approx_cadets"),
        F.count(F.lit(1)).alias("marks"),
    )


def approx_attendance_percentiles(percentages: DataFrame, unit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per directorate and year: approximate median and 90th percentile of
    cadet-year attendance percentages, and the exact number of values."""
    j = percentages.join(unit.select("dli_number", "directorate"), "dli_number")
    q = F.percentile_approx(F.col("attendance_percentage").cast("double"), [0.5, 0.9], accuracy)
    return j.groupBy("directorate", "year").agg(q.alias("__q"), F.count(F.lit(1)).alias("cadet_years")).select(
        "directorate", "year",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        "cadet_years",
    )


# ---- cadets, units and ranks -----------------------------------------------


def cadet_activity_counts(
    registration: DataFrame, attendance: DataFrame, camps: DataFrame, ranks: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Per registered cadet: cleaned attendance marks, Present marks, camps,
    rank rows and certificate rows (0 when none)."""
    att = attendance.groupBy("dli_number").agg(
        F.count(F.lit(1)).alias("attendance_records"), F.count_if(_present()).alias("present_records")
    )
    cmp = camps.groupBy("dli_number").agg(F.count(F.lit(1)).alias("camp_count"))
    rnk = ranks.groupBy("dli_number").agg(F.count(F.lit(1)).alias("rank_count"))
    crt = certificates.groupBy("dli_number").agg(F.count(F.lit(1)).alias("certificate_rows"))
    j = registration.select("dli_number")
    for t in (att, cmp, rnk, crt):
        j = j.join(t, "dli_number", "left")
    cols = ["attendance_records", "present_records", "camp_count", "rank_count", "certificate_rows"]
    return j.select("dli_number", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def cadet_current_rank(ranks: DataFrame) -> DataFrame:
    """Per cadet with rank history: current rank and level, latest rank date
    and number of rank rows."""
    return current_rank(ranks)


def unit_rank_counts(fct_ranks: DataFrame, dim_cadet: DataFrame) -> DataFrame:
    """Rank facts and distinct cadets per unit and squadron."""
    j = fct_ranks.filter(F.col("cadet_id").isNotNull()).select("cadet_id").join(
        dim_cadet.select("cadet_id", "unit", "squadron"), "cadet_id"
    )
    return j.groupBy("unit", "squadron").agg(
        F.count(F.lit(1)).alias("total_ranks"), F.count_distinct("cadet_id").alias("cadets")
    )


def rank_tenure(ranks: DataFrame, as_of: date) -> DataFrame:
    """Days in each kept rank: until the cadet's next kept rank, or until
    ``as_of`` for the current one (negative when ``as_of`` is earlier)."""
    dated = ranks.filter(F.col("assigned_date").isNotNull()).select(
        "rank_id", "dli_number", "rank_name", "assigned_date"
    )
    nxt = next_value(dated, ["dli_number"], ["assigned_date", "rank_id"], "assigned_date", "next_date")
    return nxt.select(
        "rank_id", "dli_number", "rank_name", "assigned_date", "next_date",
        F.datediff(F.coalesce("next_date", F.lit(as_of)), "assigned_date").cast("int").alias("days_in_rank"),
        F.when(F.col("next_date").isNull(), 1).otherwise(0).alias("is_current"),
    )


def rank_timeline_drops(scanned_candidates: DataFrame) -> DataFrame:
    """Rank rows removed by the promotion-only rule, as repeats (same level as
    the best earlier row) or demotions."""
    dropped = scanned_candidates.filter(
        F.col("best_previous_level").isNotNull() & (F.col("level") >= F.col("best_previous_level"))
    )
    return dropped.select(
        "rank_id", "dli_number", "rank_name", "assigned_date", "level", "best_previous_level",
        F.when(F.col("level") == F.col("best_previous_level"), "repeat").otherwise("demotion").alias("reason"),
    )


def promotion_time_by_level(ranks: DataFrame, unit: DataFrame) -> DataFrame:
    """Days from joining to each rank assignment, summarised per rank."""
    j = ranks.filter(F.col("assigned_date").isNotNull()).join(
        unit.filter(F.col("joining_date").isNotNull()).select("dli_number", "joining_date"), "dli_number"
    )
    days = F.datediff("assigned_date", "joining_date")
    return j.groupBy("rank_name").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("dli_number").alias("cadets"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.avg(days).cast("double").alias("avg_days"),
    )


def enrollment_age_profile(dim_cadet: DataFrame) -> DataFrame:
    """Registered cadets per unit and age at enrolment, with gender counts."""
    return dim_cadet.groupBy("unit", "age_at_enrollment").agg(
        F.count(F.lit(1)).alias("cadets"),
        F.count_if(F.col("gender") == "Female").alias("female"),
        F.count_if(F.col("gender") == "Male").alias("male"),
    )


def unit_gender_mix(registration: DataFrame, unit: DataFrame) -> DataFrame:
    """Cadets with both a registration and a unit row, per unit and gender."""
    j = registration.select("dli_number", "gender").join(unit.select("dli_number", "unit"), "dli_number")
    return j.groupBy("unit", "gender").agg(F.count(F.lit(1)).alias("cadets"))


def college_cadet_counts(dim_cadet: DataFrame) -> DataFrame:
    """Registered and active cadets per cleaned college name."""
    return dim_cadet.groupBy("college").agg(
        F.count(F.lit(1)).alias("cadets"), F.count_if(F.col("is_active") == 1).alias("active_cadets")
    )


def unit_current_rank_mix(dim_cadet: DataFrame) -> DataFrame:
    """Registered cadets per unit holding each current rank."""
    return dim_cadet.groupBy("unit", "current_rank").agg(F.count(F.lit(1)).alias("cadets"))


# ---- camps --------------------------------------------------------------------


def camp_location_year_counts(camps: DataFrame) -> DataFrame:
    """Camp records, distinct cadets and distinct camp types per corrected
    location and year."""
    return camps.groupBy("camp_location", "camp_year").agg(
        F.count(F.lit(1)).alias("camps"),
        F.count_distinct("dli_number").alias("cadets"),
        F.count_distinct("camp_type").alias("camp_types"),
    )


def camp_participation_by_type_year(camps: DataFrame, dim_camp: DataFrame) -> DataFrame:
    """Camp records and distinct cadets per camp type and year, with the
    type's mandatory flag (NULL for unknown types)."""
    agg = camps.groupBy("camp_type", "camp_year").agg(
        F.count(F.lit(1)).alias("camps"), F.count_distinct("dli_number").alias("cadets")
    )
    flags = F.broadcast(dim_camp.select(F.col("camp_type").alias("__t"), "is_mandatory"))
    return agg.join(flags, F.col("camp_type") == F.col("__t"), "left").drop("__t")


# ---- certificates -------------------------------------------------------------


def certificate_grade_distribution(certificates: DataFrame) -> DataFrame:
    """Rows per passing year, type and grade with the grade's share of its
    year and type."""
    agg = certificates.groupBy("passing_year", "certificate_type", "grade").agg(
        F.count(F.lit(1)).alias("attempts")
    )
    w = Window.partitionBy("passing_year", "certificate_type")
    return agg.withColumn("share", F.col("attempts") / F.sum("attempts").over(w))


def directorate_certificate_completion(registration: DataFrame, unit: DataFrame, status: DataFrame) -> DataFrame:
    """Per directorate: registered cadets and those who completed B and C."""
    j = registration.select("dli_number").join(unit.select("dli_number", "directorate"), "dli_number").join(
        status, "dli_number", "left"
    )
    agg = j.groupBy("directorate").agg(
        F.count(F.lit(1)).alias("cadets"),
        F.count_if(F.col("b_certificate_status") == "Completed").alias("b_completed"),
        F.count_if(F.col("c_certificate_status") == "Completed").alias("c_completed"),
    )
    return agg.withColumns({"b_rate": share("b_completed", "cadets"), "c_rate": share("c_completed", "cadets")})


def unit_certificate_pass_rate(fct_certificates: DataFrame, dim_cadet: DataFrame) -> DataFrame:
    """Attempts, passes and pass rate per unit, certificate type and year."""
    j = fct_certificates.filter(F.col("cadet_id").isNotNull()).join(
        dim_cadet.select("cadet_id", "unit"), "cadet_id"
    )
    agg = j.groupBy("unit", "certificate_type", "passing_year").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("is_passed").cast("long").alias("passed")
    )
    return agg.withColumn("pass_rate", share("passed", "attempts"))


def certificate_stage_progression(unit: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per joining-year cohort: cadets who reached and passed each stage."""
    stages = ("A", "B", "C")
    t = F.col("certificate_type")
    per_cadet = certificates.groupBy("dli_number").agg(
        *[F.max(t == s).alias(f"__r_{s}") for s in stages],
        *[F.max((t == s) & _passed()).alias(f"__p_{s}") for s in stages],
    )
    cohorts = unit.filter(F.col("joining_date").isNotNull()).select(
        "dli_number", F.year("joining_date").alias("cohort_year")
    )
    j = cohorts.join(per_cadet, "dli_number", "left")

    def flag(c: str):
        return F.count_if(F.coalesce(F.col(c), F.lit(False)))

    return j.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[flag(f"__r_{s}").alias(f"reached_{s.lower()}") for s in stages],
        *[flag(f"__p_{s}").alias(f"passed_{s.lower()}") for s in stages],
    )


def certificate_retry_summary(grades: DataFrame, retries: DataFrame) -> DataFrame:
    """Per passing year with failures: failed attempts and the grades of
    their next-year retries."""
    failed = grades.filter(F.col("grade") == rules.FAIL_GRADE).select(
        F.concat("certificate_id", F.lit(rules.RETRY_SUFFIX)).alias("__retry_id"), "passing_year"
    )
    r = retries.select(F.col("certificate_id").alias("__retry_id"), F.col("grade").alias("__retry_grade"))
    j = failed.join(r, "__retry_id", "left")
    g = F.col("__retry_grade")
    return j.groupBy("passing_year").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count_if(g == "A").alias("retry_a"),
        F.count_if(g == "B").alias("retry_b"),
        F.count_if(g == "C").alias("retry_c"),
    )


# ---- identities ---------------------------------------------------------------


def contact_values(registration: DataFrame) -> DataFrame:
    """(dli_number, kind, value) contact values: 12-digit aadhaar digits,
    non-empty cleaned emails and ten-digit cleaned mobiles."""
    aadhaar = F.regexp_replace("aadhaar_number", "[^0-9]", "")
    parts = [
        registration.select("dli_number", F.lit("aadhaar").alias("kind"), aadhaar.alias("value")).filter(
            F.length("value") == 12
        ),
        registration.select("dli_number", F.lit("email").alias("kind"), F.col("email").alias("value")).filter(
            F.col("value").isNotNull() & (F.col("value") != "")
        ),
        registration.select(
            "dli_number", F.lit("mobile").alias("kind"), F.col("mobile_number").alias("value")
        ).filter(F.col("value").rlike(r"^[0-9]{10}\z")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("dli_number").isNotNull())


def shared_contact_report(registration: DataFrame) -> DataFrame:
    """Contact values held by two or more cadet ids."""
    v = contact_values(registration)
    agg = v.groupBy("kind", "value").agg(
        F.count_distinct("dli_number").alias("cadets"),
        F.min("dli_number").alias("first_dli"),
        F.max("dli_number").alias("last_dli"),
    )
    return agg.filter(F.col("cadets") >= 2)
