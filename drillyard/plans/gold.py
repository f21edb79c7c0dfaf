"""The star schema: seed and calendar dimensions, the cadet dimension, four
facts and two summary tables.

Surrogate keys are dense (1..n) and follow the natural key, so a rerun on the
same input produces identical tables. They are assigned with the chunked
numbering of ``operators.scan.dense_index``; no table is funnelled through a
single task. Seed dimensions are tiny literal tables and are broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from drillyard.functions import age_in_years, calendar_attributes, date_key, indicator_flag, normalized
from drillyard.operators.joins import lookup_key, skew_split_join
from drillyard.operators.metrics import distinct_days, rounded_ratio
from drillyard.operators.scan import dense_index
from drillyard.plans import rules


def _ts(run_ts: datetime, name: str):
    return F.lit(run_ts).cast("timestamp").alias(name)


def seed_dimension(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    """A literal lookup table with fixed ids."""
    return spark.createDataFrame(rows, schema)


def dim_rank(spark: SparkSession) -> DataFrame:
    """The eight cadet ranks; level 1 is the highest."""
    schema = StructType(
        [
            StructField("rank_id", IntegerType(), False),
            StructField("rank_name", StringType(), False),
            StructField("rank_level", IntegerType(), False),
            StructField("rank_description", StringType(), True),
        ]
    )
    return seed_dimension(spark, rules.DIM_RANK_ROWS, schema)


def dim_certificate(spark: SparkSession) -> DataFrame:
    """The three certificate stages with fixed ids."""
    schema = StructType(
        [
            StructField("certificate_id", IntegerType(), False),
            StructField("certificate_name", StringType(), False),
            StructField("certificate_level", IntegerType(), False),
            StructField("requirements", StringType(), True),
            StructField("typical_year", IntegerType(), True),
        ]
    )
    return seed_dimension(spark, rules.DIM_CERTIFICATE_ROWS, schema)


def dim_camp(spark: SparkSession) -> DataFrame:
    """The seven known camp types with mandatory flag and typical duration."""
    schema = StructType(
        [
            StructField("camp_id", IntegerType(), False),
            StructField("camp_type", StringType(), False),
            StructField("camp_description", StringType(), True),
            StructField("is_mandatory", IntegerType(), True),
            StructField("typical_duration_days", IntegerType(), True),
        ]
    )
    return seed_dimension(spark, rules.DIM_CAMP_ROWS, schema)


def date_spine(spark: SparkSession, start: str, end: str, name: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name)
    )


def dim_date(spark: SparkSession, start: str = rules.CALENDAR_START, end: str = rules.CALENDAR_END) -> DataFrame:
    """Calendar dimension with ``yyyyMMdd`` integer keys."""
    cal = calendar_attributes(date_spine(spark, start, end), "calendar_date")
    return cal.select(
        "date_id", "calendar_date", "day_of_week", "day_name", "week_of_year", "month",
        "month_name", "quarter", "year", "is_weekend",
    )


def current_rank(ranks: DataFrame) -> DataFrame:
    """Per cadet with cleaned rank rows: the rank of the latest dated row
    (undated rows count only when nothing is dated; ties go to the higher rank,
    i.e. lower level, then the smaller code), its level, the latest date and
    the number of rows. One aggregate with map-side combining per cadet."""
    level = F.expr(
        "CASE rank_name "
        + " ".join(f"WHEN '{r}' THEN {i}" for i, r in enumerate(rules.RANK_LEVELS, start=1))
        + f" ELSE {rules.RANK_DEFAULT_LEVEL} END"
    )
    best = F.min(
        F.struct(
            F.col("assigned_date").isNull().alias("undated"),
            (-F.unix_date("assigned_date")).alias("neg_day"),
            level.alias("level"),
            F.col("rank_name").alias("rank_name"),
        )
    )
    return ranks.groupBy("dli_number").agg(
        best.alias("__best"),
        F.max("assigned_date").alias("latest_rank_date"),
        F.count(F.lit(1)).alias("ranks_held"),
    ).select(
        "dli_number",
        F.col("__best.rank_name").alias("current_rank"),
        F.col("__best.level").cast("int").alias("current_level"),
        "latest_rank_date",
        "ranks_held",
    )


def certificate_status(registration: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per registered cadet: whether any B and any C certificate row exists
    (whatever its grade), attempts (retries included) and passes."""
    per_cadet = certificates.groupBy("dli_number").agg(
        F.max(F.col("certificate_type") == "B").alias("__has_b"),
        F.max(F.col("certificate_type") == "C").alias("__has_c"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(
            F.col("grade").isNotNull() & ~F.col("grade").isin(rules.NOT_PASSED)
        ).alias("passed"),
    )
    joined = registration.select("dli_number").join(per_cadet, "dli_number", "left")

    def done(c: str):
        return F.when(F.coalesce(F.col(c), F.lit(False)), "Completed").otherwise("Not Completed")

    return joined.select(
        "dli_number",
        done("__has_b").alias("b_certificate_status"),
        done("__has_c").alias("c_certificate_status"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
    )


def is_active(status: str = "enrollment_status"):
    """0 for completed, passed-out and withdrawn cadets; 1 otherwise,
    Inactive and NULL included."""
    return F.when(normalized(status).isin(rules.INACTIVE_STATUSES), 0).otherwise(1)


def build_dim_cadet(
    registration: DataFrame,
    unit: DataFrame,
    attendance: DataFrame,
    camps: DataFrame,
    ranks: DataFrame,
    certificates: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """One row per registered cadet: registration and unit attributes, age at
    enrolment, current rank, certificate statuses, activity counters and an
    active flag. Counters come straight from the cleaned tables, so the
    dimension is written once, complete."""
    u = unit.drop("dwh_create_date")
    r = registration.drop("dwh_create_date")
    base = r.join(u, "dli_number", "left")
    rank = current_rank(ranks).select("dli_number", "current_rank", "latest_rank_date")
    status = certificate_status(registration, certificates).select(
        "dli_number", "b_certificate_status", "c_certificate_status"
    )
    camp_counts = camps.groupBy("dli_number").agg(F.count(F.lit(1)).alias("__camps"))
    att_counts = attendance.groupBy("dli_number").agg(F.count(F.lit(1)).alias("__marks"))
    d = (
        base.join(rank, "dli_number", "left")
        .join(status, "dli_number", "left")
        .join(camp_counts, "dli_number", "left")
        .join(att_counts, "dli_number", "left")
    )
    d = d.select(
        "dli_number", "full_name", "gender", "date_of_birth",
        age_in_years("date_of_birth", "joining_date", run_ts.year).alias("age_at_enrollment"),
        "aadhaar_number", "email", "mobile_number", "alternate_mobile_number", "city", "state",
        "pincode", "father_name", "mother_name", "college", "course", "college_roll_number",
        "unit", "directorate", "group_name", "squadron", "cadet_year", "joining_date",
        "enrollment_status",
        F.coalesce("current_rank", F.lit(rules.DEFAULT_RANK)).alias("current_rank"),
        "latest_rank_date", "b_certificate_status", "c_certificate_status",
        F.coalesce("__camps", F.lit(0)).cast("int").alias("total_camp_count"),
        F.coalesce("__marks", F.lit(0)).cast("int").alias("total_attendance_records"),
        is_active().alias("is_active"),
        _ts(run_ts, "created_date"),
        _ts(run_ts, "updated_date"),
    )
    # Only the ids are sorted for their numbers, not the wide rows.
    numbers = dense_index(registration.select("dli_number"), ["dli_number"], "cadet_id")
    return d.join(numbers, "dli_number").select("cadet_id", *d.columns)


def _cadet_ids(dim_cadet: DataFrame) -> DataFrame:
    return dim_cadet.select("dli_number", "cadet_id")


def build_fct_attendance(attendance: DataFrame, dim_cadet: DataFrame, run_ts: datetime, hot=None) -> DataFrame:
    """One row per cleaned attendance mark with cadet and date keys and 0/1
    flags, numbered by source attendance id."""
    marks = attendance.select(
        "attendance_id", "dli_number", "parade_date", "attendance_status",
        indicator_flag("late", ["Yes"]).alias("is_late"), indicator_flag("excused", ["Yes"]).alias("is_excused"),
    )
    # Numbered first, so that the join moves a number in place of the source id and leaves each cadet's marks together.
    f = dense_index(marks, ["attendance_id"], "__id").drop("attendance_id")
    f = skew_split_join(f, _cadet_ids(dim_cadet), ["dli_number"], "left", hot)
    return f.select(
        F.col("__id").alias("attendance_id"),
        "dli_number",
        "cadet_id",
        "parade_date",
        date_key("parade_date").alias("parade_date_id"),
        "attendance_status",
        "is_late",
        "is_excused",
        _ts(run_ts, "created_date"),
    )


def build_fct_camp_participation(camps: DataFrame, dim_cadet: DataFrame, dim_camp_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Camp participation with cadet and camp-type keys; camps of unknown
    cadets keep a NULL cadet key."""
    f = camps.filter(F.col("dli_number").isNotNull()).join(_cadet_ids(dim_cadet), "dli_number", "left")
    f = lookup_key(f, dim_camp_df, "camp_type", "camp_type", "camp_id", "camp_type_id")
    f = dense_index(f, ["camp_id"], "camp_participation_id")
    return f.select(
        "camp_participation_id", "dli_number", "cadet_id", "camp_type", "camp_location", "camp_year",
        "camp_type_id", F.lit(1).alias("is_completed"), _ts(run_ts, "created_date"),
    )


def build_fct_rank_assignment(ranks: DataFrame, dim_cadet: DataFrame, dim_rank_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Rank assignments with cadet, rank and date keys and a current-rank
    flag (every row on the cadet's latest date; undated rows get 0)."""
    r = ranks.filter(F.col("dli_number").isNotNull())
    latest = r.groupBy("dli_number").agg(F.max("assigned_date").alias("__latest"))
    f = r.join(latest, "dli_number", "left").join(_cadet_ids(dim_cadet), "dli_number", "left")
    f = lookup_key(f, dim_rank_df, "rank_name", "rank_name", "rank_id", "__rank_key")
    f = dense_index(f, ["rank_id"], "rank_assignment_id")
    return f.select(
        "rank_assignment_id", "dli_number", "cadet_id", "rank_name",
        F.col("__rank_key").alias("rank_id"),
        "assigned_date",
        date_key("assigned_date").alias("assigned_date_id"),
        F.lit(None).cast("int").alias("days_in_rank"),
        F.when(F.col("assigned_date") == F.col("__latest"), 1).otherwise(0).alias("is_current_rank"),
        _ts(run_ts, "created_date"),
    )


def build_fct_certificate_achievement(certificates: DataFrame, dim_cadet: DataFrame, dim_certificate_df: DataFrame, run_ts: datetime, keep=()) -> DataFrame:
    """Every certificate attempt, failures and retries included, with cadet
    and certificate keys and a pass flag. ``keep`` names further columns to copy."""
    f = certificates.filter(F.col("dli_number").isNotNull()).join(_cadet_ids(dim_cadet), "dli_number", "left")
    f = lookup_key(f, dim_certificate_df, "certificate_type", "certificate_name", "certificate_id", "__cert_key")
    f = dense_index(f, ["certificate_id"], "certificate_achievement_id")
    return f.select(
        "certificate_achievement_id", "dli_number", "cadet_id", "certificate_type",
        F.col("__cert_key").alias("certificate_id"),
        "grade", "passing_year",
        indicator_flag("grade", rules.NOT_PASSED, negate=True, on_null=0).alias("is_passed"),
        _ts(run_ts, "created_date"),
        *keep,
    )


def build_agg_cadet_annual_metrics(
    fct_attendance: DataFrame,
    fct_camps: DataFrame,
    fct_ranks: DataFrame,
    dim_cadet: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Per cadet and year with attendance: distinct parade days, status
    counts, the attendance percentage (decimal(5,2); NULL from 1000 on since
    it cannot be stored), and camps and ranks in that year."""
    a = fct_attendance.filter(F.col("cadet_id").isNotNull()).groupBy(
        "cadet_id", F.year("parade_date").alias("year")
    ).agg(
        distinct_days("parade_date").alias("total_parades"),
        F.count_if(F.col("attendance_status") == "Present").alias("present_count"),
        F.count_if(F.col("attendance_status") == "Absent").alias("absent_count"),
        F.count_if(F.col("attendance_status") == "Leave").alias("leave_count"),
    )
    camps = fct_camps.filter(F.col("cadet_id").isNotNull()).groupBy(
        "cadet_id", F.col("camp_year").alias("year")
    ).agg(F.count(F.lit(1)).alias("camps_attended"))
    ranks = fct_ranks.filter(F.col("cadet_id").isNotNull()).groupBy(
        "cadet_id", F.year("assigned_date").alias("year")
    ).agg(F.count(F.lit(1)).alias("ranks_held"))
    pct = rounded_ratio("present_count", "total_parades", 2, factor=100, precision=20)
    m = (
        a.join(camps, ["cadet_id", "year"], "left")
        .join(ranks, ["cadet_id", "year"], "left")
        .join(_cadet_ids(dim_cadet), "cadet_id", "left")
        .withColumn("__pct", pct)
    )
    m = dense_index(m, ["cadet_id", "year"], "cadet_metric_id")
    return m.select(
        "cadet_metric_id", "cadet_id", "dli_number", F.col("year").cast("int").alias("year"),
        F.col("total_parades").cast("int").alias("total_parades"),
        F.col("present_count").cast("int").alias("present_count"),
        F.col("absent_count").cast("int").alias("absent_count"),
        F.col("leave_count").cast("int").alias("leave_count"),
        F.when(F.col("__pct") < rules.PERCENT_LIMIT, F.col("__pct"))
        .cast("decimal(5,2)")
        .alias("attendance_percentage"),
        F.coalesce("camps_attended", F.lit(0)).cast("int").alias("camps_attended"),
        F.coalesce("ranks_held", F.lit(0)).cast("int").alias("ranks_held"),
        _ts(run_ts, "created_date"),
    )


def build_agg_unit_summary(
    dim_cadet: DataFrame,
    annual: DataFrame,
    fct_ranks: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Per unit, directorate and squadron (NULLs forming groups): cadet
    counts, the unweighted mean of each cadet's latest-year attendance
    percentage (0 without one) and the rank facts of the unit and squadron."""
    latest = annual.groupBy("cadet_id").agg(
        F.max_by("attendance_percentage", "year").alias("__latest_pct")
    )
    cadets = dim_cadet.select("cadet_id", "unit", "directorate", "squadron", "is_active").join(
        latest, "cadet_id", "left"
    )
    hundredths = (F.coalesce(F.col("__latest_pct"), F.lit(0)) * 100).cast("long")
    groups = cadets.groupBy("unit", "directorate", "squadron").agg(
        F.count(F.lit(1)).alias("total_cadets"),
        F.sum("is_active").alias("active_cadets"),
        F.count_if(F.col("is_active") == 0).alias("completed_cadets"),
        F.sum(hundredths).alias("__pct_sum"),
    )
    ranks = (
        fct_ranks.filter(F.col("cadet_id").isNotNull())
        .join(dim_cadet.select("cadet_id", "unit", "squadron"), "cadet_id")
        .filter(F.col("unit").isNotNull() & F.col("squadron").isNotNull())
        .groupBy("unit", "squadron")
        .agg(F.count(F.lit(1)).alias("__ranks"))
    )
    s = groups.join(ranks, ["unit", "squadron"], "left").withColumn(
        "__avg", rounded_ratio("__pct_sum", "total_cadets", 0, precision=20) / 100
    )
    s = dense_index(s, ["unit", "directorate", "squadron"], "unit_metric_id")
    return s.select(
        "unit_metric_id", "unit", "directorate", "squadron",
        F.col("total_cadets").cast("int").alias("total_cadets"),
        F.col("active_cadets").cast("int").alias("active_cadets"),
        F.col("completed_cadets").cast("int").alias("completed_cadets"),
        F.col("__avg").try_cast("decimal(5,2)").alias("avg_attendance_percentage"),
        F.coalesce("__ranks", F.lit(0)).cast("int").alias("total_ranks_assigned"),
        _ts(run_ts, "created_date"),
    )
