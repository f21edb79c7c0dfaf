"""Job entry points: each takes a session and the folder holding the six raw
feeds and returns the job's result as a DataFrame.

Jobs in one session share one ``CadetWarehouse`` per (state of the feeds, run
time): its cleaned and star-schema tables are written once to a run folder under
the shared working folder (``spark.checkpoint.dir``) and read back by every later
job, the way a warehouse is built once and queried many times. When a feed's files
change, the next job builds them anew.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.operators.graph import connected_components
from drillyard.operators.joins import skew_split_join
from drillyard.plans import deliveries, feed_checks, forecast, gold, pipeline, profiles, reports, silver, standings, timelines
from drillyard.plans.pipeline import replace_table
from drillyard.plans.warehouse import CadetWarehouse, run_time
from drillyard.session import new_run_dir, read_if_any, warehouse_dir
from drillyard.sources.feeds import FEED_ORDER, read_feeds
from drillyard.streaming import feeds as streams

_WAREHOUSES: dict[tuple, CadetWarehouse] = {}


def _files(spark: SparkSession, *paths: str) -> list[tuple]:
    """Name, size and change time of the files under ``paths``, without reading them."""
    found = spark.read.format("binaryFile").load(list(paths)).select("path", "length", "modificationTime")
    return sorted(tuple(r) for r in found.collect())


def warehouse(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> CadetWarehouse:
    """The session's warehouse over ``source_dir`` at the job run time."""
    ts = run_time(spark, run_ts)
    key = (id(spark), spark.sparkContext.applicationId, source_dir, ts, tuple(_files(spark, *[f"{source_dir}/{name}.parquet" for name in FEED_ORDER])))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = CadetWarehouse.from_source(spark, source_dir, run_ts=ts, store=new_run_dir(spark, "tables"))
    return _WAREHOUSES[key]


# ---- cleaned layer ------------------------------------------------------------


def silver_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).registration


def silver_ncc_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).ncc_unit


def silver_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).attendance


def silver_camp_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).camp_details


def silver_rank_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).rank_details


def silver_certificate_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).certificate_results


def certificate_year_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).certificate_year_repair


def certificate_score_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).certificate_score_rank


def certificate_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).certificate_grades


def certificate_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).certificate_retries


# ---- star schema --------------------------------------------------------------


def dim_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_rank


def dim_certificate(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_certificate


def dim_camp(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_camp


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_date


def dim_cadet(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_cadet


def fct_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_attendance


def fct_camp_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_camp_participation


def fct_rank_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_rank_assignment


def fct_certificate_achievement(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fct_certificate_achievement


def agg_cadet_annual_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).agg_cadet_annual_metrics


def agg_unit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).agg_unit_summary


# ---- reports ------------------------------------------------------------------


def cadet_year_attendance_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).attendance_rate


def cadet_year_attendance_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cadet_year_attendance_percentage(warehouse(spark, source_dir).attendance)


def cadet_latest_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cadet_latest_attendance(cadet_year_attendance_percentage(spark, source_dir))


def low_attendance_cadets(spark: SparkSession, source_dir: str, threshold: float = 75.0) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.low_attendance_cadets(cadet_latest_attendance(spark, source_dir), w.ncc_unit, threshold)


def absence_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.absence_streaks(warehouse(spark, source_dir).attendance)


def attendance_percentage_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.attendance_percentage_anomalies(warehouse(spark, source_dir).attendance)


def attendance_rank_at_parade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each mark with the rank that the cadet held on that day."""
    w = warehouse(spark, source_dir)
    return timelines.rank_at_parade(w.attendance, w.rank_details)


def attendance_last_90_days(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Each cadet's share of Present marks over the last 90 days, at every parade day."""
    return timelines.recent_attendance(warehouse(spark, source_dir).attendance, days)


def cadet_dropout_forecast(spark: SparkSession, source_dir: str, as_of: date = date(2026, 12, 31)) -> DataFrame:
    """For each cadet with recent marks, the probability of staying away for the next 180 days."""
    return forecast.dropout_forecast(warehouse(spark, source_dir).attendance, as_of)


def warehouse_late_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marks with which later deliveries changed already published years of cadets."""
    w = warehouse(spark, source_dir)
    return timelines.late_marks(w.feeds["attendance"], spark.read.parquet(f"{source_dir}/attendance_deliveries.parquet"), w.ncc_unit)


def turnout_dashboard_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cadets per unit, directorate and corps by month, quarter and year."""
    w = warehouse(spark, source_dir)
    return standings.turnout_rollup(replace_table(spark, warehouse_dir(spark), "turnout_summary", standings.turnout_summary(w.attendance, w.ncc_unit)))


def unit_honour_roll(spark: SparkSession, source_dir: str, places: int = 10) -> DataFrame:
    """The ten cadets with the best attendance in each unit and year."""
    w = warehouse(spark, source_dir)
    return standings.honour_roll(w.attendance_rate, w.ncc_unit, places)


def award_shortlist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active cadets whom no other beats in attendance, rank, certificates and camps."""
    w = warehouse(spark, source_dir)
    attempts = w.certificate_grades.unionByName(w.certificate_retries)
    return standings.unbeaten(standings.award_candidates(w.ncc_unit, w.attendance, reports.cadet_current_rank(w.rank_details), attempts, w.camp_details))


def cadet_public_statistics(spark: SparkSession, source_dir: str, minimum: int = 5) -> DataFrame:
    """Cadet statistics in which no group is smaller than ``minimum``."""
    return standings.public_statistics(warehouse(spark, source_dir).dim_cadet, minimum)


def unit_monthly_turnout(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.unit_monthly_turnout(w.attendance, w.ncc_unit)


def unit_attendance_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unit_attendance_trend(unit_monthly_turnout(spark, source_dir))


def unit_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.unit_punctuality(w.attendance, w.ncc_unit)


def attendance_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.attendance_by_weekday(warehouse(spark, source_dir).attendance)


def cohort_attendance_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.cohort_attendance_retention(w.attendance, w.ncc_unit)


def directorate_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.directorate_year_summary(w.attendance, w.camp_details, w.ncc_unit)


def approx_unit_distinct_cadets(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.approx_unit_distinct_cadets(w.attendance, w.ncc_unit)


def approx_attendance_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.approx_attendance_percentiles(cadet_year_attendance_percentage(spark, source_dir), w.ncc_unit)


def cadet_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.cadet_activity_counts(w.registration, w.attendance, w.camp_details, w.rank_details, w.certificate_results)


def cadet_current_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cadet_current_rank(warehouse(spark, source_dir).rank_details)


def unit_rank_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.unit_rank_counts(w.fct_rank_assignment, w.dim_cadet)


def rank_tenure(spark: SparkSession, source_dir: str, as_of: date | None = None) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.rank_tenure(w.rank_details, as_of or w.run_ts.date())


def rank_timeline_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rank_timeline_drops(silver.with_best_previous_level(warehouse(spark, source_dir).rank_candidates))


def promotion_time_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.promotion_time_by_level(w.rank_details, w.ncc_unit)


def enrollment_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.enrollment_age_profile(warehouse(spark, source_dir).dim_cadet)


def unit_gender_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.unit_gender_mix(w.registration, w.ncc_unit)


def college_cadet_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.college_cadet_counts(warehouse(spark, source_dir).dim_cadet)


def unit_current_rank_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unit_current_rank_mix(warehouse(spark, source_dir).dim_cadet)


def camp_location_year_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.camp_location_year_counts(warehouse(spark, source_dir).camp_details)


def camp_participation_by_type_year(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.camp_participation_by_type_year(w.camp_details, w.dim_camp)


def certificate_grade_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.certificate_grade_distribution(warehouse(spark, source_dir).certificate_results)


def cadet_certificate_status(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return gold.certificate_status(w.registration, w.certificate_results)


def directorate_certificate_completion(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    status = gold.certificate_status(w.registration, w.certificate_results)
    return reports.directorate_certificate_completion(w.registration, w.ncc_unit, status)


def unit_certificate_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.unit_certificate_pass_rate(w.fct_certificate_achievement, w.dim_cadet)


def certificate_stage_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.certificate_stage_progression(w.ncc_unit, w.certificate_results)


def certificate_retry_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reports.certificate_retry_summary(w.certificate_grades, w.certificate_retries)


def shared_contact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shared_contact_report(warehouse(spark, source_dir).registration)


def _later_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/registration_versions.parquet")


def cadet_profile_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact values that differ between the forms of one cadet."""
    return profiles.profile_changes(warehouse(spark, source_dir).feeds["registration"], _later_forms(spark, source_dir))


def dim_cadet_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each cadet's registration with its dates, published as a table."""
    history = profiles.cadet_history(warehouse(spark, source_dir).registration, _later_forms(spark, source_dir))
    return replace_table(spark, warehouse_dir(spark), "dim_cadet_history", history)


def dim_cadet_rank_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rank and personal details that a cadet had on any day, published as a table."""
    versions = profiles.cadet_history(warehouse(spark, source_dir).registration, _later_forms(spark, source_dir))
    history = timelines.rank_history(rank_tenure(spark, source_dir), versions)
    return replace_table(spark, warehouse_dir(spark), "dim_cadet_rank_history", history)


def cadet_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cadet ids linked, directly or through a chain, by a shared aadhaar,
    email or mobile, with the cluster's smallest id and size."""
    links = reports.shared_contact_report(warehouse(spark, source_dir).registration).select("kind", "value")
    values = skew_split_join(reports.contact_values(warehouse(spark, source_dir).registration), links, ["kind", "value"])
    comps = connected_components(values, "dli_number", ["kind", "value"])
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        "dli_number", F.col("component").alias("cluster_id"), "cluster_size"
    )


# ---- raw-feed quality ---------------------------------------------------------


def feed_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_checks.feed_key_duplicates(warehouse(spark, source_dir).feeds)


def feed_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_checks.feed_null_keys(warehouse(spark, source_dir).feeds)


def feed_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_checks.feed_orphans(warehouse(spark, source_dir).feeds)


def feed_width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_checks.feed_width_violations(warehouse(spark, source_dir).cleaned())


def feed_date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_checks.feed_date_parse_failures(warehouse(spark, source_dir).feeds)


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_checks.spelling_variants(warehouse(spark, source_dir).feeds)


def silver_reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    scan = silver.with_best_previous_level(w.rank_candidates)
    return feed_checks.silver_reject_counts(w.feeds, w.attendance_marks, w.ncc_unit, scan, w.hot_cadets)


# ---- pipeline -----------------------------------------------------------------
# Feeds are Parquet or, with fmt="csv", comma-separated files.


def bronze_ingest(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return pipeline.bronze_ingest(spark, source_dir, warehouse_dir(spark), fmt)


def silver_build(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return pipeline.silver_build(spark, source_dir, warehouse_dir(spark), fmt)


def gold_build(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return pipeline.gold_build(spark, source_dir, warehouse_dir(spark), fmt)


def warehouse_run(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    return pipeline.run_warehouse(spark, source_dir, warehouse_dir(spark), fmt)


def add_delivery(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Add a folder with new rows of the six feeds to the warehouse that earlier deliveries
    built; rows per published table."""
    return deliveries.table_counts(deliveries.add_delivery(spark, read_feeds(spark, source_dir, fmt), f"{warehouse_dir(spark)}/deliveries"))


# ---- streaming ----------------------------------------------------------------
# Each call takes all files that arrived since the last one as one batch.


def _stream_dir(spark: SparkSession, feed_path: str) -> str:
    """Where the streams over a feed keep their state. It is the same for every call, so that
    a job started again goes on where the last one stopped, until a file that was read has
    changed or gone: then the streams start afresh."""
    root = f"{warehouse_dir(spark)}/streams/{hashlib.sha256(feed_path.encode()).hexdigest()[:16]}"
    schema = "start int, path string, length long, changed timestamp"
    seen = read_if_any(spark, f"{root}/files", schema).collect()
    start = max((r["start"] for r in seen), default=0)
    known = {tuple(r)[1:] for r in seen if r["start"] == start}
    now = set(_files(spark, feed_path))
    if not known <= now:
        start, known = start + 1, set()
    if now - known:
        spark.createDataFrame([(start, *f) for f in sorted(now - known)], schema).coalesce(1).write.mode("append").parquet(f"{root}/files")
    return f"{root}/{start}"


def unit_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unit feed read as a stream and upserted into the cleaned unit table."""
    path = f"{source_dir}/ncc_unit.parquet"
    return streams.run_unit_upsert(spark, path, _stream_dir(spark, path), files_per_batch=None)


def attendance_stream_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """The attendance feed read as a stream into the keyed cleaned table."""
    path = f"{source_dir}/attendance.parquet"
    return streams.attendance_stream_silver(spark, path, warehouse(spark, source_dir).ncc_unit, _stream_dir(spark, path), files_per_batch=None)


def attendance_stream_cadet_year_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cadet and year attendance counts maintained from the stream."""
    path = f"{source_dir}/attendance.parquet"
    return streams.attendance_stream_cadet_year_counts(spark, path, warehouse(spark, source_dir).ncc_unit, _stream_dir(spark, path), files_per_batch=None)


def attendance_stream_active_periods(spark: SparkSession, source_dir: str, gap_days: int = 90) -> DataFrame:
    """Each cadet's periods of active attendance maintained from the stream."""
    path = f"{source_dir}/attendance.parquet"
    return streams.attendance_stream_active_periods(spark, path, warehouse(spark, source_dir).ncc_unit, _stream_dir(spark, path), gap_days, files_per_batch=None)


def rank_stream_current_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rank per cadet maintained from the rank feed read as a stream."""
    path = f"{source_dir}/rank_details.parquet"
    return streams.rank_stream_current_rank(spark, path, warehouse(spark, source_dir).ncc_unit, _stream_dir(spark, path), files_per_batch=None)
