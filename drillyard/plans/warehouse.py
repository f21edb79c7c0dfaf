"""The cadet warehouse as a graph of lazily built DataFrames.

``CadetWarehouse`` holds the six raw feeds and a run time and exposes every
cleaned table, star-schema table and intermediate result as a cached property.
Nothing runs until a result is written or collected; properties only build
(and memoize) logical plans, so reports that share a cleaned table share its
plan.

The end-to-end pipeline (``plans.pipeline``) writes each layer and rebuilds the
next layer from what was written, which cuts the lineage between layers.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.operators.joins import detect_hot_keys
from drillyard.plans import gold, silver
from drillyard.session import COMPRESSION
from drillyard.sources.feeds import read_feeds

# Run time used when a job is started without one, so that repeated runs on
# the same input produce identical tables. Override per run with the
# ``drillyard.run_ts`` session setting (ISO text) or the ``run_ts`` argument.
DEFAULT_RUN_TS = datetime(2027, 1, 1, 0, 0, 0)
RUN_TS_CONF = "drillyard.run_ts"


def run_time(spark: SparkSession, run_ts: datetime | None = None) -> datetime:
    """The run time of a job: the argument, else the session setting, else
    ``DEFAULT_RUN_TS``."""
    if run_ts is not None:
        return run_ts
    configured = spark.conf.get(RUN_TS_CONF, None)
    if configured:
        return datetime.fromisoformat(configured)
    return DEFAULT_RUN_TS


# Tables of the cleaned and star layers; other tables a warehouse writes are
# intermediate results and go to the store's ``_work`` folder.
LAYER_TABLES = {
    "registration", "ncc_unit", "attendance", "camp_details", "certificate_results", "rank_details",
    "dim_cadet", "dim_rank", "dim_certificate", "dim_camp", "dim_date", "fct_attendance",
    "fct_camp_participation", "fct_rank_assignment", "fct_certificate_achievement",
    "agg_cadet_annual_metrics", "agg_unit_summary",
}


def table(build):
    """Memoize a table of the warehouse and, when the warehouse has a
    ``store`` folder, write it there once as Parquet and read it back.

    Writing cuts the lineage: later tables plan against a scan of the written
    table instead of the whole upstream plan, and a lost executor only loses
    work since the last written table.
    """

    @wraps(build)
    def wrapper(self):
        df = build(self)
        if self.store is not None:
            name = build.__name__
            path = f"{self.store}/{name}" if name in LAYER_TABLES else f"{self.store}/_work/{name}"
            df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
            df = self.spark.read.parquet(path)
        return df

    return cached_property(wrapper)


class CadetWarehouse:
    """All warehouse tables derived from six raw feeds at one run time.

    ``store``: optional folder (on the shared file system) where each table is
    written the first time it is needed; without it tables stay lazy plans.
    """

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], run_ts: datetime, store: str | None = None):
        self.spark = spark
        self.feeds = feeds
        self.run_ts = run_ts
        self.store = store

    @classmethod
    def from_source(
        cls,
        spark: SparkSession,
        source_dir: str,
        fmt: str = "parquet",
        run_ts: datetime | None = None,
        store: str | None = None,
    ) -> CadetWarehouse:
        return cls(spark, read_feeds(spark, source_dir, fmt), run_time(spark, run_ts), store)

    # ---- cleaned layer -------------------------------------------------
    @cached_property
    def hot_cadets(self) -> list[tuple]:
        """Cadet ids holding a large share of attendance (for example a
        placeholder roll-call account); their joins go through a broadcast."""
        if "attendance" in self.feeds:
            ids = self.feeds["attendance"].select(F.trim("dli_number").alias("dli_number"))
        else:
            ids = self.attendance.select("dli_number")
        return detect_hot_keys(ids, ["dli_number"])

    @cached_property
    def hot_marks(self) -> list[tuple]:
        """Attendance ids holding a large share of the raw rows."""
        return detect_hot_keys(self.feeds["attendance"].select(F.trim("attendance_id").alias("attendance_id")), ["attendance_id"])

    @cached_property
    def raw_marks(self) -> int:
        """Rows of the attendance feed, by which its shuffles are sized."""
        return self.feeds["attendance"].count()

    @table
    def registration(self) -> DataFrame:
        return silver.clean_registration(self.feeds["registration"], self.run_ts)

    @table
    def ncc_unit(self) -> DataFrame:
        return silver.clean_unit(self.feeds["ncc_unit"], self.run_ts)

    @cached_property
    def attendance_survivors(self) -> DataFrame:
        """One raw row per attendance id."""
        return silver.attendance_survivors(self.feeds["attendance"], self.hot_marks, self.raw_marks)

    @table
    def attendance_marks(self) -> DataFrame:
        """One standardized mark per attendance id, before the unit and date
        rules; stored for reports that read it more than once."""
        return silver.standardize_attendance(self.attendance_survivors)

    @table
    def attendance(self) -> DataFrame:
        marks = silver.standardize_attendance(self.attendance_survivors)
        return silver.clean_attendance(marks, self.ncc_unit, self.run_ts, self.hot_cadets, self.raw_marks)

    @table
    def camp_details(self) -> DataFrame:
        return silver.clean_camps(self.feeds["camp_details"], self.run_ts)

    @table
    def rank_candidates(self) -> DataFrame:
        return silver.rank_candidates(self.feeds["rank_details"], self.ncc_unit)

    @table
    def rank_details(self) -> DataFrame:
        return silver.promotion_only(self.rank_candidates, self.run_ts)

    @table
    def certificate_year_repair(self) -> DataFrame:
        return silver.certificate_year_repair(self.feeds["certificate_results"], self.ncc_unit)

    @table
    def attendance_rate(self) -> DataFrame:
        return silver.attendance_rate(self.attendance)

    @table
    def certificate_scores(self) -> DataFrame:
        return silver.certificate_scores(self.certificate_year_repair, self.attendance_rate)

    @table
    def certificate_score_rank(self) -> DataFrame:
        return silver.certificate_score_rank(self.certificate_scores)

    @table
    def certificate_grades(self) -> DataFrame:
        return silver.certificate_grades(self.certificate_score_rank, self.certificate_year_repair)

    @table
    def certificate_retries(self) -> DataFrame:
        return silver.certificate_retries(self.certificate_grades)

    @table
    def certificate_results(self) -> DataFrame:
        return silver.clean_certificates(self.certificate_grades, self.certificate_retries, self.run_ts)

    def cleaned(self) -> dict[str, DataFrame]:
        """The six cleaned tables, keyed by table name."""
        return {
            "registration": self.registration,
            "ncc_unit": self.ncc_unit,
            "attendance": self.attendance,
            "camp_details": self.camp_details,
            "certificate_results": self.certificate_results,
            "rank_details": self.rank_details,
        }

    # ---- star schema ---------------------------------------------------
    @table
    def dim_rank(self) -> DataFrame:
        return gold.dim_rank(self.spark)

    @table
    def dim_certificate(self) -> DataFrame:
        return gold.dim_certificate(self.spark)

    @table
    def dim_camp(self) -> DataFrame:
        return gold.dim_camp(self.spark)

    @table
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark)

    @table
    def dim_cadet(self) -> DataFrame:
        return gold.build_dim_cadet(
            self.registration, self.ncc_unit, self.attendance, self.camp_details,
            self.rank_details, self.certificate_results, self.run_ts,
        )

    @table
    def fct_attendance(self) -> DataFrame:
        return gold.build_fct_attendance(self.attendance, self.dim_cadet, self.run_ts, self.hot_cadets)

    @table
    def fct_camp_participation(self) -> DataFrame:
        return gold.build_fct_camp_participation(self.camp_details, self.dim_cadet, self.dim_camp, self.run_ts)

    @table
    def fct_rank_assignment(self) -> DataFrame:
        return gold.build_fct_rank_assignment(self.rank_details, self.dim_cadet, self.dim_rank, self.run_ts)

    @table
    def fct_certificate_achievement(self) -> DataFrame:
        return gold.build_fct_certificate_achievement(
            self.certificate_results, self.dim_cadet, self.dim_certificate, self.run_ts
        )

    @table
    def agg_cadet_annual_metrics(self) -> DataFrame:
        return gold.build_agg_cadet_annual_metrics(
            self.fct_attendance, self.fct_camp_participation, self.fct_rank_assignment,
            self.dim_cadet, self.run_ts,
        )

    @table
    def agg_unit_summary(self) -> DataFrame:
        return gold.build_agg_unit_summary(
            self.dim_cadet, self.agg_cadet_annual_metrics, self.fct_rank_assignment, self.run_ts
        )

    def star(self) -> dict[str, DataFrame]:
        """The eleven star-schema tables, keyed by table name."""
        return {
            "dim_cadet": self.dim_cadet,
            "dim_rank": self.dim_rank,
            "dim_certificate": self.dim_certificate,
            "dim_camp": self.dim_camp,
            "dim_date": self.dim_date,
            "fct_attendance": self.fct_attendance,
            "fct_camp_participation": self.fct_camp_participation,
            "fct_rank_assignment": self.fct_rank_assignment,
            "fct_certificate_achievement": self.fct_certificate_achievement,
            "agg_cadet_annual_metrics": self.agg_cadet_annual_metrics,
            "agg_unit_summary": self.agg_unit_summary,
        }
