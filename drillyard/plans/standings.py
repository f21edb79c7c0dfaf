"""Figures that compare cadets and units: turnout for dashboards, honour rolls, the award
shortlist and statistics for publication."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.operators.metrics import rounded_ratio
from drillyard.plans import rules
from drillyard.plans.gold import is_active
from drillyard.session import save_table

#: Two to this power is the size of a distinct-count sketch; its error is about 0.8 %.
SKETCH_SIZE = 14


# ---- turnout ------------------------------------------------------------------


def turnout_summary(attendance: DataFrame, unit: DataFrame) -> DataFrame:
    """Per unit, directorate and month: marks and a sketch of the cadets marked, from which
    every larger area and period can be had without the marks."""
    per_cadet = attendance.groupBy("dli_number", F.trunc("parade_date", "month").alias("month")).agg(F.count("*").alias("marks"))
    marked = per_cadet.join(unit.select("dli_number", "unit", "directorate"), "dli_number")
    return marked.groupBy("unit", "directorate", "month").agg(F.sum("marks").alias("marks"), F.hll_sketch_agg("dli_number", F.lit(SKETCH_SIZE)).alias("cadets"))


def turnout_rollup(summary: DataFrame) -> DataFrame:
    """Marks and approximate distinct cadets per unit, directorate and corps, each by month,
    quarter and year, by merging the sketches of ``turnout_summary``."""
    areas = {"unit": F.col("unit"), "directorate": F.col("directorate"), "corps": F.lit(None).cast("string")}
    levels = [
        F.struct(F.lit(level).alias("area_level"), area.alias("area"), F.lit(period).alias("period_level"), F.trunc("month", period).alias("period_start"))
        for level, area in areas.items()
        for period in ("month", "quarter", "year")
    ]
    rows = summary.select(F.explode(F.array(*levels)).alias("level"), "marks", "cadets").select("level.*", "marks", "cadets")
    merged = rows.groupBy("area_level", "area", "period_level", "period_start").agg(F.sum("marks").alias("marks"), F.hll_union_agg("cadets").alias("cadets"))
    return merged.select("area_level", "area", "period_level", "period_start", "marks", F.hll_sketch_estimate("cadets").cast("double").alias("approx_cadets"))


# ---- rankings -----------------------------------------------------------------


def honour_roll(rates: DataFrame, unit: DataFrame, places: int = 10) -> DataFrame:
    """The best cadets of each unit and year by attendance rate, then by Present marks.
    Equals share a place, and all of them are listed."""
    # Rows past the last place are dropped before the shuffle, so a large unit doesn't meet in one task.
    best = Window.partitionBy("unit", "year").orderBy(F.desc("att_rate"), F.desc("present_rows"))
    ranked = rates.join(unit.select("dli_number", "unit"), "dli_number").withColumn("place", F.rank().over(best)).filter(F.col("place") <= places)
    return ranked.select("unit", "year", "place", "dli_number", "att_rate", "present_rows")


#: What candidates for an award are compared in; in the last one less is better.
MERITS = ["present_days", "certificates", "camps", "rank_level"]


def award_candidates(unit: DataFrame, attendance: DataFrame, current_ranks: DataFrame, attempts: DataFrame, camps: DataFrame) -> DataFrame:
    """Active cadets with marks: present_share, present_days, rank_level, certificates (types
    passed) and camps."""
    present = F.col("attendance_status") == "Present"
    daily = attendance.groupBy("dli_number", "parade_date").agg(F.count("*").alias("marks"), F.count_if(present).alias("present"))
    marks = daily.groupBy("dli_number").agg(F.sum("marks").alias("marks"), F.sum("present").alias("present"), F.count_if(F.col("present") > 0).alias("present_days"))
    passed = attempts.filter(F.col("certificate_type").isin("A", "B", "C") & F.col("grade").isin("A", "B", "C"))
    passed = passed.groupBy("dli_number").agg(F.count_distinct("certificate_type").alias("certificates"))
    attended = camps.groupBy("dli_number").agg(F.count("*").alias("camps"))
    found = unit.filter(is_active() == 1).select("dli_number", "unit").join(marks, "dli_number")
    for other in (current_ranks.select("dli_number", "current_level"), passed, attended):
        found = found.join(other, "dli_number", "left")
    return found.select(
        "dli_number", "unit", rounded_ratio("present", "marks", 4, precision=10).alias("present_share"), "present_days",
        F.coalesce("current_level", F.lit(rules.RANK_DEFAULT_LEVEL)).cast("int").alias("rank_level"),
        F.coalesce("certificates", F.lit(0)).cast("long").alias("certificates"), F.coalesce("camps", F.lit(0)).cast("long").alias("camps"),
    )


def _unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The profiles that none of this task beats."""
    best = None
    for rows in batches:
        rows = rows if best is None else pd.concat([best, rows])
        # A row can only be beaten by one that sorts before it.
        rows = rows.sort_values(list(rows.columns), ascending=[c == "rank_level" for c in rows.columns], ignore_index=True)
        merit = rows.assign(rank_level=-rows["rank_level"]).astype("float64").to_numpy()
        kept: list[int] = []
        for i in range(len(merit)):
            if not (merit[kept] >= merit[i]).all(axis=1).any():
                kept.append(i)
        best = rows.iloc[kept]
    if best is not None:
        yield best


def unbeaten(candidates: DataFrame) -> DataFrame:
    """Candidates whom no other beats, that is equals or surpasses in all five merits and
    surpasses in one. Equal candidates don't beat each other.

    Of the candidates alike in four merits only the best in the fifth can be left, whatever
    their number. Each task then finds its own unbeaten profiles, and only these meet. There
    are never more than combinations of ranks, certificates, camps and days."""
    candidates = save_table(candidates, "award_candidates")  # read twice
    profiles = candidates.groupBy(*MERITS).agg((F.max("present_share") * 10_000).cast("long").alias("share"))
    local = profiles.select("share", *MERITS).mapInPandas(_unbeaten, "share long, present_days long, certificates long, camps long, rank_level int")
    best = save_table(local.coalesce(1).mapInPandas(_unbeaten, local.schema), "unbeaten")
    best = best.withColumn("present_share", (F.col("share") / F.lit(10_000)).cast("decimal(10,4)")).drop("share")
    found = candidates.join(best, ["present_share", *MERITS], "left_semi")
    return found.select("dli_number", "unit", "present_share", "present_days", "rank_level", "certificates", "camps")


# ---- publication --------------------------------------------------------------

_LEVELS = [["directorate", "unit", "gender", "birth_year"], ["directorate", "unit", "gender"], ["directorate", "gender"], ["directorate"], []]


def public_statistics(dim_cadet: DataFrame, minimum: int = 5) -> DataFrame:
    """Cadets, camps and attendance records of groups with at least ``minimum`` cadets.
    Those of smaller groups are grouped anew, among themselves, by fewer columns each time;
    if too few are left in the end, they are left out."""
    counts = ["cadets", "camps", "attendance_records"]
    rows = dim_cadet.select(
        "directorate", "unit", "gender", F.year("date_of_birth").alias("birth_year"), F.lit(1).alias("cadets"),
        F.col("total_camp_count").alias("camps"), F.col("total_attendance_records").alias("attendance_records"),
    )
    published = []
    for level, columns in enumerate(_LEVELS, start=1):
        grouped = rows.groupBy(*columns).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        grouped = save_table(grouped, "public_statistics") if level == 1 else grouped
        missing = [F.lit(None).cast("int" if c == "birth_year" else "string").alias(c) for c in _LEVELS[0] if c not in columns]
        published.append(grouped.filter(F.col("cadets") >= minimum).select(F.lit(level).alias("level"), "*", *missing).select("level", *_LEVELS[0], *counts))
        rows = grouped.filter(F.col("cadets") < minimum)
    return reduce(DataFrame.unionByName, published)
