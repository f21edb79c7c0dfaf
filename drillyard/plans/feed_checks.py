"""Quality reports on the raw feeds and on what cleaning does to them.

All of them read the raw feeds (and, where the rule needs it, the cleaned
unit table) and summarise with aggregations; the per-feed results are unioned
into one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillyard.functions import date_shape, map_closed, map_prefix, map_synonyms, trimmed, yes_no
from drillyard.operators.joins import skew_split_join
from drillyard.operators.quality import check_widths
from drillyard.plans import rules, silver
from drillyard.sources.feeds import FEED_ORDER, FEEDS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_key_duplicates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Trimmed dedup keys held by two or more raw rows, with the number of
    rows and of distinct raw versions (NULL equal to NULL)."""
    parts = []
    for name in FEED_ORDER:
        raw, key = feeds[name], FEEDS[name].key
        keyed = raw.withColumn("key_value", trimmed(key)).filter(F.col("key_value").isNotNull())
        repeated = keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
        # Only rows of repeated keys are compared, so full rows of unique keys never move.
        row = F.struct(*[F.col(c) for c in raw.columns])
        versions = keyed.join(repeated.select("key_value"), "key_value", "left_semi").groupBy("key_value").agg(F.count_distinct(row).alias("versions"))
        agg = repeated.join(versions, "key_value")
        parts.append(agg.select(F.lit(name).alias("feed"), "key_value", "copies", "versions"))
    return _union(parts)


def _blank_count(c: str):
    return F.count_if(F.coalesce(trimmed(c), F.lit("")) == "")


def feed_null_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key (and, for feeds keyed otherwise, cadet id) is NULL or
    blank, per feed and column, next to the feed's row count."""
    parts = []
    for name in FEED_ORDER:
        raw, key = feeds[name], FEEDS[name].key
        cols = [key] + (["dli_number"] if key != "dli_number" else [])
        agg = raw.agg(F.count(F.lit(1)).alias("rows"), *[_blank_count(c).alias(f"n_{c}") for c in cols])
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_rows")) for c in cols]))
        parts.append(
            agg.select(F.lit(name).alias("feed"), rows.alias("r"), "rows").select(
                "feed", "r.column_name", "r.null_rows", "rows"
            )
        )
    return _union(parts)


def feed_orphans(feeds: dict[str, DataFrame]) -> DataFrame:
    """Trimmed cadet ids used by a feed that no unit row knows, with the
    number of the feed's rows carrying them."""
    known = feeds["ncc_unit"].select(trimmed("dli_number").alias("dli_number")).filter(
        F.col("dli_number").isNotNull()
    ).distinct()
    parts = []
    for name in FEED_ORDER:
        if name == "ncc_unit":
            continue
        used = (
            feeds[name]
            .select(trimmed("dli_number").alias("dli_number"))
            .filter(F.col("dli_number").isNotNull())
            .groupBy("dli_number")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(used.join(known, "dli_number", "left_anti").select(F.lit(name).alias("feed"), "dli_number", "rows"))
    return _union(parts)


def feed_width_violations(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Cleaned text values longer than the cleaned layer's declared widths,
    per table and column (one aggregation per table)."""
    parts = []
    for name, widths in rules.CLEANED_WIDTHS.items():
        v = check_widths(cleaned[name], widths)
        parts.append(v.select(F.lit(name).alias("table_name"), "column_name", "width", "violations", "max_length"))
    return _union(parts)


def feed_date_parse_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """How the raw date columns parse: ISO, day-first, unparsed or missing."""
    parts = []
    for name in FEED_ORDER:
        for col in FEEDS[name].date_columns:
            shape = date_shape(col)
            agg = feeds[name].agg(
                F.count(F.col(col)).alias("present"),
                F.count_if(shape == "iso").alias("iso"),
                F.count_if(shape == "day_first").alias("day_first"),
                F.count_if(shape == "unparsed").alias("unparsed"),
                F.count_if(shape == "missing").alias("missing"),
            )
            parts.append(
                agg.select(
                    F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                    "present", "iso", "day_first", "unparsed", "missing",
                )
            )
    return _union(parts)


def spelling_variants(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every raw spelling of each coded column, the value cleaning gives it
    and its row count."""
    specs = [
        ("registration", "gender", lambda c: map_synonyms(c, rules.GENDER)),
        ("registration", "college", lambda c: map_synonyms(c, rules.COLLEGE)),
        ("ncc_unit", "squadron", lambda c: map_prefix(c, rules.SQUADRON_PREFIXES)),
        ("ncc_unit", "enrollment_status", lambda c: map_synonyms(c, {s: [s.upper()] for s in rules.ENROLLMENT_STATUS})),
        ("attendance", "attendance_status", lambda c: map_closed(c, rules.ATTENDANCE_STATUS, rules.ATTENDANCE_DEFAULT)),
        ("attendance", "late_status", yes_no),
        ("attendance", "excused_leave", yes_no),
        ("camp_details", "camp_type", lambda c: map_synonyms(c, rules.CAMP_TYPE)),
        ("camp_details", "camp_location", lambda c: map_synonyms(c, rules.CAMP_LOCATION)),
        ("rank_details", "rank_name", lambda c: map_synonyms(c, rules.RANK_NAME, fallback="upper")),
        ("certificate_results", "certificate_type", lambda c: map_synonyms(c, rules.CERTIFICATE_TYPE, fallback="upper")),
    ]
    parts = []
    for table, col, rule in specs:
        counts = feeds[table].groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "raw_value",
                rule(F.col("raw_value")).alias("canonical"), "rows",
            )
        )
    return _union(parts)


def _reasons(feed: str, counts: dict[str, F.Column], source: DataFrame) -> DataFrame:
    agg = source.agg(*[c.alias(r) for r, c in counts.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("rows")) for r in counts]))
    return agg.select(rows.alias("x")).select(F.lit(feed).alias("feed"), "x.reason", "x.rows")


def silver_reject_counts(feeds: dict[str, DataFrame], marks: DataFrame, unit: DataFrame, rank_scan: DataFrame, hot=None) -> DataFrame:
    """Raw rows that do not reach each cleaned table, by the first reason
    that removes them: null_key, duplicate, orphan, no_date, before_joining,
    not_promotion. Only reasons with rows are listed. ``marks`` are the
    standardized attendance survivors."""
    parts = []
    for name in FEED_ORDER:
        raw, key = feeds[name], FEEDS[name].key
        k = trimmed(key)
        parts.append(
            _reasons(
                name,
                {
                    "null_key": F.count_if(k.isNull()),
                    "duplicate": F.count(k) - F.count_distinct(k),
                },
                raw,
            )
        )
    # Attendance survivors: unit and date rules.
    units = unit.select("dli_number", F.col("joining_date").alias("__join"), F.lit(True).alias("__known"))
    j = skew_split_join(marks, units, ["dli_number"], "left", hot)
    known = F.coalesce(F.col("__known"), F.lit(False))
    parts.append(
        _reasons(
            "attendance",
            {
                "orphan": F.count_if(~known),
                "no_date": F.count_if(known & (F.col("parade_date").isNull() | F.col("__join").isNull())),
                "before_joining": F.count_if(known & (F.col("parade_date") < F.col("__join"))),
            },
            j,
        )
    )
    # Rank survivors: unit rule, then the promotion-only rule.
    ranks = silver.rank_survivors(feeds["rank_details"]).select(trimmed("dli_number").alias("dli_number"))
    rank_known = ranks.join(unit.select("dli_number", F.lit(True).alias("__known")), "dli_number", "left")
    parts.append(
        _reasons("rank_details", {"orphan": F.count_if(F.col("__known").isNull())}, rank_known)
    )
    parts.append(
        _reasons(
            "rank_details",
            {
                "not_promotion": F.count_if(
                    F.col("best_previous_level").isNotNull() & (F.col("level") >= F.col("best_previous_level"))
                )
            },
            rank_scan,
        )
    )
    return _union(parts).filter(F.col("rows") > 0)
