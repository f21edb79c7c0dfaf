"""The end-to-end warehouse load: raw, cleaned and star layers.

Each layer is written to a fresh run folder, validated there, and only then
published by adding one row to a small table of published runs. Readers take a
layer's tables from the folder of its last row, so they see either the whole old
layer or the whole new one, in any session. A failed check, or a stop at any time
before that row, leaves the old layer in place. Every layer is rebuilt from what the
previous layer wrote, which cuts the lineage and means a restart simply reruns from
the feeds with identical results (all keys and run times are deterministic).

For SQL users the layers also appear as views in three databases, which are set after
a layer is published and can be set again from the published runs at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.operators.quality import check_foreign_key, check_not_null, check_unique, row_count_audit, violation_count
from drillyard.plans.feed_checks import feed_width_violations
from drillyard.plans.warehouse import CadetWarehouse, run_time
from drillyard.session import COMPRESSION, read_if_any
from drillyard.sources.feeds import FEED_ORDER, read_feeds

LAYERS = {"raw": "cadet_raw", "cleaned": "cadet_cleaned", "star": "cadet_star"}
#: The namespace of tables that are published one by one.
SINGLE = "cadet_tables"

CLEANED_KEYS = {
    "registration": "dli_number",
    "ncc_unit": "dli_number",
    "attendance": "attendance_id",
    "camp_details": "camp_id",
    "certificate_results": "certificate_id",
    "rank_details": "rank_id",
}

STAR_GROUPS = {
    "dim_cadet": "DIMENSIONS",
    "dim_rank": "DIMENSIONS",
    "dim_certificate": "DIMENSIONS",
    "dim_camp": "DIMENSIONS",
    "dim_date": "DIMENSIONS",
    "fct_attendance": "FACTS",
    "fct_camp_participation": "FACTS",
    "fct_rank_assignment": "FACTS",
    "fct_certificate_achievement": "FACTS",
    "agg_cadet_annual_metrics": "SUMMARIES",
    "agg_unit_summary": "SUMMARIES",
}


_PUBLISHED = "layer string, run_id string, tables array<string>, published_at timestamp"


class ValidationError(RuntimeError):
    """A layer failed its checks and was not published."""


def create_layers(spark: SparkSession) -> None:
    """Create the namespaces if absent."""
    for db in (*LAYERS.values(), SINGLE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def _write_layer(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every table of a layer to ``folder`` (replacing what a previous
    attempt of the same run left) and return scans of the written tables."""
    written = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
        written[name] = spark.read.parquet(path)
    return written


def publish(spark: SparkSession, root: str, layer: str, run_id: str, names: Iterable[str]) -> None:
    """Make the run's tables the layer's published ones: one row in one file, which
    Spark moves into place as its last step."""
    row = (layer, run_id, list(names), datetime.now(timezone.utc).replace(tzinfo=None))
    marker = spark.createDataFrame([row], _PUBLISHED).coalesce(1)
    marker.write.mode("append").parquet(f"{root}/published")
    show_layer(spark, root, layer)


def published(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame]:
    """The layer's published tables by name; none before the first run."""
    runs = read_if_any(spark, f"{root}/published", _PUBLISHED)
    last = runs.filter(F.col("layer") == layer).agg(F.max(F.struct("published_at", "run_id", "tables"))).first()[0]
    return {n: spark.read.parquet(f"{_layer_folder(root, last['run_id'], layer)}/{n}") for n in last["tables"]} if last else {}


def show_layer(spark: SparkSession, root: str, layer: str) -> None:
    """Set the views of a layer's namespace to its published tables."""
    for name, df in published(spark, root, layer).items():
        path = df.inputFiles()[0].rsplit("/", 1)[0]
        spark.sql(f"CREATE OR REPLACE VIEW {LAYERS.get(layer, SINGLE)}.{name} AS SELECT * FROM parquet.`{path}`")


def validate_and_publish(
    spark: SparkSession, root: str, layer: str, run_id: str, written: Mapping[str, DataFrame], checks
) -> None:
    """Publish the written tables of a layer only if every check is empty;
    otherwise raise and leave the previously published tables in place."""
    bad = violation_count(checks)
    if bad:
        raise ValidationError(f"{layer} layer has {bad} violations; nothing published")
    publish(spark, root, layer, run_id, written)


def replace_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the table ``name``, in place of what was published under that name."""
    create_layers(spark)
    run_id = _run_id()
    written = _write_layer(spark, {name: df}, _layer_folder(root, run_id, name))
    publish(spark, root, name, run_id, written)
    return written[name]


def _layer_folder(root: str, run_id: str, layer: str) -> str:
    return f"{root}/runs/{run_id}/{layer}"


def load_raw(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str, run_id: str) -> dict[str, DataFrame]:
    """Write the raw feeds as read (no trimming, no dedup) and publish them."""
    folder = _layer_folder(root, run_id, "raw")
    written = _write_layer(spark, {n: feeds[n] for n in FEED_ORDER}, folder)
    publish(spark, root, "raw", run_id, written)
    return written


def load_cleaned(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, run_id: str, run_ts: datetime) -> dict[str, DataFrame]:
    """Clean the raw layer, check every key is non-NULL and unique, publish."""
    folder = _layer_folder(root, run_id, "cleaned")
    written = CadetWarehouse(spark, dict(raw), run_ts, store=folder).cleaned()
    checks = []
    for name, key in CLEANED_KEYS.items():
        checks += [check_unique(written[name], [key]), check_not_null(written[name], [key])]
    validate_and_publish(spark, root, "cleaned", run_id, written, checks)
    return written


def star_tables(spark: SparkSession, cleaned: Mapping[str, DataFrame], run_ts: datetime, store: str | None = None) -> dict[str, DataFrame]:
    """The eleven star-schema tables built from cleaned tables."""
    w = CadetWarehouse(spark, {}, run_ts, store=store)
    for name, df in cleaned.items():
        w.__dict__[name] = df
    return w.star()


def load_star(spark: SparkSession, cleaned: Mapping[str, DataFrame], root: str, run_id: str, run_ts: datetime) -> dict[str, DataFrame]:
    """Build the star schema from the cleaned layer, check first-column keys
    and cadet references, publish."""
    folder = _layer_folder(root, run_id, "star")
    written = star_tables(spark, cleaned, run_ts, store=folder)
    checks = []
    for name, df in written.items():
        checks += [check_unique(df, [df.columns[0]]), check_not_null(df, [df.columns[0]])]
        if name != "dim_cadet" and "cadet_id" in df.columns:
            checks.append(check_foreign_key(df, written["dim_cadet"], "cadet_id"))
    validate_and_publish(spark, root, "star", run_id, written, checks)
    return written


def bronze_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return row_count_audit({n: raw[n] for n in FEED_ORDER})


def cleaned_report(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    return row_count_audit({n: cleaned[n] for n in CLEANED_KEYS})


def star_report(star: Mapping[str, DataFrame]) -> DataFrame:
    return row_count_audit({n: star[n] for n in STAR_GROUPS}, STAR_GROUPS)


def _run_id() -> str:
    return uuid.uuid4().hex


def bronze_ingest(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Load the six feeds into the raw layer; rows loaded per feed."""
    create_layers(spark)
    raw = load_raw(spark, read_feeds(spark, source_dir, fmt), root, _run_id())
    return bronze_report(raw)


def silver_build(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", run_ts: datetime | None = None) -> DataFrame:
    """Raw and cleaned layers from the feeds; rows per cleaned table."""
    create_layers(spark)
    run_id = _run_id()
    raw = load_raw(spark, read_feeds(spark, source_dir, fmt), root, run_id)
    cleaned = load_cleaned(spark, raw, root, run_id, run_time(spark, run_ts))
    return cleaned_report(cleaned)


def gold_build(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", run_ts: datetime | None = None) -> DataFrame:
    """All layers from the feeds; rows per star-schema table with its group."""
    create_layers(spark)
    run_id, ts = _run_id(), run_time(spark, run_ts)
    raw = load_raw(spark, read_feeds(spark, source_dir, fmt), root, run_id)
    cleaned = load_cleaned(spark, raw, root, run_id, ts)
    star = load_star(spark, cleaned, root, run_id, ts)
    return star_report(star)


def run_warehouse(spark: SparkSession, source_dir: str, root: str, fmt: str = "parquet", run_ts: datetime | None = None) -> DataFrame:
    """Run raw, cleaned and star layers in order and return the combined load
    report (23 rows). Also writes the width-violation report of the cleaned
    layer next to the run; long values are reported, never truncated."""
    create_layers(spark)
    run_id, ts = _run_id(), run_time(spark, run_ts)
    raw = load_raw(spark, read_feeds(spark, source_dir, fmt), root, run_id)
    cleaned = load_cleaned(spark, raw, root, run_id, ts)
    feed_width_violations(cleaned).write.mode("overwrite").parquet(f"{root}/runs/{run_id}/reports/feed_width_violations")
    star = load_star(spark, cleaned, root, run_id, ts)
    null_group = F.lit(None).cast("string").alias("table_group")
    parts = [
        bronze_report(raw).select(F.lit("raw").alias("layer"), null_group, "table_name", "record_count"),
        cleaned_report(cleaned).select(F.lit("cleaned").alias("layer"), null_group, "table_name", "record_count"),
        star_report(star).select(F.lit("star").alias("layer"), "table_group", "table_name", "record_count"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
