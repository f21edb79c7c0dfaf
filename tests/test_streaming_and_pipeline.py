"""Streams must end equal to the batch jobs whatever the batch split, and the
pipeline must publish only validated layers."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from drillyard import jobs
from drillyard.plans import pipeline, reports
from drillyard.sources.feeds import FEED_ORDER, FEEDS, read_feeds


def split_feed(src, feed, parts):
    """Copy a feed into ``parts`` files, last rows first, so later versions
    of a key can arrive before earlier ones."""
    folder = tempfile.mkdtemp(prefix="run-")
    t = pq.read_table(f"{src}/{feed}.parquet")
    n = t.num_rows
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        pq.write_table(t.slice(lo, hi - lo), os.path.join(folder, f"part-{parts - i:03d}.parquet"))
    return folder


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pipeline_rerun_is_identical_and_reports_23_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-")
    first = pipeline.run_warehouse(spark, small_dir, root).collect()
    second = pipeline.run_warehouse(spark, small_dir, root).collect()
    assert len(first) == 23
    assert sorted(first, key=repr) == sorted(second, key=repr)
    layers = {r["layer"] for r in first}
    assert layers == {"raw", "cleaned", "star"}
    assert spark.table("cadet_star.dim_cadet").count() == [r for r in first if r["table_name"] == "dim_cadet"][0]["record_count"]


def test_stream_jobs_read_files_and_folders_and_resume(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    for feed in FEED_ORDER:
        if feed != "attendance":
            os.symlink(f"{small_dir}/{feed}.parquet", f"{folder}/{feed}.parquet")
    parts = split_feed(small_dir, "attendance", 20)  # enough batches for merged copies of the state
    os.symlink(parts, f"{folder}/attendance.parquet")
    for source in (small_dir, folder):
        w = jobs.warehouse(spark, source)
        for _ in range(2):  # the second call has nothing new to read
            assert same_rows(jobs.attendance_stream_silver(spark, source), w.attendance.drop("dwh_create_date"))
            assert same_rows(jobs.attendance_stream_cadet_year_counts(spark, source), reports.cadet_year_attendance_percentage(w.attendance))
    assert same_rows(jobs.unit_stream_upsert(spark, small_dir), jobs.silver_ncc_unit(spark, small_dir).drop("dwh_create_date"))
    assert same_rows(jobs.rank_stream_current_rank(spark, small_dir), jobs.cadet_current_rank(spark, small_dir))


def test_csv_feeds(spark):
    """Line ends of both kinds, doubled quotes, empty fields and a year that is no number."""
    folder = tempfile.mkdtemp(prefix="run-")
    rows = {
        "camp_details": 'C1,DLI1,"CAT ""Camp"", Delhi",Goa,2024\r\nC2,,x,,twenty\r\nC3,DLI1,\\N,Goa ,2023\r\n',
        "attendance": "A1,DLI1,2024-01-01,Present,Yes,No\nA2,DLI1,2024-01-02,P,,No\n",
    }
    for feed in FEED_ORDER:
        end = "\r\n" if feed == "camp_details" else "\n"
        with open(f"{folder}/{feed}.csv", "w", newline="") as f:
            f.write(",".join(FEEDS[feed].names) + end + rows.get(feed, ""))
    counts = {r["table_name"]: r["record_count"] for r in jobs.bronze_ingest(spark, folder, fmt="csv").collect()}
    assert counts == {f: {"camp_details": 3, "attendance": 2}.get(f, 0) for f in FEED_ORDER}
    camps = {r[0]: tuple(r)[1:] for r in read_feeds(spark, folder, "csv")["camp_details"].collect()}
    assert camps == {"C1": ("DLI1", 'CAT "Camp", Delhi', "Goa", 2024), "C2": (None, "x", None, None), "C3": ("DLI1", None, "Goa ", 2023)}
    assert [r["excused_leave"] for r in read_feeds(spark, folder, "csv")["attendance"].collect()] == ["No", "No"]


def test_files_that_arrived_together_are_one_batch(spark, small_dir):
    """A backlog of many files costs one batch; files that come later are added to it."""
    src, feeds = split_feed(small_dir, "attendance", 5), tempfile.mkdtemp(prefix="run-")
    for feed in FEED_ORDER:
        if feed != "attendance":
            os.symlink(f"{small_dir}/{feed}.parquet", f"{feeds}/{feed}.parquet")
    os.mkdir(f"{feeds}/attendance.parquet")
    names = sorted(os.listdir(src))
    for batches, arrived in ((1, names[:4]), (2, names[4:])):
        for name in arrived:
            os.link(f"{src}/{name}", f"{feeds}/attendance.parquet/{name}")
        marks = jobs.attendance_stream_silver(spark, feeds)
        root = jobs._stream_dir(spark, f"{feeds}/attendance.parquet")
        assert len([n for n in os.listdir(f"{root.removeprefix('file:')}/attendance/added") if n.startswith("batch=")]) == batches
    assert same_rows(marks, jobs.warehouse(spark, small_dir).attendance.drop("dwh_create_date"))
