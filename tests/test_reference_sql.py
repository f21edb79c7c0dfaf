"""Jobs compared with their reference SQL on DuckDB over the same feeds."""

from decimal import Decimal

import duckdb
import pytest

from drillyard import jobs
from drillyard.plans.reference_sql import REFERENCE_SQL
from drillyard.sources.feeds import FEED_ORDER


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    src = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for feed in FEED_ORDER:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{src}/{feed}.parquet')")
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, src).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
