"""Jobs compared with the DuckDB statements kept beside them."""

import datetime as dt
import os

import duckdb
import pytest

from nodepulse.operators import reports
from nodepulse.plans import batch, jobs, serving
from nodepulse.sources import logs

CASES = [
    ("daily_cutoff", batch.RUN_DATES_SQL, jobs.daily_cutoff),
    ("batch_run_plan", batch.RUN_PLAN_SQL, jobs.batch_run_plan),
    ("lookup_request_validation", serving.REQUEST_VALIDATION_SQL, jobs.lookup_request_validation),
    ("minute_bounds", serving.MINUTE_BOUNDS_SQL, jobs.minute_bounds),
    ("scan_metric_log", logs.SCAN_METRIC_LOG_SQL, jobs.scan_metric_log),
    ("scan_spec_log", logs.SCAN_SPEC_LOG_SQL, jobs.scan_spec_log),
    ("message_duplicate_report", reports.MESSAGE_DUPLICATES_SQL, jobs.message_duplicate_report),
]


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_job_equals_statement(spark, data_root, sf, name, sql, job):
    d = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("batch_runs", "lookup_requests", "metric_messages", "spec_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    def key(row):
        return tuple((x is None, x if x is not None else 0) for x in row)

    want = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=key)
    got = sorted((tuple(norm(x) for x in r) for r in job(spark, d).collect()), key=key)
    assert got == want
