"""Jobs that read back what they stored, on a metric log without messages."""

import os

import pytest

from nodepulse.config import fresh_dir
from nodepulse.plans import jobs
from nodepulse.sources import logs

WITH_ROWS = {"lookup_row_count": 1, "serve_lookup_requests": None}  # one count of 0, and an answer to each request


@pytest.fixture(scope="module")
def folder(spark, data_root):
    folder = fresh_dir(spark, "tables")
    for name in ("metric_messages", "load_messages"):
        spark.createDataFrame([], logs.MESSAGE_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    for name in ("spec_messages", "spec_updates", "batch_runs", "lookup_requests"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "stream_metric_log", "realtime_view_stream", "stream_multi_sink", "write_realtime_view", "stream_join_shift", "lookup_node_minute",
    "lookup_row_count", "sql_batch_view", "sql_node_hour", "realtime_hourly_stats", "realtime_hourly_stats_watermarked", "node_last_seen",
    "stream_dedup_messages", "stream_limit_alerts", "stream_silence_alerts", "ingest_metric_samples", "incremental_ingest",
    "batch_view_incremental", "period_percentiles", "realtime_table_store", "realtime_view_expiry", "serve_lookup_requests",
    "merged_serving_view", "stream_batch_parity", "node_profile_clusters", "stream_progress_log",
])
def test_no_messages_give_no_rows(spark, folder, name):
    found = getattr(jobs, name)(spark, folder).collect()
    want = WITH_ROWS.get(name, 0)
    assert want is None or len(found) == want
    if name == "lookup_row_count":
        assert found[0].row_count == 0
