"""Copies that land late, days without samples, and values that differ by rounding only."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from nodepulse.config import fresh_dir
from nodepulse.operators import analytics, dimensions
from nodepulse.plans import batch
from nodepulse.sources import logs
from nodepulse.streaming import realtime

START = datetime(2025, 2, 12, 12)


def messages(spark, ids, value="n1.cpu 0.1 1739361600"):
    rows = [(i, "node-metrics", 0, i, START + timedelta(minutes=i), None, bytearray(value.encode())) for i in ids]
    return spark.createDataFrame(rows, logs.MESSAGE_SCHEMA)


def test_a_copy_in_a_later_file_counts_once_after_a_restart_and_replays(spark):
    source, sink, second, checkpoint = (fresh_dir(spark, name) for name in ("landed", "sink", "second", "state"))
    writer = realtime.RealtimeViewWriter(lambda: messages(spark, []), sink, second)

    def write_twice(rows, batch_id):
        writer(rows, batch_id)
        writer(rows, batch_id)

    for ids in ([1, 2, 3], [3, 4], [1, 5]):
        messages(spark, ids).coalesce(1).write.mode("append").parquet(source)
        realtime.run_to_end(realtime.start_stream(logs.stream_messages(spark, source), write_twice, checkpoint))
    for path in (sink, second):
        stored = realtime.read_realtime_view(spark, path)
        assert sorted(r.message_id for r in stored.collect()) == [1, 2, 3, 4, 5]


def test_a_day_without_samples_is_stored_empty_and_clears_old_rows(spark):
    path, spec = fresh_dir(spark, "batch-view"), messages(spark, [])
    batch.run_daily(messages(spark, [1, 2]), spec, path, "2030-01-01 09:00:00")
    assert batch.read_batch_view(spark, path).count() == 0
    batch.run_daily(messages(spark, [1, 2]), spec, path, "2025-02-13 09:00:00")
    assert batch.read_batch_view(spark, path).select("sample_count").first()[0] == 2
    batch.run_daily(messages(spark, []), spec, path, "2025-02-13 09:00:00")
    assert batch.read_batch_view(spark, path).count() == 0


def test_a_later_log_adds_late_samples_to_a_stored_day(spark):
    path, bad = fresh_dir(spark, "samples"), fresh_dir(spark, "quarantine")
    for _ in range(2):
        for ids in (range(1, 11), [2000]):  # the last arrives a day after the others, with the same event time
            batch.ingest_metric_samples(messages(spark, ids), path, bad)
        assert sorted(r.message_id for r in batch.read_samples(spark, path).collect()) == [*range(1, 11), 2000]


def test_day_names_with_any_accent(spark):
    days = spark.createDataFrame([("mãrtes",), ("MIÉRCOLES ",), ("sábado",), ("noday",), (None,)], "day string")
    assert [r[0] for r in days.select(dimensions.day_index(F.col("day"))).collect()] == [1, 2, 5, None, None]


def test_constant_series_give_ties_and_no_anomalies(spark):
    rows = [(node, "cpu", 0.1, START + timedelta(hours=h, minutes=m)) for node, n in (("a", 7), ("b", 3)) for h in range(30) for m in range(n)]
    samples = spark.createDataFrame(rows, "node string, indicator string, value double, ts timestamp")
    assert analytics.node_hour_anomalies(samples).count() == 0
    top = analytics.top_nodes_daily(samples).collect()
    assert {(r.rank, r.node) for r in top} == {(1, "a"), (2, "b")}
