"""Serving-layer and stream-derived jobs compared with the plain-Python model."""

import collections
import datetime as dt
import math
import os
import re

import pytest

from pyspark.sql import functions as F

from nodepulse.plans import jobs
from tests import bruteforce as bf

UTC = dt.timezone.utc
MINUTE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\Z")


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def minute_of(text):
    if text is None or not MINUTE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M").replace(tzinfo=UTC)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def T(request, data_root):
    d = os.path.join(data_root, request.param)
    metric = bf.rows(os.path.join(d, "metric_messages.parquet"))
    spec = bf.rows(os.path.join(d, "spec_messages.parquet"))
    records = bf.spec_records(spec)
    slots = bf.slots(bf.shift_bounds(records))
    nodes = bf.node_dimension(records)
    samples = bf.samples(metric)
    return dict(dir=d, metric=metric, requests=bf.rows(os.path.join(d, "lookup_requests.parquet")),
                samples=samples, rt=bf.enriched(samples, nodes, slots))


def expected_validation(req):
    node, at = req["node"], req["at_text"]
    if node is None or node == "":
        return False, "missing_node"
    if at is None or at == "":
        return False, "missing_time"
    m = minute_of(at)
    if m is None:
        return False, "bad_time"
    if req["target_view"] == "batch" and m.minute != 0:
        return True, "not_on_the_hour"
    return True, None


def test_validation_and_minute_bounds(spark, T):
    got = {r.request_id: (r.valid, r.reason) for r in jobs.lookup_request_validation(spark, T["dir"]).collect()}
    assert got == {r["request_id"]: expected_validation(r) for r in T["requests"]}
    bounds = {r.request_id: (r.from_ms, r.to_ms) for r in jobs.minute_bounds(spark, T["dir"]).collect()}
    for r in T["requests"]:
        m = minute_of(r["at_text"])
        ms = int(m.timestamp()) * 1000 if m else None
        assert bounds[r["request_id"]] == ((ms, ms + 60000) if m else (None, None))


def test_serve_requests(spark, T):
    batch_rows = collections.Counter((r.node, r.hour_label) for r in jobs.batch_view_backfill(spark, T["dir"]).collect())
    rt_rows = collections.Counter((r["node"], r["epoch"] // 60 * 60) for r in T["rt"])
    got = {r.request_id: (r.status, r.matched_rows) for r in jobs.serve_lookup_requests(spark, T["dir"]).collect()}
    for req in T["requests"]:
        valid, _ = expected_validation(req)
        if not valid:
            want = ("invalid", 0)
        elif req["target_view"] == "batch":
            n = batch_rows[(req["node"], req["at_text"])]
            want = ("ok" if n else "no_rows", n)
        else:
            n = rt_rows[(req["node"], int(minute_of(req["at_text"]).timestamp()))]
            want = ("ok" if n else "no_rows", n)
        assert got[req["request_id"]] == want, req


def test_lookups(spark, T):
    hour = jobs.lookup_node_hour(spark, T["dir"]).collect()
    assert hour and all(r.node == "gwcore-001" and r.hour_label == "2025-02-12T14:00" for r in hour)
    preview = jobs.lookup_preview(spark, T["dir"]).collect()
    keys = [(r.hour_label, r.shift, r.node_group, r.node, r.indicator) for r in hour]
    assert [(r.hour_label, r.shift, r.node_group, r.node, r.indicator) for r in preview] == sorted(
        keys, key=lambda k: tuple("" if x is None else x for x in k))[:20]
    assert jobs.lookup_node_hour(spark, T["dir"], at="2025-02-12T14:30").count() == 0
    assert jobs.lookup_node_hour(spark, T["dir"], node="gwcore-001' OR '1'='1").count() == 0
    t0 = int(dt.datetime(2025, 2, 12, 14, 7, tzinfo=UTC).timestamp())
    want = [r for r in T["rt"] if r["node"] == "gwcore-001" and t0 <= r["epoch"] < t0 + 60]
    assert jobs.lookup_node_minute(spark, T["dir"]).count() == len(want)
    assert jobs.lookup_row_count(spark, T["dir"]).collect()[0].row_count == len(want)
    assert jobs.lookup_row_count(spark, T["dir"], at="2025-02-12 14:07").collect()[0].row_count == 0


def test_parity_and_merge(spark, T):
    parity = jobs.stream_batch_parity(spark, T["dir"]).collect()
    assert parity and all(r.matches for r in parity)
    merged = jobs.merged_serving_view(spark, T["dir"])
    keys = merged.select("hour_label", "shift", "node_group", "node", "indicator")
    assert keys.count() == keys.distinct().count()
    last_cutoff = dt.datetime(2025, 3, 3, 2, tzinfo=UTC).timestamp()
    rt = [r for r in T["rt"] if r["epoch"] >= last_cutoff]
    filled = [dict(r, shift=r["shift"] or "Sin Asignar", node_group=r["node_group"] or "Sin Asignar") for r in rt]
    assert merged.where("source = 'realtime'").count() == len(bf.hourly(filled))


def test_stream_stats(spark, T):
    rows = [dict(r) for r in T["rt"]]
    want = bf.hourly(rows)
    got = {(r.hour_label, r.shift, r.node_group, r.node, r.indicator): (r.min_value, r.avg_value, r.max_value, r.sample_count)
           for r in jobs.realtime_hourly_stats(spark, T["dir"]).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][3] == w[3] and close(got[k][1], w[1], 1e-7) and close(got[k][0], w[0]) and close(got[k][2], w[2])
    seen = {}
    for s in T["samples"].values():
        n, lt, lb = seen.get(s["node"], (0, 0, None))
        b = s["broker_ts"]
        seen[s["node"]] = (n + 1, max(lt, s["epoch"]), b if lb is None or b > lb else lb)
    got_seen = {r.node: (r.samples, int(r.last_ts.replace(tzinfo=UTC).timestamp()), r.last_broker_ts.replace(tzinfo=UTC))
                for r in jobs.node_last_seen(spark, T["dir"]).collect()}
    assert got_seen == {k: (n, t, b.astimezone(UTC)) for k, (n, t, b) in seen.items()}


def test_stream_dedup_lines(spark, T):
    msgs = bf.distinct_messages(T["metric"])
    lines_ = {}
    for mid, s in T["samples"].items():
        m = msgs[mid]
        key = bytes(m["value"])
        order = (m["broker_ts"], m["kafka_partition"], m["kafka_offset"])
        first, n = lines_.get(key, (None, 0))
        if first is None or order < first[0]:
            first = (order, mid)
        lines_[key] = (first, n + 1)
    want = {first[1]: n for first, n in lines_.values()}
    got = {r.message_id: r.copies for r in jobs.stream_dedup_messages(spark, T["dir"]).collect()}
    assert got == want


def test_stream_joins_and_metric_log(spark, T):
    log = jobs.stream_metric_log(spark, T["dir"])
    assert log.count() == len(bf.distinct_messages(T["metric"]))
    joined = {(r.message_id, r.node_group) for r in jobs.stream_join_node_group(spark, T["dir"]).collect()}
    assert joined == {(r["message_id"], r["node_group"]) for r in T["rt"]}
    shifted = {(r.message_id, r.shift) for r in jobs.stream_join_shift(spark, T["dir"]).collect()}
    assert shifted == {(r["message_id"], r["shift"]) for r in T["rt"]}


def test_replayed_sink_has_no_duplicates(spark, T):
    rows = jobs.write_realtime_view(spark, T["dir"]).collect()
    keys = [(r.message_id, r.shift, r.node_group) for r in rows]
    assert len(keys) == len(set(keys)) == len(T["rt"])


def test_minute_lookup_prunes_to_one_date(spark, T):
    from nodepulse.plans import serving
    from nodepulse.streaming import realtime

    sink = realtime.read_realtime_view(spark, jobs._run_realtime(spark, T["dir"]))
    assert "event_date" in sink.columns and "batch_id" in sink.columns
    looked = serving.lookup_node_minute(sink)
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert looked.columns == ["message_id", "ts", "shift", "node_group", "node", "indicator", "value"]


def test_minute_lookup_lists_one_date_and_skips_files_without_the_node(spark):
    from nodepulse.config import fresh_dir
    from nodepulse.operators.enrich import REALTIME_SCHEMA
    from nodepulse.plans import serving
    from nodepulse.streaming import realtime

    path = fresh_dir(spark, "view")
    at = F.timestamp_seconds(F.lit(1739368000) + 86400 * (F.col("id") % 3))
    for i in range(4):  # every file has nodes from a to z, so only its Bloom filter tells which
        name = F.concat(F.element_at(F.array(F.lit("a"), F.lit("k"), F.lit("z")), (F.col("id") % 3 + 1).cast("int")), F.lit(f"-{i}"))
        rows = spark.range(9000).select(
            F.col("id").alias("message_id"), at.alias("ts"), F.lit(None).cast("string").alias("shift"), F.lit("g").alias("node_group"),
            F.when(F.col("id") % 9 < 3, name).when(F.col("id") % 9 < 6, F.lit("a")).otherwise(F.lit("z")).alias("node"),
            F.lit("cpu").alias("indicator"), F.lit(1.0).alias("value"),
        )
        realtime.write_realtime_view(rows.to(spark.createDataFrame([], REALTIME_SCHEMA).schema), i, path)
    looked = serving.lookup_stored_minute(spark, path, "a-2", "2025-02-12T13:46")
    assert looked.count() == 1000 and len(looked.inputFiles()) == 4
    assert all("event_date=2025-02-12" in name for name in looked.inputFiles())
    execution = looked._jdf.queryExecution()
    execution.toRdd().count()
    scan = execution.executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 3000  # of the one file with the node
    for bad in ("2025-02-12 13:46", "2025-13-45T00:00", "../x", "", "2025-02-12T13:46'"):
        assert serving.lookup_stored_minute(spark, path, "a-2", bad).count() == 0


def test_request_serving_prunes_view_dates(spark, T):
    from nodepulse.plans import batch, serving
    from nodepulse.sources import logs
    from nodepulse.streaming import realtime

    view = batch.read_batch_view(spark, jobs._backfilled(spark, T["dir"]))
    sink = realtime.read_realtime_view(spark, jobs._run_realtime(spark, T["dir"]))
    served = serving.serve_requests(logs.read_table(spark, T["dir"], "lookup_requests"), view, sink)
    plan = served._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dynamicpruning") >= 2


def test_hour_lookup_reads_one_partition(spark, T):
    looked = jobs.lookup_node_hour(spark, T["dir"])
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan and "(business_date" in plan
    assert "PushedFilters: [IsNotNull(node), IsNotNull(hour_label), EqualTo(node,gwcore-001)" in plan
