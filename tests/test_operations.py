"""Jobs for daily operation compared with plain-Python recomputation."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nodepulse.operators import analytics, series
from nodepulse.plans import jobs
from tests import bruteforce as bf
from tests.test_reports import bdate, close, epoch, run_dates

FILL = "Sin Asignar"
WEEK = 7 * 86400


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def T(request, data_root):
    d = os.path.join(data_root, request.param)
    tables = {n: bf.rows(os.path.join(d, f"{n}.parquet")) for n in ("metric_messages", "spec_messages", "spec_updates", "batch_runs")}
    records = bf.spec_records(tables["spec_messages"])
    bounds = bf.shift_bounds(records)
    return tables | dict(
        dir=d, bounds=bounds, slots=bf.slots(bounds), nodes=bf.node_dimension(records), samples=bf.samples(tables["metric_messages"])
    )


def naive(e):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=e)


def test_incremental_ingest(spark, T):
    added = collections.Counter((bf.ts_of(epoch(s["broker_ts"])).date(), bdate(s["epoch"])) for s in T["samples"].values())
    want = {(load, day, n, sum(m for (x, y), m in added.items() if y == day and x <= load)) for (load, day), n in added.items()}
    assert set(map(tuple, jobs.incremental_ingest(spark, T["dir"]).collect())) == want


def test_corrections_of_the_batch_view(spark, T):
    first = {}
    for as_of, _, day in run_dates(T["batch_runs"]).values():
        first[day] = min(as_of, first.get(day, as_of))
    late = {k: s for k, s in T["samples"].items() if bdate(s["epoch"]) in first}
    early = {k: s for k, s in late.items() if s["broker_ts"] <= first[bdate(s["epoch"])]}
    new, old = (bf.hourly(bf.enriched(x, T["nodes"], T["slots"], fill=FILL)) for x in (late, early))
    want = {k: (*old.get(k, (None,) * 4), *v) for k, v in new.items() if k not in old or old[k][3] != v[3]}
    rows = jobs.batch_view_corrections(spark, T["dir"]).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert all(close(a, b) for a, b in zip(r[6:], want[tuple(r[1:6])], strict=True))


def test_realtime_table_and_its_clean_up(spark, T):
    view = bf.enriched(T["samples"], T["nodes"], T["slots"])
    want = collections.Counter((naive(r["epoch"]), r["shift"], r["node_group"], r["node"], r["indicator"], r["value"]) for r in view)
    table = jobs.realtime_table_store(spark, T["dir"])
    assert table.columns == ["fecha", "turno", "grupo", "nodo", "indicador", "valor"]
    assert collections.Counter(map(tuple, table.collect())) == want

    last = {}
    for as_of, _, day in run_dates(T["batch_runs"]).values():
        last[day] = max(as_of, last.get(day, as_of))
    kept = {
        (r["message_id"], r["shift"], r["node_group"]) for r in view
        if bdate(r["epoch"]) not in last or r["broker_ts"] > last[bdate(r["epoch"])]
    }
    rows = jobs.realtime_view_expiry(spark, T["dir"]).collect()
    assert len(rows) == len(kept) and {(r.message_id, r.shift, r.node_group) for r in rows} == kept


def test_limit_alerts(spark, T):
    peaks = collections.defaultdict(dict)
    for s in T["samples"].values():
        if s["value"] is not None and (s["indicator"] or "").endswith("percent-used"):
            at = peaks[s["node"], s["indicator"]]
            at[s["epoch"]] = max(s["value"], at.get(s["epoch"], s["value"]))
    want = set()
    for key, at in peaks.items():
        opened = None
        for e in [*sorted(at), None]:
            if e is not None and at[e] > 60:
                opened = [*(opened or []), e]
            elif opened:
                want.add((*key, naive(opened[0]), e if e is None else naive(e), max(at[x] for x in opened), len(opened)))
                opened = None
    assert set(map(tuple, jobs.stream_limit_alerts(spark, T["dir"]).collect())) == want


def test_shift_handover(spark, T):
    groups = collections.defaultdict(list)
    for node, group in T["nodes"]:
        groups[node].append(group or FILL)
    spans = {(s[0], a, z) for s, (a, _, z, reason) in T["bounds"].items() if reason is None and a < z}
    held = collections.defaultdict(list)
    for s in T["samples"].values():
        if s["value"] is None or s["indicator"] is None:
            continue
        monday = (s["epoch"] + 3 * 86400) // WEEK * WEEK - 3 * 86400
        for shift, a, z in spans:
            for m in (monday, monday - WEEK):
                if m + a * 3600 <= s["epoch"] < m + z * 3600:
                    for group in groups.get(s["node"], [FILL]):
                        held[shift, m + a * 3600, m + z * 3600, group, s["indicator"]].append((s["value"], s["node"]))
    mean = {k: sum(v for v, _ in found) / len(found) for k, found in held.items()}
    rows = jobs.shift_handover_report(spark, T["dir"]).collect()
    assert len(rows) == len(held)
    for r in rows:
        start, end = epoch(r.shift_start), epoch(r.shift_end)
        found = held[r.shift, start, end, r.node_group, r.indicator]
        top = max(v for v, _ in found)
        assert (r.sample_count, r.max_value, r.peak_node) == (len(found), top, min(n for v, n in found if v == top))
        assert close(r.avg_value, mean[r.shift, start, end, r.node_group, r.indicator])
        assert close(r.previous_avg, mean.get((r.shift, start - WEEK, end - WEEK, r.node_group, r.indicator)))


def test_node_registry(spark, T):
    known = {n for n, _ in bf.node_dimension(bf.spec_records(T["spec_messages"] + T["spec_updates"]))}
    times = collections.defaultdict(list)
    for s in T["samples"].values():
        times[s["node"]].append(s["epoch"])
    rows = {r.node: tuple(r)[1:] for r in jobs.node_registry_audit(spark, T["dir"]).collect()}
    assert set(rows) == known | set(times)
    for node, row in rows.items():
        e = times.get(node)
        status = "silent" if e is None else "ok" if node in known else "unregistered"
        alike = sorted(n for n in known if n.strip().lower() == node.strip().lower()) if status == "unregistered" else []
        assert row == (status, len(e or []), naive(min(e)) if e else None, naive(max(e)) if e else None, alike)


def test_hourly_series_bridges_short_gaps(spark):
    hours = {0: [1.0, 3.0], 3: [8.0], 11: [4.0], 2500: [0.0]}
    rows = [(k, "n", "load", v, naive(h * 3600 + 59)) for k, (h, v) in enumerate((h, v) for h, found in hours.items() for v in found)]
    rows += [(98, "n", None, 1.0, naive(0)), (99, "n", "load", None, naive(90000))]
    samples = spark.createDataFrame(rows, "message_id bigint, node string, indicator string, value double, ts timestamp")
    found = {epoch(r.hour_start) // 3600: (r.sample_count, r.value, r.bridged) for r in series.hourly_load_series(samples).collect()}
    assert sorted(found) == list(range(2501))
    assert found[0] == (2, 2.0, False) and found[1] == (0, 4.0, True) and found[2] == (0, 6.0, True)
    assert all(found[h] == (0, None, False) for h in (4, 10, 12, 2499)) and found[2500] == (1, 0.0, False)


def test_clusters_follow_the_load(spark):
    hours = spark.range(168).crossJoin(spark.range(20).toDF("n"))
    by_day = F.when((F.col("id") % 24).between(8, 18), 80.0).otherwise(10.0)
    value = F.when(F.col("n") % 2 == 0, by_day).otherwise(90 - by_day) * (F.col("n") + 1)
    samples = hours.select(
        F.col("n").cast("string").alias("node"), F.lit("cpu").alias("indicator"), value.alias("value"), F.timestamp_seconds(F.col("id") * 3600).alias("ts")
    )
    found = {int(r.node): r.cluster for r in analytics.node_profile_clusters(samples, k=2).collect()}
    assert len({found[n] for n in range(0, 20, 2)}) == len({found[n] for n in range(1, 20, 2)}) == 1
    assert found[0] != found[1]
