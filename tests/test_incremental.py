"""Tables kept current from new arrivals, and reports over them, compared with plain-Python recomputation."""

import collections
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from nodepulse.config import fresh_dir
from nodepulse.functions import specs
from nodepulse.operators import upsert
from nodepulse.plans import batch, incremental, jobs
from nodepulse.sources import logs
from tests import bruteforce as bf
from tests.test_reports import bdate, close, epoch

FILL = "Sin Asignar"
START = dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def T(data_root):
    d = os.path.join(data_root, "sf0.01")
    tables = {n: bf.rows(os.path.join(d, f"{n}.parquet")) for n in ("metric_messages", "spec_messages", "load_messages")}
    records = bf.spec_records(tables["spec_messages"])
    return tables | dict(dir=d, nodes=bf.node_dimension(records), samples=bf.samples(tables["metric_messages"]), load=bf.samples(tables["load_messages"]))


def made_messages(spark, rows):
    """Messages made up for a test, from (id, hours to the broker time, hours to the event time, value)."""
    rows = [
        (i, "t", 0, i, START + dt.timedelta(hours=h), None, f"n{i % 2}.cpu {v} {int((START + dt.timedelta(hours=e)).timestamp())}".encode())
        for i, h, e, v in rows
    ]
    return spark.createDataFrame(rows, logs.MESSAGE_SCHEMA)


def test_a_late_sample_rewrites_only_its_date(spark):
    loads = {0: [(0, 5, 5, 1), (1, 5, 5, 2), (2, 6, 5, 4), (2, 6, 5, 4), (3, 9, 9, "U")], 1: [(4, 30, 30, 7), (5, 31, 9, 8)], 2: [(6, 50, 5, 9), (7, 51, 50, 1)]}
    messages = made_messages(spark, [row for rows in loads.values() for row in rows])
    spec = made_messages(spark, []).limit(0)
    increments, view = fresh_dir(spark, "increments"), fresh_dir(spark, "view")
    dims = batch.load_dimensions(spec)

    def load(i):
        incremental.load_day(messages, dims, (START + dt.timedelta(days=i)).date(), increments, view)
        files = incremental.read_incremental_view(spark, view).inputFiles()
        return {date: {f for f in files if f"business_date={date}" in f} for date in ("2025-02-10", "2025-02-11", "2025-02-12")}

    load(0)
    before = load(1)
    after = load(2)
    assert before["2025-02-11"] == after["2025-02-11"] and before["2025-02-10"] != after["2025-02-10"]
    rows = {tuple(r) for r in incremental.read_incremental_view(spark, view).collect()}
    assert load(1)["2025-02-12"] == after["2025-02-12"]
    assert {tuple(r) for r in incremental.read_incremental_view(spark, view).collect()} == rows
    whole = {tuple(r) for r in batch.aggregate_view(batch.enrich_filled(jobs.lines.parse_metric_lines(messages), dims)).collect()}
    assert {r[:-2] for r in rows} == whole
    found = {(r[1], r[4]): r[-2:] for r in rows}
    assert found["2025-02-10T05:00", "n0"] == (2, dt.date(2025, 2, 12)) and found["2025-02-10T09:00", "n1"] == (2, dt.date(2025, 2, 11))


def test_percentiles_from_stored_summaries(spark, T):
    groups, held = collections.defaultdict(list), collections.defaultdict(list)
    for node, group in T["nodes"]:
        groups[node].append(group or FILL)
    for s in T["samples"].values():
        if s["value"] is not None and s["indicator"] is not None:
            day = bdate(s["epoch"])
            for group in groups.get(s["node"], [FILL]):
                for period in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("all", None)):
                    held[*period, group, s["indicator"]].append(s["value"])
    rows = jobs.period_percentiles(spark, T["dir"]).collect()
    assert len(rows) == len(held)
    for r in rows:
        values = sorted(held[r.period, r.start_date, r.node_group, r.indicator])
        assert (r.n, r.max_value) == (len(values), values[-1])
        for q, found in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == found]
            assert ranks and min(abs(i - math.ceil(q * r.n)) for i in ranks) <= 0.01 * r.n + 1


def test_unexpected_fields_of_specifications(spark):
    texts = [  # made-up records
        '{"servidor_nombre": "a", "rack": "r1", "Nombre": "x"}', '{"nombre": 5, "slots": [1, 2]} {"nombre": null, "rack": null}',
        '{"servidor_grupo": "g", "ra\\u0063k": 7.5, "on": true}', '{"servidor_nombre": "b", broken', "", None,
    ]
    rows = [(i, "t", 0, i, START + dt.timedelta(hours=i), None, None if t is None else t.encode()) for i, t in enumerate(texts)]
    found = {(r.field, r.json_type): (r.objects, r.unrecognised, epoch(r.first_broker_ts)) for r in specs.unexpected_fields(spark.createDataFrame(rows, logs.MESSAGE_SCHEMA)).collect()}
    t = [int((START + dt.timedelta(hours=i)).timestamp()) for i in range(3)]
    assert found == {
        ("rack", "string"): (1, 0, t[0]), ("Nombre", "string"): (1, 0, t[0]), ("nombre", "number"): (1, 1, t[1]), ("slots", "array"): (1, 1, t[1]),
        ("rack", "null"): (1, 1, t[1]), ("rack", "number"): (1, 1, t[2]), ("on", "boolean"): (1, 1, t[2]),
    }


def test_silent_nodes(spark, T):
    messages, pause = T["load_messages"], dt.timedelta(hours=3)
    seen = collections.defaultdict(set)
    for s in T["load"].values():
        seen[s["node"]].add(s["broker_ts"])
    now, want = max(m["broker_ts"] for m in messages), set()
    for node, times in seen.items():
        times = [*sorted(times), None]
        want |= {(node, a, a + pause, b) for a, b in zip(times, times[1:]) if a + pause <= (b or now)}
    rows = jobs.stream_silence_alerts(spark, T["dir"]).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == {tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in want}


def test_progress_of_each_date(spark):
    # The second date has a message landed twice, one sent again and a bad line.
    rows = [(0, 1, 1, 1), (2, 2, 2, 1), (1, 25, 25, 3), (1, 25, 25, 3), (3, 26, 25, 3), (4, 27, 1e99, 5)]
    rows = [(i, h, e if e < 1e9 else 0, v) for i, h, e, v in rows]
    folder = fresh_dir(spark, "tables")
    bad = F.when(F.col("message_id") == 4, F.lit(b"no line")).otherwise(F.col("value"))
    made_messages(spark, rows).withColumn("value", bad).write.parquet(f"{folder}/metric_messages.parquet")
    made_messages(spark, []).write.parquet(f"{folder}/spec_messages.parquet")
    found = {tuple(r)[:-1] for r in jobs.stream_progress_log(spark, folder).where("duration_ms > 0").collect()}
    assert found == {(dt.date(2025, 2, 10), 2, 2, 0, 2, 3), (dt.date(2025, 2, 11), 3, 2, 1, 2, 0)}


def test_forecasts_and_peaks_of_the_load(spark, T):
    held = collections.defaultdict(list)
    for s in T["load"].values():
        if s["value"] is not None and s["indicator"] is not None:
            held[s["node"], s["indicator"], s["epoch"] // 3600].append(s["value"])
    means = collections.defaultdict(dict)
    for (node, indicator, hour), values in held.items():
        means[node, indicator][hour] = sum(values) / len(values)
    start, want = int(dt.datetime(2025, 2, 24, tzinfo=dt.timezone.utc).timestamp()) // 3600, {}
    for key, at in means.items():
        errors = []
        for h in (h for h in at if h >= start):
            weeks, day = [at[h - k] for k in (168, 336, 504) if h - k in at], [(x - h, at[x]) for x in range(h - 24, h) if x in at]
            if h - 1 in at and h - 168 in at and len(day) > 1:
                mx, my = (sum(x) / len(day) for x in zip(*day))
                slope = sum((x - mx) * (y - my) for x, y in day) / sum((x - mx) ** 2 for x, _ in day)
                errors.append([abs(f - at[h]) for f in (at[h - 1], at[h - 168], sum(weeks) / len(weeks), my - slope * mx)])
        for i, method in enumerate(("last_hour", "last_week", "usual_week", "trend") if errors else ()):
            want[*key, method] = (len(errors), sum(e[i] for e in errors) / len(errors))
    rows = jobs.load_forecast_backtest(spark, T["dir"]).collect()
    assert {(r.node, r.indicator, r.method) for r in rows} == set(want)
    assert all(r.hours == want[tuple(r)[:3]][0] and close(r.mean_abs_error, want[tuple(r)[:3]][1], 1e-6) for r in rows)
    best = {(r.node, r.indicator): r.mean_abs_error for r in rows if r.best}
    assert len(best) == len(rows) / 4 and all(r.mean_abs_error >= best[r.node, r.indicator] for r in rows)

    weeks = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in jobs.hourly_load_series(spark, T["dir"]).where("value IS NOT NULL AND indicator = 'interface-eth0.if_octets.rx'").collect():
        weeks[r.hour_start.date() - dt.timedelta(days=r.hour_start.weekday())][r.hour_start][r.node] = r.value
    found = jobs.peak_hour_contributions(spark, T["dir"]).collect()
    assert len(found) == sum(len({n for nodes in hours.values() for n in nodes}) for hours in weeks.values())
    for r in found:
        hours = weeks[r.week_start.date()]
        peak = max(sorted(hours), key=lambda h: round(sum(hours[h].values()), 3))
        assert r.peak_hour == peak and close(r.added, hours[peak].get(r.node, 0.0)) and close(r.total, sum(hours[peak].values()))
        assert close(r.share, r.added / r.total) and r.own_peak == max(x[r.node] for x in hours.values() if r.node in x)


def test_sql_lookup_gives_the_rows_of_the_lookup_from_one_partition(spark, T):
    found = jobs.sql_node_hour(spark, T["dir"])
    assert "PartitionFilters: [isnotnull(business_date" in found._jdf.queryExecution().executedPlan().toString()
    rows = {tuple(r) for r in found.collect()}
    assert rows and rows == {tuple(r) for r in jobs.lookup_node_hour(spark, T["dir"]).collect()}


def test_node_records_merged_in_any_order_count_once(spark, T):
    messages = logs.read_table(spark, T["dir"], "spec_messages")
    path = fresh_dir(spark, "nodes")
    assert upsert.read_node_table(spark, path).count() == 0
    for part in (2, 0, 1, 0):
        upsert.upsert_node_records(spark, messages.where(F.col("kafka_offset") % 3 == part), path)
    records = sorted(
        (r for r in bf.spec_records(T["spec_messages"]) if r["servidor_nombre"] is not None),
        key=lambda r: (r["broker_ts"], r["kafka_partition"], r["kafka_offset"], r["position"]),
    )
    counts = collections.Counter(r["servidor_nombre"] for r in records)
    want = {r["servidor_nombre"]: (r["servidor_grupo"], counts[r["servidor_nombre"]]) for r in records}
    assert {r.node: (r.node_group, r.record_count) for r in upsert.read_node_table(spark, path).collect()} == want


def test_each_load_reads_the_files_of_its_date(spark, T):
    loads = dict(jobs._loads(spark, T["dir"]))
    arrived = collections.Counter(m["broker_ts"].date() for m in T["metric_messages"])
    assert list(loads) == sorted(arrived)
    for day in (min(arrived), max(arrived)):
        assert loads[day].count() == arrived[day]
        assert "PartitionFilters: [isnotnull(arrived" in loads[day]._jdf.queryExecution().executedPlan().toString()
