"""Reports, analytics and serving jobs compared with the plain-Python model."""

import collections
import datetime as dt
import math
import os

import pytest

from nodepulse.plans import jobs
from tests import bruteforce as bf

UTC = dt.timezone.utc


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def epoch(t):
    return int(t.replace(tzinfo=UTC).timestamp()) if t.tzinfo is None else int(t.timestamp())


def bdate(e):
    return bf.ts_of(e - 7200).date()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def T(request, data_root):
    d = os.path.join(data_root, request.param)
    metric = bf.rows(os.path.join(d, "metric_messages.parquet"))
    spec = bf.rows(os.path.join(d, "spec_messages.parquet"))
    runs = bf.rows(os.path.join(d, "batch_runs.parquet"))
    requests = bf.rows(os.path.join(d, "lookup_requests.parquet"))
    records = bf.spec_records(spec)
    bounds = bf.shift_bounds(records)
    slots = bf.slots(bounds)
    nodes = bf.node_dimension(records)
    samples = bf.samples(metric)
    return dict(dir=d, metric=metric, spec=spec, runs=runs, requests=requests, records=records,
                bounds=bounds, slots=slots, nodes=nodes, samples=samples,
                filled=bf.enriched(samples, nodes, slots, fill="Sin Asignar"),
                rt=bf.enriched(samples, nodes, slots))


def run_dates(runs):
    out = {}
    for r in runs:
        a = r["as_of"]
        cut = a.replace(hour=2, minute=0, second=0, microsecond=0)
        if cut > a:
            cut -= dt.timedelta(days=1)
        out[r["run_id"]] = (a, cut, (cut - dt.timedelta(hours=24)).date())
    return out


def test_daily_cutoff_and_plan(spark, T):
    want = run_dates(T["runs"])
    got = {r.run_id: (r.cutoff, r.business_date) for r in jobs.daily_cutoff(spark, T["dir"]).collect()}
    assert {k: (v[1].replace(tzinfo=None), v[2]) for k, v in want.items()} == {
        k: (c.replace(tzinfo=None), b) for k, (c, b) in got.items()
    }
    plan = {r.run_id: r.is_final for r in jobs.batch_run_plan(spark, T["dir"]).collect()}
    final = {}
    for rid, (a, _, d) in want.items():
        if d not in final or (a, rid) > final[d]:
            final[d] = (a, rid)
    assert plan == {rid: final[d][1] == rid for rid, (_, _, d) in want.items()}


def test_backfill(spark, T):
    dates = {d for _, _, d in run_dates(T["runs"]).values()}
    want = {}
    for r in T["filled"]:
        if bdate(r["epoch"]) in dates:
            want.setdefault(bdate(r["epoch"]), []).append(r)
    expected = {}
    for d, rows in want.items():
        for k, v in bf.hourly(rows).items():
            expected[(d,) + k] = v
    got = {
        (r.business_date, r.hour_label, r.shift, r.node_group, r.node, r.indicator): (r.min_value, r.avg_value, r.max_value, r.sample_count)
        for r in jobs.batch_view_backfill(spark, T["dir"]).collect()
    }
    assert set(got) == set(expected)
    for k, w in expected.items():
        assert close(got[k][1], w[1]) and got[k][3] == w[3] and close(got[k][0], w[0]) and close(got[k][2], w[2])


def test_write_batch_view_keeps_one_copy(spark, T):
    rows = jobs.write_batch_view(spark, T["dir"]).collect()
    assert {r.business_date for r in rows} <= {dt.date(2025, 2, 12), dt.date(2025, 2, 13)}
    keys = [(r.business_date, r.hour_label, r.shift, r.node_group, r.node, r.indicator) for r in rows]
    assert len(keys) == len(set(keys))
    daily = jobs.batch_view_daily(spark, T["dir"]).collect()
    assert len([r for r in rows if r.business_date == dt.date(2025, 2, 12)]) == len(daily)


def test_sql_batch_view_equals_backfill(spark, T):
    a = jobs.sql_batch_view(spark, T["dir"])
    b = jobs.batch_view_backfill(spark, T["dir"])
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_node_group_conflicts(spark, T):
    by_node = collections.defaultdict(list)
    for n, g in T["nodes"]:
        by_node[n].append(g)
    want = {n: (len(gs), sorted(g for g in gs if g is not None), None in gs) for n, gs in by_node.items() if len(gs) >= 2}
    got = {r.node: (r.n_groups, list(r.groups), r.has_missing) for r in jobs.node_group_conflicts(spark, T["dir"]).collect()}
    assert got == want


def test_calendar_coverage(spark, T):
    got = {r.week_hour: (r.n_shifts, list(r.shifts)) for r in jobs.calendar_coverage(spark, T["dir"]).collect()}
    want = {h: [] for h in range(168)}
    for s, h in T["slots"]:
        want[h].append(s)
    assert got == {h: (len(v), sorted(v)) for h, v in want.items()}


def test_unassigned_daily(spark, T):
    grouped = {n for n, g in T["nodes"] if g is not None}
    covered = {h for _, h in T["slots"]}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for s in T["samples"].values():
        w = want[bdate(s["epoch"])]
        w[0] += 1
        w[1] += s["node"] not in grouped
        w[2] += bf.week_hour(s["epoch"]) not in covered
    got = {r.business_date: [r.samples, r.no_group, r.no_shift] for r in jobs.unassigned_samples_daily(spark, T["dir"]).collect()}
    assert got == dict(want)


def _present_hours(T, start, n):
    present = collections.defaultdict(set)
    for s in T["samples"].values():
        h = (s["epoch"] - start) // 3600
        if 0 <= h < n:
            present[s["node"]].add(h)
    return present


def test_hourly_gaps_and_episodes(spark, T):
    start = int(dt.datetime(2025, 2, 3, tzinfo=UTC).timestamp())
    n = 28 * 24
    present = _present_hours(T, start, n)
    known = {node for node, _ in T["nodes"]}
    want = {(node, h) for node in known for h in range(n) if h not in present[node]}
    got = {(r.node, (epoch(r.hour_start) - start) // 3600) for r in jobs.hourly_gaps(spark, T["dir"]).collect()}
    assert got == want
    episodes = set()
    for node in known:
        run = None
        for h in range(n + 1):
            empty = h < n and h not in present[node]
            if empty and run is None:
                run = h
            if not empty and run is not None:
                episodes.add((node, run, h - run))
                run = None
    got_e = {(r.node, (epoch(r.episode_start) - start) // 3600, r.hours) for r in jobs.node_outage_episodes(spark, T["dir"]).collect()}
    assert got_e == episodes


def test_sample_cadence(spark, T):
    series = collections.defaultdict(set)
    for s in T["samples"].values():
        series[(s["node"], s["indicator"])].add(s["epoch"])
    want = {}
    for k, ts in series.items():
        t = sorted(ts)
        gaps = [b - a for a, b in zip(t, t[1:])]
        want[k] = (len(t), t[0], t[-1], max(gaps) if gaps else None)
    got = {(r.node, r.indicator): (r.distinct_ts, epoch(r.first_ts), epoch(r.last_ts), r.max_gap_seconds)
           for r in jobs.sample_cadence(spark, T["dir"]).collect()}
    assert got == want


def test_rolling_daily_avg(spark, T):
    hourly = collections.defaultdict(list)
    for s in T["samples"].values():
        if s["indicator"] is not None:
            hourly[(s["node"], s["indicator"], s["epoch"] // 3600)].append(s["value"])
    got = {(r.node, r.indicator, r.hour_label): r for r in jobs.rolling_daily_avg(spark, T["dir"]).collect()}
    assert len(got) == len(hourly)
    for (node, ind, h), vals in hourly.items():
        r = got[(node, ind, bf.hour_label(h * 3600))]
        v = [x for x in vals if x is not None]
        trail = [x for k in range(h - 23, h + 1) for x in hourly.get((node, ind, k), []) if x is not None]
        assert close(r.hourly_avg, sum(v) / len(v) if v else None)
        assert r.trailing_count == len(trail)
        assert close(r.trailing_avg, sum(trail) / len(trail) if trail else None, 1e-7)


def test_week_hour_profile_and_shift_summary(spark, T):
    prof = collections.defaultdict(list)
    summ = collections.defaultdict(list)
    for r in T["filled"]:
        if r["indicator"] is not None and r["value"] is not None:
            prof[(r["node_group"], r["indicator"], bf.week_hour(r["epoch"]))].append(r["value"])
        summ[(bdate(r["epoch"]), r["shift"], r["node_group"], r["indicator"])].append(r)
    got = {(r.node_group, r.indicator, r.week_hour): (r.sample_count, r.avg_value) for r in jobs.week_hour_profile(spark, T["dir"]).collect()}
    assert set(got) == set(prof)
    for k, v in prof.items():
        assert got[k][0] == len(v) and close(got[k][1], sum(v) / len(v), 1e-7)
    got_s = {(r.business_date, r.shift, r.node_group, r.indicator): r for r in jobs.shift_summary_daily(spark, T["dir"]).collect()}
    assert set(got_s) == set(summ)
    for k, rows in summ.items():
        v = [x["value"] for x in rows if x["value"] is not None]
        g = got_s[k]
        assert g.sample_count == len(v) and g.nodes == len({x["node"] for x in rows})
        assert close(g.min_value, min(v) if v else None) and close(g.max_value, max(v) if v else None)
        assert close(g.avg_value, sum(v) / len(v) if v else None, 1e-7)


def test_quantiles_and_approximations(spark, T):
    groups = collections.defaultdict(list)
    for s in T["samples"].values():
        if s["indicator"] is not None and s["value"] is not None:
            groups[(s["node"], s["indicator"], bf.hour_label(s["epoch"]))].append(s["value"])
    got = {(r.node, r.indicator, r.hour_label): r for r in jobs.hourly_quantiles_approx(spark, T["dir"]).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        v.sort()
        n = len(v)
        g = got[k]
        assert g.n == n
        for q, val in ((0.5, g.p50), (0.95, g.p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert any(abs(r - exact) <= 0.01 * n + 1 for r in ranks)
    series = collections.defaultdict(set)
    for r in T["filled"]:
        if r["indicator"] is not None:
            series[(bdate(r["epoch"]), r["node_group"])].add((r["node"], r["indicator"]))
    got_s = {(r.business_date, r.node_group): r.series for r in jobs.distinct_series_approx(spark, T["dir"]).collect()}
    assert set(got_s) == set(series)
    for k, v in series.items():
        assert abs(got_s[k] - len(v)) <= 0.05 * len(v)


def test_heavy_hitters(spark, T):
    counts = collections.defaultdict(collections.Counter)
    for s in T["samples"].values():
        counts[bdate(s["epoch"])][s["node"]] += 1
    got = {(r.business_date, r.node): r.approx_samples for r in jobs.heavy_hitter_nodes_approx(spark, T["dir"]).collect()}
    for d, c in counts.items():
        total = sum(c.values())
        for node, k in c.items():
            if k >= 0.05 * total:
                assert abs(got[(d, node)] - k) <= 0.01 * total
            if k < 0.04 * total:
                assert (d, node) not in got


def test_capacity_trend(spark, T):
    origin = dt.datetime(2025, 2, 3, tzinfo=UTC).timestamp()
    pts = collections.defaultdict(list)
    for s in T["samples"].values():
        if s["indicator"] is not None and s["indicator"].endswith("percent_bytes-used") and s["value"] is not None:
            pts[(s["node"], s["indicator"])].append(((s["epoch"] - origin) / 86400, s["value"]))
    want = {}
    for k, p in pts.items():
        if len({x for x, _ in p}) < 2:
            continue
        n = len(p)
        mx = sum(x for x, _ in p) / n
        my = sum(y for _, y in p) / n
        sxx = sum((x - mx) ** 2 for x, _ in p)
        sxy = sum((x - mx) * (y - my) for x, y in p)
        b = sxy / sxx
        a = my - b * mx
        xl = max(x for x, _ in p)
        want[k] = (n, b, a, (100 - (a + b * xl)) / b if b > 0 else None)
    got = {(r.node, r.indicator): (r.n, r.slope_per_day, r.intercept, r.days_to_full) for r in jobs.capacity_trend(spark, T["dir"]).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0] and close(g[1], w[1], 1e-6) and close(g[2], w[2], 1e-6) and close(g[3], w[3], 1e-5)


def test_top_nodes_and_anomalies(spark, T):
    means = collections.defaultdict(list)
    hourly = collections.defaultdict(list)
    for s in T["samples"].values():
        if s["indicator"] is not None and s["value"] is not None:
            means[(bdate(s["epoch"]), s["indicator"], s["node"])].append(s["value"])
            hourly[(s["node"], s["indicator"], s["epoch"] // 3600)].append(s["value"])
    ranked = collections.defaultdict(list)
    for (d, ind, node), v in means.items():
        ranked[(d, ind)].append((-sum(v) / len(v), node, len(v)))
    want = {}
    for (d, ind), lst in ranked.items():
        for i, (neg, node, n) in enumerate(sorted(lst, key=lambda x: (x[0], x[1].encode("utf-8")))[:3], start=1):
            want[(d, ind, i)] = (node, n)
    got = {(r.business_date, r.indicator, r.rank): (r.node, r.sample_count) for r in jobs.top_nodes_daily(spark, T["dir"]).collect()}
    assert set(got) == set(want)
    mismatched = [k for k in want if got[k] != want[k]]
    assert len(mismatched) <= len(want) * 0.001, mismatched[:5]
    series = collections.defaultdict(dict)
    for (node, ind, h), v in hourly.items():
        series[(node, ind)][h] = sum(v) / len(v)
    flagged = set()
    for k, hm in series.items():
        vals = list(hm.values())
        if len(vals) < 24:
            continue
        mu = sum(vals) / len(vals)
        sd = math.sqrt(sum((x - mu) ** 2 for x in vals) / len(vals))
        if sd == 0:
            continue
        for h, x in hm.items():
            if abs(x - mu) > 3 * sd * (1 + 1e-9):
                flagged.add((k[0], k[1], bf.hour_label(h * 3600)))
    got_a = {(r.node, r.indicator, r.hour_label) for r in jobs.node_hour_anomalies(spark, T["dir"]).collect()}
    assert flagged <= got_a and len(got_a - flagged) <= 2


def test_indicator_catalog(spark, T):
    want = {}
    for s in T["samples"].values():
        if s["indicator"] is None:
            continue
        k = (s["node"], s["indicator"])
        f, l, n, m = want.get(k, (s["epoch"], s["epoch"], 0, 0))
        want[k] = (min(f, s["epoch"]), max(l, s["epoch"]), n + 1, m + (s["value"] is not None))
    got = {(r.node, r.indicator): (epoch(r.first_ts), epoch(r.last_ts), r.samples, r.numeric_samples) for r in jobs.indicator_catalog(spark, T["dir"]).collect()}
    assert got == want


def test_message_duplicates_and_quarantine_counts(spark, T):
    rows_per_date = collections.Counter()
    msgs = bf.distinct_messages(T["metric"])
    for r in T["metric"]:
        rows_per_date[r["broker_ts"].date()] += 1
    first = {}
    for m in msgs.values():
        if m["value"] is None:
            continue
        key = (m["broker_ts"], m["kafka_partition"], m["kafka_offset"])
        if bytes(m["value"]) not in first or key < first[bytes(m["value"])]:
            first[bytes(m["value"])] = key
    want = {}
    for m in msgs.values():
        d = m["broker_ts"].date()
        t, n, res = want.get(d, (rows_per_date[d], 0, 0))
        resent = m["value"] is not None and first[bytes(m["value"])] != (m["broker_ts"], m["kafka_partition"], m["kafka_offset"])
        want[d] = (t, n + 1, res + resent)
    got = {r.broker_date: (r.table_rows, r.messages, r.resent) for r in jobs.message_duplicate_report(spark, T["dir"]).collect()}
    assert got == want
    bad = bf.quarantine(T["metric"])
    counts = collections.Counter()
    for mid, (_, reason) in bad.items():
        d = msgs[mid]["broker_ts"].date()
        counts[(d, reason)] += 1
        counts[(d, "all")] += 1
    got_q = {(r.broker_date, r.reason): r.messages for r in jobs.quarantine_daily_counts(spark, T["dir"]).collect()}
    assert got_q == dict(counts)


def _node_records_in_order(T):
    recs = [r for r in T["records"] if r["servidor_nombre"] is not None]
    return sorted(recs, key=lambda r: (r["broker_ts"], r["kafka_partition"], r["kafka_offset"], r["position"]))


def test_upsert_history_and_point_in_time(spark, T):
    ordered = _node_records_in_order(T)
    latest, counts = {}, collections.Counter()
    for r in ordered:
        latest[r["servidor_nombre"]] = (r["servidor_grupo"], r["broker_ts"])
        counts[r["servidor_nombre"]] += 1
    got = {r.node: (r.node_group, r.updated_at, r.record_count) for r in jobs.node_dimension_upsert(spark, T["dir"]).collect()}
    assert {k: (g, epoch(u), c) for k, (g, u, c) in got.items()} == {
        k: (g, epoch(u), counts[k]) for k, (g, u) in latest.items()
    }
    runs = []
    prev = {}
    for r in ordered:
        n = r["servidor_nombre"]
        if n not in prev or prev[n] != r["servidor_grupo"]:
            runs.append([n, r["servidor_grupo"], r["broker_ts"], None])
        prev[n] = r["servidor_grupo"]
    last_run = {}
    for run in runs:
        if run[0] in last_run:
            last_run[run[0]][3] = run[2]
        last_run[run[0]] = run
    want_h = sorted((n, g, epoch(f), epoch(t) if t else None) for n, g, f, t in runs)
    got_h = sorted((r.node, r.node_group, epoch(r.valid_from), epoch(r.valid_to) if r.valid_to else None)
                   for r in jobs.node_group_history(spark, T["dir"]).collect())
    assert got_h == want_h
    pit = {r.message_id: (r.node_group, r.known) for r in jobs.point_in_time_enrichment(spark, T["dir"]).collect()}
    by_node = collections.defaultdict(list)
    for r in ordered:
        by_node[r["servidor_nombre"]].append(r)
    assert set(pit) == set(T["samples"])
    for mid, s in T["samples"].items():
        cands = [r for r in by_node.get(s["node"], []) if r["broker_ts"] <= s["broker_ts"]]
        assert pit[mid] == ((cands[-1]["servidor_grupo"], True) if cands else (None, False))


def test_late_arrivals(spark, T):
    dates = {}
    for a, _, d in run_dates(T["runs"]).values():
        dates[d] = min(a, dates.get(d, a))
    want = {d: [0, 0] for d in dates}
    for s in T["samples"].values():
        d = bdate(s["epoch"])
        if d in want:
            want[d][0] += 1
            want[d][1] += s["broker_ts"] > dates[d]
    got = {r.business_date: [r.samples, r.late_samples] for r in jobs.late_arrival_report(spark, T["dir"]).collect()}
    assert got == want


def test_arrival_delay_profile(spark, T):
    per_date = collections.defaultdict(list)
    for s in T["samples"].values():
        b = s["broker_ts"] if s["broker_ts"].tzinfo else s["broker_ts"].replace(tzinfo=UTC)
        per_date[bdate(s["epoch"])].append(b.timestamp() - s["epoch"])
    got = {r.business_date: r for r in jobs.arrival_delay_profile(spark, T["dir"]).collect()}
    assert set(got) == set(per_date)
    for d, delays in per_date.items():
        g = got[d]
        normal = sorted(x for x in delays if x >= -86400)
        assert g.samples == len(delays)
        assert g.clock_ahead == len(delays) - len(normal)
        assert g.over_one_hour == sum(1 for x in delays if x > 3600)
        if normal:
            assert math.isclose(g.max_delay_seconds, normal[-1], abs_tol=1e-3)
            n = len(normal)
            for q, val in ((0.5, g.p50_delay_seconds), (0.95, g.p95_delay_seconds), (0.99, g.p99_delay_seconds)):
                ranks = [i + 1 for i, x in enumerate(normal) if abs(x - val) < 1e-3]
                assert any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks)


def test_quarantine_by_node(spark, T):
    want = collections.Counter()
    for mid, (text, reason) in bf.quarantine(T["metric"]).items():
        toks = bf.TOKEN.findall(text) if text is not None else []
        node = toks[0].partition(".")[0] if toks else None
        want[(node, reason)] += 1
    got = {(r.node, r.reason): r.messages for r in jobs.quarantine_by_node(spark, T["dir"]).collect()}
    assert got == dict(want)


def test_messages_are_decoded_whole(spark, T):
    want = {m["message_id"]: (bf.decode(m["key"]), bf.decode(m["value"])) for m in T["metric"]}
    rows = jobs.decode_messages(spark, T["dir"]).collect()
    assert len(rows) == len(want)
    assert {r.message_id: (r.key_text, r.value_text) for r in rows} == want


def test_rollup_has_node_group_and_whole_totals(spark, T):
    want = collections.defaultdict(list)
    for r in T["filled"]:
        if r["value"] is None or r["indicator"] is None:
            continue
        day = r["indicator"], bdate(r["epoch"])
        for key in ((0, *day, r["node_group"], r["node"]), (1, *day, r["node_group"], None), (2, *day, None, None)):
            want[key].append(r["value"])
    rows = jobs.hourly_stats_rollup(spark, T["dir"]).collect()
    assert len(rows) == len(want)
    for r in rows:
        values = want[(r.level, r.indicator, r.business_date, r.node_group, r.node)]
        assert r.sample_count == len(values) and close(r.avg_value, math.fsum(values) / len(values))
