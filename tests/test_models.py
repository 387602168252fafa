"""Models and the watermarked stream, checked against plain-Python recomputation."""

import collections
import datetime as dt
import math
import os
import statistics

import pytest

from nodepulse.plans import jobs
from tests import bruteforce as bf

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def T(data_root):
    d = os.path.join(data_root, "sf0.01")
    metric = bf.rows(os.path.join(d, "metric_messages.parquet"))
    records = bf.spec_records(bf.rows(os.path.join(d, "spec_messages.parquet")))
    nodes = bf.node_dimension(records)
    slots = bf.slots(bf.shift_bounds(records))
    samples = bf.samples(metric)
    hourly = collections.defaultdict(list)
    for s in samples.values():
        if s["indicator"] is not None and s["value"] is not None:
            hourly[(s["node"], s["indicator"], s["epoch"] // 3600)].append(s["value"])
    means = {k: sum(v) / len(v) for k, v in hourly.items()}
    return dict(dir=d, samples=samples, nodes=nodes, slots=slots, means=means)


def test_learned_anomaly_model(spark, T):
    groups = collections.defaultdict(list)
    for n, g in T["nodes"]:
        groups[n].append(g if g is not None else "Sin Asignar")
    cells = collections.defaultdict(list)
    rows = []
    for (node, ind, h), m in T["means"].items():
        for g in groups.get(node, ["Sin Asignar"]):
            cells[(g, ind, h % 24)].append(m)
            rows.append((g, node, ind, h, m))
    stats = {}
    for k, v in cells.items():
        mu = sum(v) / len(v)
        stats[k] = (len(v), mu, math.sqrt(sum((x - mu) ** 2 for x in v) / len(v)))
    got = {(r.node_group, r.node, r.indicator, r.hour_label): r for r in jobs.learned_anomaly_model(spark, T["dir"]).collect()}
    assert len(got) == len(rows)
    for g, node, ind, h, m in rows:
        r = got[(g, node, ind, bf.hour_label(h * 3600))]
        n, mu, sd = stats[(g, ind, h % 24)]
        assert math.isclose(r.expected_mean, mu, rel_tol=1e-9, abs_tol=1e-9)
        if n >= 5 and sd > 1e-9 * max(1.0, abs(mu)):
            assert math.isclose(r.score, (m - mu) / sd, rel_tol=1e-6, abs_tol=1e-6)
        elif n < 5:
            assert r.score is None


def test_value_forecast(spark, T):
    series = collections.defaultdict(dict)
    for (node, ind, h), m in T["means"].items():
        series[(node, ind)][h] = m
    got = {(r.node, r.indicator): r for r in jobs.value_forecast_next_hour(spark, T["dir"]).collect()}
    want = {}
    for k, hm in series.items():
        last = max(hm)
        pts = [(h, m) for h, m in hm.items() if h > last - 24]
        if len(pts) < 3:
            continue
        n = len(pts)
        mx = sum(h for h, _ in pts) / n
        my = sum(m for _, m in pts) / n
        sxx = sum((h - mx) ** 2 for h, _ in pts)
        b = sum((h - mx) * (m - my) for h, m in pts) / sxx
        want[k] = (n, my + b * (last + 1 - mx), bf.hour_label((last + 1) * 3600))
    assert set(got) == set(want)
    for k, (n, f, label) in want.items():
        r = got[k]
        assert r.hours_used == n and r.forecast_hour_label == label
        assert math.isclose(r.forecast_avg, f, rel_tol=1e-6, abs_tol=1e-6 * max(1.0, abs(f)))


def test_node_clusters_are_a_fixed_point(spark, T):
    values = collections.defaultdict(lambda: collections.defaultdict(list))
    for s in T["samples"].values():
        values[s["node"], s["indicator"]][bf.week_hour(s["epoch"])].append(s["value"])
    departures = collections.defaultdict(lambda: [[] for _ in range(168)])
    for (node, _), hours in values.items():
        known = {h: [x for x in found if x is not None] for h, found in hours.items()}
        levels = {h: sum(found) / len(found) for h, found in known.items() if found}
        spread = statistics.pstdev(levels.values()) if levels else 0
        for h in hours:
            if not spread:
                departures[node][h].append(0.0)
            elif h in levels:
                departures[node][h].append((levels[h] - statistics.fmean(levels.values())) / spread)
    profiles = {n: [statistics.fmean(x) if x else 0.0 for x in hours] for n, hours in departures.items()}
    got = {r.node: r.cluster for r in jobs.node_profile_clusters(spark, T["dir"]).collect()}
    assert set(got) == set(profiles)
    members = collections.defaultdict(list)
    for n, c in got.items():
        members[c].append(profiles[n])
    centroids = {c: [sum(col) / len(ps) for col in zip(*ps)] for c, ps in members.items()}

    def dist(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    misplaced = [n for n, c in got.items() if min(centroids, key=lambda k: dist(profiles[n], centroids[k])) != c
                 and dist(profiles[n], centroids[c]) > min(dist(profiles[n], v) for v in centroids.values()) + 1e-9]
    assert misplaced == []


def test_watermarked_hourly_emits_closed_hours(spark, T):
    ahead = {k for k, s in T["samples"].items() if s["epoch"] > s["broker_ts"].replace(tzinfo=UTC).timestamp() + 600}
    kept = {k: s for k, s in T["samples"].items() if k not in ahead}
    watermark = max(s["epoch"] for s in kept.values()) - 7200
    closed = [r for r in bf.enriched(kept, T["nodes"], T["slots"]) if (r["epoch"] // 3600 + 1) * 3600 <= watermark]
    fast = bf.enriched({k: T["samples"][k] for k in ahead}, T["nodes"], T["slots"])
    want = {(marked, *k): v[3] for marked, rows in ((False, closed), (True, fast)) for k, v in bf.hourly(rows).items()}
    rows = jobs.realtime_hourly_stats_watermarked(spark, T["dir"]).collect()
    got = {(r.fast_clock, r.hour_label, r.shift, r.node_group, r.node, r.indicator): r.sample_count for r in rows}
    assert ahead and len(rows) == len(got) and got == want
