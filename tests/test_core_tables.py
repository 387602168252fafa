"""Jobs compared row by row with the plain-Python model on the landed tables."""

import datetime as dt
import math
import os

import pytest

from nodepulse.plans import jobs
from tests import bruteforce as bf

TABLE_SETS = ["sf0.01", "odd"]


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    metric = bf.rows(os.path.join(d, "metric_messages.parquet"))
    spec = bf.rows(os.path.join(d, "spec_messages.parquet"))
    records = bf.spec_records(spec)
    bounds = bf.shift_bounds(records)
    return dict(dir=d, metric=metric, records=records, bounds=bounds, slots=bf.slots(bounds),
                nodes=bf.node_dimension(records), samples=bf.samples(metric))


def test_parse_metric_lines(spark, tables):
    got = {r.message_id: r for r in jobs.parse_metric_lines(spark, tables["dir"]).collect()}
    want = tables["samples"]
    assert set(got) == set(want)
    for mid, w in want.items():
        g = got[mid]
        assert (g.node, g.indicator) == (w["node"], w["indicator"])
        assert _close(g.value, w["value"])
        assert int(g.ts.replace(tzinfo=dt.timezone.utc).timestamp()) == w["epoch"]


def test_quarantine(spark, tables):
    got = {r.message_id: (r.value_text, r.reason) for r in jobs.quarantine_bad_lines(spark, tables["dir"]).collect()}
    assert got == bf.quarantine(tables["metric"])


def test_every_message_once(spark, tables):
    good = {r.message_id for r in jobs.parse_metric_lines(spark, tables["dir"]).select("message_id").collect()}
    bad = {r.message_id for r in jobs.quarantine_bad_lines(spark, tables["dir"]).select("message_id").collect()}
    assert not good & bad
    assert good | bad == set(bf.distinct_messages(tables["metric"]))


def test_node_dimension(spark, tables):
    got = {(r.node, r.node_group) for r in jobs.node_dimension(spark, tables["dir"]).collect()}
    assert got == tables["nodes"]


def test_spec_objects(spark, tables, data_root):
    spec = bf.rows(os.path.join(tables["dir"], "spec_messages.parquet"))
    want = set()
    for r in spec:
        t = bf.decode(r["value"])
        for pos, o in enumerate(bf.find_objects(t) if t else [], start=1):
            want.add((r["message_id"], pos, o))
    got = {(r.message_id, r.position, r.object_text) for r in jobs.split_spec_records(spark, tables["dir"]).collect()}
    assert got == want


def test_shift_bounds_and_slots(spark, tables):
    got = {
        (r.shift, r.dia_inicio, r.dia_fin, r.hora_inicio, r.hora_fin): (r.start_hour, r.end_hour, r.end_adjusted, r.valid)
        for r in jobs.shift_bounds(spark, tables["dir"]).collect()
    }
    want = {k: (s, e, a, reason is None) for k, (s, e, a, reason) in tables["bounds"].items()}
    assert got == want
    reasons = {
        (r.shift, r.dia_inicio, r.dia_fin, r.hora_inicio, r.hora_fin): r.reason
        for r in jobs.invalid_shift_records(spark, tables["dir"]).collect()
    }
    assert reasons == {k: v[3] for k, v in tables["bounds"].items() if v[3] is not None}
    slots = {(r.shift, r.week_hour) for r in jobs.shift_calendar_build(spark, tables["dir"]).collect()}
    assert slots == tables["slots"]


def _compare_hourly(got_rows, want):
    got = {
        (r.hour_label, r.shift, r.node_group, r.node, r.indicator): (r.min_value, r.avg_value, r.max_value, r.sample_count)
        for r in got_rows
    }
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert _close(g[0], w[0]) and _close(g[1], w[1]) and _close(g[2], w[2]) and g[3] == w[3], (k, g, w)


def test_hourly_stats(spark, tables):
    rows = bf.enriched(tables["samples"], tables["nodes"], tables["slots"], fill="Sin Asignar")
    _compare_hourly(jobs.hourly_stats(spark, tables["dir"]).collect(), bf.hourly(rows))


def test_batch_view_daily(spark, tables):
    cutoff = dt.datetime(2025, 2, 13, 2, tzinfo=dt.timezone.utc).timestamp()
    day = {k: s for k, s in tables["samples"].items() if cutoff - 86400 <= s["epoch"] < cutoff}
    rows = bf.enriched(day, tables["nodes"], tables["slots"], fill="Sin Asignar")
    got = jobs.batch_view_daily(spark, tables["dir"]).collect()
    assert {r.business_date for r in got} <= {dt.date(2025, 2, 12)}
    _compare_hourly(got, bf.hourly(rows))


def test_realtime_view_matches_enrichment(spark, tables):
    want = {}
    for r in bf.enriched(tables["samples"], tables["nodes"], tables["slots"]):
        want[(r["message_id"], r["shift"], r["node_group"])] = r
    got = jobs.realtime_view_stream(spark, tables["dir"]).collect()
    keys = [(r.message_id, r.shift, r.node_group) for r in got]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(want)
