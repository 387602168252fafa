"""A plain-Python model of the pipeline's semantics, written independently of
the Spark code, to check the jobs row by row on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata

import pyarrow.parquet as pq

UTC = dt.timezone.utc
TOKEN = re.compile(r"[^ \t\r\n\x0b\x0c]+")
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
MAX_EPOCH = 253402300799
DAYS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]
FIELDS = ["servidor_nombre", "servidor_grupo", "nombre", "dia_inicio", "dia_fin", "hora_inicio", "hora_fin"]


def rows(path):
    return pq.read_table(path).to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def number(tok):
    if tok is None or not NUMBER.match(tok):
        return None
    return float(tok)


def parse_line(value):
    """(reason, node, indicator, value, epoch)."""
    text = decode(value)
    toks = TOKEN.findall(text) if text is not None else []
    if not toks:
        return ("empty", None, None, None, None)
    if len(toks) < 3:
        return ("too_few_tokens", None, None, None, None)
    e = number(toks[2])
    if e is None or not math.isfinite(e):
        return ("bad_epoch", None, None, None, None)
    secs = math.trunc(e)
    if secs < 0 or secs > MAX_EPOCH:
        return ("bad_epoch", None, None, None, None)
    v = number(toks[1])
    if v is not None and not math.isfinite(v):
        v = None
    path = toks[0]
    node, _, rest = path.partition(".")
    indicator = rest if "." in path else None
    return (None, node, indicator, v, secs)


def distinct_messages(metric_rows):
    seen = {}
    for r in metric_rows:
        seen.setdefault(r["message_id"], r)
    return seen


def samples(metric_rows):
    out = {}
    for mid, r in distinct_messages(metric_rows).items():
        reason, node, ind, v, secs = parse_line(r["value"])
        if reason is None:
            out[mid] = dict(message_id=mid, node=node, indicator=ind, value=v, epoch=secs, broker_ts=r["broker_ts"])
    return out


def quarantine(metric_rows):
    out = {}
    for mid, r in distinct_messages(metric_rows).items():
        reason = parse_line(r["value"])[0]
        if reason is not None:
            out[mid] = (decode(r["value"]), reason)
    return out


def find_objects(s):
    out, i, n = [], 0, len(s)
    while i < n:
        if s[i] != "{":
            i += 1
            continue
        j, ok = i + 1, False
        while j < n:
            c = s[j]
            if c == "}":
                ok = True
                break
            if c == "{":
                break
            if c == '"':
                k, closed = j + 1, False
                while k < n:
                    if s[k] == "\\":
                        k += 2
                        continue
                    if s[k] == '"':
                        closed = True
                        break
                    k += 1
                if not closed:
                    break
                j = k + 1
                continue
            j += 1
        if ok:
            out.append(s[i : j + 1])
            i = j + 1
        else:
            i += 1
    return out


def spec_records(spec_rows):
    out = []
    for r in spec_rows:
        text = decode(r["value"])
        if text is None:
            continue
        for pos, obj in enumerate(find_objects(text), start=1):
            try:
                d = json.loads(obj)
            except ValueError:
                continue
            rec = {f: (d.get(f) if isinstance(d.get(f), str) else None) for f in FIELDS}
            rec.update(message_id=r["message_id"], position=pos, broker_ts=r["broker_ts"],
                       kafka_partition=r["kafka_partition"], kafka_offset=r["kafka_offset"])
            out.append(rec)
    return out


def node_dimension(records):
    return {(r["servidor_nombre"], r["servidor_grupo"]) for r in records if r["servidor_nombre"] is not None}


def _day(text):
    t = unicodedata.normalize("NFD", text.strip().lower())
    t = "".join(c for c in t if not unicodedata.combining(c))
    return DAYS.index(t) if t in DAYS else None


def _hour(text):
    h = text.split(":", 1)[0].strip()
    if not h or not all("0" <= c <= "9" for c in h):
        return None
    n = int(h)
    return n if 0 <= n <= 24 else None


def shift_bounds(records):
    shifts = {(r["nombre"], r["dia_inicio"], r["dia_fin"], r["hora_inicio"], r["hora_fin"])
              for r in records if r["nombre"] is not None}
    out = {}
    for s in shifts:
        _, d1, d2, h1, h2 = s
        if None in (d1, d2, h1, h2):
            out[s] = (None, None, None, "missing_field")
            continue
        a, b = _day(d1), _day(d2)
        if a is None or b is None:
            out[s] = (None, None, None, "bad_day")
            continue
        x, y = _hour(h1), _hour(h2)
        if x is None or y is None:
            out[s] = (None, None, None, "bad_hour")
            continue
        start, end = a * 24 + x, b * 24 + y
        out[s] = (start, end, end + 168 if end < start else end, None)
    return out


def slots(bounds):
    out = set()
    for s, (start, _, adj, reason) in bounds.items():
        if reason is None:
            for h in range(168):
                if (h - start) % 168 < adj - start:
                    out.add((s[0], h))
    return out


def ts_of(epoch):
    return dt.datetime.fromtimestamp(epoch, UTC)


def week_hour(epoch):
    t = ts_of(epoch)
    return t.weekday() * 24 + t.hour


def hour_label(epoch):
    return ts_of(epoch).strftime("%Y-%m-%dT%H:00")


def enriched(sample_map, nodes, slot_set, fill=None):
    groups_by_node, shifts_by_hour = {}, {}
    for n, g in nodes:
        groups_by_node.setdefault(n, []).append(g)
    for s, h in slot_set:
        shifts_by_hour.setdefault(h, []).append(s)
    out = []
    for s in sample_map.values():
        for g in groups_by_node.get(s["node"], [None]):
            for sh in shifts_by_hour.get(week_hour(s["epoch"]), [None]):
                row = dict(s, node_group=g, shift=sh)
                if fill is not None:
                    row["node_group"] = fill if g is None else g
                    row["shift"] = fill if sh is None else sh
                out.append(row)
    return out


def hourly(rows_):
    acc = {}
    for r in rows_:
        k = (hour_label(r["epoch"]), r["shift"], r["node_group"], r["node"], r["indicator"])
        acc.setdefault(k, []).append(r["value"])
    out = {}
    for k, vals in acc.items():
        v = [x for x in vals if x is not None]
        out[k] = (min(v) if v else None, sum(v) / len(v) if v else None, max(v) if v else None, len(v))
    return out
