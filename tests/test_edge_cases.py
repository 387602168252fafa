"""Edge cases on small inputs built here (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nodepulse.functions import lines, specs, timekeys
from nodepulse.operators import dimensions, enrich
from nodepulse.plans import batch, serving
from nodepulse.sources.logs import MESSAGE_SCHEMA

UTC = dt.timezone.utc
DAYS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]


def messages(spark, values):
    rows = [
        (i, "t", 0, i, dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=i), None,
         v.encode("utf-8") if isinstance(v, str) else v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def calendar_json():
    out = []
    for d in range(5):
        out.append(f'{{"nombre": "manana", "dia_inicio": "{DAYS[d]}", "dia_fin": "{DAYS[d]}", "hora_inicio": "06:00", "hora_fin": "14:00"}}')
        out.append(f'{{"nombre": "tarde", "dia_inicio": "{DAYS[d]}", "dia_fin": "{DAYS[d]}", "hora_inicio": "14:00", "hora_fin": "22:00"}}')
    for d in range(4):
        out.append(f'{{"nombre": "noche", "dia_inicio": "{DAYS[d]}", "dia_fin": "{DAYS[d + 1]}", "hora_inicio": "22:00", "hora_fin": "06:00"}}')
    out.append('{"nombre": "finde", "dia_inicio": "sabado", "dia_fin": "lunes", "hora_inicio": "08:00", "hora_fin": "06:00"}')
    return out


def parsed(spark, values):
    return {r.message_id: r for r in lines.parse_lines(messages(spark, values)).collect()}


def test_line_parsing_rules(spark):
    got = parsed(spark, [
        "worker01.cpu.percent-user 12.5 1710972000",
        "\tworker01.cpu.percent-user  12.5\t1710972000 extra tokens\n",
        "worker01 3.5 1710972000",
        "worker01.cpu 1.5",
        "",
        None,
        "worker01.cpu 1.5 abc",
        "worker01.cpu 1.5 1e30",
        "worker01.cpu 1.5 1710972000.9",
        "worker01.cpu nan 1710972000",
        "worker01.cpu 12,5 1710972000",
        "worker01.cpu +7.25 1710972000",
        "worker01.cpu .5 1710972000",
        "worker01.cpu 1e400 1710972000",
        b"wor\xffker.cpu 1 1710972000",
        "WORKER01.Cpu 1 -0.5",
    ])
    assert (got[0].node, got[0].indicator, got[0].value, got[0].reason) == ("worker01", "cpu.percent-user", 12.5, None)
    assert (got[1].node, got[1].indicator, got[1].value, got[1].ts) == (got[0].node, got[0].indicator, 12.5, got[0].ts)
    assert (got[2].node, got[2].indicator, got[2].reason) == ("worker01", None, None)
    assert got[3].reason == "too_few_tokens"
    assert got[4].reason == "empty" and got[5].reason == "empty"
    assert got[6].reason == "bad_epoch" and got[7].reason == "bad_epoch"
    assert got[8].ts.replace(tzinfo=None) == dt.datetime(2024, 3, 20, 22, 0, 0)
    assert got[9].value is None and got[9].reason is None
    assert got[10].value is None and got[11].value == 7.25 and got[12].value == 0.5 and got[13].value is None
    assert got[14].node == "wor�ker"
    assert got[15].node == "WORKER01" and got[15].ts.replace(tzinfo=None) == dt.datetime(1970, 1, 1)


def test_spec_objects_and_json(spark):
    text = [
        '{"servidor_nombre": "a", "servidor_grupo": "G1"} {"servidor_nombre": "b", "servidor_grupo": "lab } { edge"}',
        "not json at all",
        '{"servidor_nombre": "c", "servidor_grupo": "X" {"servidor_nombre":"d","servidor_grupo":"Y"}',
        "{'servidor_nombre': 'e'}",
        '{"servidor_nombre": "f\\u00d1", "servidor_grupo": "say \\"hi\\"", "extra": "1"}',
    ]
    recs = specs.parse_spec_json(messages(spark, text)).collect()
    got = sorted((r.message_id, r.position, r.servidor_nombre, r.servidor_grupo) for r in recs)
    assert got == [
        (0, 1, "a", "G1"),
        (0, 2, "b", "lab } { edge"),
        (2, 1, "d", "Y"),
        (4, 1, "fÑ", 'say "hi"'),
    ]


def test_shift_reading_rules(spark):
    text = [
        '{"nombre": "x", "dia_inicio": " Miércoles ", "dia_fin": "JUEVES", "hora_inicio": "09:30", "hora_fin": "24:00"}',
        '{"nombre": "bad", "dia_inicio": "noday", "dia_fin": "lunes", "hora_inicio": "01:00", "hora_fin": "02:00"}',
        '{"nombre": "badh", "dia_inicio": "lunes", "dia_fin": "lunes", "hora_inicio": "xx:00", "hora_fin": "02:00"}',
        '{"nombre": "miss", "dia_inicio": "lunes", "dia_fin": "lunes", "hora_inicio": "01:00"}',
        '{"nombre": "vacio", "dia_inicio": "domingo", "dia_fin": "domingo", "hora_inicio": "10:00", "hora_fin": "10:00"}',
        '{"nombre": "fin", "dia_inicio": "domingo", "dia_fin": "domingo", "hora_inicio": "23:00", "hora_fin": "24:00"}',
    ]
    recs = specs.spec_records(messages(spark, text))
    bounds = {r.shift: r for r in dimensions.shift_bounds(dimensions.shift_dimension(recs)).collect()}
    assert (bounds["x"].start_hour, bounds["x"].end_hour, bounds["x"].valid) == (57, 96, True)
    assert bounds["bad"].reason == "bad_day" and bounds["badh"].reason == "bad_hour"
    assert bounds["miss"].reason == "missing_field" and bounds["miss"].start_hour is None
    slots = dimensions.shift_slots(dimensions.shift_bounds(dimensions.shift_dimension(recs)))
    by_shift = {}
    for r in slots.collect():
        by_shift.setdefault(r.shift, set()).add(r.week_hour)
    assert "vacio" not in by_shift
    assert by_shift["fin"] == {167}
    assert by_shift["x"] == set(range(57, 96))


@pytest.mark.parametrize(
    "epoch,week_hour,shift",
    [
        (1710972000, 70, "noche"),
        (1710971999, 69, "tarde"),
        (1711324799, 167, "finde"),
        (1710730800, 3, "finde"),
        (1710741600, 6, "manana"),
        (1711144800, 118, None),
    ],
)
def test_shift_of_sample(spark, epoch, week_hour, shift):
    spec = messages(spark, calendar_json())
    dims = batch.load_dimensions(spec)
    samples = lines.parse_metric_lines(messages(spark, [f"worker01.cpu 1 {epoch}"]))
    rows = enrich.project_enriched(samples, dims.nodes, dims.slots).collect()
    assert [(r.week_hour, r.shift, r.node_group) for r in rows] == [(week_hour, shift, None)]
    filled = enrich.fill_unassigned(enrich.project_enriched(samples, dims.nodes, dims.slots)).collect()
    assert filled[0].shift == (shift or "Sin Asignar") and filled[0].node_group == "Sin Asignar"


def test_numeric_stats_and_fan_out(spark):
    spec = messages(spark, [
        '{"servidor_nombre": "w1", "servidor_grupo": "A"}',
        '{"servidor_nombre": "w1", "servidor_grupo": "A"}',
        '{"servidor_nombre": "w1", "servidor_grupo": "B"}',
    ])
    metric = messages(spark, [f"w1.cpu {v} 1710972000" for v in ["9.5", "10.25", "100", "nan", "inf", "abc"]])
    rows = batch.hourly_stats_all_days(metric, spec).collect()
    assert sorted(r.node_group for r in rows) == ["A", "B"]
    for r in rows:
        assert (r.min_value, r.max_value, r.sample_count) == (9.5, 100.0, 3)


def test_daily_cutoff_and_window(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 16, 1, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 1, 16, 2, 0, 0, tzinfo=UTC),)], "as_of timestamp"
    )
    got = [r.c.replace(tzinfo=None) for r in df.select(timekeys.daily_cutoff("as_of").alias("c")).collect()]
    assert got == [dt.datetime(2024, 1, 15, 2), dt.datetime(2024, 1, 16, 2)]


def test_time_keys_and_sql_functions(spark):
    names = timekeys.register_sql_functions(spark)
    row = spark.sql(f"SELECT {names[0]}(1710972785L) a, {names[1]}(1710972785L) b, {names[2]}(1710972785L) c").first()
    assert (row.a, row.b, row.c) == ("2024-03-20T22:00", "22:00:00", "22:13:05")
    df = spark.createDataFrame([(1710972785,)], "e long").select(F.timestamp_seconds("e").alias("ts"))
    r = df.select(
        timekeys.iso_timestamp("ts").alias("iso"), timekeys.weekday_name("ts").alias("en"),
        timekeys.weekday_localized("ts").alias("es"), timekeys.week_hour("ts").alias("wh"),
    ).first()
    assert (r.iso, r.en, r.es, r.wh) == ("2024-03-20T22:13:05", "Wednesday", "miercoles", 70)


def test_minute_bounds_and_safe_lookups(spark):
    df = spark.createDataFrame([("2024-03-20T22:00",), ("2024-02-30T10:00",), (" 2024-03-20T22:00",), ("2024-03-20 22:00",)], "t string")
    lo, hi = timekeys.minute_bounds(F.col("t"))
    got = [(r.lo, r.hi) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()]
    assert got == [(1710972000000, 1710972060000), (None, None), (None, None), (None, None)]
    view = spark.createDataFrame(
        [(dt.date(2024, 3, 20), "2024-03-20T22:00", "s", "g", "worker01", "cpu", 1.0, 1.0, 1.0, 1)],
        "business_date date, hour_label string, shift string, node_group string, node string, indicator string, "
        "min_value double, avg_value double, max_value double, sample_count bigint",
    )
    assert serving.lookup_node_hour(view, "worker01", "2024-03-20T22:00").count() == 1
    assert serving.lookup_node_hour(view, "worker01", "2024-03-20T22:30").count() == 0
    assert serving.lookup_node_hour(view, "worker01' OR '1'='1", "2024-03-20T22:00").count() == 0


def test_session_zone_does_not_change_jobs(spark, data_root):
    import os

    from nodepulse.plans import jobs

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = jobs.hour_label(spark, os.path.join(data_root, "sf0.001")).limit(5).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert all(r.hour_label.endswith(":00") for r in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bounded_log_read(spark, sf001):
    from nodepulse.sources import logs

    path = logs.table_path(sf001, "metric_messages")
    read = logs.read_messages(spark, path)
    assert read.columns == logs.MESSAGE_COLUMNS
    assert read.count() == spark.read.parquet(path).count()


def test_unique_sources_skip_the_dedup_shuffle(spark, sf001):
    from nodepulse.sources import logs

    metric = logs.read_table(spark, sf001, "metric_messages").dropDuplicates(["message_id"])
    spec = logs.read_table(spark, sf001, "spec_messages")
    with_dedup = batch.batch_view_daily(metric, spec)
    without = batch.batch_view_daily(metric, spec, deduplicate=False)
    assert with_dedup.exceptAll(without).count() == 0 and without.exceptAll(with_dedup).count() == 0
    raw = logs.read_table(spark, sf001, "metric_messages")
    plan = lines.parse_metric_lines(raw, deduplicate=False)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_batch_view_append_mode_adds_rows(spark, sf001):
    from nodepulse.config import fresh_dir
    from nodepulse.sources import logs

    metric = logs.read_table(spark, sf001, "metric_messages")
    spec = logs.read_table(spark, sf001, "spec_messages")
    appended, replaced = fresh_dir(spark, "append"), fresh_dir(spark, "overwrite")
    for _ in range(2):
        batch.run_daily(metric, spec, appended, mode="append")
        batch.run_daily(metric, spec, replaced)
    once = batch.read_batch_view(spark, replaced).count()
    assert once > 0 and batch.read_batch_view(spark, appended).count() == 2 * once
