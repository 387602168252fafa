"""Runnable jobs: each takes a session and the folder holding the landed tables.

The folder holds one Parquet file (or folder) per table: ``metric_messages``,
``spec_messages``, ``lookup_requests`` and ``batch_runs``.  Every job pins the
session to UTC, reads what it needs, and returns a DataFrame; jobs that store
a view write it below the shared work folder (``spark.checkpoint.dir``) and
return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.config import fresh_dir, use_utc
from nodepulse.functions import lines, specs, timekeys
from nodepulse.operators import aggregates, analytics, dimensions, enrich, handover, planning, registry, reports, series, upsert
from nodepulse.plans import batch, incremental, serving
from nodepulse.sources import logs
from nodepulse.sources.stored import read_stored, stored_by_arrival
from nodepulse.streaming import alerts, progress, realtime, refresh, replay, upkeep

SPAN_START = "2025-02-03 00:00:00"
SPAN_END = "2025-03-03 00:00:00"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return logs.read_table(spark, tables_dir, name)


def _metric(spark, d):
    return _read(spark, d, "metric_messages")


def _spec(spark, d):
    return _read(spark, d, "spec_messages")


def _samples(spark, d, keep=None):
    return lines.parse_metric_lines(_metric(spark, d), keep)


def _records(spark, d):
    return specs.spec_records(_spec(spark, d))


def _dims(spark, d) -> batch.Dimensions:
    return batch.load_dimensions(_spec(spark, d))


def _filled(spark, d) -> DataFrame:
    dims = _dims(spark, d)
    return enrich.fill_unassigned(enrich.project_enriched(_samples(spark, d), dims.nodes, dims.slots))


# --- sources ----------------------------------------------------------------


def scan_metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole metric topic as broker messages, one row per message id."""
    return logs.scan_metric_log(_metric(spark, tables_dir))


def scan_spec_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole specification topic as a static table of broker messages."""
    return logs.scan_spec_log(_spec(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric message key and value as UTF-8 text."""
    return logs.decode_messages(_metric(spark, tables_dir))


def stream_metric_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric topic consumed as a stream into a file sink, each message once, read back."""
    return _stream_partials(spark, tables_dir, lambda messages: messages).select(*logs.MESSAGE_COLUMNS)


# --- parsing ----------------------------------------------------------------


def parse_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid metric lines as typed samples."""
    return _samples(spark, tables_dir)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric messages that cannot be parsed, with the reason."""
    return lines.quarantine_bad_lines(_metric(spark, tables_dir))


def extract_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's node: the metric path up to its first dot (case kept)."""
    return _samples(spark, tables_dir).select("message_id", "node")


def extract_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's indicator: the metric path after its first dot, inner dots kept; NULL without a dot."""
    return _samples(spark, tables_dir).select("message_id", "indicator")


def split_spec_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON object of each specification message, with its position."""
    return specs.split_spec_records(_spec(spark, tables_dir))


def parse_spec_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specification objects that are valid JSON, with the seven optional string fields."""
    return specs.parse_spec_json(_spec(spark, tables_dir))


def spec_unexpected_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What specification records carry beyond the fixed schema, to notice renamed or retyped fields."""
    return specs.unexpected_fields(_spec(spark, tables_dir).unionByName(_read(spark, tables_dir, "spec_updates")))


def ingest_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the log as a sample table and a quarantine table (twice, to show a re-run adds nothing)."""
    samples_path, bad_path = fresh_dir(spark, "samples"), fresh_dir(spark, "quarantine")
    metric = _metric(spark, tables_dir)
    batch.ingest_metric_samples(metric, samples_path, bad_path)
    batch.ingest_metric_samples(metric, samples_path, bad_path)
    return batch.read_samples(spark, samples_path)


def _loads(spark: SparkSession, tables_dir: str) -> Iterator[tuple[dt.date, DataFrame]]:
    """The metric log by the dates on which messages reached the broker, in order; each is a load."""
    metric = stored_by_arrival(_metric(spark, tables_dir), fresh_dir(spark, "log"))
    for (day,) in metric.select("arrived").distinct().orderBy("arrived").collect():
        yield day, metric.where(F.col("arrived") == F.lit(day)).drop("arrived")


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the log one arrival date at a time into stored tables; what each load added, by business date."""
    samples_path, bad_path = fresh_dir(spark, "samples"), fresh_dir(spark, "quarantine")
    for day, metric in _loads(spark, tables_dir):
        batch.ingest_day(metric, day, samples_path, bad_path)
    return batch.load_report(spark, samples_path)


# --- time keys --------------------------------------------------------------


def _time_key(spark, d, expr, name):
    return _samples(spark, d).select("message_id", expr.alias(name))


def hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's hour bucket as text (``2024-03-20T22:00``), the batch view's time key."""
    return _time_key(spark, tables_dir, timekeys.hour_label("ts"), "hour_label")


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's whole hour of the day as text (``22:00:00``)."""
    return _time_key(spark, tables_dir, timekeys.hour_of_day("ts"), "hour_of_day")


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's clock time as text (``22:13:05``)."""
    return _time_key(spark, tables_dir, timekeys.time_of_day("ts"), "time_of_day")


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's event time as ISO text to the second."""
    return _time_key(spark, tables_dir, timekeys.iso_timestamp("ts"), "iso_ts")


def weekday_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's English weekday name, from its own event time."""
    return _time_key(spark, tables_dir, timekeys.weekday_name("ts"), "day_name")


def weekday_localized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's weekday as the Spanish name shift records use (``lunes`` to ``domingo``)."""
    return _time_key(spark, tables_dir, timekeys.weekday_localized("ts"), "dia")


def week_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's hour of the week (Monday 00:00 is 0), the key of the shift join."""
    return _time_key(spark, tables_dir, timekeys.week_hour("ts"), "week_hour")


def time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All time keys of each sample in one projection."""
    return _samples(spark, tables_dir).select("message_id", *timekeys.time_columns("ts"))


def sql_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three time formatters registered as SQL functions and applied in a SQL query."""
    names = timekeys.register_sql_functions(spark)
    view = f"samples_{uuid.uuid4().hex}"
    _samples(spark, tables_dir).createOrReplaceTempView(view)
    label, hour, clock = names
    return spark.sql(
        f"SELECT message_id, {label}(unix_seconds(ts)) AS hour_label, {hour}(unix_seconds(ts)) AS hour_of_day, "
        f"{clock}(unix_seconds(ts)) AS time_of_day FROM {view}"
    )


def daily_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cutoff, window start and business date of every requested batch run."""
    return batch.run_dates(_read(spark, tables_dir, "batch_runs"))


def minute_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-millisecond range of each lookup's minute text."""
    lo, hi = timekeys.minute_bounds(F.col("at_text"))
    return _read(spark, tables_dir, "lookup_requests").select("request_id", lo.alias("from_ms"), hi.alias("to_ms"))


# --- dimensions -------------------------------------------------------------


def node_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct node-to-group pairs from the node records (a node in two groups keeps both)."""
    return _dims(spark, tables_dir).nodes


def shift_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shift records as published, before their days and hours are read."""
    return dimensions.shift_dimension(_records(spark, tables_dir))


def shift_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shift record's start and end hour of the week, and whether it can be read."""
    return _dims(spark, tables_dir).bounds.drop("reason")


def invalid_shift_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift records that cannot be read, with the reason they are left out of the calendar."""
    return dimensions.invalid_shift_records(_dims(spark, tables_dir).bounds)


def shift_calendar_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour-of-week slots each valid shift covers, the table the shift joins use."""
    return _dims(spark, tables_dir).slots


def calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 168 hours of the week with the shifts covering each, exposing gaps and overlaps."""
    return dimensions.calendar_coverage(spark, _dims(spark, tables_dir).slots)


def node_group_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes published in more than one group (or with and without one), which fan samples out."""
    return dimensions.node_group_conflicts(_dims(spark, tables_dir).nodes)


def node_group_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's group as validity intervals, from its records in log order."""
    return dimensions.node_group_history(_records(spark, tables_dir))


def node_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log's node records into a stored current-group table, twice; the second pass changes nothing."""
    path = fresh_dir(spark, "nodes")
    messages = _spec(spark, tables_dir)
    upsert.upsert_node_records(spark, messages, path)
    upsert.upsert_node_records(spark, messages, path)
    return upsert.read_node_table(spark, path)


# --- enrichment -------------------------------------------------------------


def join_node_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample with its node group (one row per group; NULL when the node has no record)."""
    return enrich.join_node_group(_samples(spark, tables_dir), _dims(spark, tables_dir).nodes).select(
        "message_id", "node", "node_group"
    )


def join_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample with the shifts holding its hour of the week (NULL outside every shift)."""
    return enrich.join_shift(_samples(spark, tables_dir), _dims(spark, tables_dir).slots).select(
        "message_id", "week_hour", "shift"
    )


def project_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched samples: time keys, shift and group attached, NULLs kept."""
    dims = _dims(spark, tables_dir)
    return enrich.project_enriched(_samples(spark, tables_dir), dims.nodes, dims.slots)


def fill_unassigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched samples with a missing shift or group shown as ``Sin Asignar``."""
    return _filled(spark, tables_dir)


def point_in_time_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's node group as known when its message reached the broker."""
    timeline = dimensions.node_group_timeline(_records(spark, tables_dir))
    return enrich.point_in_time_groups(_samples(spark, tables_dir, ["message_id", "broker_ts"]), timeline)


# --- batch view -------------------------------------------------------------


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics over all days, with no day window."""
    return aggregates.hourly_stats(_filled(spark, tables_dir))


def filter_daily_window(spark: SparkSession, tables_dir: str, as_of: str = batch.DEFAULT_AS_OF) -> DataFrame:
    """The samples of one batch day: the 24 hours before the latest 02:00 at or before ``as_of``."""
    start, cutoff = batch.day_window(as_of)
    in_day = (F.col("ts") >= start) & (F.col("ts") < cutoff)
    return lines.parse_metric_lines(_metric(spark, tables_dir), condition=in_day)


def batch_view_daily(spark: SparkSession, tables_dir: str, as_of: str = batch.DEFAULT_AS_OF) -> DataFrame:
    """Run the daily job for ``as_of`` into a fresh view folder and return the stored day."""
    view_path, bad_path = fresh_dir(spark, "batch-view"), fresh_dir(spark, "quarantine")
    batch.run_daily(_metric(spark, tables_dir), _spec(spark, tables_dir), view_path, as_of, bad_path)
    return batch.read_batch_view(spark, view_path)


def _backfilled(spark: SparkSession, tables_dir: str) -> str:
    path = fresh_dir(spark, "batch-view")
    batch.run_backfill(
        _metric(spark, tables_dir), _spec(spark, tables_dir), _read(spark, tables_dir, "batch_runs"), path
    )
    return path


def batch_view_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested run applied to one stored view; one copy of each produced business date."""
    return batch.read_batch_view(spark, _backfilled(spark, tables_dir))


def scan_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored batch view read back after a backfill, dates recovered from the layout."""
    return batch.read_batch_view(spark, _backfilled(spark, tables_dir))


def write_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two days written, then the first one again; each date is stored once."""
    path = fresh_dir(spark, "batch-view")
    metric, spec = _metric(spark, tables_dir), _spec(spark, tables_dir)
    for as_of in ("2025-02-13 09:00:00", "2025-02-14 09:00:00", "2025-02-13 09:00:00"):
        batch.run_daily(metric, spec, path, as_of)
    return batch.read_batch_view(spark, path)


def sql_batch_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfilled view declared as a SQL table over its files and queried in SQL."""
    path = _backfilled(spark, tables_dir)
    name = f"batch_view_{uuid.uuid4().hex}"
    batch.create_sql_table(spark, name, path)
    return spark.sql(f"SELECT {', '.join(aggregates.BATCH_VIEW_COLUMNS)} FROM {name}")


def batch_view_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-view figures that late samples changed after their first publication, before and after."""
    runs = _read(spark, tables_dir, "batch_runs")
    return batch.batch_view_corrections(_metric(spark, tables_dir), _spec(spark, tables_dir), runs)


def batch_view_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch view kept current load by load, one for each date on which messages reached the broker."""
    increments, view = fresh_dir(spark, "increments"), fresh_dir(spark, "batch-view")
    dims = batch.stored_dimensions(_dims(spark, tables_dir), fresh_dir(spark, "dimensions"))
    for day, metric in _loads(spark, tables_dir):
        incremental.load_day(metric, dims, day, increments, view)
    return incremental.read_incremental_view(spark, view)


def period_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How high each group's usage ran by day, by week and over all, from hourly summaries stored before."""
    path = fresh_dir(spark, "usage")
    incremental.store_usage(_samples(spark, tables_dir), _dims(spark, tables_dir).nodes, path)
    return incremental.period_percentiles(read_stored(spark, path, incremental.HOURLY_USAGE))


def batch_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run's business date, and which run's output is final for that date."""
    return batch.batch_run_plan(_read(spark, tables_dir, "batch_runs"))


def hourly_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and mean per indicator at node, group and all-node level in one result."""
    filled = _filled(spark, tables_dir).withColumn("business_date", timekeys.business_date("ts"))
    return aggregates.rollup_daily(filled)


# --- real-time view ---------------------------------------------------------


def _messages(spark: SparkSession, tables_dir: str, name: str = "metric_messages") -> DataFrame:
    """A landed topic as a stream from its start."""
    use_utc(spark)
    return logs.stream_messages(spark, logs.table_path(tables_dir, name))


def _run_realtime(
    spark: SparkSession, tables_dir: str, console_rows: int = 0, more_sinks: tuple[str, ...] = ()
) -> str:
    sink, ckpt, bad = fresh_dir(spark, "realtime"), fresh_dir(spark, "realtime-ckpt"), fresh_dir(spark, "rt-quarantine")
    q = realtime.start_realtime_view(
        _messages(spark, tables_dir),
        lambda: logs.read_table(spark, tables_dir, "spec_messages"),
        sink,
        ckpt,
        available_now=True,
        quarantine_path=bad,
        console_rows=console_rows,
        more_sinks=more_sinks,
    )
    realtime.run_to_end(q)
    return sink


def _realtime_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sink as written: the view's rows plus ``event_date`` and ``batch_id`` from its layout."""
    return realtime.read_realtime_view(spark, _run_realtime(spark, tables_dir))


def _realtime_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _realtime_sink(spark, tables_dir).select(*enrich.REALTIME_COLUMNS)


def realtime_view_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job run over everything available; the sink table it leaves."""
    return _realtime_view(spark, tables_dir)


def scan_realtime_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real-time sink read back after the streaming job has processed the log."""
    return _realtime_view(spark, tables_dir)


def stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched stream appended to its sink in one bounded run; the sink's rows."""
    return _realtime_view(spark, tables_dir)


def stream_multi_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One read of each micro-batch feeds two stored tables in full and a console preview; the first table's rows."""
    path = _run_realtime(spark, tables_dir, 20, (fresh_dir(spark, "realtime-second"),))
    return realtime.read_realtime_view(spark, path).select(*enrich.REALTIME_COLUMNS)


def stream_console_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every micro-batch without truncating cells; returns the rows the console was fed."""
    return stream_multi_sink(spark, tables_dir)


def write_realtime_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sink with ``batch_id`` after a run, a restart and a deliberate replay of every micro-batch."""
    sink, ckpt = fresh_dir(spark, "realtime"), fresh_dir(spark, "realtime-ckpt")
    writer = realtime.RealtimeViewWriter(lambda: logs.read_table(spark, tables_dir, "spec_messages"), sink)

    def write_and_replay(messages: DataFrame, batch_id: int) -> None:
        writer(messages, batch_id)
        writer(messages, batch_id)

    for _ in range(2):
        realtime.run_to_end(realtime.start_stream(_messages(spark, tables_dir), write_and_replay, ckpt))
    return realtime.read_realtime_view(spark, sink).select(*enrich.REALTIME_COLUMNS, "batch_id")


def stream_join_node_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-static join of the metric stream to the node dimension."""
    return _static_join(spark, tables_dir, True, False).select("message_id", "node", "node_group")


def stream_join_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-static join of the metric stream to the shift slots."""
    return _static_join(spark, tables_dir, False, True).select("message_id", "week_hour", "shift")


def _static_join(spark, tables_dir, with_group, with_shift) -> DataFrame:
    return _stream_partials(spark, tables_dir, realtime.static_join(_dims(spark, tables_dir), with_group, with_shift))


def _stream_partials(spark, tables_dir, partials, name="metric_messages") -> DataFrame:
    writer = realtime.PartialWriter(partials, fresh_dir(spark, "partials"))
    realtime.run_to_end(realtime.start_stream(_messages(spark, tables_dir, name), writer, fresh_dir(spark, "partials-ckpt")))
    return writer.read(spark)


def realtime_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics kept current by the stream, from stored per-batch partials."""
    partials = realtime.hourly_partials(lambda: logs.read_table(spark, tables_dir, "spec_messages"))
    return realtime.combine_hourly_partials(_stream_partials(spark, tables_dir, partials))


def node_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each node last sent a sample, kept by the stream."""
    return realtime.combine_node_seen(_stream_partials(spark, tables_dir, realtime.node_seen_partials))


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent lines dropped from the stream: the first copy of each identical line and the copy count."""
    return realtime.combine_dedup_lines(_stream_partials(spark, tables_dir, realtime.dedup_line_partials))


def realtime_hourly_stats_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics emitted once each hour closes, with a two-hour lateness bound; clocks that run ahead apart."""
    dims = _dims(spark, tables_dir)
    hours, fast = fresh_dir(spark, "closed-hours"), fresh_dir(spark, "fast-clocks")
    realtime.run_to_end(realtime.start_watermarked_hourly(_messages(spark, tables_dir), dims, f"{hours}/rows", f"{hours}/ckpt"))
    realtime.run_to_end(realtime.start_fast_clocks(_messages(spark, tables_dir), f"{fast}/rows", f"{fast}/ckpt"))
    closed = realtime.read_batch_folders(spark, f"{hours}/rows", realtime.CLOSED_HOURS).drop("batch_id")
    return realtime.closed_and_fast_hours(closed, read_stored(spark, f"{fast}/rows", realtime.FAST_SAMPLES), dims)


def stream_spec_refresh(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Specification updates taken up by the running metric stream; one row per micro-batch with the dimensions it used.

    Both logs are played back together, ``days`` at a time.  One query keeps the parsed
    specification records, the other enriches each micro-batch with those published by then.
    """
    use_utc(spark)
    root = fresh_dir(spark, "spec-refresh")
    metric = replay.Replay(_metric(spark, tables_dir), f"{root}/metric")
    spec = replay.Replay(_spec(spark, tables_dir).unionByName(_read(spark, tables_dir, "spec_updates")), f"{root}/spec")
    log = realtime.BatchLog(f"{root}/log", progress.REFRESH)
    writer = realtime.RealtimeViewWriter(
        lambda: refresh.stored_records(spark, f"{root}/records"), f"{root}/view", report=progress.refresh_reporter(log)
    )
    records = refresh.start_record_stream(logs.stream_messages(spark, f"{root}/spec"), f"{root}/records", f"{root}/spec-ckpt")
    view = realtime.start_stream(logs.stream_messages(spark, f"{root}/metric"), writer, f"{root}/ckpt", available_now=False)
    try:
        for first, until in replay.spans([*metric.waiting, *spec.waiting], days):
            for log_of, query in ((spec, records), (metric, view)):
                log_of.publish(first, until)
                query.processAllAvailable()
    finally:
        view.stop()
        records.stop()
    return log.read(spark)


def stream_progress_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each micro-batch of the streaming job read, stored and set aside, and what still waited; one per broker date."""
    use_utc(spark)
    root = fresh_dir(spark, "progress")
    metric = replay.Replay(_metric(spark, tables_dir), f"{root}/metric")
    log = realtime.BatchLog(f"{root}/log", progress.PROGRESS)
    writer = realtime.RealtimeViewWriter(
        lambda: logs.read_table(spark, tables_dir, "spec_messages"),
        f"{root}/view",
        quarantine_path=f"{root}/quarantine",
        report=progress.progress_reporter(log, metric.waiting),
    )
    for first, until in replay.spans(metric.waiting, 1):
        metric.publish(first, until)
        realtime.run_to_end(realtime.start_stream(logs.stream_messages(spark, f"{root}/metric"), writer, f"{root}/ckpt"))
    return log.read(spark).drop("batch_id")


def realtime_table_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real-time view kept in a named table of six columns, read back by its name."""
    use_utc(spark)
    root, name = fresh_dir(spark, "realtime-table"), f"realtime_{uuid.uuid4().hex}"
    upkeep.create_realtime_table(spark, name, f"{root}/table")
    writer = realtime.RealtimeViewWriter(
        lambda: logs.read_table(spark, tables_dir, "spec_messages"), write=upkeep.table_writer(spark, name, f"{root}/ledger")
    )
    realtime.run_to_end(realtime.start_stream(_messages(spark, tables_dir), writer, f"{root}/ckpt"))
    return upkeep.read_realtime_table(spark, name)


def realtime_view_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored real-time view after deleting the samples that the batch runs have taken in."""
    path = _run_realtime(spark, tables_dir)
    upkeep.expire_realtime_view(spark, path, _metric(spark, tables_dir), _read(spark, tables_dir, "batch_runs"))
    return realtime.read_realtime_view(spark, path).select(*enrich.REALTIME_COLUMNS)


def stream_limit_alerts(
    spark: SparkSession, tables_dir: str, suffix: str = "percent-used", limit: float = 60
) -> DataFrame:
    """When each node's usage passed the limit and fell back, from peaks that the stream keeps."""
    return alerts.limit_alerts(_stream_partials(spark, tables_dir, alerts.peak_partials(suffix)), limit)


def stream_silence_alerts(spark: SparkSession, tables_dir: str, silence: str = "3 hours") -> DataFrame:
    """When each node fell silent and came back, from the spans of its messages that the stream keeps."""
    spans = _stream_partials(spark, tables_dir, alerts.presence_partials(silence), "load_messages")
    return alerts.silence_alerts(spans, silence)


# --- serving ----------------------------------------------------------------


def lookup_node_hour(
    spark: SparkSession, tables_dir: str, node: str = serving.DEFAULT_NODE, at: str = serving.DEFAULT_HOUR
) -> DataFrame:
    """One node-hour from the stored batch view (exact node and hour label; one date partition read)."""
    view = batch.read_batch_view(spark, _backfilled(spark, tables_dir))
    return serving.lookup_node_hour(view, node, at)


def sql_node_hour(
    spark: SparkSession, tables_dir: str, node: str = serving.DEFAULT_NODE, at: str = serving.DEFAULT_HOUR
) -> DataFrame:
    """One node-hour looked up in SQL by a table function over the stored batch view."""
    name = uuid.uuid4().hex
    batch.create_sql_table(spark, f"batch_view_{name}", _backfilled(spark, tables_dir))
    batch.create_lookup_function(spark, f"node_hour_{name}", f"batch_view_{name}")
    return spark.sql(f"SELECT * FROM node_hour_{name}(:node, :at)", {"node": node, "at": at})


def lookup_preview(
    spark: SparkSession,
    tables_dir: str,
    node: str = serving.DEFAULT_NODE,
    at: str = serving.DEFAULT_HOUR,
    n: int = 20,
) -> DataFrame:
    """A repeatable preview of at most ``n`` rows of a node-hour lookup, in key order."""
    view = batch.read_batch_view(spark, _backfilled(spark, tables_dir))
    return serving.lookup_preview(view, node, at, n)


def lookup_node_minute(
    spark: SparkSession, tables_dir: str, node: str = serving.DEFAULT_NODE, at: str = serving.DEFAULT_MINUTE
) -> DataFrame:
    """One node-minute from the stored real-time sink: one date's folders, and of these only files with the node."""
    return serving.lookup_stored_minute(spark, _run_realtime(spark, tables_dir), node, at)


def lookup_row_count(
    spark: SparkSession, tables_dir: str, node: str = serving.DEFAULT_NODE, at: str = serving.DEFAULT_MINUTE
) -> DataFrame:
    """How many rows a node-minute lookup returns."""
    return serving.lookup_row_count(serving.lookup_stored_minute(spark, _run_realtime(spark, tables_dir), node, at), node, at)


def lookup_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each queued lookup cannot be served or cannot match."""
    return serving.validate_requests(_read(spark, tables_dir, "lookup_requests"))


def serve_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every queued lookup against the stored batch view and the real-time sink."""
    view = batch.read_batch_view(spark, _backfilled(spark, tables_dir))
    requests = _read(spark, tables_dir, "lookup_requests")
    return serving.serve_requests(requests, view, _realtime_sink(spark, tables_dir))


def merged_serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored batch hours completed by real-time hours after the last batch cutoff."""
    view = batch.read_batch_view(spark, _backfilled(spark, tables_dir))
    last_cutoff = batch.run_dates(_read(spark, tables_dir, "batch_runs")).agg(F.max("cutoff")).first()[0]
    return serving.merged_view(view, _realtime_view(spark, tables_dir), F.lit(last_cutoff))


def stream_batch_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored business date, samples counted by the batch view against the real-time view."""
    view = batch.read_batch_view(spark, _backfilled(spark, tables_dir))
    return serving.stream_batch_parity(view, _realtime_view(spark, tables_dir))


# --- reports ----------------------------------------------------------------


def unassigned_samples_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, samples with no group and samples with no shift."""
    dims = _dims(spark, tables_dir)
    return reports.unassigned_samples_daily(_samples(spark, tables_dir), dims.nodes, dims.slots)


def _present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines, copies included: presence and distinct times ignore copies, so no de-duplication."""
    return lines.parse_lines(_metric(spark, tables_dir)).where("reason IS NULL")


def hourly_gaps(
    spark: SparkSession, tables_dir: str, span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """Each known node's empty hours within the span, to find collection outages."""
    return reports.hourly_gaps(_present(spark, tables_dir), _dims(spark, tables_dir).nodes, span_start, span_end)


def node_outage_episodes(
    spark: SparkSession, tables_dir: str, span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """Each known node's consecutive empty hours merged into outage episodes."""
    nodes = _dims(spark, tables_dir).nodes
    return reports.node_outage_episodes(_present(spark, tables_dir), nodes, span_start, span_end)


def sample_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, distinct sample times and the longest silence between them."""
    return reports.sample_cadence(_present(spark, tables_dir))


def indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which indicators each node reports, first and last seen, and how many values were numeric."""
    return reports.indicator_catalog(_samples(spark, tables_dir))


def message_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker date, rows landed twice and messages re-sent with identical content."""
    return reports.message_duplicate_report(_metric(spark, tables_dir))


def quarantine_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable messages per broker date and reason, plus a daily total."""
    bad = lines.quarantine_bad_lines(_metric(spark, tables_dir), ["message_id", "broker_ts"])
    return reports.quarantine_daily_counts(bad)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per produced business date, samples that reached the broker after the date's first run."""
    runs = batch.run_dates(_read(spark, tables_dir, "batch_runs"))
    return reports.late_arrival_report(_samples(spark, tables_dir, ["message_id", "broker_ts"]), runs)


def shift_handover_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worked shift as a whole, with its peak node and the same shift a week before."""
    dims = _dims(spark, tables_dir)
    return handover.shift_handover_report(_samples(spark, tables_dir), dims.nodes, dims.bounds)


def node_registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent, unregistered and misspelt nodes, from the log and all specifications."""
    spec = _spec(spark, tables_dir).unionByName(_read(spark, tables_dir, "spec_updates"))
    return registry.node_registry_audit(_samples(spark, tables_dir), batch.load_dimensions(spec).nodes)


# --- analytics --------------------------------------------------------------


def rolling_daily_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean of each series next to its trailing 24-hour mean."""
    return analytics.rolling_daily_avg(_samples(spark, tables_dir))


def week_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each indicator per group and hour of the week, over all weeks."""
    return analytics.week_hour_profile(_filled(spark, tables_dir))


def shift_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics per shift, group and indicator, with the number of nodes."""
    return analytics.shift_summary_daily(_filled(spark, tables_dir))


def hourly_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per series and hour."""
    return analytics.hourly_quantiles_approx(_samples(spark, tables_dir))


def distinct_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of reporting series per business date and group."""
    return analytics.distinct_series_approx(_filled(spark, tables_dir))


def heavy_hitter_nodes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, the nodes sending at least 5 % of the samples, with their counts."""
    return analytics.heavy_hitter_nodes(_samples(spark, tables_dir))


def capacity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disk-usage series, the least-squares trend and the days left until 100 %."""
    return analytics.capacity_trend(_samples(spark, tables_dir))


def _load_samples(spark, d):
    return lines.parse_metric_lines(_read(spark, d, "load_messages"))


def hourly_load_series(spark: SparkSession, tables_dir: str, max_gap: int = 6) -> DataFrame:
    """Unbroken hourly load per node and indicator, short gaps bridged."""
    return series.hourly_load_series(_load_samples(spark, tables_dir), max_gap)


def load_forecast_backtest(spark: SparkSession, tables_dir: str, test_start: str = "2025-02-24 00:00:00") -> DataFrame:
    """How far each simple forecast of a node's load would have been off, and which served it best."""
    return planning.load_forecast_backtest(_load_samples(spark, tables_dir), test_start)


def peak_hour_contributions(
    spark: SparkSession, tables_dir: str, indicator: str = "interface-eth0.if_octets.rx"
) -> DataFrame:
    """The fleet's busiest hour of each week and what every node added to it."""
    return planning.peak_hour_contributions(hourly_load_series(spark, tables_dir), indicator)


def top_nodes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nodes with the highest mean of each indicator per business date."""
    return analytics.top_nodes_daily(_samples(spark, tables_dir))


def node_hour_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node-hours more than three standard deviations from the series' usual hourly level."""
    return analytics.node_hour_anomalies(_samples(spark, tables_dir))


def value_forecast_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' next-hour mean, forecast from the trend of its last 24 hourly means."""
    return analytics.value_forecast_next_hour(_samples(spark, tables_dir))


def learned_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every node-hour against the learned normal behaviour of its group and indicator."""
    _, scores = analytics.learned_anomaly_model(_samples(spark, tables_dir), _dims(spark, tables_dir).nodes)
    return scores


def node_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes grouped by the shape of their weekly load (k-means)."""
    return analytics.node_profile_clusters(_samples(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, how late samples reach the broker (percentiles, maximum, late and clock-ahead counts)."""
    return reports.arrival_delay_profile(_samples(spark, tables_dir, ["message_id", "broker_ts"]))


def quarantine_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable metric messages per sending node and reason, with first and last broker time."""
    return reports.quarantine_by_node(lines.parse_lines(_metric(spark, tables_dir), ["message_id", "broker_ts"]))
