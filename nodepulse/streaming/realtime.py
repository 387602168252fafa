"""The real-time view: every metric sample, enriched as it arrives, kept unaggregated.

Each micro-batch is stripped of messages that were read before, parsed without a Python
worker, enriched once and written to every sink.  The dimensions are read again for it, so node
and shift records published while the stream runs apply without a restart.  Each
micro-batch replaces its own output when it is run again, and the checkpoint makes a
restart lose and repeat nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nodepulse.config import checked_broadcast, held, shuffle_partitions
from nodepulse.functions.lines import SAMPLE_COLUMNS, drop_landed_copies, parse_lines
from nodepulse.functions.timekeys import hour_label
from nodepulse.operators.aggregates import VIEW_KEYS, value_stats
from nodepulse.operators.enrich import REALTIME_COLUMNS, STORED_VIEW, join_node_group, join_shift, project_enriched
from nodepulse.plans.batch import Dimensions, load_dimensions
from nodepulse.sources.logs import MESSAGE_SCHEMA
from nodepulse.sources.stored import CarriedRows, read_stored, replace_partitions
from nodepulse.streaming.seen import SeenOffsets

CLOCK_SKEW = "10 minutes"  # how far a sample may be dated after its broker time

FILE_FORMATS = {"parquet", "orc", "json", "csv"}

NODE_FILTER = {"parquet.bloom.filter.enabled#node": "true", "parquet.bloom.filter.expected.ndv#node": "100000"}


def start_stream(
    messages: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Call ``handle`` with the new messages of each micro-batch and its number.

    ``checkpoint`` is required: it holds the progress and the offsets read, by which a copy
    landed later is left out.  A source that never repeats a message, such as
    a broker's own, can pass ``deduplicate=False``.  ``available_now`` processes what there is
    and stops; otherwise the query runs on ``processing_time`` (or the default
    trigger) until it is stopped.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    seen = SeenOffsets(messages.sparkSession, f"{checkpoint}/seen-offsets")

    def run(batch: DataFrame, batch_id: int) -> None:
        handle(seen.unseen(batch, batch_id) if deduplicate else batch, batch_id)
        if deduplicate:
            seen.store(batch, batch_id)

    stream = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(run)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start()


def valid_samples(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*SAMPLE_COLUMNS, "broker_ts")


def write_batch_folder(
    batch: DataFrame, batch_id: int, path: str, fmt: str = "parquet", options: dict | None = None
) -> None:
    """Write one micro-batch to ``<path>/batch_id=<n>``, replacing what it wrote before."""
    batch.write.mode("overwrite").format(fmt).options(**(options or {})).save(f"{path}/batch_id={batch_id}")


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """What :func:`write_batch_folder` wrote to ``path``, no rows if it wrote nothing."""
    return read_stored(spark, path, schema)


def read_realtime_view(spark: SparkSession, path: str, date: str | None = None) -> DataFrame:
    """The stored real-time view with ``event_date`` and ``batch_id``; only the folders of ``date`` if it is given."""
    return read_stored(spark, f"{path}/event_date={date}" if date else path, STORED_VIEW, base=path)


def write_realtime_view(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store a micro-batch's rows by the UTC date of ``ts``, replacing what it wrote before.

    Files carry a Bloom filter of their nodes, so that a lookup skips those without its node.
    """
    dated = rows.withColumns({"event_date": F.to_date("ts"), "batch_id": F.lit(batch_id).cast("bigint")})
    replace_partitions(dated, path, "event_date", "batch_id", **NODE_FILTER)


class BatchLog:
    """One stored row for each micro-batch, also if it is run again; ``batch_id`` comes from its folder."""

    def __init__(self, path: str, schema: str) -> None:
        self.path, self.schema = path, schema

    def add(self, spark: SparkSession, batch_id: int, *values) -> None:
        write_batch_folder(spark.createDataFrame([values], self.schema), batch_id, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_stored(spark, self.path, f"{self.schema}, batch_id bigint")


class RealtimeViewWriter:
    """Writes the new messages of a micro-batch to the real-time view.

    ``spec_source`` returns the specification log, or its parsed records; it is called for
    every micro-batch.  ``write`` stores the enriched rows (default: as the view at each of
    ``sinks``).  ``report`` is called when all is stored, with the micro-batch's number, its
    parsed messages and enriched rows, the dimensions and the time at which it began.
    """

    def __init__(
        self,
        spec_source: Callable[[], DataFrame],
        *sinks: str,
        quarantine_path: str | None = None,
        console_rows: int = 0,
        write: Callable[[DataFrame, int], None] | None = None,
        report: Callable[..., None] | None = None,
    ) -> None:
        self.spec_source = spec_source
        self.sinks = sinks
        self.quarantine_path = quarantine_path
        self.console_rows = console_rows
        self.write = write or self.write_views
        self.report = report

    def write_views(self, rows: DataFrame, batch_id: int) -> None:
        for path in self.sinks:
            write_realtime_view(rows, batch_id, path)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        parsed = held(parse_lines(messages, ["message_id", "broker_ts"]))
        dims = load_dimensions(self.spec_source())
        dims = Dimensions(held(dims.nodes), dims.bounds, held(dims.slots))
        enriched = held(project_enriched(valid_samples(parsed), dims.nodes, dims.slots).select(*REALTIME_COLUMNS))
        self.write(enriched, batch_id)
        if self.console_rows:
            print(f"-- micro-batch {batch_id}")
            enriched.show(self.console_rows, truncate=False)
        if self.quarantine_path:
            bad = parsed.where(F.col("reason").isNotNull())
            bad = bad.select("message_id", "broker_ts", F.col("line").alias("value_text"), "reason")
            write_batch_folder(bad, batch_id, self.quarantine_path)
        if self.report:
            self.report(batch_id, parsed, enriched, dims, started)
        for df in (enriched, dims.slots, dims.nodes, parsed):
            df.unpersist()


def start_realtime_view(
    messages: DataFrame,
    spec_source: Callable[[], DataFrame],
    sink_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    quarantine_path: str | None = None,
    console_rows: int = 0,
    more_sinks: tuple[str, ...] = (),
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the streaming job, see :class:`RealtimeViewWriter` and :func:`start_stream`.

    ``console_rows`` > 0 also prints that many rows of every micro-batch, without truncating cells.
    """
    writer = RealtimeViewWriter(
        spec_source, sink_path, *more_sinks, quarantine_path=quarantine_path, console_rows=console_rows
    )
    return start_stream(messages, writer, checkpoint, available_now, processing_time, deduplicate)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run (``availableNow``) to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def static_join(dims: Dimensions, with_group: bool = True, with_shift: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Left joins of each micro-batch's samples with dimensions fixed at start."""
    nodes, slots = checked_broadcast(dims.nodes), checked_broadcast(dims.slots)

    def join(messages: DataFrame) -> DataFrame:
        samples = valid_samples(parse_lines(messages, ["message_id", "broker_ts"]))
        if with_group:
            samples = join_node_group(samples, dims.nodes, nodes)
        return join_shift(samples, dims.slots, slots) if with_shift else samples

    return join


# --- aggregates kept current by the stream ---------------------------------


class PartialWriter:
    """Stores what ``partials`` makes of each micro-batch's new messages.

    The stream holds no aggregation state: each micro-batch writes its own partial rows
    (sums, counts, extremes) to ``batch_id=<n>``, and readers combine them.  A replay
    replaces its partials, and the result stays exact with no lateness bound and no
    state that grows with the keys.
    """

    def __init__(self, partials: Callable[[DataFrame], DataFrame], path: str) -> None:
        self.partials = partials
        self.path = path

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        write_batch_folder(self.partials(messages), batch_id, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All partials stored so far."""
        return read_batch_folders(spark, self.path, self.partials(spark.createDataFrame([], MESSAGE_SCHEMA)).schema)


def hourly_partials(spec_source: Callable[[], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """Per-batch partial hourly statistics of the enriched samples, NULL keys kept."""

    def partials(messages: DataFrame) -> DataFrame:
        dims = load_dimensions(spec_source())
        samples = valid_samples(parse_lines(messages, ["message_id", "broker_ts"]))
        enriched = project_enriched(samples, dims.nodes, dims.slots)
        return enriched.groupBy(*VIEW_KEYS).agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("value_sum"),
            F.count("value").alias("sample_count"),
        )

    return partials


def combine_hourly_partials(partials: DataFrame) -> DataFrame:
    total = F.sum("sample_count")
    return partials.groupBy(*VIEW_KEYS).agg(
        F.min("min_value").alias("min_value"),
        F.when(total > 0, F.sum("value_sum") / total).alias("avg_value"),
        F.max("max_value").alias("max_value"),
        total.cast("long").alias("sample_count"),
    )


def node_seen_partials(messages: DataFrame) -> DataFrame:
    return valid_samples(parse_lines(messages, ["message_id", "broker_ts"])).groupBy("node").agg(
        F.count(F.lit(1)).alias("samples"), F.max("ts").alias("last_ts"), F.max("broker_ts").alias("last_broker_ts")
    )


def combine_node_seen(partials: DataFrame) -> DataFrame:
    return partials.groupBy("node").agg(
        F.sum("samples").cast("long").alias("samples"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_broker_ts").alias("last_broker_ts"),
    )


def with_time_once(samples: DataFrame) -> DataFrame:
    """``samples`` with ``ts`` read once for each line, not again wherever a filter compares it."""
    return samples.withColumn("ts", F.explode(F.array("ts")))


def runs_ahead(max_clock_skew: str) -> Column:
    return F.col("ts") > F.col("broker_ts") + F.expr(f"INTERVAL {max_clock_skew}")


def start_fast_clocks(
    messages: DataFrame, sink_path: str, checkpoint: str, max_clock_skew: str = CLOCK_SKEW
) -> StreamingQuery:
    """Store the samples that the watermarked statistics leave out because their clock runs ahead."""
    samples = with_time_once(valid_samples(parse_lines(messages, keep=["message_id", "broker_ts"])))
    samples = samples.where(runs_ahead(max_clock_skew))
    writer = samples.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start(sink_path)


# What the two queries for hourly statistics with a lateness bound store.
CLOSED_HOURS = (
    "hour_start timestamp, hour_label string, shift string, node_group string, node string, indicator string, "
    "min_value double, avg_value double, max_value double, sample_count bigint"
)
FAST_SAMPLES = "message_id bigint, node string, indicator string, value double, ts timestamp, broker_ts timestamp"


def closed_and_fast_hours(hours: DataFrame, fast: DataFrame, dims: Dimensions) -> DataFrame:
    """The hours that closed, and those of samples from clocks that run ahead, which ``fast_clock`` marks."""
    ahead = project_enriched(drop_landed_copies(fast), dims.nodes, dims.slots).withColumn("hour_start", F.date_trunc("hour", "ts"))
    ahead = ahead.groupBy("hour_start", *VIEW_KEYS).agg(*value_stats())
    return hours.withColumn("fast_clock", F.lit(False)).unionByName(ahead.withColumn("fast_clock", F.lit(True)))


# What is kept of the hours that are still open.
OPEN_HOURS = (
    "hour_start timestamp, shift string, node_group string, node string, indicator string, "
    "min_value double, max_value double, value_sum double, sample_count bigint, last_ts timestamp, batch_id bigint"
)
HOUR_KEYS = ["hour_start", "shift", "node_group", "node", "indicator"]


class ClosedHoursWriter:
    """Stores the statistics of each hour once it closes, in the folder of the micro-batch that closed it.

    The watermark lies ``lateness`` before the latest sample.  An hour closes when the watermark
    passes its end; samples dated before the watermark are dropped.  Between micro-batches
    only the statistics of open hours are kept, not their samples.
    """

    def __init__(self, dims: Dimensions, path: str, open_hours: CarriedRows, lateness: str, max_clock_skew: str) -> None:
        self.enrich = static_join(dims)
        self.path, self.open_hours = path, open_hours
        self.lateness, self.max_clock_skew = lateness, max_clock_skew

    def watermark(self, hours: DataFrame) -> Column:
        """The hour of the latest sample is always open, so open hours tell the watermark."""
        latest = hours.agg(F.unix_micros(F.max("last_ts") - F.expr(f"INTERVAL {self.lateness}"))).first()[0]
        return F.timestamp_micros(F.lit(max(latest or 0, 0)))

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        before = self.open_hours.before(batch_id)
        in_time = ~runs_ahead(self.max_clock_skew) & (F.col("ts") > self.watermark(before))
        value = F.col("value")
        samples = with_time_once(self.enrich(messages)).where(in_time).withColumn("hour_start", F.date_trunc("hour", "ts")).select(
            *HOUR_KEYS, value.alias("min_value"), value.alias("max_value"), value.alias("value_sum"),
            value.isNotNull().cast("long").alias("sample_count"), F.col("ts").alias("last_ts"),
        )
        hours = held(samples.unionByName(before).groupBy(*HOUR_KEYS).agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("value_sum").alias("value_sum"),
            F.sum("sample_count").alias("sample_count"),
            F.max("last_ts").alias("last_ts"),
        ))
        closes = F.col("hour_start") + F.expr("INTERVAL 1 hour") <= self.watermark(hours)
        closed = hours.where(closes).select(
            "hour_start",
            hour_label(F.col("hour_start")).alias("hour_label"),
            *HOUR_KEYS[1:],
            "min_value",
            F.when(F.col("sample_count") > 0, F.col("value_sum") / F.col("sample_count")).alias("avg_value"),
            "max_value",
            "sample_count",
        )
        write_batch_folder(closed, batch_id, self.path)
        self.open_hours.carry(hours.where(~closes), batch_id)
        hours.unpersist()


def start_watermarked_hourly(
    messages: DataFrame,
    dims: Dimensions,
    sink_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    max_clock_skew: str = CLOCK_SKEW,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hourly statistics with an event-time lateness bound, each hour emitted once it closes.

    See :class:`ClosedHoursWriter`.  A sample dated more than ``max_clock_skew`` after its broker time
    comes from a clock that runs ahead and would close hours that others still report;
    :func:`start_fast_clocks` keeps such samples.  ``state_partitions`` sets the shuffle partitions
    of the micro-batches.
    """
    open_hours = CarriedRows(messages.sparkSession, f"{checkpoint}/open-hours", OPEN_HOURS)
    writer = ClosedHoursWriter(dims, sink_path, open_hours, lateness, max_clock_skew)
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return start_stream(messages, writer, checkpoint, available_now)


def first_copies(messages: DataFrame) -> DataFrame:
    """Per identical line (same value bytes), its first message in log order and the copy count.

    Used per micro-batch and again over the stored partials, so the answer is
    exact across batches: ``min_by`` keeps the earliest copy, counts add up.
    """
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    return messages.groupBy("raw_value").agg(
        F.min_by(F.struct("message_id", *SAMPLE_COLUMNS[1:]), order).alias("first"),
        F.min(order).alias("first_order"),
        F.count(F.lit(1)).alias("copies"),
    )


def dedup_line_partials(messages: DataFrame) -> DataFrame:
    keep = ["message_id", "broker_ts", "kafka_partition", "kafka_offset", "raw_value"]
    parsed = parse_lines(messages.withColumn("raw_value", F.col("value")), keep)
    return first_copies(parsed.where(F.col("reason").isNull()))


def combine_dedup_lines(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("raw_value").agg(
        F.min_by("first", "first_order").alias("first"), F.sum("copies").cast("long").alias("copies")
    )
    return merged.select(
        F.col("first.message_id").alias("message_id"),
        F.col("first.node").alias("node"),
        F.col("first.indicator").alias("indicator"),
        F.col("first.value").alias("value"),
        F.col("first.ts").alias("ts"),
        "copies",
    )

