"""Feed-quality and coverage reports over the parsed log and the dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.config import checked_broadcast
from nodepulse.functions.timekeys import as_timestamp, business_date, week_hour


def unassigned_samples_daily(samples: DataFrame, nodes: DataFrame, slots: DataFrame) -> DataFrame:
    """Per business date: samples, those with no group and those with no shift.

    Each sample is flagged by two broadcast lookups (nodes having a group,
    hours covered by a shift), so it counts at most once per column however
    many groups or shifts it matches.
    """
    grouped_nodes = checked_broadcast(
        nodes.where(F.col("node_group").isNotNull()).select("node").distinct().withColumn("_has_group", F.lit(True))
    )
    covered = checked_broadcast(slots.select("week_hour").distinct().withColumn("_has_shift", F.lit(True)))
    flagged = (
        samples.select("node", "ts", week_hour("ts").alias("week_hour"))
        .join(grouped_nodes, "node", "left")
        .join(covered, "week_hour", "left")
    )
    return flagged.groupBy(business_date("ts").alias("business_date")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("_has_group").isNull(), 1)).alias("no_group"),
        F.count(F.when(F.col("_has_shift").isNull(), 1)).alias("no_shift"),
    )


def _span_hours(span_start, span_end) -> tuple[F.Column, int]:
    start = span_start if isinstance(span_start, dt.datetime) else dt.datetime.fromisoformat(span_start)
    end = span_end if isinstance(span_end, dt.datetime) else dt.datetime.fromisoformat(span_end)
    return as_timestamp(span_start), int((end - start).total_seconds() // 3600)


def empty_hour_runs(samples: DataFrame, nodes: DataFrame, span_start, span_end) -> DataFrame:
    """Maximal runs of hours with no sample, per known node, as ``(node, first_hour, last_hour)`` indexes.

    Only the hours that have samples are materialised (one row per node and
    hour, at most the span's hours per node).  Two sentinel hours per node
    bound the span, so a node that never reports yields one run covering it all.
    """
    start, n_hours = _span_hours(span_start, span_end)
    known = checked_broadcast(nodes.select("node").distinct())
    idx = F.floor((F.unix_seconds("ts") - F.unix_seconds(start)) / 3600).cast("int")
    present = (
        samples.join(known, "node", "left_semi")
        .select("node", idx.alias("h"))
        .where((F.col("h") >= 0) & (F.col("h") < n_hours))
        .distinct()
    )
    bounds = known.select("node", F.explode(F.array(F.lit(-1), F.lit(n_hours))).alias("h"))
    marks = present.unionByName(bounds)
    by_node = Window.partitionBy("node").orderBy("h")
    prev = F.lag("h").over(by_node)
    return (
        marks.select("node", (prev + 1).alias("first_hour"), (F.col("h") - 1).alias("last_hour"))
        .where(F.col("last_hour") >= F.col("first_hour"))
    )


def hourly_gaps(samples: DataFrame, nodes: DataFrame, span_start, span_end) -> DataFrame:
    """Each known node's whole hours inside the span with no sample at all."""
    start, _ = _span_hours(span_start, span_end)
    runs = empty_hour_runs(samples, nodes, span_start, span_end)
    h = F.explode(F.sequence("first_hour", "last_hour")).alias("h")
    return runs.select("node", h).select(
        "node", F.timestamp_seconds(F.unix_seconds(start) + F.col("h").cast("long") * 3600).alias("hour_start")
    )


def node_outage_episodes(samples: DataFrame, nodes: DataFrame, span_start, span_end) -> DataFrame:
    """Consecutive empty hours of a node merged into episodes with start, end and length."""
    start, _ = _span_hours(span_start, span_end)
    base = F.unix_seconds(start)
    runs = empty_hour_runs(samples, nodes, span_start, span_end)
    return runs.select(
        "node",
        F.timestamp_seconds(base + F.col("first_hour").cast("long") * 3600).alias("episode_start"),
        F.timestamp_seconds(base + (F.col("last_hour").cast("long") + 1) * 3600).alias("episode_end"),
        (F.col("last_hour") - F.col("first_hour") + 1).cast("long").alias("hours"),
    )


def sample_cadence(samples: DataFrame) -> DataFrame:
    """Distinct sample times per series and the longest silence between consecutive ones.

    Re-sent copies share their time, so no message de-duplication is needed.
    Gaps are found per series and day (at most 86,400 distinct seconds), then
    joined across day boundaries per series, so one busy series never lands
    whole in a single window partition.
    """
    series = ["node", "indicator"]
    distinct_ts = samples.select(*series, "ts", F.date_trunc("day", "ts").alias("day")).distinct()
    in_day = Window.partitionBy(*series, "day").orderBy("ts")
    gaps = distinct_ts.select(
        *series, "day", "ts", (F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(in_day))).alias("gap")
    )
    days = gaps.groupBy(*series, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("gap").alias("inner_gap"),
    )
    across = Window.partitionBy(*series).orderBy("day")
    joined = days.select(
        "*", (F.unix_seconds("first_ts") - F.unix_seconds(F.lag("last_ts").over(across))).alias("edge_gap")
    )
    return joined.groupBy(*series).agg(
        F.sum("n").cast("long").alias("distinct_ts"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.greatest(F.max("inner_gap"), F.max("edge_gap")).cast("long").alias("max_gap_seconds"),
    )


def indicator_catalog(samples: DataFrame) -> DataFrame:
    """Which indicators each node reports, when first and last, and how many values were numeric."""
    return (
        samples.where(F.col("indicator").isNotNull())
        .groupBy("node", "indicator")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("samples"),
            F.count("value").alias("numeric_samples"),
        )
    )


def message_duplicate_report(metric_messages: DataFrame) -> DataFrame:
    """Per broker date: landed rows, distinct messages, rows landed twice and re-sent messages.

    A message is re-sent when its value bytes equal an earlier message's in log
    order.  Every non-NULL value has exactly one first message, so the re-sent
    count of a date is its messages with a value minus the first messages on
    that date; both are plain aggregates, with no window over a value.
    """
    per_message = metric_messages.groupBy(
        "message_id", "broker_ts", "kafka_partition", "kafka_offset", "value"
    ).agg(F.count(F.lit(1)).alias("rows"))
    per_date = per_message.groupBy(F.to_date("broker_ts").alias("broker_date")).agg(
        F.sum("rows").cast("long").alias("table_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count("value").alias("with_value"),
    )
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    firsts = (
        per_message.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(order).alias("first"))
        .groupBy(F.to_date("first.broker_ts").alias("broker_date"))
        .agg(F.count(F.lit(1)).alias("originals"))
    )
    joined = per_date.join(firsts, "broker_date", "left")
    return joined.select(
        "broker_date",
        "table_rows",
        "messages",
        (F.col("table_rows") - F.col("messages")).alias("replayed_rows"),
        (F.col("with_value") - F.coalesce("originals", F.lit(0))).cast("long").alias("resent"),
    )


def quarantine_daily_counts(bad: DataFrame) -> DataFrame:
    """Quarantined messages per broker date and reason, plus a per-date ``all`` row."""
    dated = bad.select("message_id", "reason", F.to_date("broker_ts").alias("broker_date"))
    counted = dated.groupingSets([["broker_date", "reason"], ["broker_date"]], "broker_date", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.grouping("reason").alias("_all")
    )
    return counted.select(
        "broker_date",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("reason")).alias("reason"),
        "messages",
    )


def late_arrival_report(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per produced business date: samples of its window and those reaching the broker after its first run."""
    first_runs = runs.groupBy("business_date").agg(F.min("as_of").alias("first_run_as_of"))
    dated = samples.select(business_date("ts").alias("business_date"), "broker_ts")
    matched = dated.join(checked_broadcast(first_runs), "business_date")
    counts = matched.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("broker_ts") > F.col("first_run_as_of"), 1)).alias("late_samples"),
    )
    return first_runs.join(counts, "business_date", "left").select(
        "business_date",
        "first_run_as_of",
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("late_samples", F.lit(0)).cast("long").alias("late_samples"),
    )


def arrival_delay_profile(samples: DataFrame, future_skew_seconds: int = 86_400, accuracy: int = 1_000) -> DataFrame:
    """How late samples reach the broker, per business date of their event time.

    ``delay_seconds`` is broker time minus event time.  The profile gives its
    approximate median, 95th and 99th percentile and the exact maximum, the
    samples arriving more than one hour late, and the samples dated more than
    ``future_skew_seconds`` after their broker time (clocks running ahead),
    which are left out of the percentiles.  It is the evidence for choosing
    the stream's lateness and de-duplication bounds.
    """
    delay = (F.unix_micros("broker_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    dated = samples.select(business_date("ts").alias("business_date"), delay.alias("delay_seconds"))
    ahead = F.col("delay_seconds") < -future_skew_seconds
    normal = F.when(~ahead, F.col("delay_seconds"))
    q = F.percentile_approx(normal, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return dated.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("samples"),
        q.alias("_q"),
        F.max(normal).alias("max_delay_seconds"),
        F.count(F.when(F.col("delay_seconds") > 3600, 1)).alias("over_one_hour"),
        F.count(F.when(ahead, 1)).alias("clock_ahead"),
    ).select(
        "business_date",
        "samples",
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p95_delay_seconds"),
        F.col("_q")[2].alias("p99_delay_seconds"),
        "max_delay_seconds",
        "over_one_hour",
        "clock_ahead",
    )


def quarantine_by_node(parsed: DataFrame) -> DataFrame:
    """Unparsable messages per sending node and reason, to find misconfigured collectors.

    ``parsed`` is :func:`nodepulse.functions.lines.parse_lines` output with
    ``broker_ts`` kept.  A line with a first token still names its node; an
    empty line has none (NULL node).  Copies landed twice count once.
    """
    bad = parsed.where(F.col("reason").isNotNull()).select("message_id", "node", "reason", "broker_ts").distinct()
    return bad.groupBy("node", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )


# What ``message_duplicate_report`` computes, in DuckDB SQL over
# ``metric_messages`` (UTC session): a message is re-sent when an earlier
# message in log order carries the same non-NULL value bytes.
MESSAGE_DUPLICATES_SQL = """
WITH m AS (
  SELECT DISTINCT message_id, broker_ts, kafka_partition, kafka_offset, value FROM metric_messages
), ranked AS (
  SELECT broker_ts,
         CASE WHEN value IS NOT NULL AND row_number() OVER (
                PARTITION BY value ORDER BY broker_ts, kafka_partition, kafka_offset) > 1
              THEN 1 ELSE 0 END AS resent
  FROM m
), per_message AS (
  SELECT CAST(broker_ts AS DATE) AS broker_date, count(*) AS messages, sum(resent) AS resent
  FROM ranked GROUP BY 1
), per_row AS (
  SELECT CAST(broker_ts AS DATE) AS broker_date, count(*) AS table_rows FROM metric_messages GROUP BY 1
)
SELECT r.broker_date, r.table_rows, p.messages, r.table_rows - p.messages AS replayed_rows, p.resent
FROM per_row r JOIN per_message p USING (broker_date)
"""
