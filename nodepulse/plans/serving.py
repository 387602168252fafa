"""The serving layer: node-hour lookups on the batch view, node-minute lookups on the
real-time view, and the queued-request job that answers many lookups at once.

Lookup arguments are always Column literals, never pasted into query text, so
a node name carrying quotes or SQL is just characters that match nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse import UNASSIGNED
from nodepulse.config import MAX_BROADCAST_ROWS
from nodepulse.functions.timekeys import (
    HOUR_LABEL_FORMAT,
    business_date,
    hour_label,
    minute_start,
)
from nodepulse.operators.aggregates import BATCH_VIEW_COLUMNS, VIEW_KEYS, value_stats
from nodepulse.operators.enrich import STORED_VIEW
from nodepulse.sources.stored import read_stored

DEFAULT_NODE = "gwcore-001"
DEFAULT_HOUR = "2025-02-12T14:00"
DEFAULT_MINUTE = "2025-02-12T14:07"


def lookup_node_hour(view: DataFrame, node: str = DEFAULT_NODE, at: str = DEFAULT_HOUR) -> DataFrame:
    """Batch-view rows of one node and hour label, both matched as exact strings.

    The business date implied by ``at`` is added as a partition filter so only
    that date's files are read; an ``at`` that is not an hour label matches
    nothing.
    """
    hour = F.try_to_timestamp(F.lit(at), F.lit(HOUR_LABEL_FORMAT))
    return view.where(
        (F.col("business_date") == business_date(hour))
        & (F.col("node") == F.lit(node))
        & (F.col("hour_label") == F.lit(at))
    ).select(*BATCH_VIEW_COLUMNS)


def lookup_node_minute(realtime: DataFrame, node: str = DEFAULT_NODE, at: str = DEFAULT_MINUTE) -> DataFrame:
    """Real-time rows of one node with ``ts`` in ``[at, at + 60 s)``, ``at`` read as a UTC minute."""
    start = minute_start(F.lit(at))
    cond = (
        (F.col("node") == F.lit(node))
        & (F.col("ts") >= start)
        & (F.col("ts") < start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)))
    )
    if "event_date" in realtime.columns:
        # The stored sink is partitioned by event date: read only that date.
        cond = cond & (F.col("event_date") == F.to_date(start))
    return realtime.where(cond).select(*[c for c in realtime.columns if c not in ("event_date", "batch_id")])


def lookup_stored_minute(spark: SparkSession, path: str, node: str = DEFAULT_NODE, at: str = DEFAULT_MINUTE) -> DataFrame:
    """:func:`lookup_node_minute` on the real-time view stored at ``path``.

    Only the folders of the minute's date are listed, and files whose Bloom filter lacks the
    node are skipped.  An ``at`` that is no minute has no folder.
    """
    date = at[:10] if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}", at) else "none"
    return lookup_node_minute(read_stored(spark, f"{path}/event_date={date}", STORED_VIEW, base=path), node, at)


def lookup_row_count(realtime: DataFrame, node: str = DEFAULT_NODE, at: str = DEFAULT_MINUTE) -> DataFrame:
    """One row: the number of rows the node-minute lookup returns (0 when none)."""
    return lookup_node_minute(realtime, node, at).agg(F.count(F.lit(1)).alias("row_count"))


def lookup_preview(view: DataFrame, node: str = DEFAULT_NODE, at: str = DEFAULT_HOUR, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a node-hour lookup in key order, NULLs first: a repeatable preview."""
    order = [F.col(k).asc_nulls_first() for k in VIEW_KEYS]
    return lookup_node_hour(view, node, at).orderBy(*order).limit(n)


def request_checks(requests: DataFrame) -> DataFrame:
    """Requests with ``valid`` and ``reason``.

    ``reason`` is the first of ``missing_node``, ``missing_time``, ``bad_time``
    and ``not_on_the_hour`` that applies; ``valid`` is false for the first three.
    """
    node, at = F.col("node"), F.col("at_text")
    parsed = minute_start(at)
    reason = (
        F.when(node.isNull() | (node == ""), F.lit("missing_node"))
        .when(at.isNull() | (at == ""), F.lit("missing_time"))
        .when(parsed.isNull(), F.lit("bad_time"))
        .when((F.col("target_view") == "batch") & (F.minute(parsed) != 0), F.lit("not_on_the_hour"))
    )
    return requests.select(
        "*",
        (reason.isNull() | (reason == "not_on_the_hour")).alias("valid"),
        reason.alias("reason"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Why a queued lookup cannot be served or cannot match."""
    return request_checks(requests).select("request_id", "target_view", "valid", "reason")


def serve_requests(requests: DataFrame, view: DataFrame, realtime: DataFrame) -> DataFrame:
    """Answer every queued lookup with a status and the number of matching rows.

    Instead of one query per request, the distinct requested keys - node and
    hour label for the batch view, node and minute for the real-time view -
    are broadcast after a size check and joined to each view, so only rows
    that some request asks for are counted and shuffled.  The keys carry the
    date partition of each view (``business_date``, ``event_date`` when the
    sink has it), so dynamic partition pruning reads only requested dates.
    Request text is compared as data, so it can never break a query.
    """
    checked = request_checks(requests)
    wanted = checked.where("valid").select("target_view", "node", "at_text").distinct()
    # One size check bounds both the requested keys and the counts per key
    # (at most one count row per key), so both sides can be broadcast.
    small = wanted.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    batch_keys = side(
        wanted.where(F.col("target_view") == "batch").select(
            business_date(minute_start(F.col("at_text"))).alias("business_date"),
            "node",
            F.col("at_text").alias("hour_label"),
        )
    )
    minute_keys = wanted.where(F.col("target_view") == "realtime").select(
        "node", "at_text", minute_start(F.col("at_text")).alias("minute")
    )
    rt_join = ["node", "minute"]
    rt_rows = realtime.select("node", F.date_trunc("minute", "ts").alias("minute"), *(
        ["event_date"] if "event_date" in realtime.columns else []
    ))
    if "event_date" in realtime.columns:
        minute_keys = minute_keys.withColumn("event_date", F.to_date("minute"))
        rt_join = ["event_date", *rt_join]
    batch_counts = (
        view.select("business_date", "node", "hour_label")
        .join(batch_keys, ["business_date", "node", "hour_label"])
        .groupBy("node", F.col("hour_label").alias("at_text"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("target_view", F.lit("batch"))
    )
    minute_counts = (
        rt_rows.join(side(minute_keys), rt_join)
        .groupBy("node", "at_text")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("target_view", F.lit("realtime"))
    )
    counts = side(batch_counts.unionByName(minute_counts))
    out = checked.join(counts, ["target_view", "node", "at_text"], "left")
    matched = F.when(F.col("valid"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long")
    status = F.when(~F.col("valid"), F.lit("invalid")).when(matched > 0, F.lit("ok")).otherwise(F.lit("no_rows"))
    return out.select("request_id", "target_view", status.alias("status"), matched.alias("matched_rows"))


def merged_view(view: DataFrame, realtime: DataFrame, last_cutoff) -> DataFrame:
    """Stored batch hours plus hourly statistics from the real-time view after ``last_cutoff``."""
    recent = realtime.where(F.col("ts") >= last_cutoff)
    speed = (
        recent.fillna(UNASSIGNED, subset=["shift", "node_group"])
        .select(
            business_date("ts").alias("business_date"), hour_label("ts").alias("hour_label"), *VIEW_KEYS[1:], "value"
        )
        .groupBy("business_date", *VIEW_KEYS)
        .agg(*value_stats())
    )
    return view.select(F.lit("batch").alias("source"), *BATCH_VIEW_COLUMNS).unionByName(
        speed.select(F.lit("realtime").alias("source"), *BATCH_VIEW_COLUMNS)
    )


def stream_batch_parity(view: DataFrame, realtime: DataFrame) -> DataFrame:
    """Per stored business date: batch rows and samples against real-time samples of that window."""
    batch = view.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("batch_rows"), F.sum("sample_count").alias("batch_samples")
    )
    rt = (
        realtime.where(F.col("value").isNotNull())
        .groupBy(business_date("ts").alias("business_date"))
        .agg(F.count(F.lit(1)).alias("realtime_samples"))
    )
    joined = batch.join(rt, "business_date", "left")
    rt_samples = F.coalesce("realtime_samples", F.lit(0)).cast("long")
    return joined.select(
        "business_date",
        "batch_rows",
        F.col("batch_samples").cast("long").alias("batch_samples"),
        rt_samples.alias("realtime_samples"),
        (F.col("batch_samples") == rt_samples).alias("matches"),
    )


# What ``validate_requests`` computes, in DuckDB SQL over ``lookup_requests``.
REQUEST_VALIDATION_SQL = """
WITH p AS (
  SELECT request_id, target_view, node, at_text,
         CASE WHEN regexp_full_match(at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN try_strptime(at_text, '%Y-%m-%dT%H:%M') END AS minute
  FROM lookup_requests
), r AS (
  SELECT request_id, target_view,
         CASE WHEN node IS NULL OR node = '' THEN 'missing_node'
              WHEN at_text IS NULL OR at_text = '' THEN 'missing_time'
              WHEN minute IS NULL THEN 'bad_time'
              WHEN target_view = 'batch' AND minute(minute) <> 0 THEN 'not_on_the_hour'
         END AS reason
  FROM p
)
SELECT request_id, target_view, reason IS NULL OR reason = 'not_on_the_hour' AS valid, reason FROM r
"""

# What the minute bounds of each request are, in DuckDB SQL over ``lookup_requests``.
MINUTE_BOUNDS_SQL = """
WITH p AS (
  SELECT request_id,
         CASE WHEN regexp_full_match(at_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN try_strptime(at_text, '%Y-%m-%dT%H:%M') END AS minute
  FROM lookup_requests
)
SELECT request_id, epoch_ms(minute) AS from_ms, epoch_ms(minute) + 60000 AS to_ms FROM p
"""
