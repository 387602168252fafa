"""The batch layer: parse, enrich, keep one 02:00-to-02:00 day, aggregate hourly, store.

The day is chosen by ``as_of`` (the run's notion of now), never by the wall
clock, and a stored day is replaced on a re-run through dynamic partition
overwrite, so running a day twice leaves the view unchanged.  A backfill of
many requested runs is planned as one pass over the log, grouped by business
date, instead of one scan per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodepulse.config import checked_broadcast
from nodepulse.functions.lines import (
    SAMPLE_COLUMNS,
    drop_landed_copies,
    parse_lines,
    parse_metric_lines,
    quarantine_bad_lines,
)
from nodepulse.functions.specs import SPEC_FIELDS, spec_records
from nodepulse.functions.timekeys import HOUR_LABEL_FORMAT, as_timestamp, business_date, daily_cutoff, hour_label, hours
from nodepulse.operators.aggregates import BATCH_VIEW_COLUMNS, BATCH_VIEW_SCHEMA, VIEW_KEYS, exact_two_decimal_stats, value_stats
from nodepulse.operators.dimensions import node_dimension, shift_bounds, shift_dimension, shift_slots
from nodepulse.operators.enrich import fill_unassigned, join_node_group, join_shift
from nodepulse.sources.stored import read_stored, replace_partitions

DEFAULT_AS_OF = "2025-02-13 09:00:00"
STATS = ("min", "avg", "max", "count")


@dataclass
class Dimensions:
    """Node-to-group pairs, shift records with their bounds, and shift slots."""

    nodes: DataFrame
    bounds: DataFrame
    slots: DataFrame


def load_dimensions(spec: DataFrame) -> Dimensions:
    """The dimensions from specification messages, or from records already parsed."""
    records = spec if SPEC_FIELDS[0] in spec.columns else spec_records(spec)
    bounds = shift_bounds(shift_dimension(records))
    return Dimensions(nodes=node_dimension(records), bounds=bounds, slots=shift_slots(bounds))


def stored_dimensions(dims: Dimensions, path: str) -> Dimensions:
    """The dimensions read back from ``path``, for runs that use them many times."""

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
        return read_stored(df.sparkSession, f"{path}/{name}", df.schema)

    return Dimensions(stored(dims.nodes, "nodes"), stored(dims.bounds, "bounds"), stored(dims.slots, "slots"))


def day_window(as_of: dt.datetime | str) -> tuple:
    """``(window_start, cutoff)`` of the batch day for ``as_of``, as timestamp columns."""
    cutoff = daily_cutoff(as_timestamp(as_of))
    return cutoff - hours(24), cutoff


def enrich_filled(samples: DataFrame, dims: Dimensions) -> DataFrame:
    joined = join_shift(join_node_group(samples, dims.nodes), dims.slots)
    return fill_unassigned(joined.withColumn("hour_label", hour_label("ts")))


def aggregate_view(filled: DataFrame) -> DataFrame:
    """Hourly stats with the business date as the leading key (a function of the hour)."""
    return (
        filled.withColumn("business_date", business_date("ts"))
        .groupBy("business_date", *VIEW_KEYS)
        .agg(*value_stats())
        .select(*BATCH_VIEW_COLUMNS)
    )


def batch_view_daily(
    metric_messages: DataFrame,
    spec_messages: DataFrame,
    as_of=DEFAULT_AS_OF,
    deduplicate: bool = True,
) -> DataFrame:
    """The batch view rows of the day ending at the latest 02:00 at or before ``as_of``.

    The day filter sits right after parsing, so de-duplication, both joins and
    the aggregate only see that day's samples.  ``deduplicate=False`` skips
    dropping landed copies for a source with unique ids (a Kafka read).
    """
    start, cutoff = day_window(as_of)
    in_day = (F.col("ts") >= start) & (F.col("ts") < cutoff)
    day = parse_metric_lines(metric_messages, condition=in_day, deduplicate=deduplicate)
    return aggregate_view(enrich_filled(day, load_dimensions(spec_messages)))


def run_dates(batch_runs: DataFrame) -> DataFrame:
    """Each requested run with its cutoff, window start and business date."""
    cutoff = daily_cutoff(F.col("as_of"))
    return batch_runs.select(
        "run_id",
        "as_of",
        cutoff.alias("cutoff"),
        (cutoff - hours(24)).alias("window_start"),
        F.to_date(cutoff - hours(24)).alias("business_date"),
    )


def batch_run_plan(batch_runs: DataFrame) -> DataFrame:
    """Business date of each run; the final run per date has the latest ``as_of`` (then larger id)."""
    latest = Window.partitionBy("business_date").orderBy(F.col("as_of").desc(), F.col("run_id").desc())
    return run_dates(batch_runs).select(
        "run_id", "as_of", "business_date", (F.row_number().over(latest) == 1).alias("is_final")
    )


def backfill_view(metric_messages: DataFrame, spec_messages: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """The stored view after running every requested run, computed in one pass.

    Every run reads the whole log, so all runs producing one business date
    give the same rows and the last one standing equals any of them.  The log
    is therefore parsed once, kept to the produced dates by a semi-join on a
    checked broadcast of those dates, and aggregated by date.
    """
    dates = checked_broadcast(run_dates(batch_runs).select("business_date").distinct())
    parsed = parse_lines(metric_messages).where(F.col("reason").isNull())
    produced = parsed.withColumn("business_date", business_date("ts")).join(dates, "business_date", "left_semi")
    kept = drop_landed_copies(produced.select(*SAMPLE_COLUMNS))
    return aggregate_view(enrich_filled(kept, load_dimensions(spec_messages)))


def write_batch_view(view: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store view rows partitioned by ``business_date``.

    ``overwrite`` replaces only the dates present in ``view`` (dynamic
    partition overwrite); ``append`` adds to them.  Each date's rows are written by as
    many tasks as their volume asks for, sorted by node so that lookups skip row groups.
    """
    spread = view.hint("rebalance", F.col("business_date")).sortWithinPartitions("business_date", "node")
    writer = spread.write.partitionBy("business_date")
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def replace_day(view: DataFrame, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Make ``view`` the stored rows of the day that ``as_of`` selects, also if it has none."""
    spark = view.sparkSession
    day = spark.range(1).select(F.to_date(day_window(as_of)[0])).first()[0]
    rows = view.drop("business_date").hint("rebalance").sortWithinPartitions("node")
    rows.write.mode("overwrite").parquet(f"{path}/business_date={day}")


def run_daily(
    metric_messages: DataFrame,
    spec_messages: DataFrame,
    view_path: str,
    as_of=DEFAULT_AS_OF,
    quarantine_path: str | None = None,
    mode: str = "overwrite",
    deduplicate: bool = True,
) -> None:
    """The daily job: write the day's partition and, optionally, the quarantined lines."""
    view = batch_view_daily(metric_messages, spec_messages, as_of, deduplicate)
    if mode == "overwrite":
        replace_day(view, view_path, as_of)
    else:
        write_batch_view(view, view_path, mode)
    if quarantine_path:
        write_quarantine(metric_messages, quarantine_path)


def run_backfill(metric_messages: DataFrame, spec_messages: DataFrame, batch_runs: DataFrame, view_path: str) -> None:
    write_batch_view(backfill_view(metric_messages, spec_messages, batch_runs), view_path)


def read_batch_view(spark: SparkSession, path: str) -> DataFrame:
    """The stored batch view; ``business_date`` is recovered from the folder layout."""
    return read_stored(spark, path, BATCH_VIEW_SCHEMA).select(*BATCH_VIEW_COLUMNS)


def write_quarantine(metric_messages: DataFrame, path: str) -> None:
    """Quarantined lines with their reason, by broker date, replaced on a re-run."""
    bad = quarantine_bad_lines(metric_messages, keep=["message_id", "broker_ts"])
    replace_partitions(bad.withColumn("broker_date", F.to_date("broker_ts")), path, "broker_date")


SAMPLE_TABLE_COLUMNS = ["message_id", "broker_ts", "ts", "business_date", "node", "indicator", "value"]


SAMPLE_TABLE = (
    "message_id bigint, broker_ts timestamp, ts timestamp, node string, indicator string, value double, business_date date, broker_date date"
)


def ingest_metric_samples(metric_messages: DataFrame, samples_path: str, quarantine_path: str) -> None:
    """Land the log as a typed sample table and a quarantine table.

    Each distinct message id lands in exactly one of them.  The log is parsed once, and what
    was parsed is kept on the executors while both tables are written.  A re-run over the same
    log replaces the same folders with the same rows and appends nothing.  Samples are stored by
    business date, and within it by the date they reached the broker: a later log adds its late
    samples to stored days, as long as each run reads whole broker dates.
    """
    parsed = parse_lines(metric_messages, ["message_id", "broker_ts"])
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("value_text")  # not needed of the others
    parsed = drop_landed_copies(parsed.select("message_id", "broker_ts", line, "node", "indicator", "value", "ts", "reason"))
    parsed = parsed.withColumn("broker_date", F.to_date("broker_ts")).persist(StorageLevel.DISK_ONLY)
    samples = parsed.where("reason IS NULL").withColumn("business_date", business_date("ts")).drop("value_text", "reason")
    replace_partitions(samples, samples_path, "business_date", "broker_date")
    bad = parsed.where("reason IS NOT NULL").select("message_id", "broker_ts", "value_text", "reason", "broker_date")
    replace_partitions(bad, quarantine_path, "broker_date")
    parsed.unpersist()


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, SAMPLE_TABLE).select(*SAMPLE_TABLE_COLUMNS)


def batch_view_from_samples(samples: DataFrame, spec_messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily view from the ingested sample table instead of the raw log.

    The day's ``business_date`` is a partition filter, so only that day's
    files are read, and the table is already de-duplicated, so the only
    shuffle left is the aggregate's.  Gives the same rows as
    :func:`batch_view_daily` over the log the table was ingested from.
    """
    start, cutoff = day_window(as_of)
    day = samples.where(
        (F.col("business_date") == F.to_date(start)) & (F.col("ts") >= start) & (F.col("ts") < cutoff)
    ).select(*SAMPLE_COLUMNS)
    return aggregate_view(enrich_filled(day, load_dimensions(spec_messages)))


def arrived_on(day: dt.date) -> Column:
    """Whether a message reached the broker on ``day``; the log is in broker order, so other dates' files are skipped."""
    start, end = (F.lit(x).cast("timestamp") for x in (day, day + dt.timedelta(days=1)))
    return (F.col("broker_ts") >= start) & (F.col("broker_ts") < end)


def ingest_day(metric_messages: DataFrame, day: dt.date, samples_path: str, quarantine_path: str) -> None:
    """Add the messages that reached the broker on ``day`` to the stored tables; a repeated load changes nothing."""
    ingest_metric_samples(metric_messages.where(arrived_on(day)), samples_path, quarantine_path)


def load_report(spark: SparkSession, samples_path: str) -> DataFrame:
    """Per load and business date, the samples added and those stored once that load was done.

    Each load's samples lie in partitions of their own, so the stored table itself tells
    both, for loads made in the order of their dates.
    """
    stored = read_stored(spark, samples_path, SAMPLE_TABLE)
    added = stored.groupBy(F.col("broker_date").alias("load_date"), "business_date").agg(F.count("*").alias("added"))
    so_far = Window.partitionBy("business_date").orderBy("load_date")
    return added.withColumn("stored", F.sum("added").over(so_far))


def batch_view_corrections(metric_messages: DataFrame, spec_messages: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """Batch-view rows that samples arriving after a date's first run added or changed.

    One aggregate gives both versions of a row: the published one counts only samples
    that had reached the broker by the first run of the date.
    """
    first_runs = run_dates(batch_runs).groupBy("business_date").agg(F.min("as_of").alias("first_as_of"))
    samples = parse_metric_lines(metric_messages, keep=["message_id", "broker_ts"])
    dated = samples.withColumn("business_date", business_date("ts")).join(checked_broadcast(first_runs), "business_date")
    in_time = F.col("broker_ts") <= F.col("first_as_of")
    filled = enrich_filled(dated.withColumn("in_time", in_time), load_dimensions(spec_messages))
    published = F.when(F.col("in_time"), F.col("value"))
    rows = filled.groupBy("business_date", *VIEW_KEYS).agg(
        F.max("in_time").alias("_was_there"),
        *(x.alias(f"published_{n}") for x, n in zip(value_stats(published), STATS, strict=True)),
        *(x.alias(f"corrected_{n}") for x, n in zip(value_stats(), STATS, strict=True)),
    )
    rows = rows.withColumn("published_count", F.when(F.col("_was_there"), F.col("published_count")))
    changed = ~F.col("published_count").eqNullSafe(F.col("corrected_count"))
    return rows.where(changed).drop("_was_there")


def create_sql_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare a SQL table over stored batch-view files and register every date partition.

    Partitions written before the declaration are found by partition recovery; a
    view that isn't stored yet gives an empty table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({BATCH_VIEW_SCHEMA}) USING parquet PARTITIONED BY (business_date) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_lookup_function(spark: SparkSession, name: str, table: str) -> None:
    """Make node-hour lookups on ``table`` callable in SQL: ``SELECT * FROM name('node', '2025-02-12T14:00')``.

    The business date is worked out from the hour, so one partition is read.
    """
    hour = f"try_to_timestamp(at, \"{HOUR_LABEL_FORMAT}\")"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(of STRING, at STRING) RETURNS TABLE ({BATCH_VIEW_SCHEMA}) "
        f"RETURN SELECT {', '.join(BATCH_VIEW_COLUMNS)} FROM {table} "
        f"WHERE business_date = to_date({hour} - INTERVAL 2 HOURS) AND node = of AND hour_label = at"
    )


def hourly_stats_all_days(metric_messages: DataFrame, spec_messages: DataFrame, two_decimal: bool = False) -> DataFrame:
    """Hourly statistics by group and shift over every day of the log, with no day window.

    ``two_decimal`` sums the values as exact two-decimal numbers for the mean.
    """
    filled = enrich_filled(parse_metric_lines(metric_messages), load_dimensions(spec_messages))
    stats = exact_two_decimal_stats() if two_decimal else value_stats()
    return filled.groupBy(*VIEW_KEYS).agg(*stats)


# What ``run_dates`` computes, stated in DuckDB SQL over ``batch_runs`` (UTC session).
RUN_DATES_SQL = """
SELECT run_id, as_of,
       date_trunc('day', as_of - INTERVAL 2 HOUR) + INTERVAL 2 HOUR AS cutoff,
       date_trunc('day', as_of - INTERVAL 2 HOUR) - INTERVAL 22 HOUR AS window_start,
       CAST(date_trunc('day', as_of - INTERVAL 2 HOUR) - INTERVAL 22 HOUR AS DATE) AS business_date
FROM batch_runs
"""

# What ``batch_run_plan`` computes, in DuckDB SQL over ``batch_runs``.
RUN_PLAN_SQL = """
WITH d AS (
  SELECT run_id, as_of, CAST(date_trunc('day', as_of - INTERVAL 2 HOUR) - INTERVAL 22 HOUR AS DATE) AS business_date
  FROM batch_runs
)
SELECT run_id, as_of, business_date,
       row_number() OVER (PARTITION BY business_date ORDER BY as_of DESC, run_id DESC) = 1 AS is_final
FROM d
"""
