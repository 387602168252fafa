"""The batch view and usage summaries kept current from each day's arrivals alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.functions.lines import parse_metric_lines
from nodepulse.functions.timekeys import business_date
from nodepulse.operators.aggregates import BATCH_VIEW_COLUMNS, BATCH_VIEW_SCHEMA, VIEW_KEYS
from nodepulse.operators.enrich import fill_unassigned, join_node_group
from nodepulse.plans.batch import Dimensions, arrived_on, enrich_filled
from nodepulse.sources.stored import read_stored, replace_partitions

VIEW = f"{BATCH_VIEW_SCHEMA}, loads bigint, last_load date"
INCREMENTS = (
    "hour_label string, shift string, node_group string, node string, indicator string, min_value double, max_value double, "
    "value_sum double, sample_count bigint, business_date date, load_date date"
)

SKETCH = 1024  # size of a quantile sketch: ranks are within about 0.3 %
HOURLY_USAGE = "hour timestamp, node_group string, indicator string, n bigint, max_value double, sketch binary, business_date date"


def load_day(metric_messages: DataFrame, dims: Dimensions, day: dt.date, increments_path: str, view_path: str) -> None:
    """Merge the messages that reached the broker on ``day`` into the stored batch view.

    What the load adds to each row is stored by business date and load.  The business dates
    it has samples for, and no others, are then put together again from what all
    loads added to them, so no earlier message or sample is read, and a repeated load
    changes nothing.
    """
    filled = enrich_filled(parse_metric_lines(metric_messages.where(arrived_on(day))), dims)
    added = filled.groupBy(*VIEW_KEYS, business_date("ts").alias("business_date")).agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("value").alias("value_sum"), F.count("value").alias("sample_count"),
    )
    replace_partitions(added.withColumn("load_date", F.lit(day)), increments_path, "business_date", "load_date")
    stored = read_stored(added.sparkSession, increments_path, INCREMENTS)
    touched = stored.where(F.col("load_date") == F.lit(day)).select("business_date").distinct()
    rows = stored.join(F.broadcast(touched), "business_date", "left_semi").groupBy("business_date", *VIEW_KEYS)
    total = F.sum("sample_count")
    merged = rows.agg(
        F.min("min_value").alias("min_value"), F.when(total > 0, F.sum("value_sum") / total).alias("avg_value"),
        F.max("max_value").alias("max_value"), total.alias("sample_count"),
        F.count("*").alias("loads"), F.max("load_date").alias("last_load"),
    )
    replace_partitions(merged, view_path, "business_date")


def read_incremental_view(spark: SparkSession, path: str) -> DataFrame:
    """The stored view, each row with the number of loads that had samples for it and the last of them."""
    return read_stored(spark, path, VIEW).select(*BATCH_VIEW_COLUMNS, "loads", "last_load")


def store_usage(samples: DataFrame, nodes: DataFrame, path: str) -> None:
    """Summarise the values of each group's indicator by hour: count, maximum and a quantile sketch.

    Sketches can be merged over any hours.  Stored by business date; a date is replaced as a whole.
    """
    known = samples.where(F.col("indicator").isNotNull() & F.col("value").isNotNull())
    grouped = join_node_group(known, nodes).withColumn("shift", F.lit(None).cast("string"))
    hours = fill_unassigned(grouped).groupBy(F.date_trunc("hour", "ts").alias("hour"), "node_group", "indicator").agg(
        F.count("*").alias("n"), F.max("value").alias("max_value"), F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("sketch")
    )
    replace_partitions(hours.withColumn("business_date", business_date("hour")), path, "business_date")


def period_percentiles(usage: DataFrame) -> DataFrame:
    """Count, median, 95th percentile and maximum by day, by week and over all, from stored hours only.

    Days are merged from hours, weeks from days and the whole from weeks, so no step merges many sketches for a row.
    """
    sums = (F.sum("n").alias("n"), F.max("max_value").alias("max_value"), F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
    keys = ("node_group", "indicator")
    days = usage.groupBy(F.col("business_date").alias("start_date"), *keys).agg(*sums)
    weeks = days.groupBy(F.to_date(F.date_trunc("week", "start_date")).alias("start_date"), *keys).agg(*sums)
    whole = weeks.groupBy(*keys).agg(*sums).withColumn("start_date", F.lit(None).cast("date"))
    found = days.withColumn("period", F.lit("day")).unionByName(weeks.withColumn("period", F.lit("week")))
    found = found.unionByName(whole.withColumn("period", F.lit("all")))
    p50, p95 = (F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in (0.5, 0.95))
    return found.select("period", "start_date", *keys, "n", p50.alias("p50"), p95.alias("p95"), "max_value")
