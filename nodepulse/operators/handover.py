"""Whole worked shifts, across midnight and the batch cutoff, for the handover between crews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse import UNASSIGNED
from nodepulse.config import checked_broadcast
from nodepulse.functions.timekeys import HOURS_PER_WEEK, week_hour

WEEK_SECONDS = HOURS_PER_WEEK * 3600


def shift_hours(bounds: DataFrame) -> DataFrame:
    """Every hour of each valid shift, by hour of the week, and how many weeks before that hour's the shift began."""
    spans = bounds.where(F.col("valid") & (F.col("start_hour") < F.col("end_adjusted")))
    spans = spans.select("shift", "start_hour", "end_adjusted").distinct()
    hour = F.explode(F.sequence("start_hour", F.col("end_adjusted") - 1)).alias("hour")
    return spans.select("*", hour).select(
        "shift",
        "start_hour",
        "end_adjusted",
        (F.col("hour") % HOURS_PER_WEEK).alias("week_hour"),
        F.floor(F.col("hour") / HOURS_PER_WEEK).alias("weeks_back"),
    )


def shift_handover_report(samples: DataFrame, nodes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per worked shift, node group and indicator: count, mean, maximum, the peak node and last week's mean.

    Samples are reduced to one row per node, indicator and hour before they meet the
    groups and shifts, whose bounds are whole hours.  Of nodes that share the highest
    value the first by name is the peak node.
    """
    known = samples.where(F.col("indicator").isNotNull() & F.col("value").isNotNull())
    hourly = known.groupBy("node", "indicator", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.max("value").alias("top")
    )
    hourly = hourly.join(checked_broadcast(nodes), "node", "left").fillna(UNASSIGNED, subset=["node_group"])
    worked = hourly.withColumn("week_hour", week_hour("hour")).join(checked_broadcast(shift_hours(bounds)), "week_hour")
    monday = F.unix_seconds(F.date_trunc("week", "hour")) - F.col("weeks_back") * WEEK_SECONDS
    worked = worked.withColumns(
        {"start": monday + F.col("start_hour") * 3600, "seconds": (F.col("end_adjusted") - F.col("start_hour")) * 3600}
    )
    rows = worked.groupBy("shift", "start", "seconds", "node_group", "indicator").agg(
        F.sum("n").alias("sample_count"),
        (F.sum("total") / F.sum("n")).alias("avg_value"),
        F.max("top").alias("max_value"),
        F.min(F.struct((-F.col("top")).alias("least"), "node"))["node"].alias("peak_node"),
    )
    same_shift = Window.partitionBy("shift", "seconds", "node_group", "indicator").orderBy("start")
    week_before = same_shift.rangeBetween(-WEEK_SECONDS, -WEEK_SECONDS)
    return rows.select(
        "shift",
        F.timestamp_seconds("start").alias("shift_start"),
        F.timestamp_seconds(F.col("start") + F.col("seconds")).alias("shift_end"),
        "node_group",
        "indicator",
        "sample_count",
        "avg_value",
        "max_value",
        "peak_node",
        F.max("avg_value").over(week_before).alias("previous_avg"),
    )
