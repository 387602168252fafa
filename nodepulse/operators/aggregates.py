"""Hourly statistics and their roll-ups.

Aggregates run on the numeric measurement with hash aggregation, partial on
the map side and final after one shuffle on the grouping keys, so a hot node
is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIEW_KEYS = ["hour_label", "shift", "node_group", "node", "indicator"]

STAT_COLUMNS = ["min_value", "avg_value", "max_value", "sample_count"]

BATCH_VIEW_COLUMNS = ["business_date", *VIEW_KEYS, *STAT_COLUMNS]
BATCH_VIEW_SCHEMA = (
    "business_date date, hour_label string, shift string, node_group string, node string, indicator string, "
    "min_value double, avg_value double, max_value double, sample_count bigint"
)


def mean(value: str) -> Column:
    """The mean, free of rounding where all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def value_stats(value: Column | str = "value") -> list[Column]:
    """Min, mean, max and count of the non-NULL values (NULL stats and 0 when there are none)."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.min(v).alias("min_value"),
        F.avg(v).alias("avg_value"),
        F.max(v).alias("max_value"),
        F.count(v).alias("sample_count"),
    ]


def hourly_stats(filled: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per ``(hour_label, shift, node_group, node, indicator)``; NULL keys form their own group."""
    keys = keys or VIEW_KEYS
    return filled.groupBy(*keys).agg(*value_stats())


def exact_two_decimal_stats(value: Column | str = "value") -> list[Column]:
    """As :func:`value_stats`, but the mean sums the values as two-decimal numbers.

    The decimal sum is exact and independent of row order, for inputs known to
    carry at most two decimals.
    """
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.min(v).alias("min_value"),
        (F.sum(v.cast("decimal(18,2)")).cast("double") / F.count(v)).alias("avg_value"),
        F.max(v).alias("max_value"),
        F.count(v).alias("sample_count"),
    ]


def rollup_daily(filled: DataFrame) -> DataFrame:
    """Daily count and mean per indicator at node (0), group (1) and all-node (2) level, in one pass."""
    rows = filled.where(F.col("value").isNotNull() & F.col("indicator").isNotNull())
    grouped = rows.groupingSets(
        [
            ["indicator", "business_date", "node_group", "node"],
            ["indicator", "business_date", "node_group"],
            ["indicator", "business_date"],
        ],
        "indicator",
        "business_date",
        "node_group",
        "node",
    ).agg(
        F.count("value").alias("sample_count"),
        F.avg("value").alias("avg_value"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return grouped.select(
        level.alias("level"), "indicator", "business_date", "node_group", "node", "sample_count", "avg_value"
    )
