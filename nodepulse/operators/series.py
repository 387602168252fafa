"""Unbroken hourly series from irregular samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 1000  # hours written out at once, so that a gap of centuries needs no long array


def hourly_means(samples: DataFrame) -> DataFrame:
    """Columns ``node``, ``indicator``, ``hour`` (since 1970), ``n`` and ``mean`` of the hours with values."""
    known = samples.where(F.col("indicator").isNotNull() & F.col("value").isNotNull())
    hour = F.floor(F.unix_seconds("ts") / 3600)
    return known.groupBy("node", "indicator", hour.alias("hour")).agg(F.count("*").alias("n"), F.avg("value").alias("mean"))


def hourly_load_series(samples: DataFrame, max_gap: int = 6) -> DataFrame:
    """One row per node, indicator and hour from a series' first sample to its last.

    ``value`` is the hour's mean.  Up to ``max_gap`` empty hours on end lie on the line
    between the means beside them (``bridged``); in longer gaps ``value`` is NULL.
    """
    means = hourly_means(samples)
    series = Window.partitionBy("node", "indicator").orderBy("hour")
    means = means.withColumns(
        {"until": F.coalesce(F.lead("hour").over(series) - F.col("hour"), F.lit(1)), "next": F.lead("mean").over(series)}
    )
    first = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("until") - 1, F.lit(STRETCH).cast("bigint")))
    rows = means.withColumn("first", first)
    last = F.least(F.col("first") + STRETCH - 1, F.col("until") - 1)
    rows = rows.withColumn("i", F.explode(F.sequence("first", last)))
    bridged = (F.col("i") > 0) & (F.col("until") - 1 <= max_gap)
    line = F.col("mean") + (F.col("next") - F.col("mean")) * F.col("i") / F.col("until")
    return rows.select(
        "node",
        "indicator",
        F.timestamp_seconds((F.col("hour") + F.col("i")) * 3600).alias("hour_start"),
        F.when(F.col("i") == 0, F.col("n")).otherwise(0).alias("sample_count"),
        F.when(F.col("i") == 0, F.col("mean")).when(bridged, line).alias("value"),
        bridged.alias("bridged"),
    )
