"""Reports for planning: which forecast serves a series best, and who fills the network at its busiest hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.functions.timekeys import as_timestamp
from nodepulse.operators.series import hourly_means

WEEK = 168  # hours
METHODS = ("last_hour", "last_week", "usual_week", "trend")


def load_forecast_backtest(samples: DataFrame, test_start: dt.datetime | str) -> DataFrame:
    """How far four simple forecasts would have been off, by node and indicator.

    Each hour with samples from ``test_start`` on is forecast from the series' earlier ones:
    the hour before, the same hour a week before, the mean of that hour over three weeks,
    and the least-squares line through the 24 hours before.  Only hours with all four count.
    ``best`` marks the method with the least mean absolute error, the first of equals.
    """
    series = Window.partitionBy("node", "indicator").orderBy("hour")

    def at(hours: int):
        return F.avg("mean").over(series.rangeBetween(-hours, -hours))

    day = series.rangeBetween(-24, -1)
    weeks = [at(WEEK * i) for i in (1, 2, 3)]
    known = sum(x.isNotNull().cast("int") for x in weeks)
    slope = F.regr_slope("mean", "hour").over(day)
    forecasts = {
        "last_hour": at(1),
        "last_week": at(WEEK),
        "usual_week": sum(F.coalesce(x, F.lit(0.0)) for x in weeks) / F.nullif(known, F.lit(0)),
        "trend": F.when(F.count("mean").over(day) > 1, F.avg("mean").over(day) + slope * (F.col("hour") - F.avg("hour").over(day))),
    }
    rows = hourly_means(samples).withColumns(forecasts).where(F.timestamp_seconds(F.col("hour") * 3600) >= as_timestamp(test_start))
    for method in METHODS:
        rows = rows.where(F.col(method).isNotNull())
    errors = [F.struct(F.lit(i).alias("rank"), F.lit(m).alias("method"), F.abs(F.col(m) - F.col("mean")).alias("error")) for i, m in enumerate(METHODS)]
    rows = rows.select("node", "indicator", F.inline(F.array(*errors))).groupBy("node", "indicator", "rank", "method")
    rows = rows.agg(F.count("*").alias("hours"), F.avg("error").alias("mean_abs_error"))
    best = F.row_number().over(Window.partitionBy("node", "indicator").orderBy("mean_abs_error", "rank")) == 1
    return rows.select("node", "indicator", "method", "hours", "mean_abs_error", best.alias("best"))


def peak_hour_contributions(series: DataFrame, indicator: str) -> DataFrame:
    """For each week its busiest hour by the sum over all nodes, and what each node added to it.

    ``series`` are hourly values, see :func:`~nodepulse.operators.series.hourly_load_series`.
    Weeks begin on Monday; of equal hours the first counts.
    """
    rows = series.where((F.col("indicator") == indicator) & F.col("value").isNotNull())
    rows = rows.select(F.date_trunc("week", "hour_start").alias("week_start"), "node", "hour_start", "value")
    totals = rows.groupBy("week_start", "hour_start").agg(F.sum("value").alias("total"))
    first = F.struct("total", -F.unix_seconds("hour_start"))
    peaks = totals.groupBy("week_start").agg(F.max_by(F.struct(F.col("hour_start").alias("peak_hour"), "total"), first).alias("peak"))
    rows = rows.join(F.broadcast(peaks), "week_start")  # a row for each week
    added = F.sum(F.when(F.col("hour_start") == F.col("peak.peak_hour"), F.col("value")).otherwise(0.0))
    rows = rows.groupBy("week_start", "node", "peak.peak_hour", "peak.total").agg(added.alias("added"), F.max("value").alias("own_peak"))
    share = F.when(F.col("total") != 0, F.col("added") / F.col("total")).alias("share")
    return rows.select("week_start", "node", "peak_hour", "total", "added", share, "own_peak")
