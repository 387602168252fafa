"""Trend, profile, ranking and model reports over the samples and the batch-view rows.

Every report aggregates first (partial on the map side) and then works on
small per-series tables; windows are partitioned by a series and ordered by
its hours, so a window partition holds at most the span's hours, never the
raw samples of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodepulse import UNASSIGNED
from nodepulse.config import checked_broadcast
from nodepulse.functions.timekeys import business_date, hour_label, hour_start, week_hour
from nodepulse.operators.aggregates import mean


def _dated(samples: DataFrame) -> DataFrame:
    return samples.withColumn("business_date", business_date("ts"))


def rolling_daily_avg(samples: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Hourly mean of each series next to its trailing ``trailing_hours``-hour mean.

    Hourly sums and counts are computed once; the trailing figures are a range
    window over the hour's epoch, per series.
    """
    hourly = (
        samples.where(F.col("indicator").isNotNull())
        .groupBy("node", "indicator", hour_start("ts").alias("hour_start"))
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    )
    w = (
        Window.partitionBy("node", "indicator")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-(trailing_hours - 1) * 3600, 0)
    )
    trailing_n = F.sum("_n").over(w)
    return hourly.select(
        "node",
        "indicator",
        hour_label("hour_start").alias("hour_label"),
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("hourly_avg"),
        F.when(trailing_n > 0, F.sum("_sum").over(w) / trailing_n).alias("trailing_avg"),
        trailing_n.cast("long").alias("trailing_count"),
    )


def week_hour_profile(filled: DataFrame) -> DataFrame:
    """Mean of each indicator per node group and hour of the week, over all weeks."""
    return (
        filled.where(F.col("indicator").isNotNull() & F.col("value").isNotNull())
        .groupBy("node_group", "indicator", "week_hour")
        .agg(F.count(F.lit(1)).alias("sample_count"), F.avg("value").alias("avg_value"))
    )


def shift_summary_daily(filled: DataFrame) -> DataFrame:
    """Daily statistics per shift, group and indicator, with the number of distinct nodes.

    Stats are first reduced per node, so counting distinct nodes is a count of
    rows and needs no separate distinct aggregation pass.
    """
    keys = ["business_date", "shift", "node_group", "indicator"]
    per_node = _dated(filled).groupBy(*keys, "node").agg(
        F.count("value").alias("_n"),
        F.sum("value").alias("_sum"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    total = F.sum("_n")
    return per_node.groupBy(*keys).agg(
        total.cast("long").alias("sample_count"),
        F.min("_min").alias("min_value"),
        F.when(total > 0, F.sum("_sum") / total).alias("avg_value"),
        F.max("_max").alias("max_value"),
        F.count(F.lit(1)).alias("nodes"),
    )


def hourly_quantiles_approx(samples: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile per series and hour.

    The sketches merge across tasks (partial aggregation), so a hot series is
    never gathered in one place; their rank error is about ``n / accuracy``.
    """
    q = F.percentile_approx("value", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (
        samples.where(F.col("indicator").isNotNull() & F.col("value").isNotNull())
        .groupBy("node", "indicator", hour_label("ts").alias("hour_label"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("node", "indicator", "hour_label", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def distinct_series_approx(filled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``(node, indicator)`` series per business date and group."""
    return (
        _dated(filled.where(F.col("indicator").isNotNull()))
        .groupBy("business_date", "node_group")
        .agg(F.approx_count_distinct(F.xxhash64("node", "indicator"), rsd).cast("double").alias("series"))
    )


def heavy_hitter_nodes(samples: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Nodes sending at least ``min_share`` of a business date's samples, in one aggregation pass.

    Counts per (date, node) are combined on the map side, so a hot node costs
    one row per task; the date totals come from a window over those few rows.
    """
    counts = _dated(samples).groupBy("business_date", "node").agg(F.count(F.lit(1)).alias("approx_samples"))
    total = F.sum("approx_samples").over(Window.partitionBy("business_date"))
    return (
        counts.select("*", total.alias("_total"))
        .where(F.col("approx_samples") >= F.lit(min_share) * F.col("_total"))
        .select("business_date", "node", "approx_samples")
    )


def capacity_trend(
    samples: DataFrame, origin: str = "2025-02-03 00:00:00", suffix: str = "percent_bytes-used"
) -> DataFrame:
    """Least-squares disk usage trend per series and the days left until 100 %.

    ``x`` is days since ``origin``; the fit uses Spark's ``regr_slope`` and
    ``regr_intercept`` aggregates, so each series is one aggregation row.
    """
    x = (F.unix_micros("ts") - F.unix_micros(F.lit(origin).cast("timestamp"))) / F.lit(86_400_000_000.0)
    rows = samples.where(F.col("indicator").endswith(suffix) & F.col("value").isNotNull()).select(
        "node", "indicator", "ts", "value", x.alias("x")
    )
    fit = rows.groupBy("node", "indicator").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("value", "x").alias("slope_per_day"),
        F.regr_intercept("value", "x").alias("intercept"),
        F.max("x").alias("_x_last"),
        (F.min("ts") < F.max("ts")).alias("_two_times"),
    )
    at_last = F.col("intercept") + F.col("slope_per_day") * F.col("_x_last")
    return fit.where("_two_times").select(
        "node",
        "indicator",
        "n",
        "slope_per_day",
        "intercept",
        F.when(F.col("slope_per_day") > 0, (F.lit(100.0) - at_last) / F.col("slope_per_day")).alias("days_to_full"),
    )


def top_nodes_daily(samples: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nodes with the highest mean of each indicator per business date (ties by node name)."""
    means = (
        _dated(samples.where(F.col("indicator").isNotNull() & F.col("value").isNotNull()))
        .groupBy("business_date", "indicator", "node")
        .agg(mean("value").alias("avg_value"), F.count(F.lit(1)).alias("sample_count"))
    )
    ranked = Window.partitionBy("business_date", "indicator").orderBy(F.col("avg_value").desc(), F.col("node").asc())
    return (
        means.select("*", F.row_number().over(ranked).alias("rank"))
        .where(F.col("rank") <= k)
        .select(
            "business_date", "indicator", F.col("rank").cast("int").alias("rank"), "node", "avg_value", "sample_count"
        )
    )


def hourly_means(samples: DataFrame) -> DataFrame:
    return (
        samples.where(F.col("indicator").isNotNull() & F.col("value").isNotNull())
        .groupBy("node", "indicator", hour_start("ts").alias("hour_start"))
        .agg(mean("value").alias("hourly_mean"), F.count(F.lit(1)).alias("n"))
    )


def node_hour_anomalies(samples: DataFrame, threshold: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Node-hours whose mean departs from the series' usual level by more than ``threshold`` deviations."""
    series = Window.partitionBy("node", "indicator")
    h = hourly_means(samples).select(
        "*",
        F.avg("hourly_mean").over(series).alias("baseline_mean"),
        F.when(F.min("hourly_mean").over(series) == F.max("hourly_mean").over(series), 0.0)
        .otherwise(F.stddev_pop("hourly_mean").over(series))
        .alias("baseline_std"),
        F.count(F.lit(1)).over(series).alias("_hours"),
    )
    z = (F.col("hourly_mean") - F.col("baseline_mean")) / F.col("baseline_std")
    return h.where(
        (F.col("_hours") >= min_hours)
        & (F.col("baseline_std") > 0)
        & (F.abs(F.col("hourly_mean") - F.col("baseline_mean")) > F.lit(threshold) * F.col("baseline_std"))
    ).select(
        "node",
        "indicator",
        hour_label("hour_start").alias("hour_label"),
        "hourly_mean",
        "baseline_mean",
        "baseline_std",
        z.alias("z"),
    )


def value_forecast_next_hour(samples: DataFrame, lookback_hours: int = 24, min_hours: int = 3) -> DataFrame:
    """Forecast each series' next-hour mean from a least-squares trend over its last hours.

    The model per series is the line through its hourly means over the
    ``lookback_hours`` ending at its latest hour; the forecast is that line one
    hour later.  Series with fewer than ``min_hours`` hours in the lookback get
    no forecast.
    """
    h = hourly_means(samples).select("node", "indicator", "hour_start", "hourly_mean")
    series = Window.partitionBy("node", "indicator")
    t = (F.unix_seconds("hour_start") / 3600.0).alias("t")
    recent = h.select("*", t, F.max(F.unix_seconds("hour_start") / 3600.0).over(series).alias("t_last")).where(
        F.col("t") > F.col("t_last") - lookback_hours
    )
    fit = recent.groupBy("node", "indicator").agg(
        F.count(F.lit(1)).alias("hours_used"),
        F.regr_slope("hourly_mean", "t").alias("trend_per_hour"),
        F.regr_intercept("hourly_mean", "t").alias("_b"),
        F.avg("hourly_mean").alias("_mean"),
        F.max("t").alias("_t_last"),
        F.max("hour_start").alias("_last_hour"),
    )
    slope = F.coalesce(F.col("trend_per_hour"), F.lit(0.0))
    forecast = F.when(F.col("trend_per_hour").isNull(), F.col("_mean")).otherwise(
        F.col("_b") + slope * (F.col("_t_last") + 1)
    )
    return fit.where(F.col("hours_used") >= min_hours).select(
        "node",
        "indicator",
        hour_label("_last_hour").alias("last_hour_label"),
        hour_label(F.col("_last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour_label"),
        "hours_used",
        "trend_per_hour",
        forecast.alias("forecast_avg"),
    )


def learned_anomaly_model(
    samples: DataFrame, nodes: DataFrame, min_training_hours: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Train normal hourly behaviour per group, indicator and hour of day; score every node-hour.

    The model is the mean and spread of node-hour means in each
    ``(node_group, indicator, hour_of_day)`` cell.  Scores are the deviation of a
    node-hour from its cell in standard deviations.  Returns ``(model, scores)``.
    """
    node_groups = checked_broadcast(nodes)
    hours_ = (
        hourly_means(samples)
        .join(node_groups, "node", "left")
        .withColumn("hour_of_day", F.hour("hour_start"))
        .fillna(UNASSIGNED, subset=["node_group"])
    )
    cell = ["node_group", "indicator", "hour_of_day"]
    model = hours_.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("training_hours"),
        F.avg("hourly_mean").alias("expected_mean"),
        F.stddev_pop("hourly_mean").alias("expected_std"),
    )
    scored = hours_.join(checked_broadcast(model), cell, "left")
    score = F.when(
        (F.col("training_hours") >= min_training_hours) & (F.col("expected_std") > 0),
        (F.col("hourly_mean") - F.col("expected_mean")) / F.col("expected_std"),
    )
    return model, scored.select(
        "node_group",
        "node",
        "indicator",
        hour_label("hour_start").alias("hour_label"),
        "hourly_mean",
        "expected_mean",
        "expected_std",
        score.alias("score"),
    )


def node_profile_clusters(samples: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Cluster nodes by the shape of their weekly load with k-means.

    For each of the 168 hours of the week, a node's profile holds how far its
    indicators' means lie from their usual level, in standard deviations and averaged
    over its indicators; hours without samples count as usual.  Assignments iterate
    until no centre moves.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    hourly = samples.groupBy("node", "indicator", week_hour("ts").alias("week_hour")).agg(
        F.avg("value").alias("level"), F.count(F.lit(1)).alias("n")
    )
    series = Window.partitionBy("node", "indicator")  # 168 rows at most
    usual, spread = F.avg("level").over(series), F.stddev_pop("level").over(series)
    departures = hourly.withColumn("departure", F.when(spread > 0, (F.col("level") - usual) / spread).otherwise(0.0))
    by_hour = departures.groupBy("node", "week_hour").agg(F.avg("departure").alias("departure"), F.sum("n").alias("n"))
    per_node = by_hour.groupBy("node").agg(  # 168 entries at most
        F.map_from_entries(F.collect_list(F.struct("week_hour", "departure"))).alias("_m"), F.sum("n").alias("samples")
    )
    profile = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda h: F.coalesce(F.element_at("_m", h), F.lit(0.0)))
    features = per_node.select("node", "samples", array_to_vector(profile).alias("features"))
    k = min(k, features.count())
    if k < 2:
        return features.select("node", F.lit(0).alias("cluster"), "samples")
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, predictionCol="cluster")
    return kmeans.fit(features).transform(features).select("node", F.col("cluster").cast("int").alias("cluster"), "samples")
