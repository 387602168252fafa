"""Node and shift dimensions built from the specification log.

Both dimensions are small and bounded by the published records, not by the
metric volume.  A shift row is one continuous interval of the week; it is
expanded to the hour-of-week slots it covers, which turns the shift range
join into an equi-join on ``week_hour``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodepulse.functions.specs import LOG_ORDER
from nodepulse.functions.timekeys import HOURS_PER_WEEK, SPANISH_DAYS

SHIFT_TEXT = ["shift", "dia_inicio", "dia_fin", "hora_inicio", "hora_fin"]

# Compares day names without regard to case and accents.
DAY_COLLATION = "UNICODE_CI_AI"


def node_records(records: DataFrame) -> DataFrame:
    """Node records in the log: ``node, node_group`` plus their log position."""
    return records.where(F.col("servidor_nombre").isNotNull()).select(
        F.col("servidor_nombre").alias("node"),
        F.col("servidor_grupo").alias("node_group"),
        *LOG_ORDER,
    )


def node_dimension(records: DataFrame) -> DataFrame:
    """Distinct ``(node, node_group)`` pairs; a node in two groups keeps both."""
    return node_records(records).select("node", "node_group").distinct()


def shift_dimension(records: DataFrame) -> DataFrame:
    """Distinct shift records as published: ``shift`` and the four day/hour texts."""
    return (
        records.where(F.col("nombre").isNotNull())
        .select(F.col("nombre").alias("shift"), "dia_inicio", "dia_fin", "hora_inicio", "hora_fin")
        .distinct()
    )


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def day_index(day: Column) -> Column:
    """0 for lunes to 6 for domingo after trimming, folding case and removing accents."""
    name = F.collate(_trim(day), DAY_COLLATION)
    return F.coalesce(*[F.when(name == F.lit(d), F.lit(i)) for i, d in enumerate(SPANISH_DAYS)])


def hour_number(hour_text: Column) -> Column:
    """The whole hour before the first ':' (minutes ignored), 0 to 24, else NULL."""
    h = _trim(F.substring_index(hour_text, ":", 1))
    n = F.when(h.rlike(r"^[0-9]+$"), h.try_cast("int"))
    return F.when((n >= 0) & (n <= 24), n)


def shift_bounds(shifts: DataFrame) -> DataFrame:
    """Start and end hours of the week for each shift record, with a validity flag.

    An end before its start runs across the end of the week, so 168 is added.
    ``reason`` says why a record is unreadable: ``missing_field``, ``bad_day``
    or ``bad_hour``.
    """
    ds, de = day_index(F.col("dia_inicio")), day_index(F.col("dia_fin"))
    hs, he = hour_number(F.col("hora_inicio")), hour_number(F.col("hora_fin"))
    missing = (
        F.col("dia_inicio").isNull()
        | F.col("dia_fin").isNull()
        | F.col("hora_inicio").isNull()
        | F.col("hora_fin").isNull()
    )
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(ds.isNull() | de.isNull(), F.lit("bad_day"))
        .when(hs.isNull() | he.isNull(), F.lit("bad_hour"))
    )
    with_reason = shifts.select(
        *SHIFT_TEXT, (ds * 24 + hs).alias("_s"), (de * 24 + he).alias("_e"), reason.alias("reason")
    )
    valid = F.col("reason").isNull()
    return with_reason.select(
        *SHIFT_TEXT,
        F.when(valid, F.col("_s")).cast("int").alias("start_hour"),
        F.when(valid, F.col("_e")).cast("int").alias("end_hour"),
        F.when(valid, F.when(F.col("_e") < F.col("_s"), F.col("_e") + HOURS_PER_WEEK).otherwise(F.col("_e")))
        .cast("int")
        .alias("end_adjusted"),
        valid.alias("valid"),
        "reason",
    )


def invalid_shift_records(bounds: DataFrame) -> DataFrame:
    return bounds.where(~F.col("valid")).select(*SHIFT_TEXT, "reason")


def shift_slots(bounds: DataFrame) -> DataFrame:
    """Distinct ``(shift, week_hour)`` slots of the valid records.

    Hour ``h`` belongs to a shift when ``pmod(h - start, 168) < end_adjusted - start``,
    which also covers the Monday hours of a shift wrapping past Sunday midnight.
    Each record expands to at most 168 rows.
    """
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("week_hour")
    expanded = bounds.where(F.col("valid")).select("shift", "start_hour", "end_adjusted", hours)
    offset = F.pmod(F.col("week_hour") - F.col("start_hour"), F.lit(HOURS_PER_WEEK))
    return (
        expanded.where(offset < F.col("end_adjusted") - F.col("start_hour"))
        .select("shift", F.col("week_hour").cast("int").alias("week_hour"))
        .distinct()
    )


def calendar_coverage(spark: SparkSession, slots: DataFrame) -> DataFrame:
    """All 168 hours of the week with the shifts covering each (empty for a gap)."""
    week = spark.range(HOURS_PER_WEEK).select(F.col("id").cast("int").alias("week_hour"))
    covered = slots.groupBy("week_hour").agg(F.array_sort(F.collect_set("shift")).alias("shifts"))
    return week.join(F.broadcast(covered), "week_hour", "left").select(
        "week_hour",
        F.when(F.col("shifts").isNull(), 0).otherwise(F.size("shifts")).cast("long").alias("n_shifts"),
        F.coalesce(F.col("shifts"), F.array().cast("array<string>")).alias("shifts"),
    )


def node_group_conflicts(nodes: DataFrame) -> DataFrame:
    """Nodes with more than one dimension row (a NULL group counts as a value)."""
    return (
        nodes.groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("n_groups"),
            F.array_sort(F.collect_list("node_group")).alias("groups"),
            F.max(F.col("node_group").isNull()).alias("has_missing"),
        )
        .where(F.col("n_groups") >= 2)
    )


def latest_node_groups(records: DataFrame) -> DataFrame:
    """Per node, the group of its last record in log order, with the record's time and count.

    ``max_by`` over the log position keeps one row per node without a window,
    so a node with many records never gathers them in one task.
    """
    order_key = F.struct(*[F.col(c) for c in LOG_ORDER])
    return node_records(records).groupBy("node").agg(
        F.max_by(F.struct("node_group", "broker_ts"), order_key).alias("_last"),
        F.max(order_key).alias("last_position"),
        F.count(F.lit(1)).alias("record_count"),
    ).select(
        "node",
        F.col("_last.node_group").alias("node_group"),
        F.col("_last.broker_ts").alias("updated_at"),
        "record_count",
        "last_position",
    )


def node_group_history(records: DataFrame) -> DataFrame:
    """Validity intervals of each node's group, from its records in log order.

    Consecutive records with the same group (NULL equal to NULL) form one run;
    a run is valid from its first record's broker time until the next run.
    The window is per node over its specification records only.
    """
    by_node = Window.partitionBy("node").orderBy(*LOG_ORDER)
    recs = node_records(records)
    prev = F.lag("node_group").over(by_node)
    first = F.row_number().over(by_node) == 1
    runs = recs.select(
        "node", "node_group", *LOG_ORDER, (first | ~prev.eqNullSafe(F.col("node_group"))).alias("_starts")
    ).where("_starts")
    return runs.select(
        "node",
        "node_group",
        F.col("broker_ts").alias("valid_from"),
        F.lead("broker_ts").over(by_node).alias("valid_to"),
    )


def node_group_timeline(records: DataFrame) -> DataFrame:
    """Per node and distinct record time, the group in force from then until the next record time.

    Records sharing a broker time resolve to the last one in log order.
    """
    inner = F.struct("kafka_partition", "kafka_offset", "position")
    per_time = node_records(records).groupBy("node", "broker_ts").agg(
        F.max_by("node_group", inner).alias("node_group")
    )
    by_node = Window.partitionBy("node").orderBy("broker_ts")
    return per_time.select(
        "node",
        "node_group",
        F.col("broker_ts").alias("valid_from"),
        F.lead("broker_ts").over(by_node).alias("valid_to"),
    )
