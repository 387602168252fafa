"""Enrichment: each sample gets its node group and the shift of its hour of the week.

Both joins are left outer, so a sample without a node record or outside every
shift is kept with a NULL.  The dimensions are broadcast after a size check,
so the metric side is never shuffled for enrichment; a node in two groups or
an hour covered by two shifts fans the sample out to one row per match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse import UNASSIGNED
from nodepulse.config import checked_broadcast
from nodepulse.functions.timekeys import hour_label, week_hour

ENRICHED_COLUMNS = [
    "message_id",
    "ts",
    "hour_label",
    "week_hour",
    "shift",
    "node_group",
    "node",
    "indicator",
    "value",
]

REALTIME_COLUMNS = ["message_id", "ts", "shift", "node_group", "node", "indicator", "value"]
REALTIME_SCHEMA = "message_id bigint, ts timestamp, shift string, node_group string, node string, indicator string, value double"
# As stored: first by date, so that a lookup lists one date's folders only.
STORED_VIEW = f"{REALTIME_SCHEMA}, event_date date, batch_id bigint"


def join_node_group(samples: DataFrame, nodes: DataFrame, broadcast_nodes: DataFrame | None = None) -> DataFrame:
    """Left equi-join on the exact, case-sensitive node name."""
    side = broadcast_nodes if broadcast_nodes is not None else checked_broadcast(nodes)
    return samples.join(side, "node", "left")


def join_shift(samples: DataFrame, slots: DataFrame, broadcast_slots: DataFrame | None = None) -> DataFrame:
    """Left equi-join on the sample's hour of the week against the shift slots."""
    side = broadcast_slots if broadcast_slots is not None else checked_broadcast(slots)
    keyed = samples if "week_hour" in samples.columns else samples.withColumn("week_hour", week_hour("ts"))
    return keyed.join(side, "week_hour", "left")


def project_enriched(samples: DataFrame, nodes: DataFrame, slots: DataFrame) -> DataFrame:
    """Samples with node group, shift and time keys; NULLs kept."""
    with_group = join_node_group(samples, nodes)
    with_shift = join_shift(with_group, slots)
    return with_shift.select(
        "message_id",
        "ts",
        hour_label("ts").alias("hour_label"),
        "week_hour",
        "shift",
        "node_group",
        "node",
        "indicator",
        "value",
    )


def fill_unassigned(enriched: DataFrame, label: str = UNASSIGNED) -> DataFrame:
    """Replace a NULL shift or node group by the batch view's label."""
    return enriched.fillna(label, subset=["shift", "node_group"])


def point_in_time_groups(samples: DataFrame, history: DataFrame) -> DataFrame:
    """Each sample's node group as known when its message reached the broker.

    ``history`` holds one row per node and distinct record time with the group
    in force from then on (the last record at that time in log order) and the
    time the next one takes over.  The join is on the node plus a range on
    ``broker_ts``; the history is small and broadcast after a size check.
    """
    h = checked_broadcast(history.select(
        F.col("node").alias("_node"), F.col("node_group").alias("_group"), "valid_from", "valid_to"
    ))
    cond = (
        (samples["node"] == h["_node"])
        & (h["valid_from"] <= samples["broker_ts"])
        & (h["valid_to"].isNull() | (samples["broker_ts"] < h["valid_to"]))
    )
    return samples.join(h, cond, "left").select(
        "message_id",
        "node",
        F.col("_group").alias("node_group"),
        F.col("_node").isNotNull().alias("known"),
    )
