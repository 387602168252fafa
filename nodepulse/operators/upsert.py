"""A stored node-to-group table kept current by merging the node records of new messages.

Beside the table stand the offsets of all messages merged so far.  Merging a message again
changes nothing, and messages may come in any order: every record counts once,
and a node has the group of its latest record in log order.

A merge writes the table next to the one before it and then the offsets, which make it
valid, so readers and a repeated merge find a whole table if a merge is broken off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.functions.specs import spec_records
from nodepulse.operators.dimensions import latest_node_groups
from nodepulse.sources.stored import read_stored
from nodepulse.streaming.seen import SeenOffsets

NODE_TABLE_COLUMNS = ["node", "node_group", "updated_at", "record_count"]
POSITION = "broker_ts: timestamp, kafka_partition: int, kafka_offset: bigint, position: int"
NODE_TABLE = (
    f"node string, node_group string, updated_at timestamp, record_count bigint, last_position struct<{POSITION}>, merge_id bigint"
)


def _merged_by(spark: SparkSession, path: str, merge_id: int) -> DataFrame:
    stored = read_stored(spark, f"{path}/nodes-{merge_id % 2}", NODE_TABLE)
    return stored.where(F.col("merge_id") == merge_id).drop("merge_id")


def read_node_table(spark: SparkSession, path: str) -> DataFrame:
    """The table after the last complete merge; no rows before the first."""
    return _merged_by(spark, path, SeenOffsets(spark, f"{path}/seen").last()).select(*NODE_TABLE_COLUMNS)


def upsert_node_records(spark: SparkSession, spec_messages: DataFrame, path: str) -> None:
    """Merge the node records of specification messages into the table stored at ``path``."""
    seen = SeenOffsets(spark, f"{path}/seen")
    merge_id = seen.last() + 1
    updates = latest_node_groups(spec_records(seen.unseen(spec_messages, merge_id)))
    merged = _merged_by(spark, path, merge_id - 1).unionByName(updates).groupBy("node").agg(
        F.max_by(F.struct("node_group", "updated_at"), "last_position").alias("_last"),
        F.sum("record_count").alias("record_count"),
        F.max("last_position").alias("last_position"),
    )
    table = merged.select("node", "_last.*", "record_count", "last_position", F.lit(merge_id).cast("bigint").alias("merge_id"))
    table.write.mode("overwrite").parquet(f"{path}/nodes-{merge_id % 2}")
    seen.store(spec_messages, merge_id)
