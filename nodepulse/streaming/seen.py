"""Which broker messages a stream has read, kept as ranges of offsets.

Offsets of a broker partition have no gaps, so a few ranges stand for any number of messages,
and a copy that is landed much later is told as surely as one in the same micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodepulse.config import checked_broadcast
from nodepulse.sources.stored import CarriedRows, read_stored

PARTITION = ["topic", "kafka_partition"]
RANGES = "topic string, kafka_partition int, first bigint, last bigint, batch_id bigint"
BLOCK = 1 << 16  # offsets whose ranges are joined by one task at a time


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of ``messages`` as ranges, cut at multiples of BLOCK.

    64 offsets are first gathered as the bits of one number, before any row is moved.
    """
    bit = F.expr("shiftleft(1L, int(kafka_offset % 64))")
    cells = messages.groupBy(*PARTITION, F.floor(F.col("kafka_offset") / 64).alias("cell")).agg(F.bit_or(bit).alias("set"))
    each = F.expr("transform(filter(sequence(0, 63), i -> getbit(set, i) = 1), i -> struct(i AS first, i AS last))")
    runs = F.when(F.col("set") == -1, F.expr("array(struct(0 AS first, 63 AS last))")).otherwise(each)
    places = [(F.col("cell") * 64 + F.col(f"run.{x}")).alias(x) for x in ("first", "last")]
    ranges = cells.select(*PARTITION, "cell", F.explode(runs).alias("run")).select(
        *PARTITION, F.floor(F.col("cell") * 64 / BLOCK).alias("block"), *places
    )
    return joined_ranges(ranges, "block").drop("block")


def joined_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    """Ranges that touch or overlap made one, if they are also equal in the columns ``within``."""
    keys = [*PARTITION, *within]
    order = Window.partitionBy(*keys).orderBy("first")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(order))
    return runs.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


class SeenOffsets(CarriedRows):
    """The ranges read so far, stored at ``path`` after every micro-batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, RANGES)

    def last(self) -> int:
        """The number of the last micro-batch that was stored, 0 before the first."""
        stored = read_stored(self.spark, f"{self.path}/turn-*", RANGES, base=self.path)
        return stored.agg(F.max("batch_id")).first()[0] or 0

    def unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The messages that no earlier micro-batch had, each once."""
        old = checked_broadcast(self.before(batch_id)).alias("old")
        same = [F.col(f"new.{x}") == F.col(f"old.{x}") for x in PARTITION]
        within = F.col("new.kafka_offset").between(F.col("old.first"), F.col("old.last"))
        return messages.alias("new").join(old, [*same, within], "left_anti").distinct()

    def store(self, messages: DataFrame, batch_id: int) -> None:
        """Add all offsets of a micro-batch to those before it."""
        # The ranges are few, so one task takes them all; the messages stay spread over many.
        self.carry(joined_ranges(self.before(batch_id).unionByName(offset_ranges(messages)).repartition(1)), batch_id)
