"""Tables that jobs keep in folders, readable before anything was written."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str, base: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The files below ``path``, or no rows if there is no such folder yet.

    ``schema`` includes columns that come from folder names; they are those below ``base``,
    by default ``path`` itself.
    """
    try:
        return spark.read.format(fmt).schema(schema).option("basePath", base or path).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_by_arrival(messages: DataFrame, path: str) -> DataFrame:
    """A log stored in a folder for each date on which messages reached the broker (``arrived``).

    The log is read once, however many dates are then read one at a time.
    """
    dated = messages.withColumn("arrived", F.to_date("broker_ts"))
    dated.write.partitionBy("arrived").parquet(path)
    return read_stored(messages.sparkSession, path, dated.schema)


def replace_partitions(rows: DataFrame, path: str, *columns: str, **options: str) -> None:
    """Store ``rows`` in folders by ``columns``, replacing the folders that they have rows for and no others.

    Each folder's rows are written by as many tasks as their volume asks for.  ``options`` go to
    the writer.
    """
    spread = rows.hint("rebalance", *map(F.col, columns))
    writer = spread.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **options)
    writer.partitionBy(*columns).parquet(path)


class CarriedRows:
    """Rows that a stream carries from each micro-batch to the next, stored at ``path``.

    Two folders take turns, so the rows before a micro-batch are still there when it is
    run again, and no more than those are kept.  ``schema`` ends with ``batch_id``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/turn-{batch_id % 2}"

    def before(self, batch_id: int) -> DataFrame:
        stored = read_stored(self.spark, self.folder(batch_id - 1), self.schema)
        return stored.where(F.col("batch_id") == batch_id - 1).drop("batch_id")

    def carry(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(self.folder(batch_id))
