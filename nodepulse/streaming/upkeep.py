"""The real-time view as a named table of six columns, and its clean-up once batch runs have caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodepulse.config import checked_broadcast, fresh_dir
from nodepulse.functions.timekeys import business_date
from nodepulse.operators.enrich import STORED_VIEW
from nodepulse.plans.batch import run_dates
from nodepulse.sources.stored import read_stored
from nodepulse.streaming.realtime import FILE_FORMATS, read_realtime_view, write_batch_folder

# The table's columns and what they hold.
TABLE_COLUMNS = {
    "fecha": "ts", "turno": "shift", "grupo": "node_group", "nodo": "node", "indicador": "indicator", "valor": "value"
}
TABLE_SCHEMA = "fecha timestamp, turno string, grupo string, nodo string, indicador string, valor double"


def create_realtime_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", **options: str) -> None:
    """Declare the table ``name``, stored at ``path``.

    Each micro-batch has a folder of its own, which a replay replaces.  Reading folders
    recursively keeps their names from becoming columns.
    """
    schema = spark.createDataFrame([], TABLE_SCHEMA).schema
    spark.createDataFrame([], schema).write.format(fmt).options(**options).save(f"{path}/empty")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, recursiveFileLookup="true", **options)


def table_writer(
    spark: SparkSession, name: str, ledger: str, fmt: str = "parquet", **options: str
) -> Callable[[DataFrame, int], None]:
    """Writes the rows of the real-time view to the table ``name``, those of a replayed micro-batch once.

    Files go to the table's own location.  Any other format, such as
    ``org.apache.spark.sql.cassandra``, gets ``options`` and appends; as rows have no key by which to replace
    them, finished micro-batches are listed in ``ledger`` and not written again.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(*(F.col(x).alias(column) for column, x in TABLE_COLUMNS.items()))
        if fmt in FILE_FORMATS:
            location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
            write_batch_folder(rows, batch_id, location, fmt, options)
        elif read_stored(spark, f"{ledger}/batch_id={batch_id}", "id bigint").isEmpty():
            rows.write.format(fmt).options(**options).mode("append").save()
            write_batch_folder(spark.range(1), batch_id, ledger)

    return write


def read_realtime_table(spark: SparkSession, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The table as it is now, files of the latest micro-batches included."""
    if fmt not in FILE_FORMATS:
        return spark.read.format(fmt).options(**options).load()
    spark.catalog.refreshTable(name)
    return spark.table(name)


def expire_realtime_view(spark: SparkSession, path: str, messages: DataFrame, batch_runs: DataFrame) -> None:
    """Delete the samples that a batch run has taken in from the real-time view stored at ``path``.

    A run has taken in a sample of its business date that had reached the broker by
    then, so the date's last run decides.  Only dates that lose samples are rewritten, which
    also joins the small files of their micro-batches.  What stays of them is written to the
    shared work folder before it replaces them: should the job be lost in between, it
    is there.  The stream must not write to these dates while this runs.
    """
    view = read_realtime_view(spark, path)
    last_runs = run_dates(batch_runs).groupBy("business_date").agg(F.max("as_of").alias("last_as_of"))
    covered = view.select("message_id", "event_date", business_date("ts").alias("business_date")).join(
        checked_broadcast(last_runs), "business_date"
    )
    arrivals = messages.select("message_id", "broker_ts")
    taken = covered.join(arrivals, "message_id").where(F.col("broker_ts") <= F.col("last_as_of"))
    work = fresh_dir(spark, "realtime-clean-up")
    taken.select("message_id", "event_date").distinct().write.parquet(f"{work}/taken")
    taken = read_stored(spark, f"{work}/taken", "message_id bigint, event_date date")
    dates = taken.select("event_date").distinct()
    kept = view.join(F.broadcast(dates), "event_date", "left_semi").join(taken, ["message_id", "event_date"], "left_anti")
    kept.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(f"{work}/kept")
    stored = read_stored(spark, f"{work}/kept", STORED_VIEW)
    for (date,) in dates.orderBy("event_date").collect():  # a row for each date
        rows = stored.where(F.col("event_date") == date).drop("event_date")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(f"{path}/event_date={date}")
