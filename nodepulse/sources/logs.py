"""Broker message logs, bounded or streaming.

Offline, a topic is landed as Parquet with the columns ``message_id, topic,
kafka_partition, kafka_offset, broker_ts, key, value``.  The same shape comes
from Spark's Kafka connector through :func:`from_kafka`, so every transform
downstream works on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def from_kafka(raw: DataFrame) -> DataFrame:
    """Rename a Kafka source's columns to the landed-message shape.

    A broker record is identified by its topic, partition and offset, so the
    message id is a hash of the three.
    """
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key"),
        F.col("value"),
    )


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a whole topic from its earliest position as a bounded table.

    ``fmt="kafka"`` reads through the Kafka connector with ``options`` such as
    ``kafka.bootstrap.servers`` and ``subscribe``; ``startingOffsets`` defaults
    to ``earliest`` for a bounded read.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **(options or {})}
        return from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.format(fmt).options(**(options or {})).load(path).select(*MESSAGE_COLUMNS)


def scan_metric_log(metric_messages: DataFrame) -> DataFrame:
    """The metric topic as broker messages, one row per message id.

    A row landed twice equals its copy in every column, so a hash-based
    ``distinct`` keeps one (map-side partial aggregation, then one shuffle).
    """
    return metric_messages.select(*MESSAGE_COLUMNS).distinct()


def scan_spec_log(spec_messages: DataFrame) -> DataFrame:
    """The specification topic as a static table of broker messages, nothing parsed."""
    return spec_messages.select("message_id", "kafka_partition", "kafka_offset", "broker_ts", "value")


def stream_messages(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic as an unbounded stream of broker messages.

    File sources replay from the first file; progress is kept by the query's
    checkpoint.  For Kafka, ``startingOffsets`` is configurable and defaults to
    ``earliest`` so a replay starts at the beginning of the log.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return from_kafka(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**(options or {}))
    if path.endswith("." + fmt):
        # A topic landed as one file: the file source lists folders or glob
        # patterns, so the file is named by a pattern that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*MESSAGE_COLUMNS)


def decode_messages(metric_messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return scan_metric_log(metric_messages).select(
        "message_id",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )


# What ``scan_metric_log`` returns, in DuckDB SQL over ``metric_messages``:
# copies landed twice are equal in every column.
SCAN_METRIC_LOG_SQL = """
SELECT DISTINCT message_id, topic, kafka_partition, kafka_offset, broker_ts, key, value FROM metric_messages
"""

# What ``scan_spec_log`` returns, in DuckDB SQL over ``spec_messages``.
SCAN_SPEC_LOG_SQL = """
SELECT message_id, kafka_partition, kafka_offset, broker_ts, value FROM spec_messages
"""
