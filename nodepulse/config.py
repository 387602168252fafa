"""Session-level settings shared by the jobs: work folders and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (node records, shift slots, run dates, lookup keys) that is
# shipped to every executor; anything larger goes through a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20


# Settings for a large cluster session (pass to ``SparkSession.builder.config``).
# Adaptive execution coalesces small shuffle partitions and splits skewed
# ones (a hot node in a shuffle join); the RocksDB state store keeps the
# stream's de-duplication state off the JVM heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every time key the views use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    In local mode with no folder configured, a fresh temporary folder is taken
    and registered as the checkpoint folder.  On a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured and not registered:
        # Named for the session but not yet registered, so checkpoint() would fail.
        spark.sparkContext.setCheckpointDir(configured)
    root = configured or registered
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="nodepulse-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows and ``max_bytes`` as text.

    Both are measured on a ``limit`` so that a large input is left early.  A larger
    side is returned unmarked and Spark plans a shuffle join, where adaptive
    execution can still split skewed partitions.
    """
    width = F.octet_length(F.struct("*").cast("string"))
    n, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use ``value`` for what is planned or started inside the block."""
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def held(df: DataFrame) -> DataFrame:
    """Persist ``df`` in as many partitions as its size asks for.

    By default a persisted result keeps all shuffle partitions, and every job that reads a
    small one runs as many tasks as for a large one.
    """
    with setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"):
        return df.persist()


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use ``n`` shuffle partitions for what is started inside the block.

    A streaming query copies the session settings when it starts and fixes its
    state partitions in the checkpoint on its first start, so setting the
    value only around ``start()`` sizes the query's state without changing the
    caller's session afterwards.
    """
    if n is None:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(n)):
        yield
