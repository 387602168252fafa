"""Nodes that report compared with nodes that are specified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folded(name: str) -> Column:
    """A name in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def node_registry_audit(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node that reports or is registered, as ``ok``, ``silent`` or ``unregistered``.

    ``similar`` lists the registered names that an unregistered one equals but for case
    and surrounding white space.
    """
    registered = nodes.select("node").distinct().withColumn("registered", F.lit(True))
    reporting = samples.groupBy("node").agg(
        F.count("*").alias("samples"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    both = reporting.join(registered, "node", "full")
    status = F.when(F.col("registered").isNull(), "unregistered").when(F.col("samples").isNull(), "silent").otherwise("ok")
    both = both.withColumn("status", status)
    spellings = registered.groupBy(folded("node").alias("_name")).agg(F.array_sort(F.collect_list("node")).alias("_similar"))
    key = F.when(F.col("status") == "unregistered", folded("node"))
    return both.join(spellings, key == F.col("_name"), "left").select(
        "node",
        "status",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        "first_ts",
        "last_ts",
        F.coalesce("_similar", F.array().cast("array<string>")).alias("similar"),
    )
