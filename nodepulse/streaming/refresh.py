"""Specification records kept by a stream of their own, for other streams to read while they run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nodepulse.functions.specs import spec_records
from nodepulse.streaming.realtime import PartialWriter, start_stream


def new_records(messages: DataFrame) -> DataFrame:
    """The parsed records of a micro-batch of specification messages."""
    return spec_records(messages).drop("message_id")


def start_record_stream(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Parse each specification message once, when it arrives, and add its records to the table at ``path``."""
    return start_stream(messages, PartialWriter(new_records, path), checkpoint, available_now, processing_time)


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """All records published so far; give this to the real-time job as its ``spec_source``."""
    return PartialWriter(new_records, path).read(spark)
