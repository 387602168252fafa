"""What each micro-batch of the streaming job did, and how far behind it left the job."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.plans.batch import Dimensions
from nodepulse.streaming.realtime import BatchLog

PROGRESS = (
    "batch_date date, messages bigint, samples bigint, quarantined bigint, stored_rows bigint, waiting bigint, duration_ms bigint"
)
REFRESH = "broker_ts timestamp, stored_rows bigint, node_records bigint, shift_slots bigint"


def progress_reporter(log: BatchLog, arrived: dict[dt.date, int]) -> Callable[..., None]:
    """Adds a row of PROGRESS to ``log`` as each micro-batch ends; ``arrived`` has the number of messages by broker date."""

    def report(batch_id: int, parsed: DataFrame, enriched: DataFrame, dims: Dimensions, started: float) -> None:
        good = F.col("reason").isNull()
        date, samples, bad = parsed.agg(F.to_date(F.max("broker_ts")), F.count_if(good), F.count_if(~good)).first()
        waiting = sum(n for day, n in arrived.items() if date and day > date)
        rows, duration = enriched.count(), max(1, round(1000 * (time.monotonic() - started)))
        log.add(parsed.sparkSession, batch_id, date, samples + bad, samples, bad, rows, waiting, duration)

    return report


def refresh_reporter(log: BatchLog) -> Callable[..., None]:
    """Adds a row of REFRESH to ``log`` as each micro-batch ends: up to when it read, and the size of the dimensions it used."""

    def report(batch_id: int, parsed: DataFrame, enriched: DataFrame, dims: Dimensions, started: float) -> None:
        last = parsed.agg(F.max("broker_ts")).first()[0]
        log.add(parsed.sparkSession, batch_id, last, enriched.count(), dims.nodes.count(), dims.slots.count())

    return report
