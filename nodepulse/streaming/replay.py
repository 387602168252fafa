"""A stored log played back as it arrived, so that the streaming jobs can run over it again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.sources.logs import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from nodepulse.sources.stored import stored_by_arrival


class Replay:
    """The messages of a log, published to ``folder`` by the date on which they reached the broker.

    ``folder`` is what a stream reads; the log is kept by date beside it.  ``waiting`` has the number of messages by date.
    """

    def __init__(self, messages: DataFrame, folder: str) -> None:
        self.messages, self.folder = stored_by_arrival(messages.select(*MESSAGE_COLUMNS), f"{folder}-log"), folder
        messages.sparkSession.createDataFrame([], MESSAGE_SCHEMA).write.parquet(folder)
        dates = self.messages.groupBy("arrived").agg(F.count_distinct("message_id"))
        self.waiting: dict[dt.date, int] = dict(sorted(map(tuple, dates.collect())))  # a row for each date

    def publish(self, first: dt.date, until: dt.date) -> None:
        """Publish the messages from ``first`` to before ``until``; no other date's files are read."""
        arrived = (F.col("arrived") >= F.lit(first)) & (F.col("arrived") < F.lit(until))
        self.messages.where(arrived).drop("arrived").write.mode("append").parquet(self.folder)


def spans(dates: Iterable[dt.date], days: int) -> list[tuple[dt.date, dt.date]]:
    """Spans of ``days`` days, first and next first, that together hold all ``dates``; those without any are left out."""
    if not dates:
        return []
    start = min(dates)
    found = sorted({(date - start).days // days for date in dates})
    return [(start + dt.timedelta(days=i * days), start + dt.timedelta(days=(i + 1) * days)) for i in found]
