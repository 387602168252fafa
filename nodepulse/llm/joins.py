"""Joins in which no task has to take all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 1 << 18  # rows that are broadcast


def join_by_key(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row for each ``key``.

    ``count`` is the column of ``table`` that says how many rows share the key.  Up to
    MOST rows of ``table`` are broadcast.  If it has more, those of frequent keys are, of
    which there can't be more than that, and only rows with rare keys are shuffled.
    ``table`` is read several times, so it should be stored.
    """
    n, total = table.agg(F.count("*"), F.sum(count)).first()
    if n <= MOST:
        return rows.join(F.broadcast(table), key, "left")
    frequent = table.where(F.col(count) > total / MOST)
    rare = table.where(F.col(count) <= total / MOST)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(rare, key, "left")
    return rows.join(F.broadcast(frequent), key).unionByName(rest)
