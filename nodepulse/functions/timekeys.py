"""Time keys of a sample, as native Column expressions.

Everything here is evaluated in the session time zone; the jobs pin it to UTC
(:func:`nodepulse.config.use_utc`).  No expression calls back into Python, so
the keys stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Weekday names as the shift records spell them, Monday to Sunday.
SPANISH_DAYS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]

HOURS_PER_WEEK = 168

# The batch day runs from 02:00 to 02:00.
CUTOFF_HOUR = 2

HOUR_LABEL_FORMAT = "yyyy-MM-dd'T'HH:00"
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"
MINUTE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def hour_label(ts: Column | str) -> Column:
    """Hour bucket as text, ``2024-03-20T22:00``: the batch view's time key."""
    return F.date_format(_col(ts), HOUR_LABEL_FORMAT)


def hour_of_day(ts: Column | str) -> Column:
    """Whole hour of the day, ``22:00:00``."""
    return F.date_format(_col(ts), "HH:00:00")


def time_of_day(ts: Column | str) -> Column:
    """Clock time, ``22:13:05``."""
    return F.date_format(_col(ts), "HH:mm:ss")


def iso_timestamp(ts: Column | str) -> Column:
    """Event time to the second, ``2024-03-20T22:13:05``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name of the sample's own event time."""
    return F.date_format(_col(ts), "EEEE")


def weekday_localized(ts: Column | str) -> Column:
    """Weekday as the lower-case, unaccented Spanish name used by shift records."""
    names = F.array(*[F.lit(d) for d in SPANISH_DAYS])
    return F.element_at(names, F.weekday(_col(ts)) + 1)


def week_hour(ts: Column | str) -> Column:
    """Hour of the week, Monday 00:00 being 0 and Sunday 23:00 being 167."""
    c = _col(ts)
    return (F.weekday(c) * 24 + F.hour(c)).cast("int")


def hour_start(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def business_date(ts: Column | str, cutoff_hour: int = CUTOFF_HOUR) -> Column:
    """The batch day a sample belongs to: the date of ``ts - 2 h``."""
    return F.to_date(_col(ts) - hours(cutoff_hour))


def daily_cutoff(as_of: Column | str, cutoff_hour: int = CUTOFF_HOUR) -> Column:
    """The latest ``cutoff_hour``:00 at or before ``as_of``."""
    c = _col(as_of)
    return F.date_trunc("day", c - hours(cutoff_hour)) + hours(cutoff_hour)


def as_timestamp(value: dt.datetime | str) -> Column:
    """A timestamp literal; a string is read in the session time zone."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def minute_start(text: Column | str) -> Column:
    """The minute named by ``YYYY-MM-DDTHH:MM`` text, NULL unless exactly that form and a real time."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(MINUTE_FORMAT))
    return F.when(t.rlike(MINUTE_TEXT_PATTERN), parsed)


def minute_bounds(text: Column | str) -> tuple[Column, Column]:
    """Half-open epoch-millisecond range ``[from_ms, to_ms)`` of a minute lookup."""
    start = F.unix_millis(minute_start(text))
    return start, start + F.lit(60_000)


# SQL names for the three formatters, callable on an epoch in seconds.
SQL_FUNCTIONS = {
    "epoch_hour_label": "date_format(timestamp_seconds(epoch), 'yyyy-MM-dd''T''HH:00')",
    "epoch_hour_of_day": "date_format(timestamp_seconds(epoch), 'HH:00:00')",
    "epoch_time_of_day": "date_format(timestamp_seconds(epoch), 'HH:mm:ss')",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the time formatters as SQL functions with three distinct names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(epoch BIGINT) RETURNS STRING RETURN {body}")
    return list(SQL_FUNCTIONS)


def time_columns(ts: Column | str) -> list[Column]:
    """All time keys of a sample for one ``select``: label, hour, clock time, week hour."""
    return [
        hour_label(ts).alias("hour_label"),
        hour_of_day(ts).alias("hour_of_day"),
        time_of_day(ts).alias("time_of_day"),
        week_hour(ts).alias("week_hour"),
    ]
