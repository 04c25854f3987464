"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (may be negative)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return ((diff - diff % F.lit(MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("long")


def lag_seconds(event_time: Column, processed_at: Column) -> Column:
    """Processing lag in whole seconds; negative when the client clock ran ahead."""
    return whole_seconds_between(event_time, processed_at)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    width = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def utc_hour(ts: Column) -> Column:
    return floor_to(ts, 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def stamp_processed_at(df, clock: Column | None = None):
    """Adds ``processed_at``: the injected ``clock`` column, or the query's
    current time (one value per query, and per micro-batch on streams)."""
    return df.withColumn("processed_at", clock if clock is not None else F.current_timestamp())


def filter_day(df, day=None, column: str = "event_date"):
    """Rows whose event date is ``day`` (today, UTC, when None). On a table
    partitioned by the column only that day's files are read."""
    target = F.lit(day) if day is not None else F.current_date()
    return df.where(F.col(column) == target)
