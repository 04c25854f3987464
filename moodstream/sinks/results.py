"""The day-partitioned results table and the tables that sit beside it.

The results table is partitioned by ``event_date`` and then ``ingest_batch``,
the write that produced the rows (a stream's micro-batch, a backfill, an
upsert). A replayed micro-batch replaces what it wrote before. Backfills,
compaction and rewrites replace partitions in one step (see
:mod:`moodstream.sinks.published`). Each row names the broker record it came
from, so a record that is processed again replaces its row, whichever job
wrote it. Inside a day, rows are sorted by platform, then user.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.schemas import RESULT_COLUMNS
from moodstream.sinks.published import (BATCH_COLUMN, Part, create_published, drop_parts, insert, parts, replace,
                                        replace_records, rows_in)
from moodstream.sources.broker import RECORD_KEY

SOURCE_DDL = "msg_partition INT, msg_offset BIGINT"
RESULTS_DDL = ("id STRING, user STRING, text STRING, platform STRING, timestamp TIMESTAMP, "
               f"sentiment_score DOUBLE, processed_at TIMESTAMP, {SOURCE_DDL}, event_date DATE")
AUDIT_DDL = f"{SOURCE_DDL}, id STRING, valid BOOLEAN, reasons ARRAY<STRING>"
QUARANTINE_DDL = (f"{SOURCE_DDL}, id STRING, user STRING, text STRING, platform STRING, timestamp TIMESTAMP, "
                  "sentiment_score DOUBLE, processed_at TIMESTAMP, reasons ARRAY<STRING>")
# Writes of a stream end in the number of their micro-batch.
MICRO_BATCH = re.compile(r"(.*)-(\d{12})")


def create_results_table(spark: SparkSession, name: str) -> str:
    return create_published(spark, name, RESULTS_DDL, ["event_date"])


def create_quarantine_table(spark: SparkSession, name: str) -> str:
    return create_published(spark, name, QUARANTINE_DDL, [])


def create_audit_table(spark: SparkSession, name: str) -> str:
    return create_published(spark, name, AUDIT_DDL, [])


def write_audit(checked: DataFrame, name: str, batch: str) -> None:
    """Record the contract check of every record of write ``batch``."""
    insert(checked, name, batch)


def read_results(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows in the results schema (source record and write left out)."""
    return spark.table(name).select(*RESULT_COLUMNS)


def clustered(rows: DataFrame) -> DataFrame:
    """Group rows by day for writing and sort each partition by day, platform,
    user. The rebalance hint lets adaptive execution split a hot day over
    several tasks and merge small days, without a sampling pass."""
    keys = [c for c in ("event_date", "platform", "user", "id") if c in rows.columns]
    return rows.hint("rebalance", "event_date").sortWithinPartitions(*keys)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared checkpoint folder, computing them once.

    Cuts the lineage so a table can be rewritten from its own rows and a lost
    executor does not recompute the whole history.
    """
    from moodstream.session import work_root
    work_root(rows.sparkSession)
    cached = rows.persist()
    stable = cached.checkpoint(eager=True)
    cached.unpersist()
    return stable


def write_results(rows: DataFrame, name: str, batch: str) -> None:
    """Add rows in the results schema as write ``batch``; a replay replaces them."""
    insert(clustered(rows), name, batch)


def quarantined(rejected: DataFrame) -> DataFrame:
    """Checked-and-rejected rows in the quarantine's schema."""
    return rejected.drop("timestamp").withColumnRenamed("event_time", "timestamp")


def write_quarantine(rejected: DataFrame, name: str, batch: str) -> None:
    """Add checked-and-rejected rows with their reasons as write ``batch``; a replay replaces them."""
    insert(quarantined(rejected), name, batch)


def write_source_records(rows: DataFrame, name: str, records: DataFrame | None = None) -> None:
    """Write rows that name their broker record, in place of the rows stored for these records.

    ``records`` lists the records that were processed, where some gave no row.
    """
    rows = clustered(rows) if "event_date" in rows.columns else rows
    replace_records(rows, name, RECORD_KEY, records)


def overwrite_day(rows: DataFrame, name: str, day: dt.date) -> None:
    """Replace every row of one event day with those of ``rows``, at once.

    Rows that other jobs add to the day meanwhile stay.
    """
    spark = rows.sparkSession

    def write(batch: str) -> list[Part]:
        gone = [p for p in parts(spark, name) if p[0] == day.isoformat()]
        insert(clustered(rows.where(F.col("event_date") == F.lit(day))), name, batch)
        return gone
    replace(spark, name, write)


def replace_all(rows: DataFrame, name: str) -> None:
    """Replace the whole table with ``rows``, which may be derived from it, at once."""
    spark = rows.sparkSession

    def write(batch: str) -> list[Part]:
        gone = parts(spark, name)
        insert(clustered(rows), name, batch)
        return gone
    replace(spark, name, write)


def compact_days(spark: SparkSession, name: str, before: dt.date | None = None, min_writes: int = 2) -> list[str]:
    """Merge the writes of each event day that has at least ``min_writes`` of them, rows unchanged.

    A stream's many small files become few large ones, sorted by platform and user. Jobs may write meanwhile: what
    they add stays, and each stream's newest micro-batch is left alone, as it may be replayed. ``before`` leaves later
    days out. Repeating it changes nothing. Returns the days merged, in order.
    """
    writes = parts(spark, name)
    newest: dict[str, int] = defaultdict(int)
    numbered = {p: MICRO_BATCH.fullmatch(p[-1]) for p in writes}
    for m in filter(None, numbered.values()):
        newest[m[1]] = max(newest[m[1]], int(m[2]))
    days = defaultdict(list)
    for part, m in numbered.items():
        if not (m and int(m[2]) == newest[m[1]]) and (before is None or part[0] is None or part[0] < before.isoformat()):
            days[part[0]].append(part)
    days = {day: found for day, found in days.items() if len(found) >= min_writes}

    def write(batch: str) -> list[Part]:
        gone = [part for found in days.values() for part in found]
        insert(clustered(rows_in(spark, name, gone)), name, batch)
        return gone
    if days:
        replace(spark, name, write)
    return sorted(day or "" for day in days)


def expire_partitions(spark: SparkSession, name: str, as_of: dt.date, days: int = 90) -> list[str]:
    """Drop the day partitions whose age at ``as_of`` is ``days`` or more, with their files.

    Days after ``as_of`` stay; so do rows without a date. Returns the dropped days.
    """
    cutoff = (as_of - dt.timedelta(days=days)).isoformat()
    old = [p for p in parts(spark, name) if p[0] is not None and p[0] <= cutoff]
    drop_parts(spark, name, old)
    return sorted({p[0] for p in old})
