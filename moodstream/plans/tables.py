"""Batch jobs that write the results table: backfill, day rebuild, retention,
dedupe, rescoring, upsert and the contract check with its quarantine."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.labels import label_sentiment
from moodstream.functions.timing import MICROS_PER_SECOND
from moodstream.operators.contract import enforce_contract
from moodstream.operators.scoring import Scorer
from moodstream.plans.posts import as_results, scored_posts, scorer_for
from moodstream.schemas import RESULT_COLUMNS
from moodstream.session import fresh_name
from moodstream.sinks.results import (create_quarantine_table, create_results_table, expire_partitions, materialize,
                                      overwrite_day, quarantined, read_results, replace_all, write_results,
                                      write_source_records)
from moodstream.sources.broker import RECORD_KEY, distinct_records
from moodstream.sources.tables import Tables

DEFAULT_DAY = dt.date(2026, 12, 15)
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def run_timestamp(moment: dt.datetime | None = None) -> Column:
    """One processing time for a whole batch run, as a constant."""
    moment = moment or dt.datetime.now(dt.timezone.utc)
    micros = int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


# ----------------------------------------------------------------- backfill --

def backfill_rows(archive: DataFrame, scorer: Scorer, processed_at: Column, keep_source: bool = False) -> DataFrame:
    """Results rows for archived records: one per distinct record (copies
    archived twice count once, producer retries at other offsets stay)."""
    return as_results(scored_posts(distinct_records(archive), scorer), processed_at, keep_source)


def backfill_from_archive(archive: DataFrame, scorer: Scorer, table: str) -> None:
    """Replay the archive, or any slice of it, into ``table``.

    Records already in the table, from a stream or an earlier backfill, have their rows replaced, also
    after compaction. All other rows stay.
    """
    write_source_records(backfill_rows(archive, scorer, run_timestamp(), keep_source=True), table)


def backfill_from_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    table = create_results_table(spark, fresh_name("results"))
    backfill_from_archive(tables.raw_messages(), scorer_for(tables), table)
    return read_results(spark, table)


def rebuild_day_partition(archive: DataFrame, scorer: Scorer, table: str, day: dt.date = DEFAULT_DAY) -> None:
    """Re-score one event day from the archive and replace only that day."""
    overwrite_day(backfill_rows(archive, scorer, run_timestamp(), keep_source=True), table, day)


def rebuild_day_partition_job(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Loads the stored results into a table, rebuilds ``day`` from the
    archive and returns that day's partition."""
    tables = Tables(spark, tables_dir)
    table = create_results_table(spark, fresh_name("results"))
    write_results(tables.sentiment_results(), table, "stored")
    rebuild_day_partition(tables.raw_messages(), scorer_for(tables), table, day)
    return read_results(spark, table).where(F.col("event_date") == F.lit(day))


# ---------------------------------------------------------------- retention --

def expire_old_partitions_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                              days: int = 90) -> DataFrame:
    """Loads the stored results into a table, applies the retention and
    returns the rows per remaining day."""
    table = create_results_table(spark, fresh_name("results"))
    write_results(Tables(spark, tables_dir).sentiment_results(), table, "stored")
    expire_partitions(spark, table, as_of, days)
    return read_results(spark, table).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------------- dedupe --

def dedupe_results(results: DataFrame) -> DataFrame:
    """One row per id: the earliest processed_at, then the lowest score, then
    text, user, platform (nulls first). A hot id is reduced map-side."""
    order = ["processed_at", "sentiment_score", "text", "user", "platform"]
    rest = [c for c in results.columns if c not in order and c != "id"]
    keep = F.min(F.struct(*order, *rest))
    return results.groupBy("id").agg(keep.alias("k")).select("id", *[F.col(f"k.{c}").alias(c)
                                                                   for c in order + rest])


def dedupe_results_table(spark: SparkSession, table: str) -> None:
    """Replace the table by its de-duplicated rows; a rerun changes nothing."""
    kept = dedupe_results(spark.table(table))
    replace_all(kept, table)


def dedupe_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = create_results_table(spark, fresh_name("results"))
    write_results(Tables(spark, tables_dir).sentiment_results(), table, "stored")
    dedupe_results_table(spark, table)
    return read_results(spark, table)


# ------------------------------------------------------------------ rescore --

def rescore(results: DataFrame, scorer: Scorer, threshold: float = 0.05) -> DataFrame:
    """Per id (rows kept by :func:`dedupe_results`): stored and new score and
    whether the label changes."""
    kept = dedupe_results(results)
    rescored = scorer.score(kept.withColumnRenamed("sentiment_score", "old_score"), out="new_score")
    changed = label_sentiment(F.col("old_score"), threshold) != label_sentiment(F.col("new_score"), threshold)
    return rescored.select("id", "event_date", "old_score", "new_score", changed.alias("label_changed"))


def rescore_history(spark: SparkSession, table: str, scorer: Scorer) -> DataFrame:
    """Merge new scores into ``table`` by id; only sentiment_score changes.

    Returns the per-id comparison, computed before the merge.
    """
    current = spark.table(table)
    changes = materialize(rescore(current.select(*RESULT_COLUMNS), scorer))
    new_scores = changes.select("id", F.col("new_score"))
    merged = (current.join(new_scores, "id", "left")
                     .withColumn("sentiment_score", F.coalesce("new_score", "sentiment_score")))
    replace_all(merged, table)
    return changes


def rescore_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    table = create_results_table(spark, fresh_name("results"))
    write_results(tables.sentiment_results(), table, "stored")
    return rescore_history(spark, table, scorer_for(tables))


# ------------------------------------------------------------------- upsert --

def upsert_candidates(records: DataFrame, scorer: Scorer, processed_at: Column) -> DataFrame:
    """Valid records, the first per id by (msg_ts, msg_partition, msg_offset), scored.

    Validity is folded into the per-id ``min`` (invalid records give null and
    are skipped) rather than filtered first: a filter on the check would be
    pushed below the scoring and repeat the score expression inside it.
    """
    checked = enforce_contract(scored_posts(distinct_records(records), scorer), time_col="event_time")
    record = F.struct("msg_ts", "msg_partition", "msg_offset", "user", "text", "platform", "event_time",
                      "event_date", "sentiment_score")
    first_valid = F.min(F.when(F.col("valid"), record))
    picked = (checked.groupBy("id").agg(first_valid.alias("f"))
                     .where(F.col("f").isNotNull())
                     .select("id", "f.*"))
    return as_results(picked, processed_at, keep_source=True)


def upsert_results_by_id(spark: SparkSession, records: DataFrame, scorer: Scorer, table: str) -> None:
    """Insert the candidates whose id is not yet in ``table``; stored rows stay.

    A rerun finds every id present and inserts nothing.
    """
    stored_ids = spark.table(table).select("id").distinct()
    new = upsert_candidates(records, scorer, run_timestamp()).join(stored_ids, "id", "left_anti")
    write_results(new, table, f"upsert-{uuid.uuid4().hex[:12]}")


def upsert_results_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    table = create_results_table(spark, fresh_name("results"))
    write_results(tables.sentiment_results(), table, "stored")
    upsert_results_by_id(spark, tables.raw_messages(), scorer_for(tables), table)
    return read_results(spark, table)


# ---------------------------------------------------------------- contracts --

def validate_and_quarantine(records: DataFrame, scorer: Scorer, table: str, quarantine: str,
                            processed_at: Column | None = None) -> DataFrame:
    """Score and check records; valid rows go to ``table``, rejected rows to
    ``quarantine`` with their reasons. Records checked before are replaced in both.
    Returns the checked rows (persisted)."""
    processed_at = processed_at if processed_at is not None else run_timestamp()
    checked = enforce_contract(scored_posts(records, scorer), time_col="event_time")
    checked = checked.withColumn("processed_at", processed_at).persist()
    valid = as_results(checked.where(F.col("valid")), F.col("processed_at"), keep_source=True)
    write_source_records(valid, table, checked)
    write_source_records(quarantined(checked.where(~F.col("valid"))).drop("event_date"), quarantine, checked)
    return checked


def validate_and_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    table = create_results_table(spark, fresh_name("results"))
    quarantine = create_quarantine_table(spark, fresh_name("quarantine"))
    checked = validate_and_quarantine(distinct_records(tables.raw_messages()), scorer_for(tables), table, quarantine)
    out = materialize(checked.select(*RECORD_KEY, "id", "valid", "reasons"))
    checked.unpersist()
    return out
