"""The scoring stream: raw messages in, day-partitioned results out.

Parsing and scoring are stateless column expressions, so they run on the
stream as they do on tables. Each micro-batch is written by ``foreachBatch``
as one write of the results table tagged with the stream's name and the batch
id: a micro-batch replayed after a failure overwrites what it wrote before,
so restarts from the checkpoint neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.contract import enforce_contract
from moodstream.operators.scoring import Scorer
from moodstream.plans.posts import as_results, posts_from_records
from moodstream.plans.tables import run_timestamp
from moodstream.session import path_exists
from moodstream.sinks.results import write_audit, write_quarantine, write_results
from moodstream.sinks.topic import scored_messages
from moodstream.streaming.redelivery import SeenMessages

DEFAULT_TRIGGER = "15 seconds"


def score_stream(records: DataFrame, scorer: Scorer, value: str = "value", row_wise: bool = True) -> DataFrame:
    """Parse, time and score a stream (or table) of message records; see :func:`score_rows`."""
    return score_rows(posts_from_records(records, value), scorer, row_wise)


def score_rows(posts: DataFrame, scorer: Scorer, row_wise: bool = True) -> DataFrame:
    """Score parsed posts of a stream or a micro-batch.

    ``row_wise`` scores with the vectorised Python UDF (lexicon loaded once
    per task), which takes less time than the JVM expression; results are
    identical. A lexicon too large for either is joined, which takes a table.
    """
    if row_wise and scorer.lexicon_in_plan:
        return posts.withColumn("sentiment_score", scorer.udf_column(F.col("text")))
    return scorer.score(posts)


def stream_tag(stream: str, checkpoint: str) -> str:
    """A write tag unique to one stream (its name and checkpoint), stable across
    restarts, so streams sharing a table never overwrite each other's batches."""
    return f"{stream}-{hashlib.sha1(checkpoint.encode('utf-8')).hexdigest()[:10]}"


def batch_tag(stream: str, batch_id: int) -> str:
    return f"{stream}-{batch_id:012d}"


class ResultsWriter:
    """``foreachBatch`` function appending each scored micro-batch to the table.

    All rows of a micro-batch share one processing time, taken when the batch
    runs. With ``quarantine`` set, rows breaking the table's contract go there
    with their reasons instead. With ``scorer`` set, the batch is scored here.
    With ``seen`` set, messages received before are left out.
    """

    def __init__(self, table: str, stream: str, quarantine: str | None = None, audit: str | None = None,
                 scorer: Scorer | None = None, seen: SeenMessages | None = None):
        self.scorer = scorer
        self.seen = seen
        self.table = table
        self.stream = stream
        self.quarantine = quarantine
        self.audit = audit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(self.stream, batch_id)
        if self.seen is not None:
            batch = self.seen.first_deliveries(batch, tag)
        if self.scorer is not None:
            batch = self.scorer.score(batch)
        stamped = batch.withColumn("processed_at", run_timestamp(dt.datetime.now(dt.timezone.utc)))
        if self.quarantine is None:
            write_results(as_results(stamped, F.col("processed_at"), keep_source=True), self.table, tag)
            return
        checked = enforce_contract(stamped, time_col="event_time").persist()
        write_results(as_results(checked.where(F.col("valid")), F.col("processed_at"), keep_source=True), self.table, tag)
        write_quarantine(checked.where(~F.col("valid")), self.quarantine, tag)
        if self.audit is not None:
            write_audit(checked, self.audit, tag)
        checked.unpersist()


def run_pipeline(records: DataFrame, scorer: Scorer, table: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                 available_now: bool = False, stream: str = "scoring", quarantine: str | None = None,
                 audit: str | None = None,
                 on_batch: Callable[[Callable, DataFrame, int], None] | None = None,
                 seen: SeenMessages | None = None,
                 value: str = "value", spread_partitions: int | None = None) -> StreamingQuery:
    """Start the scoring stream from ``records`` into the results ``table``.

    ``checkpoint`` holds the stream position (one per sink). ``trigger`` is
    the micro-batch interval; ``available_now`` drains what is there and
    stops (backfills and tests). ``seen`` drops redelivered messages of a
    subscription, however late they come.
    ``on_batch(writer, batch, batch_id)`` may wrap each batch write.
    Scoring is CPU-bound, so a micro-batch needs enough input partitions:
    prefer a splitting source (Kafka ``minPartitions``); ``spread_partitions``
    instead redistributes each batch round-robin before scoring.
    """
    source = records
    if spread_partitions:
        source = source.repartition(spread_partitions)
    # A lexicon too large for the plan is joined, which needs a table: each micro-batch is one.
    late = None if scorer.lexicon_in_plan else scorer
    scored = score_stream(source, scorer, value) if late is None else posts_from_records(source, value)
    writer = ResultsWriter(table, stream_tag(stream, checkpoint), quarantine, audit, late, seen)
    sink = writer if on_batch is None else (lambda df, bid: on_batch(writer, df, bid))
    out = scored.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    out = out.trigger(availableNow=True) if available_now else out.trigger(processingTime=trigger)
    return out.queryName(stream_tag(stream, checkpoint).replace("-", "_")).start()


def resume_pipeline(records: DataFrame, scorer: Scorer, table: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Restart the stream from the offsets saved in ``checkpoint``.

    The same checkpoint and stream name must be used: batches that were
    written but not committed are replayed and overwrite their own output.
    """
    return run_pipeline(records, scorer, table, checkpoint, **kwargs)


def scored_stream(records: DataFrame, scorer: Scorer, work: str, available_now: bool = False, trigger: str = DEFAULT_TRIGGER,
                  row_wise: bool = True) -> DataFrame:
    """A stream of scored posts for further stream steps, with a lexicon of any size.

    A lexicon that fits the plan is applied on the stream itself. A larger one has to be joined, which
    takes a table: a query of its own scores each micro-batch into a file under the folder ``work``,
    and the stream returned replays these batches one by one.
    """
    if scorer.lexicon_in_plan:
        return score_stream(records, scorer, row_wise=row_wise)
    posts = posts_from_records(records)
    schema = posts.schema.add("sentiment_score", "double")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = f"{work}/posts/{batch_id:012d}"
        # A replayed batch is there already, and may have been read.
        if not path_exists(batch.sparkSession, f"{out}/_SUCCESS"):
            scorer.score(batch).select(*schema.names).repartition(1).write.mode("overwrite").parquet(out)

    records.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(f"{work}/posts/none")
    writer = posts.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
    if available_now:
        query.awaitTermination()
    return records.sparkSession.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/posts/*")


def scored_topic_messages(scored: DataFrame) -> DataFrame:
    """Scored posts as (key, value) messages for the output topic: the broker
    key unchanged, the post as JSON without null fields. On a stream the
    processing time is the micro-batch's."""
    posts = (scored.drop("timestamp").withColumnRenamed("event_time", "timestamp")
                   .withColumn("processed_at", F.current_timestamp()))
    return scored_messages(posts, key="msg_key")
