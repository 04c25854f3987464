"""The scoring job as one command that loads posts into the table behind the dashboard.

    spark-submit --py-files moodstream.zip moodstream/streaming/warehouse.py
        --source kafka://broker:9092/raw-posts --words /lake/words --table dashboard.posts \
        --staging /shared/staging --checkpoint /shared/checkpoints/warehouse

``--source`` is a topic or a folder of archived records, ``--words`` a folder with ``lexicon.parquet``
and ``modifiers.parquet``. Each micro-batch is scored into the staging folder, loaded from there and then
recorded as loaded, so that a restart with the same checkpoint neither loses nor repeats rows. With
``--connector`` the rows go to another system through its Spark connector instead; a stop between
such a load and its record repeats that one batch, unless the system itself refuses it.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream.operators.scoring import Scorer
from moodstream.plans.posts import as_results, posts_from_records, scorer_for
from moodstream.plans.tables import run_timestamp
from moodstream.schemas import RESULT_COLUMNS
from moodstream.session import build_session, path_exists, remove_path
from moodstream.sinks.published import create_published
from moodstream.sinks.results import clustered, write_results
from moodstream.sources.broker import read_archive_stream, read_kafka
from moodstream.sources.tables import Tables
from moodstream.streaming.pipeline import DEFAULT_TRIGGER, batch_tag, score_rows, stream_tag

WAREHOUSE_COLUMNS = [c for c in RESULT_COLUMNS if c != "event_date"]
REQUIRED = [c for c in RESULT_COLUMNS if c != "platform"]
WAREHOUSE_DDL = ("id STRING NOT NULL, user STRING NOT NULL, text STRING NOT NULL, platform STRING, timestamp TIMESTAMP NOT NULL, "
                 "sentiment_score DOUBLE NOT NULL, processed_at TIMESTAMP NOT NULL, event_date DATE")


class WarehouseLoader:
    """``foreachBatch`` function: score a micro-batch of parsed posts, stage it, load it, record it."""

    def __init__(self, scorer: Scorer, table: str, staging: str, stream: str, connector: str | None = None, options: dict[str, str] | None = None):
        self.scorer, self.table, self.staging, self.stream = scorer, table, staging.rstrip("/"), stream
        self.connector, self.options = connector, options or {}
        self.record: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, batch_tag(self.stream, batch_id)
        staged, record = f"{self.staging}/{tag}", f"{self.staging}/loaded/{tag}"
        if path_exists(spark, record):
            return
        rows = self.complete_posts(batch)
        rows.write.mode("overwrite").parquet(staged)
        self.load(spark.read.schema(rows.schema).parquet(staged), tag)
        spark.createDataFrame([(tag,)], "batch string").coalesce(1).write.mode("overwrite").json(record)
        remove_path(spark, staged)
        # Only the newest record is ever looked up.
        if self.record is not None:
            remove_path(spark, self.record)
        self.record = record

    def complete_posts(self, posts: DataFrame) -> DataFrame:
        """Scored posts that have all required columns; other records have no place in the warehouse."""
        rows = as_results(score_rows(posts, self.scorer), run_timestamp())
        return rows.where(" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED))

    def load(self, rows: DataFrame, tag: str) -> None:
        if self.connector is None:
            write_results(rows, self.table, tag)
        else:
            clustered(rows).select(*WAREHOUSE_COLUMNS).write.format(self.connector).options(**self.options).mode("append").save()


def start_warehouse_load(records: DataFrame, scorer: Scorer, table: str, staging: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                         available_now: bool = False, connector: str | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Start loading the stream ``records`` into ``table``, created when missing.

    The table is partitioned by the UTC date of ``timestamp`` and sorted by platform and user.
    """
    if connector is None:
        create_published(records.sparkSession, table, WAREHOUSE_DDL, ["event_date"])
    loader = WarehouseLoader(scorer, table, staging, stream_tag("warehouse", checkpoint), connector, options)
    # Parsed on the stream: the check for complete posts would otherwise parse each payload again.
    writer = posts_from_records(records).writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def open_source(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A topic, given as kafka://servers/topic and read from its beginning, or a folder of archived records."""
    if source.startswith("kafka://"):
        servers, topic = source.removeprefix("kafka://").rsplit("/", 1)
        return read_kafka(spark, servers, topic, starting="earliest")
    return read_archive_stream(spark, source, files_per_batch)


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Score posts and load them into a warehouse table.")
    parser.add_argument("--source", required=True, help="kafka://servers/topic or a folder of archived records")
    parser.add_argument("--words", required=True, help="folder with lexicon.parquet and modifiers.parquet")
    parser.add_argument("--table", required=True, help="warehouse table")
    parser.add_argument("--staging", required=True, help="folder that all machines share, for batches on their way")
    parser.add_argument("--checkpoint", required=True, help="this job's own checkpoint folder")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER, help="time between micro-batches")
    parser.add_argument("--files-per-batch", type=int, help="archived files read at once")
    parser.add_argument("--once", action="store_true", help="load what is there, then stop")
    parser.add_argument("--connector", help="Spark format of another warehouse, such as bigquery")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the connector")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.getActiveSession() or build_session(master=None, shuffle_partitions=None)
    options = dict(x.split("=", 1) for x in args.option)
    if args.connector:
        options.setdefault("table", args.table)
    start_warehouse_load(open_source(spark, args.source, args.files_per_batch), scorer_for(Tables(spark, args.words)), args.table, args.staging,
                         args.checkpoint, args.trigger, args.once, args.connector, options).awaitTermination()


if __name__ == "__main__":
    main()
