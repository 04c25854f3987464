"""Streams that go on from scored posts give the same rows when the lexicon has to be joined."""

import pytest

from moodstream.operators.scoring import Scorer
from moodstream.session import fresh_dir, fresh_name
from moodstream.sinks.topic import write_topic_files
from moodstream.sources.tables import Tables
from moodstream.streaming.monitors import start_daily_summary, start_live_metrics
from moodstream.streaming.pipeline import scored_stream, scored_topic_messages


@pytest.fixture(scope="module")
def scored(spark, data_root):
    """A function giving a fresh stream of scored posts, with the lexicon in the plan or joined."""
    tables = Tables(spark, f"{data_root}/sf0.001")
    source = fresh_dir(spark, "records")
    # Three files, one micro-batch each.
    for part in tables.raw_messages().randomSplit([1.0, 1.0, 1.0], seed=1):
        part.coalesce(1).write.mode("append").parquet(source)
    scorers = {most: Scorer(tables.lexicon(), tables.modifiers(), max_map_entries=most) for most in (2, 200_000)}

    def stream(most):
        records = spark.readStream.schema(tables.raw_messages().schema).option("maxFilesPerTrigger", 1).parquet(source)
        return scored_stream(records, scorers[most], fresh_dir(spark, "scored"), available_now=True)
    return stream


def both(found):
    joined, in_plan = (sorted(map(str, found(most).collect())) for most in (2, 200_000))
    assert joined == in_plan and joined


def test_live_windows(spark, scored):
    def windows(most):
        table = fresh_name("live")
        start_live_metrics(scored(most), table, fresh_dir(spark, "ckpt"), available_now=True).awaitTermination()
        return spark.table(table).selectExpr("* except (mean_score)", "round(mean_score, 9)")
    both(windows)


def test_daily_totals(spark, scored):
    def totals(most):
        table = fresh_name("daily")
        start_daily_summary(scored(most), table, fresh_dir(spark, "ckpt"), available_now=True).awaitTermination()
        return spark.table(table)
    both(totals)


def test_published_messages(spark, scored):
    def messages(most):
        topic = fresh_dir(spark, "topic")
        write_topic_files(scored_topic_messages(scored(most)), topic, fresh_dir(spark, "ckpt")).awaitTermination()
        return spark.read.parquet(topic).selectExpr("key", "regexp_replace(CAST(value AS STRING), '\"processed_at\":\"[^\"]*\"', '') AS value")
    both(messages)
