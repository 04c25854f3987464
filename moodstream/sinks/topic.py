"""Publish rows as JSON messages on a topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TIMESTAMP_JSON = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_json(columns: list[str]) -> Column:
    """The named columns as one compact UTF-8 JSON object; null fields are left
    out and timestamps are ISO-8601 UTC text."""
    return F.to_json(F.struct(*columns), {"timestampFormat": TIMESTAMP_JSON, "timeZone": "UTC",
                                           "ignoreNullFields": "true"}).cast("binary")


def scored_messages(results: DataFrame, key: str | None = "msg_key") -> DataFrame:
    """(key, value) messages for scored posts."""
    cols = ["id", "user", "text", "platform", "timestamp", "sentiment_score", "processed_at"]
    key_col = F.col(key) if key else F.lit(None).cast("binary")
    return results.select(key_col.alias("key"), encode_json(cols).alias("value"))


def for_broker(messages: DataFrame) -> DataFrame:
    """The columns that the broker's sink reads; it takes the target from ``partition``."""
    if "msg_partition" in messages.columns:
        messages = messages.withColumn("partition", F.col("msg_partition").cast("int"))
    return messages.select(*[c for c in ("key", "value", "partition") if c in messages.columns])


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                available_now: bool = False) -> StreamingQuery | None:
    """Send (key, value[, partition]) rows to a Kafka topic (batch or stream).
    Needs the Kafka connector on the classpath. Replayed records, which carry
    ``msg_partition``, go back to that partition."""
    messages = for_broker(messages)
    if messages.isStreaming:
        writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def write_topic_files(messages: DataFrame, path: str, checkpoint: str | None = None,
                      available_now: bool = True) -> StreamingQuery | None:
    """A file-backed topic (Parquet) with the same rows, for runs without a broker.

    Streams use the file sink, whose commit log makes each message land once.
    """
    if messages.isStreaming:
        writer = (messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
        return writer.start(path)
    messages.write.mode("append").parquet(path)
    return None


def republish_in_order(archive: DataFrame, send: Callable[[DataFrame], object], range_size: int = 1_000_000) -> None:
    """Send archived records unchanged to their source partitions, in offset order, one copy each.

    The records are laid out once by offset range, by as many tasks as there are ranges and
    partitions. ``send`` then gets one range after another, in which each partition's records lie
    ordered in one task. So a hot partition is prepared by many tasks and no task holds more than
    ``range_size`` of its records; a lost executor costs a part of one range.
    """
    from moodstream.session import fresh_dir, remove_path
    spark = archive.sparkSession
    staged = fresh_dir(spark, "replay")
    one = archive.dropDuplicates(["msg_partition", "msg_offset"]).withColumn("offset_range", F.expr(f"msg_offset div {range_size}"))
    one.repartition("offset_range", "msg_partition").write.partitionBy("offset_range").parquet(staged)
    rows = spark.read.schema(one.schema).parquet(staged)
    for (number,) in sorted(rows.select("offset_range").distinct().collect()):
        part = rows.where(F.col("offset_range") == number).select("msg_partition", "msg_offset", F.col("msg_key").alias("key"), "value")
        send(part.repartition("msg_partition").sortWithinPartitions("msg_partition", "msg_offset"))
    remove_path(spark, staged)
